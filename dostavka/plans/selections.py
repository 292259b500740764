"""Catalog, staff and order selections over the raw (V1) tables.

Each function takes ``(spark, source)`` where ``source`` is a folder holding the V1 tables
or a mapping of V1 DataFrames, plus keyword parameters whose defaults are the service's
usual values. Results are lazy DataFrames: filters on plain columns reach the Parquet scan,
and only the columns a report outputs are read.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dostavka.functions import contains_lower, count_of_char, full_name, integer_divide
from dostavka.operators import co_occurring, single_value
from dostavka.sources import open_v1

Source = str | Mapping[str, DataFrame]

DEFAULT_AS_OF = _dt.date(2024, 11, 15)

PIZZA_CATEGORY_ID = 1
ROLLS_CATEGORY_ID = 4
COURIER_POST = "Курьер"
# Lower-case name fragments that identify categories and a team head.
PIZZA_NAME_FRAGMENT = "пицц"
PIZZA_NAME_WORD = "пицца"
TEAM_HEAD_SURNAME_PREFIX = "баранов"
# Words of the output text.
HEAD_MARK = " (начальник)"
CHIEF_LABEL = "шеф"
NO_AREA_LABEL = "нет"


def _as_date(value: _dt.date | str) -> _dt.date:
    return _dt.date.fromisoformat(value) if isinstance(value, str) else value


def _month_bounds(as_of: _dt.date | str) -> tuple[Column, Column]:
    """Start of the calendar month of ``as_of`` and of the next one, as zone-free
    timestamps, so a range filter on order time can skip Parquet row groups."""
    day = _as_date(as_of)
    start = _dt.date(day.year, day.month, 1)
    end = _dt.date(day.year + (day.month == 12), day.month % 12 + 1, 1)
    return (
        F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz"),
        F.lit(f"{end.isoformat()} 00:00:00").cast("timestamp_ntz"),
    )


def products_in_category(
    spark: SparkSession, source: Source, category_id: int = PIZZA_CATEGORY_ID
) -> DataFrame:
    """Every product of one category (pizza by default), all columns unchanged."""
    products = open_v1(spark, source)["pd_products"]
    return products.filter(F.col("category_id") == category_id)


def products_by_keyword(
    spark: SparkSession, source: Source, keyword: str = "моцарелла"
) -> DataFrame:
    """Products whose lower-cased description contains ``keyword``."""
    products = open_v1(spark, source)["pd_products"]
    return products.filter(contains_lower("description", keyword)).select(
        "product_name", "description"
    )


def addresses_on_streets(
    spark: SparkSession,
    source: Source,
    streets: tuple[str, ...] = ("красноармейская", "кирова"),
) -> DataFrame:
    """One address line ``<street>, дом <house> кв <apartment>`` per location on a street
    whose lower-cased name contains one of ``streets``; NULL when a part is NULL."""
    locations = open_v1(spark, source)["pd_locations"]
    on_street = F.lit(False)
    for s in streets:
        on_street = on_street | contains_lower("street", s)
    address = F.concat(
        F.col("street"), F.lit(", дом "), F.col("house_number"), F.lit(" кв "), F.col("apartment")
    )
    return locations.filter(on_street).select(address.alias("address"))


def _is_flagged() -> Column:
    return (F.col("hot") == "1") | (F.col("vegan") == "1")


def flagged_pizzas_with_keyword(
    spark: SparkSession, source: Source, keyword: str = "базилик"
) -> DataFrame:
    """Pizzas (category 1) mentioning ``keyword`` that are hot or vegan."""
    products = open_v1(spark, source)["pd_products"]
    return products.filter(
        (F.col("category_id") == PIZZA_CATEGORY_ID)
        & contains_lower("description", keyword)
        & _is_flagged()
    ).select("product_name", "description", "category_id")


def couriers_by_name_pattern(spark: SparkSession, source: Source) -> DataFrame:
    """Couriers whose surname ends in 'ва' and with a name part holding the lower-case
    letter 'а' once or twice; team heads (no manager) are marked."""
    employees = open_v1(spark, source)["pd_employees"]

    def once_or_twice(c: str) -> Column:
        return count_of_char(c, "а").between(1, 2)

    picked = employees.filter(
        (F.col("post") == COURIER_POST)
        & F.col("last_name").endswith("ва")
        & (once_or_twice("name") | once_or_twice("last_name") | once_or_twice("patronymic"))
    )
    mark = F.when(F.col("manager_id").isNull(), F.lit(HEAD_MARK)).otherwise(F.lit(""))
    return picked.select(
        F.concat(full_name("name", "last_name", "patronymic"), mark).alias("full_name")
    )


def _price_band(corrected: bool) -> Column:
    price, vegan = F.col("price"), F.col("vegan")
    low = price.between(460, 510) & (vegan == "0")
    high = price.between(460, 560) & (vegan == "1")
    if corrected:
        return (F.col("category_id") == PIZZA_CATEGORY_ID) & (F.col("hot") == "1") & (low | high)
    return ((F.col("category_id") == PIZZA_CATEGORY_ID) & low) | high


def products_in_price_band(spark: SparkSession, source: Source) -> DataFrame:
    """Non-vegan pizzas at 460-510, or vegan products of any category at 460-560."""
    products = open_v1(spark, source)["pd_products"]
    return products.filter(_price_band(False)).select("product_name", "price", "hot", "vegan")


def products_in_price_band_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Hot pizzas at 460-510, or at 460-560 when also vegan."""
    products = open_v1(spark, source)["pd_products"]
    return products.filter(_price_band(True)).select("product_name", "price", "hot", "vegan")


def _headroom(products: DataFrame, true_percent: bool) -> DataFrame:
    """Largest rise keeping the first digit: with ``m = 10^floor(log10 price)``,
    ``h = m - 0.01 - price mod m``. Computed on whole kopecks with integer arithmetic, so
    the three-place percent is rounded exactly once, half away from zero."""
    price = F.col("price")
    valid = price > 0
    cents = F.when(valid, price * 100).cast("decimal(38,0)")
    digits = F.floor(F.log10(F.when(valid, price)))
    magnitude = F.round(F.pow(F.lit(10.0), digits + 2)).cast("decimal(38,0)")
    head = magnitude - 1 - cents % magnitude
    # percent = head * factor / (100 * cents), scaled by m as written or by 100 if corrected
    factor = F.lit(Decimal(10000)) if true_percent else magnitude
    numerator = head * factor
    denominator = cents * 100
    thousandths = integer_divide(numerator * 2000 + denominator, denominator * 2)
    return products.select(
        "product_name",
        "price",
        F.when(valid, (thousandths.cast("decimal(38,0)") / 1000).cast("decimal(38,3)")).alias(
            "rise_pct"
        ),
        F.when(valid, (head / 100).cast("decimal(38,2)")).alias("rise_exact"),
        F.when(valid, integer_divide(head, F.lit(100)).cast("long")).alias("rise_whole"),
    )


def price_headroom(spark: SparkSession, source: Source) -> DataFrame:
    """Per product, the largest rise keeping the first digit of the price; the percent is
    scaled by the price's magnitude as written (right only for prices 100-999.99)."""
    return _headroom(open_v1(spark, source)["pd_products"], true_percent=False)


def price_headroom_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Per product, the largest rise keeping the first digit, percent of the price."""
    return _headroom(open_v1(spark, source)["pd_products"], true_percent=True)


def prices_without_markup(
    spark: SparkSession,
    source: Source,
    pizza_limit: int = 500,
    rolls_limit: int = 180,
    other_limit: int = 60,
) -> DataFrame:
    """Products whose price without the hot or vegan markup stays within the limit of their
    category: 500 for pizza, 180 for sandwich rolls, 60 for the rest."""
    products = open_v1(spark, source)["pd_products"]
    price, hot, vegan = F.col("price"), F.col("hot") == "1", F.col("vegan") == "1"
    cost = (
        F.when(hot & vegan, F.round(price * F.lit(Decimal("0.98")), 2))
        .when(hot, F.round(price * F.lit(Decimal("0.985")), 2))
        .when(vegan, F.round(price * F.lit(Decimal("0.99")), 2))
        .otherwise(price)
        .cast("decimal(38,2)")
    )
    limit = (
        F.when(F.col("category_id") == PIZZA_CATEGORY_ID, pizza_limit)
        .when(F.col("category_id") == ROLLS_CATEGORY_ID, rolls_limit)
        .otherwise(other_limit)
    )
    return (
        products.withColumn("cost_price", cost)
        .filter(F.col("cost_price") <= limit)
        .select("product_name", "description", "price", "cost_price", "hot", "vegan")
    )


def product_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Every product with a known category: category name, product name, description."""
    t = open_v1(spark, source)
    return t["pd_products"].join(t["pd_categories"], "category_id").select(
        "category_name", "product_name", "description"
    )


def bulk_ordered_products(spark: SparkSession, source: Source, above: int = 9) -> DataFrame:
    """Distinct (name, price) of products ordered more than ``above`` at a time on one line."""
    t = open_v1(spark, source)
    big_lines = t["pd_order_details"].filter(F.col("quantity") > above)
    return (
        t["pd_products"]
        .join(big_lines.select("product_id"), "product_id", "left_semi")
        .select("product_name", "price")
        .distinct()
    )


def _category_like(categories: DataFrame, fragment: str) -> Column:
    """The id of the one category whose lower-cased name contains ``fragment``."""
    return single_value(categories.filter(contains_lower("category_name", fragment)), "category_id")


def customers_by_area_and_month(
    spark: SparkSession,
    source: Source,
    area: str = "Октябрьский",
    months: tuple[int, ...] = (9, 10),
) -> DataFrame:
    """Distinct full names of customers who ordered pizza for delivery to ``area`` in one of
    ``months`` of any year."""
    t = open_v1(spark, source)
    pizza = _category_like(t["pd_categories"], PIZZA_NAME_FRAGMENT)
    pizza_products = t["pd_products"].filter(F.col("category_id") == pizza).select("product_id")
    pizza_lines = t["pd_order_details"].join(pizza_products, "product_id", "left_semi")
    orders = t["pd_orders"].filter(F.month("order_date").isin(*months))
    places = t["pd_locations"].filter(F.col("area") == area).select("location_id")
    qualifying = (
        orders.join(pizza_lines.select("order_id"), "order_id", "left_semi")
        .join(places, "location_id")
        .select("cust_id")
    )
    return (
        qualifying.join(t["pd_customers"], "cust_id")
        .select(full_name("name", "last_name", "patronymic").alias("full_name"))
        .distinct()
    )


def employees_with_manager(spark: SparkSession, source: Source) -> DataFrame:
    """Each employee's first name with their manager's first name ('шеф' when none)."""
    employees = open_v1(spark, source)["pd_employees"]
    managers = employees.select(
        F.col("emp_id").alias("manager_id"), F.col("name").alias("_manager_name")
    )
    joined = employees.select("name", "manager_id").join(managers, "manager_id", "left")
    return joined.select(
        "name",
        F.when(F.col("manager_id").isNull(), F.lit(CHIEF_LABEL))
        .otherwise(F.col("_manager_name"))
        .alias("manager_name"),
    )


def _manager_team(employees: DataFrame) -> DataFrame:
    head = single_value(
        employees.filter(F.lower("last_name").startswith(TEAM_HEAD_SURNAME_PREFIX)), "emp_id"
    )
    return employees.filter((F.col("emp_id") == head) | (F.col("manager_id") == head))


def _team_orders(t: Mapping[str, DataFrame], delivered_only: bool) -> DataFrame:
    team = _manager_team(t["pd_employees"]).select("emp_id", "name")
    orders = t["pd_orders"].select("order_id", "emp_id", "location_id", "exec_date")
    if delivered_only:
        orders = orders.filter(F.col("exec_date").isNotNull())
    return (
        orders.join(team, "emp_id")
        .join(t["pd_locations"].select("location_id", "area"), "location_id")
        .select("order_id", "name", F.coalesce("area", F.lit(NO_AREA_LABEL)).alias("area"))
    )


def orders_by_manager_team(spark: SparkSession, source: Source) -> DataFrame:
    """Orders of the 'Баранов' team head and direct reports, with courier name and area."""
    return _team_orders(open_v1(spark, source), delivered_only=False)


def orders_by_manager_team_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Delivered orders (with an exec_date) of the 'Баранов' team."""
    return _team_orders(open_v1(spark, source), delivered_only=True)


def bought_together_this_month(
    spark: SparkSession, source: Source, as_of: _dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Products, with category names, bought in one order with a hot or vegan pizza during
    the calendar month of ``as_of`` (the anchor pizza included)."""
    t = open_v1(spark, source)
    start, end = _month_bounds(as_of)
    pizza = _category_like(t["pd_categories"], PIZZA_NAME_WORD)
    anchors_products = (
        t["pd_products"].filter((F.col("category_id") == pizza) & _is_flagged()).select("product_id")
    )
    month_orders = t["pd_orders"].filter(
        (F.col("order_date") >= start) & (F.col("order_date") < end)
    ).select("order_id")
    lines = t["pd_order_details"].select("order_id", "product_id")
    anchor_orders = lines.join(anchors_products, "product_id", "left_semi").join(
        month_orders, "order_id", "left_semi"
    )
    bought = co_occurring(lines, anchor_orders.select("order_id"), "order_id")
    return (
        bought.select("product_id")
        .distinct()
        .join(t["pd_products"].select("product_id", "product_name", "category_id"), "product_id")
        .join(t["pd_categories"], "category_id")
        .select("product_name", "category_name")
    )
