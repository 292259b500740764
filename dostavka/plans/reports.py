"""Grouped order, revenue and courier reports over the migrated (V2) tables.

Each function takes ``(spark, source)``; ``source`` is anything :func:`open_v2` accepts (a
published V2 folder, a V1 folder migrated lazily, or DataFrames). Aggregations run as
partial aggregates before the shuffle; where a report groups twice (per order, then per
month) the per-order step is done first so the second shuffle moves one row per order.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dostavka.functions import (
    calendar_year_age,
    completed_years_age,
    contains_lower,
    full_name,
    line_value,
    month_name_padded,
    percent_text,
    round_money,
    rounded_mean_of_money,
)
from dostavka.operators import co_occurring, top_with_ties
from dostavka.plans.migration import Source, lines_to_join, open_v2
from dostavka.sources import open_v1

DEFAULT_AS_OF = _dt.date(2024, 11, 15)

# Lower-case name fragments of the categories the reports single out.
PIZZA_NAME_FRAGMENT = "пицц"
PIZZA_NAME_WORD = "пицца"
DRINK_NAME_FRAGMENT = "напит"
# Delivery status labels and the label for an order without a known courier.
NOT_DELIVERED = "не доставлен"
LATE = "с опозданием"
ON_TIME = "вовремя"
NO_COURIER = "не назначен"
# Share of the price kept for a late delivery.
LATE_DISCOUNT = Decimal("0.85")
LARGE_ORDER_ABOVE = 5000
BIG_LINE_FROM = 3000


def _priced_lines(t: Mapping[str, DataFrame], lines: DataFrame | None = None) -> DataFrame:
    """Order lines (by default all of ``t``) of existing products with
    ``value = price * quantity``."""
    products = t["pd_products"].select("product_id", "price", "category_id")
    return (
        (t["pd_order_details"] if lines is None else lines)
        .join(products, "product_id")
        .withColumn("value", line_value())
    )


def _order_sums(t: Mapping[str, DataFrame]) -> DataFrame:
    """``order_id, order_total``: exact sum of line values per order over existing products."""
    return _priced_lines(t).groupBy("order_id").agg(F.sum("value").alias("order_total"))


def order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Total value of each order with priced lines; the id is given as text."""
    totals = _order_sums(open_v2(spark, source))
    return totals.select(
        F.col("order_id").cast("string").alias("order_number"),
        F.col("order_total").cast("decimal(38,2)").alias("order_total"),
    )


def _categories_named(categories: DataFrame, fragment: str) -> DataFrame:
    return categories.filter(contains_lower("category_name", fragment)).select("category_id")


def avg_pizza_price(spark: SparkSession, source: Source) -> DataFrame:
    """Mean price of products in categories named like pizza, to two decimals."""
    t = open_v2(spark, source)
    pizza = t["pd_products"].join(
        _categories_named(t["pd_categories"], PIZZA_NAME_WORD), "category_id", "left_semi"
    )
    return pizza.agg(rounded_mean_of_money("price").alias("avg_price"))


def avg_price_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Mean product price per category name, to two decimals."""
    t = open_v2(spark, source)
    joined = t["pd_products"].select("category_id", "price").join(t["pd_categories"], "category_id")
    return joined.groupBy("category_name").agg(rounded_mean_of_money("price").alias("avg_price"))


def _age_by_post(t: Mapping[str, DataFrame], age: Column) -> DataFrame:
    staff = (
        t["pd_employees"]
        .select("emp_id", "birthday")
        .join(t["pd_employee_post"].select(F.col("employee_id").alias("emp_id"), "post_id"), "emp_id")
        .join(t["pd_posts"], "post_id")
        .withColumn("age", age)
    )
    return staff.groupBy("post_id", "post").agg(
        F.floor(F.avg("age")).cast("long").alias("avg_age"),
        F.min("age").cast("int").alias("min_age"),
        F.max("age").cast("int").alias("max_age"),
    ).select(F.col("post").alias("vacancy"), "avg_age", "min_age", "max_age")


def age_by_post(
    spark: SparkSession, source: Source, as_of: _dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Mean (floored), youngest and oldest age per post; age is the difference of calendar
    years between ``as_of`` and the birthday."""
    return _age_by_post(open_v2(spark, source), calendar_year_age("birthday", as_of))


def age_by_post_corrected(
    spark: SparkSession, source: Source, as_of: _dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Mean (floored), youngest and oldest age per post in completed years on ``as_of``."""
    return _age_by_post(open_v2(spark, source), completed_years_age("birthday", as_of))


def _delivery_status() -> Column:
    return (
        F.when(F.col("exec_date").isNull(), F.lit(NOT_DELIVERED))
        .when(F.col("exec_date") > F.col("delivery_date"), F.lit(LATE))
        .otherwise(F.lit(ON_TIME))
    )


def _delivery_report(
    t: Mapping[str, DataFrame], courier_required: bool, delivered_only: bool
) -> DataFrame:
    products = t["pd_products"].select("product_id", "price")
    totals = (
        lines_to_join(t)
        .join(products, "product_id", "left")
        .groupBy("order_id")
        .agg(round_money(F.sum(line_value())).alias("total"))
    )
    orders = t["pd_orders"].select("order_id", "cust_id", "emp_id", "exec_date", "delivery_date")
    if delivered_only:
        orders = orders.filter(F.col("exec_date").isNotNull())
    customers = t["pd_customers"].select(
        "cust_id", full_name("name", "last_name", "patronymic").alias("customer")
    )
    couriers = t["pd_employees"].select(
        "emp_id",
        full_name("name", "last_name", "patronymic").alias("_courier"),
        F.lit(True).alias("_known"),
    )
    joined = (
        orders.join(totals, "order_id")
        .join(customers, "cust_id")
        .join(couriers, "emp_id", "inner" if courier_required else "left")
    )
    employee = F.when(F.col("_known"), F.col("_courier")).otherwise(F.lit(NO_COURIER))
    return joined.select(
        "order_id",
        employee.alias("employee"),
        "customer",
        "total",
        "exec_date",
        _delivery_status().alias("delivery_status"),
    )


def delivery_report(spark: SparkSession, source: Source) -> DataFrame:
    """Per order with lines: courier, customer, rounded total, delivery time and status."""
    return _delivery_report(open_v2(spark, source), courier_required=False, delivered_only=False)


def delivery_report_assigned(spark: SparkSession, source: Source) -> DataFrame:
    """The delivery report of orders whose courier exists."""
    return _delivery_report(open_v2(spark, source), courier_required=True, delivered_only=False)


def delivery_report_assigned_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """The delivery report of delivered orders whose courier exists."""
    return _delivery_report(open_v2(spark, source), courier_required=True, delivered_only=True)


def _month_label(month_number: Column) -> Column:
    """Padded English name of a month number (NULL stays NULL)."""
    return month_name_padded(F.make_date(F.lit(2000), month_number, F.lit(1)))


def _per_order_lines(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per order with priced lines: ``n`` priced lines and ``v`` their summed value, joined
    to the existing order's dates and state. Lines are summed per order before the join,
    so the join and every later grouping move one row per order, not one per line."""
    per_order = _priced_lines(t, lines_to_join(t)).groupBy("order_id").agg(
        F.count("*").alias("n"), F.sum("value").alias("v")
    )
    orders = t["pd_orders"].select(
        "order_id", "order_date", "delivery_date", "exec_date", "order_state"
    )
    return per_order.join(orders, "order_id")


def _summary_as_written(t: Mapping[str, DataFrame]) -> DataFrame:
    rows = _per_order_lines(t)
    state = F.lower("order_state")
    finished = state.contains("end")
    on_time = finished & (F.col("exec_date") <= F.col("delivery_date"))
    late = finished & (F.col("exec_date") > F.col("delivery_date"))
    grouped = rows.groupBy(F.month("order_date").alias("m")).agg(
        F.max(F.year("order_date")).alias("y"),
        F.sum("n").alias("total_orders"),
        F.sum(F.when(finished, F.col("n"))).alias("n_end"),
        F.sum(F.when(state.contains("cancel"), F.col("n"))).alias("n_cancel"),
        F.sum(F.when(on_time, F.col("v"))).alias("a"),
        F.sum(F.when(late, F.col("v"))).alias("b"),
    )
    return grouped.select(
        F.col("y").cast("string").alias("year"),
        _month_label(F.col("m")).alias("month_name"),
        F.col("total_orders").cast("long").alias("total_orders"),
        percent_text(F.coalesce("n_end", F.lit(0)), "total_orders").alias("finished_orders"),
        percent_text(F.coalesce("n_cancel", F.lit(0)), "total_orders").alias("cancelled_orders"),
        round_money(F.col("a") + F.col("b") * F.lit(LATE_DISCOUNT)).alias("revenue"),
    )


def monthly_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Per month number of the order date, all years merged: line count, shares of lines in
    finished and cancelled states, and revenue with a 15% discount on late deliveries."""
    return _summary_as_written(open_v2(spark, source))


def monthly_summary_before_migration(spark: SparkSession, source: Source) -> DataFrame:
    """The monthly summary on the raw tables, before prices change and orders are closed
    or purged, so cancelled orders are still counted."""
    return _summary_as_written(open_v1(spark, source))


def monthly_summary_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Per year and month: orders with priced lines, shares of orders in state 'END' and
    'CANCEL', and revenue with a 15% discount on late deliveries (empty sums count 0)."""
    rows = _per_order_lines(open_v2(spark, source))
    is_end = F.col("order_state") == "END"
    on_time = is_end & (F.col("exec_date") <= F.col("delivery_date"))
    late = is_end & (F.col("exec_date") > F.col("delivery_date"))
    grouped = rows.groupBy(
        F.year("order_date").alias("y"), F.month("order_date").alias("m")
    ).agg(
        F.count("*").alias("total_orders"),
        F.count_if(is_end).alias("n_end"),
        F.count_if(F.col("order_state") == "CANCEL").alias("n_cancel"),
        F.coalesce(F.sum(F.when(on_time, F.col("v"))), F.lit(0)).alias("a"),
        F.coalesce(F.sum(F.when(late, F.col("v"))), F.lit(0)).alias("b"),
    )
    return grouped.select(
        F.col("y").cast("string").alias("year"),
        _month_label(F.col("m")).alias("month_name"),
        "total_orders",
        percent_text("n_end", "total_orders").alias("finished_orders"),
        percent_text("n_cancel", "total_orders").alias("cancelled_orders"),
        round_money(F.col("a") + F.col("b") * F.lit(LATE_DISCOUNT)).alias("revenue"),
    )


def _large_orders(
    t: Mapping[str, DataFrame], date_column: str, variety: str, with_id: bool
) -> DataFrame:
    orders = t["pd_orders"].filter(F.month(date_column).isin(8, 9)).select("order_id")
    lines = _priced_lines(t).join(orders, "order_id", "left_semi")
    counted, name = (
        ("product_id", "distinct_products")
        if variety == "products"
        else ("category_id", "distinct_categories")
    )
    grouped = lines.groupBy("order_id").agg(
        F.sum("value").cast("decimal(38,2)").alias("order_total"),
        F.count_distinct(counted).alias(name),
        F.sum("quantity").cast("long").alias("total_quantity_of_products"),
    )
    kept = grouped.filter(F.col("order_total") > LARGE_ORDER_ABOVE)
    return kept.select(
        *(["order_id"] if with_id else []), "order_total", name, "total_quantity_of_products"
    )


def large_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Orders due in August or September worth over 5000: total, distinct products and
    item count (the order id is not shown, as written)."""
    return _large_orders(open_v2(spark, source), "delivery_date", "products", with_id=False)


def large_orders_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Orders placed in August or September worth over 5000, with their id."""
    return _large_orders(open_v2(spark, source), "order_date", "products", with_id=True)


def large_orders_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Large orders due in August or September, counting distinct categories."""
    return _large_orders(open_v2(spark, source), "delivery_date", "categories", with_id=False)


def large_orders_by_category_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Large orders placed in August or September with their id and distinct categories."""
    return _large_orders(open_v2(spark, source), "order_date", "categories", with_id=True)


def big_ticket_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Per order with lines worth at least 3000: the customer's name, the order id as text
    and the rounded sum of those lines."""
    t = open_v2(spark, source)
    big = _priced_lines(t).filter(F.col("value") >= BIG_LINE_FROM)
    orders = t["pd_orders"].select("order_id", "cust_id")
    customers = t["pd_customers"].select(
        "cust_id", full_name("name", "last_name", "patronymic").alias("full_name")
    )
    per_order = big.groupBy("order_id").agg(F.sum("value").alias("s"))
    return (
        per_order.join(orders, "order_id")
        .join(customers, "cust_id")
        .select(
            "full_name",
            F.col("order_id").cast("string").alias("order_id"),
            round_money("s").alias("total"),
        )
    )


def _flagged() -> Column:
    return (F.col("hot") == "1") | (F.col("vegan") == "1")


def bought_together_in_summer(spark: SparkSession, source: Source) -> DataFrame:
    """Distinct (category, product) names bought in orders due in June to August that held
    a hot or vegan pizza."""
    t = open_v2(spark, source)
    pizzas = (
        t["pd_products"]
        .filter(_flagged())
        .join(_categories_named(t["pd_categories"], PIZZA_NAME_FRAGMENT), "category_id", "left_semi")
        .select("product_id")
    )
    summer = t["pd_orders"].filter(F.month("delivery_date").isin(6, 7, 8)).select("order_id")
    lines = lines_to_join(t).select("order_id", "product_id")
    anchors = lines.join(pizzas, "product_id", "left_semi").join(summer, "order_id", "left_semi")
    bought = co_occurring(lines, anchors.select("order_id"), "order_id")
    return (
        bought.join(t["pd_products"].select("product_id", "product_name", "category_id"), "product_id")
        .join(t["pd_categories"], "category_id")
        .select("category_name", "product_name")
        .distinct()
    )


def _drink_lines(t: Mapping[str, DataFrame]) -> DataFrame:
    """Priced lines with flags: ``hot_pizza`` (hot product of a pizza category) and
    ``drink`` (product of a drinks category)."""
    categories = t["pd_categories"].select(
        "category_id",
        F.coalesce(contains_lower("category_name", PIZZA_NAME_FRAGMENT), F.lit(False)).alias("pizza"),
        F.coalesce(contains_lower("category_name", DRINK_NAME_FRAGMENT), F.lit(False)).alias("drink"),
    )
    products = t["pd_products"].select("product_id", "price", "category_id", "hot")
    return (
        t["pd_order_details"]
        .join(products, "product_id")
        .join(categories, "category_id", "left")
        .select(
            "order_id",
            "product_id",
            line_value().alias("value"),
            (F.coalesce(F.col("pizza"), F.lit(False)) & (F.col("hot") == "1")).alias("hot_pizza"),
            F.coalesce(F.col("drink"), F.lit(False)).alias("drink"),
        )
    )


def drinks_cost_with_hot_pizza(spark: SparkSession, source: Source) -> DataFrame:
    """Per order with a hot pizza, the drinks' cost as the established report computes it: multiplied by
    the number of hot-pizza lines, and 0 unless the greatest product id compared as text is
    a drink."""
    lines = _drink_lines(open_v2(spark, source))
    per_order = lines.groupBy("order_id").agg(
        F.count_if("hot_pizza").alias("h"),
        F.max(F.struct(F.col("product_id").cast("string"), F.col("drink"))).alias("top"),
        F.sum(F.when(F.col("drink"), F.col("value"))).alias("drinks"),
    )
    cost = F.when(
        F.col("top.drink"), round_money(F.col("drinks") * F.col("h"))
    ).otherwise(F.lit(Decimal("0.00")).cast("decimal(38,2)"))
    return per_order.filter(F.col("h") >= 1).select(cost.alias("drinks_cost"))


def drinks_cost_with_hot_pizza_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Per order with a hot pizza, the plain cost of its drinks (0.00 when none)."""
    lines = _drink_lines(open_v2(spark, source))
    per_order = lines.groupBy("order_id").agg(
        F.count_if("hot_pizza").alias("h"),
        F.sum(F.when(F.col("drink"), F.col("value"))).alias("drinks"),
    )
    return per_order.filter(F.col("h") >= 1).select(
        "order_id",
        F.coalesce(round_money("drinks"), F.lit(Decimal("0.00")).cast("decimal(38,2)")).alias(
            "drinks_cost"
        ),
    )


def best_courier(spark: SparkSession, source: Source) -> DataFrame:
    """Employees with the most orders delivered by the deadline, ties all kept."""
    t = open_v2(spark, source)
    on_time = F.col("exec_date").isNotNull() & (F.col("exec_date") <= F.col("delivery_date"))
    per_employee = (
        t["pd_orders"]
        .filter(F.col("emp_id").isNotNull())
        .groupBy("emp_id")
        .agg(F.count_if(on_time).alias("on_time"))
    )
    staff = per_employee.join(
        t["pd_employees"].select(
            "emp_id", full_name("name", "last_name", "patronymic").alias("courier_name")
        ),
        "emp_id",
    )
    return top_with_ties(staff, "on_time").select("courier_name")


def _max_order_by_month(t: Mapping[str, DataFrame], by_year: bool) -> DataFrame:
    totals = _order_sums(t).join(t["pd_orders"].select("order_id", "delivery_date"), "order_id")
    keys = [F.month("delivery_date").alias("m")]
    if by_year:
        keys.insert(0, F.year("delivery_date").alias("y"))
    grouped = totals.groupBy(*keys).agg(
        *([] if by_year else [F.max(F.year("delivery_date")).alias("y")]),
        F.max("order_total").alias("max_order_total"),
    )
    return grouped.select(
        F.col("y").cast("string").alias("year"),
        _month_label(F.col("m")).alias("month_name"),
        F.col("max_order_total").cast("decimal(38,2)").alias("max_order_total"),
    )


def monthly_max_order(spark: SparkSession, source: Source) -> DataFrame:
    """Largest order total per month number of the deadline, all years merged."""
    return _max_order_by_month(open_v2(spark, source), by_year=False)


def monthly_max_order_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Largest order total per year and month of the deadline."""
    return _max_order_by_month(open_v2(spark, source), by_year=True)
