"""Sales against the price history: what was charged, and how customers react to a change."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from dostavka.functions import line_value, month_start
from dostavka.sources import open_v1

Source = str | Mapping[str, DataFrame]

#: Days compared before and after a price change.
EFFECT_DAYS = 28


def price_entries(prices: DataFrame) -> DataFrame:
    """One row per product and ``valid_from``, the entry with the largest id, with the next
    entry's time and the previous entry's price."""
    entries = prices.groupBy("product_id", "valid_from").agg(
        F.max("price_id").alias("price_id"), F.max_by("price", "price_id").alias("price")
    )
    in_time = Window.partitionBy("product_id").orderBy("valid_from")
    return entries.withColumns(
        {
            "valid_to": F.lead("valid_from").over(in_time),
            "old_price": F.lag("price").over(in_time),
        }
    )


def dated_lines(t: Mapping[str, DataFrame]) -> DataFrame:
    """Product, quantity and order time of each order line with a product and an order."""
    lines = t["pd_order_details"].where("product_id IS NOT NULL")
    return lines.join(t["pd_orders"].select("order_id", "order_date"), "order_id").drop("order_id")


def sales_at_order_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Per product and month: units, their value at the prices valid when they were ordered and
    at today's, and the lines without a price at that time.

    An entry is repeated for each month in which it was valid and orders were placed, so a line
    meets only its product's entries of that month, one of which is its own at most. The lines of
    a popular product spread over many tasks, which then sum them where they are.
    """
    t = open_v1(spark, source)
    orders = t["pd_orders"]
    first, last = orders.agg(F.min("order_date")).scalar(), orders.agg(F.max("order_date")).scalar()
    since = month_start(F.greatest("valid_from", first))
    until = month_start(F.least("valid_to", last))
    months = F.when(since <= until, F.sequence(since, until, F.make_ym_interval(F.lit(0), F.lit(1))))
    entries = price_entries(t["pd_product_prices"]).select(
        F.col("product_id").alias("priced"), "price", "valid_from", "valid_to", F.explode(months).alias("valid_month")
    )
    valid = (F.col("order_date") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("order_date") < F.col("valid_to"))
    )
    sales = (
        dated_lines(t)
        .withColumn("month", month_start("order_date"))
        .join(entries, (F.col("product_id") == F.col("priced")) & (F.col("month") == F.col("valid_month")) & valid, "left")
        .groupBy("product_id", "month")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum(line_value()).cast("decimal(38,2)").alias("value_at_order"),
            F.count_if(F.col("price").isNull()).alias("unpriced_lines"),
        )
    )
    today = t["pd_products"].select("product_id", F.col("price").alias("today"))
    return sales.join(today, "product_id", "left").select(
        "product_id",
        "month",
        "quantity",
        "value_at_order",
        line_value("today").cast("decimal(38,2)").alias("value_today"),
        "unpriced_lines",
    )


def _span(moment: Column) -> Column:
    """Number of the EFFECT_DAYS long span of time that ``moment`` lies in."""
    return F.floor(F.unix_date(F.to_date(moment)) / EFFECT_DAYS)


def price_change_effect(spark: SparkSession, source: Source) -> DataFrame:
    """Per price change: old and new price and the units sold in the four weeks before and
    after it; NULL for a window that the orders don't cover in full.

    Sales meet a change only in the spans of time that its windows touch, so the lines of a
    popular product spread over many tasks instead of meeting every change of it.
    """
    t = open_v1(spark, source)
    width = F.make_dt_interval(F.lit(EFFECT_DAYS))
    changes = (
        price_entries(t["pd_product_prices"])
        .where("price <> old_price")
        .withColumns({"since": F.col("valid_from") - width, "until": F.col("valid_from") + width})
        .drop("valid_to")
    )
    units = (
        dated_lines(t)
        .groupBy("product_id", "order_date")
        .agg(F.sum("quantity").alias("units"))
        .withColumn("span", _span(F.col("order_date")))
    )
    before = F.col("order_date") < F.col("valid_from")
    sold = (
        changes.select(
            "price_id", "product_id", "valid_from", "since", "until",
            F.explode(F.sequence(_span(F.col("since")), _span(F.col("until")))).alias("span"),
        )
        .join(units, ["product_id", "span"])
        .where("order_date >= since AND order_date < until")
        .groupBy("price_id")
        .agg(F.sum(F.when(before, F.col("units"))).alias("b"), F.sum(F.when(~before, F.col("units"))).alias("a"))
    )
    orders = t["pd_orders"]
    first, last = orders.agg(F.min("order_date")).scalar(), orders.agg(F.max("order_date")).scalar()
    return changes.join(sold, "price_id", "left").select(
        "price_id",
        "product_id",
        "valid_from",
        "old_price",
        F.col("price").alias("new_price"),
        F.when(F.col("since") >= first, F.coalesce("b", F.lit(0))).alias("units_before"),
        F.when(F.col("until") <= last, F.coalesce("a", F.lit(0))).alias("units_after"),
    )
