"""Bringing the order tables up to date with a feed of inserted, updated and deleted orders."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from dostavka.plans.audits import publish_v2
from dostavka.plans.migration import V2Tables
from dostavka.sources import open_v1, publish_tables, read_published
from dostavka.sources.publish import default_target

Source = str | Mapping[str, DataFrame]

ACTIONS = ("I", "U", "D")


def changed_orders(orders: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The orders after all ``changes``, and the ids of orders whose lines are deleted.

    The latest change of an order decides what becomes of it; a deletion at any time takes the
    lines, which a later insertion doesn't bring back. So one aggregate per order is enough,
    whatever the order of the feed.
    """
    fields = F.struct(*[c for c in orders.columns if c != "order_id"])
    latest = changes.groupBy("order_id").agg(
        F.max_by(F.struct("action", fields.alias("order")), F.struct("changed_at", "change_id")).alias("last"),
        F.bool_or(F.col("action") == "D").alias("deleted"),
    )
    present = latest.where("last.action <> 'D'").select("order_id", "last.order.*").select(orders.columns)
    untouched = orders.join(latest.select("order_id"), "order_id", "left_anti")
    return untouched.select(orders.columns).union(present), latest.where("deleted").select("order_id")


def after_changes(t: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The orders and order lines after the feed ``pd_order_changes``, and the changes with an
    unknown action, which are set aside."""
    known = F.coalesce(F.col("action").isin(*ACTIONS), F.lit(False))
    orders, deleted = changed_orders(t["pd_orders"], t["pd_order_changes"].where(known))
    return {
        "pd_orders": orders,
        "pd_order_details": t["pd_order_details"].join(deleted, "order_id", "left_anti"),
        "rejected_changes": t["pd_order_changes"].where(~known),
    }


def apply_order_changes(spark: SparkSession, source: Source, target: str | None = None) -> DataFrame:
    """Apply the feed ``pd_order_changes`` and return every order with its number of lines.

    Changes with an unknown action are set aside in the table ``rejected_changes``. It, the
    orders and the order lines are published in ``target`` together or not at all.
    """
    target = target or default_target(spark, "dostavka-orders", source)
    publish_tables(spark, after_changes(open_v1(spark, source)), target)
    new = read_published(spark, target)
    lines = new["pd_order_details"].groupBy("order_id").agg(F.count("*").alias("lines"))
    return new["pd_orders"].join(lines, "order_id", "left").fillna(0, "lines")


def row_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row: ``rows_removed`` from ``old`` and ``rows_added`` in ``new``. All columns count, NULLs
    are equal, and repeated rows count as often as they occur."""
    both = old.withColumn("_times", F.lit(1)).unionByName(new.withColumn("_times", F.lit(-1)))
    left = both.groupBy(*old.columns).agg(F.sum("_times").alias("_times"))
    return left.agg(
        F.coalesce(F.sum(F.greatest("_times", F.lit(0))), F.lit(0)).alias("rows_removed"),
        F.coalesce(F.sum(F.greatest(-F.col("_times"), F.lit(0))), F.lit(0)).alias("rows_added"),
    )


def sync_v2_with_changes(spark: SparkSession, source: Source, target: str | None = None) -> DataFrame:
    """Publish V2 with the feed ``pd_order_changes`` applied: per V2 table, its rows before and after,
    and how many were removed and added.

    V2 is derived again from the changed orders and lines, so an order purged as cancelled comes back
    with its lines if the feed revives it, and the same feed gives the same V2 again. Only rows of
    orders in the feed can differ, so only those are compared. The report of all rules is stored with
    the tables, and everything is published in ``target`` together or not at all.
    """
    t = open_v1(spark, source)
    old, new = V2Tables(t), V2Tables(ChainMap(after_changes(t), t))
    target = target or default_target(spark, "dostavka-v2-synced", source)
    entry = publish_v2(spark, new, target)
    published = read_published(spark, target)
    touched = t["pd_order_changes"].select("order_id")
    differences = [
        row_differences(*(v2[name].join(touched, "order_id", "left_semi") for v2 in (old, published))).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("pd_orders", "pd_order_details")
    ]
    compared = entry.join(reduce(DataFrame.union, differences), "table_name", "left").fillna(0)
    before = F.col("row_count") + F.col("rows_removed") - F.col("rows_added")
    return compared.select(
        "table_name", before.alias("rows_before"), F.col("row_count").alias("rows_after"), "rows_removed", "rows_added"
    )
