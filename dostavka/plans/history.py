"""What a feed of changes did to the orders: their history, and differences field by field."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dostavka.operators.sequences import in_sequence
from dostavka.plans.orders_feed import ACTIONS, changed_orders
from dostavka.sources import open_v1, publish_tables, read_published
from dostavka.sources.publish import default_target

Source = str | Mapping[str, DataFrame]


def periods(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """``orders`` and every later state of an order, each with ``valid_from`` and ``valid_to``.

    A change makes a state that differs from the one before; changes that alter nothing, and
    deletions of what isn't there, don't. Only orders that the feed names are put in sequence,
    and an order with very many changes is no burden to a single task.
    """
    fields = [c for c in orders.columns if c != "order_id"]
    last = changes.groupBy("order_id", "changed_at").agg(
        F.max_by(F.struct(F.col("action") != "D", F.struct(*fields)), "change_id").alias("s")
    )
    moments = last.select(
        "order_id", F.col("changed_at").alias("at"), F.when(F.col("s.col1"), F.col("s.col2")).alias("state")
    )
    named = changes.select("order_id").distinct()
    before = orders.join(named, "order_id", "left_semi").select(
        "order_id", F.lit(None).cast("timestamp_ntz").alias("at"), F.struct(*fields).alias("state")
    )
    # A state of NULL means that there is no such order at the time.
    followed = in_sequence(before.union(moments), ["order_id"], ["at"], ["state"])
    turns = followed.where(~F.col("state").eqNullSafe(F.col("previous.state"))).select("order_id", "at", "state")
    turns = turns.checkpoint()
    ended = in_sequence(turns, ["order_id"], ["at"], ["at", "state"]).where("previous.state is not null")
    latest = turns.groupBy("order_id").agg(F.max_by(F.struct("at", "state"), F.struct("at")).alias("s"))
    never = F.lit(None).cast("timestamp_ntz")
    history = ended.select(
        "order_id", F.col("previous.state").alias("state"), F.col("previous.at").alias("valid_from"), F.col("at").alias("valid_to")
    ).union(latest.where("s.state is not null").select("order_id", "s.state", "s.at", never))
    untouched = orders.join(named, "order_id", "left_anti").select(*orders.columns, never.alias("valid_from"), never.alias("valid_to"))
    return untouched.union(history.select("order_id", *[f"state.{c}" for c in fields], "valid_from", "valid_to"))


def orders_at(history: DataFrame, moment: Column) -> DataFrame:
    """The orders as they were at ``moment`` (a zone-free timestamp)."""
    began = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    lasted = F.col("valid_to").isNull() | (F.col("valid_to") > moment)
    return history.where(began & lasted).drop("valid_from", "valid_to")


def order_history(spark: SparkSession, source: Source, target: str | None = None) -> DataFrame:
    """Every state of every order with the period it was valid, from the orders and their feed of
    changes. The table is published in ``target`` and read from there."""
    t = open_v1(spark, source)
    known = t["pd_order_changes"].where(F.col("action").isin(*ACTIONS))
    target = target or default_target(spark, "dostavka-order-history", source)
    publish_tables(spark, {"order_history": periods(t["pd_orders"], known)}, target)
    return read_published(spark, target)["order_history"]


def as_text(df: DataFrame, column: str) -> Column:
    """The values of ``column`` as text; times always with microseconds."""
    if df.schema[column].dataType.typeName() == "timestamp_ntz":
        return F.date_format(column, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.col(column).cast("string")


def differences(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """What differs between two tables of the same columns, each with a unique ``key``.

    Returns the key, ``difference`` ('added', 'removed' or 'changed'), and for each changed
    column its name and both values as text. One join matches the tables; the changes of a row
    travel as a map from column to values, and rows without any drop out before they spread.
    """
    columns = [c for c in old.columns if c != key]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(key, F.struct(*[as_text(df, c).alias(c) for c in columns]).alias(name))

    def change(column: str) -> Column:
        values = F.struct(F.col(f"old.{column}").alias("old_value"), F.col(f"new.{column}").alias("new_value"))
        differs = ~F.col(f"old.{column}").eqNullSafe(F.col(f"new.{column}"))
        return F.when(differs, F.struct(F.lit(column).alias("key"), values.alias("value")))

    both = side(old, "old").join(side(new, "new"), key, "full").where("old is null or new is null or old <> new or not (old <=> new)")
    whole = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    changed = F.map_from_entries(F.array_compact(F.array(*[change(c) for c in columns])))
    found = both.select(key, whole.alias("difference"), F.when(whole == "changed", changed).alias("changes"))
    return found.select(key, "difference", F.explode_outer("changes").alias("column_name", "values")).select(
        key, "difference", "column_name", "values.old_value", "values.new_value"
    )


def order_table_differences(spark: SparkSession, source: Source) -> DataFrame:
    """Field by field, what the feed of changes alters in the orders."""
    t = open_v1(spark, source)
    known = t["pd_order_changes"].where(F.col("action").isin(*ACTIONS))
    return differences(t["pd_orders"], changed_orders(t["pd_orders"], known)[0], "order_id")
