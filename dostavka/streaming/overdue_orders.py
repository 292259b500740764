"""Alerts for orders whose deadline passes before they are delivered.

The feed of order changes arrives as a stream, and its own times are the clock. Each batch keeps
its changes and then looks at two kinds of orders as they were at their deadlines: those that it
changed, and those with a deadline that the clock passed since the batch before. A change that
arrives late is put in its place and may raise or withdraw alerts of deadlines long past, so the
order of arrival doesn't matter.

Alerts are upserted into an output table (see :mod:`dostavka.streaming.changelog`); a batch writes
only those of the orders that it looked at, and a restart goes on after the last batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from dostavka.functions.expressions import microseconds
from dostavka.operators.sequences import in_sequence
from dostavka.sources.schemas import ORDER_CHANGES, ORDERS
from dostavka.sources.tables import read_table
from dostavka.streaming.changelog import (
    BATCH_COLUMN,
    COMPACT_AFTER,
    append_changes,
    attempt_for,
    compact_arrived,
    compact_if_due,
    default_locations,
    keep_arrived,
    read_latest,
    run_until_caught_up,
    stream_path,
)

ALERTS = "order_id long, deadline timestamp_ntz, raised boolean, cust_id long, emp_id long"
#: Time of the starting state, in microseconds from 1970: before every change.
START = -(1 << 62)


def _states(df: DataFrame, at: Column, change_id: Column, exists: Column) -> DataFrame:
    """What each row made of its order; ``open`` if it is then neither delivered nor cancelled."""
    due = F.col("exec_date").isNull() & F.col("delivery_date").isNotNull() & ~F.col("order_state").eqNullSafe("CANCEL")
    return df.select(
        "order_id",
        at.alias("at"),
        change_id.alias("change_id"),
        (exists & due).alias("open"),
        F.col("delivery_date").alias("deadline"),
        microseconds("delivery_date").alias("ends"),
        "cust_id",
        "emp_id",
    )


def _of_orders(df: DataFrame, named: DataFrame, how: str) -> DataFrame:
    ids = named.select(F.col("order_id").alias("_named")).distinct()
    return df.join(ids, F.col("order_id").eqNullSafe(F.col("_named")), how)


def alert_updates(changes: DataFrame, orders: DataFrame, batch_id: int) -> DataFrame:
    """The alerts that a batch raises, alters, confirms or withdraws.

    ``changes`` are all that arrived up to batch ``batch_id``, each with its batch id; ``orders``
    are as they were before the feed.
    """
    new, at = F.col(BATCH_COLUMN) == batch_id, microseconds("changed_at")
    # Changes of any action tell the time.
    clock, before = changes.agg(F.max(at), F.max(F.when(~new, at))).first()
    passed = F.col("ends") <= F.lit(clock)
    just_passed = passed if before is None else passed & (F.col("ends") > F.lit(before))

    known = changes.where(F.col("changed_at").isNotNull() & F.col("action").isin("I", "U", "D"))
    made = _states(known, at, F.col("change_id"), F.col("action") != "D")
    start = _states(orders, F.lit(START), F.lit(0).cast("long"), F.lit(True)).where(F.col("open") & passed)
    untouched = _of_orders(start.where(just_passed), known, "left_anti")

    touched = known
    if batch_id:
        changed = known.where(new).select("order_id")
        touched = changed.union(made.where(F.col("open") & just_passed).select("order_id"))
        made = _of_orders(made, touched, "left_semi")
    states = _of_orders(start, touched, "left_semi").union(made)
    # In sequence from the latest state back, so that the previous row is the one that followed.
    back = states.withColumns({"_back": -F.col("at"), "_newest": -F.col("change_id")})
    followed = in_sequence(back, ["order_id"], ["_back", "_newest"], ["at"])
    lasted = F.col("previous").isNull() | (F.col("ends") < F.col("previous.at"))
    raised = (F.col("at") <= F.col("ends")) & lasted
    # Only one state holds at the deadline; others with the same deadline don't count.
    alerts = followed.where(F.col("open") & passed).groupBy("order_id", "deadline").agg(
        F.max(F.when(raised, F.struct("cust_id", "emp_id"))).alias("state")
    )
    return alerts.select(
        "order_id", "deadline", F.col("state").isNotNull().alias("raised"), "state.cust_id", "state.emp_id"
    ).union(untouched.select("order_id", "deadline", F.lit(True), "cust_id", "emp_id"))


def stream_overdue_order_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkpoint: str | None = None,
    orders_source: str | None = None,
    compact_after: int = COMPACT_AFTER,
) -> DataFrame:
    """Bring the alerts up to date with every file of changes now in ``source``, and return them:
    one row per order and deadline that passed, within the time that the feed covers, while the
    order was neither delivered nor cancelled.

    ``source`` holds ``pd_order_changes`` as a folder of appended files (or files named
    ``pd_order_changes*.parquet``). ``orders_source`` (default: the same folder) has the orders as
    they were before the feed.
    """
    default_output, default_checkpoint = default_locations(spark, "overdue_alerts", source)
    output, checkpoint = output or default_output, checkpoint or default_checkpoint
    files = stream_path(spark, source, "pd_order_changes")
    output, checkpoint = attempt_for(spark, files, output, checkpoint)
    orders = read_table(spark, orders_source or source, "pd_orders", ORDERS)

    def look(batch: DataFrame, batch_id: int) -> None:
        arrived = keep_arrived(spark, output, batch, batch_id)
        append_changes(output)(alert_updates(arrived, orders, batch_id), batch_id)

    run_until_caught_up(spark.readStream.schema(ORDER_CHANGES).parquet(files), output, checkpoint, write=look)
    compact_arrived(spark, output, ORDER_CHANGES, compact_after)
    keys, result = ["order_id", "deadline"], StructType.fromDDL(ALERTS)
    compact_if_due(spark, output, keys, result, compact_after)
    feed = spark.read.schema(ORDER_CHANGES).parquet(files)
    began, ended = feed.agg(F.min("changed_at")).scalar(), feed.agg(F.max("changed_at")).scalar()
    alerts = read_latest(spark, output, keys, result).where("raised")
    return alerts.where(F.col("deadline").between(began, ended)).select("order_id", "deadline", "cust_id", "emp_id")
