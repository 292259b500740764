"""What each change altered on its order, while orders and changes both arrive as streams.

Orders and changes are kept as they arrive, so each finds the other whichever comes first. A batch
joins only what is new in it: its changes with all orders so far, and its orders with the changes
that came before. These are joins of tables, which spill to disk and are split where one order has
very many changes, so memory doesn't bound the number of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from dostavka.sources.schemas import ORDER_CHANGES, ORDERS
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

COMPARED = ("order_state", "emp_id", "location_id", "delivery_date")
CORRECTIONS = (
    "change_id long, order_id long, changed_at timestamp_ntz, state_before string, state_after string, "
    "courier_changed boolean, address_changed boolean, deadline_changed boolean"
)


def corrections(orders: DataFrame, changes: DataFrame, within_days: int | None = None) -> DataFrame:
    """Each insertion or update among ``changes`` with what differs from its row in ``orders``.

    With ``within_days``, only changes made up to so many days after the order was placed count.
    """
    old = orders.select("order_id", "order_date", F.struct(*COMPARED).alias("old"))
    new = changes.where(F.col("action").isin("I", "U")).select(
        "change_id", "order_id", "changed_at", F.struct(*COMPARED).alias("new")
    )
    pairs = new.join(old, "order_id")
    if within_days is not None:
        last = F.col("order_date") + F.make_dt_interval(F.lit(within_days))
        pairs = pairs.where(F.col("changed_at").between(F.col("order_date"), last))

    def differs(column: str) -> Column:
        return ~F.col(f"old.{column}").eqNullSafe(F.col(f"new.{column}"))

    return pairs.select(
        "change_id",
        "order_id",
        "changed_at",
        F.col("old.order_state").alias("state_before"),
        F.col("new.order_state").alias("state_after"),
        differs("emp_id").alias("courier_changed"),
        differs("location_id").alias("address_changed"),
        differs("delivery_date").alias("deadline_changed"),
    )


def arrivals(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders and their insertions and updates as one stream; only changes have an ``action``."""
    known = changes.where(F.col("action").isin("I", "U"))
    return orders.select("order_id", "order_date", *COMPARED).unionByName(
        known.select("change_id", "action", "changed_at", "order_id", *COMPARED), allowMissingColumns=True
    )


def stream_order_corrections(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkpoint: str | None = None,
    within_days: int | None = None,
    compact_after: int = COMPACT_AFTER,
) -> DataFrame:
    """Match every order and change now in ``source`` and return one row per change of a known
    order: its state before and after, and whether courier, address or deadline changed.

    ``source`` holds ``pd_orders`` and ``pd_order_changes``, each as a folder of appended files or
    as files named ``<table>*.parquet``.
    """
    default_output, default_checkpoint = default_locations(spark, "corrected_orders", source)
    output, checkpoint = output or default_output, checkpoint or default_checkpoint
    files = {t: stream_path(spark, source, t) for t in ("pd_orders", "pd_order_changes")}
    output, checkpoint = attempt_for(spark, list(files.values()), output, checkpoint)
    orders = spark.readStream.schema(ORDERS).parquet(files["pd_orders"])
    changes = spark.readStream.schema(ORDER_CHANGES).parquet(files["pd_order_changes"])
    arriving = arrivals(orders, changes)

    def match(batch: DataFrame, batch_id: int) -> None:
        arrived = keep_arrived(spark, output, batch, batch_id)
        known, made = arrived.where("action IS NULL"), arrived.where("action IS NOT NULL")
        new = F.col(BATCH_COLUMN) == batch_id
        found = corrections(known, made.where(new), within_days)
        if batch_id:
            found = found.union(corrections(known.where(new), made.where(~new), within_days))
        append_changes(output)(found, batch_id)

    run_until_caught_up(arriving, output, checkpoint, write=match)
    compact_arrived(spark, output, arriving.schema, compact_after)
    result = StructType.fromDDL(CORRECTIONS)
    compact_if_due(spark, output, ["change_id"], result, compact_after)
    return read_latest(spark, output, ["change_id"], result)
