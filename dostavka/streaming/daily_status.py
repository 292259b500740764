"""Daily delivery counts kept current while orders arrive as appended files.

Orders are grouped by the calendar day of ``order_date``. No watermark is set: an order
entered days or weeks after it was placed still updates its own day, and no row is ever
dropped as late. The state holds one small row per calendar day, so it stays tiny however
many orders arrive. Each micro-batch upserts the days it changed into the output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from dostavka.sources.schemas import ORDERS
from dostavka.streaming.changelog import (
    COMPACT_AFTER,
    attempt_for,
    compact_if_due,
    default_locations,
    read_latest,
    run_until_caught_up,
    stream_path,
)


def daily_status_updates(orders: DataFrame) -> DataFrame:
    """Running per-day counts over a stream of orders: placed, delivered, late and
    undelivered."""
    exec_date = F.col("exec_date")
    return orders.groupBy(F.to_date("order_date").alias("day")).agg(
        F.count("*").alias("orders"),
        F.count(exec_date).alias("delivered"),
        F.count_if(exec_date > F.col("delivery_date")).alias("late"),
        F.count_if(exec_date.isNull()).alias("undelivered"),
    )


def stream_daily_delivery_status(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkpoint: str | None = None,
    compact_after: int = COMPACT_AFTER,
) -> DataFrame:
    """Bring the daily delivery table up to date with every order file now in ``source``
    and return it: one row per calendar day with at least one order. If a file is delivered
    again with other content, all files are processed anew. The output is
    compacted once ``compact_after`` batches have arrived since its last snapshot."""
    default_output, default_checkpoint = default_locations(spark, "daily_status", source)
    output = output or default_output
    checkpoint = checkpoint or default_checkpoint
    files = stream_path(spark, source, "pd_orders")
    output, checkpoint = attempt_for(spark, files, output, checkpoint)
    updates = daily_status_updates(spark.readStream.schema(ORDERS).parquet(files))
    run_until_caught_up(updates, output, checkpoint)
    compact_if_due(spark, output, ["day"], updates.schema, compact_after)
    return read_latest(spark, output, ["day"], updates.schema)
