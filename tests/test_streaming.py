"""Streaming reports over table files that the test splits and appends round by round."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dostavka.sources.schemas import ORDERS
from dostavka.streaming.changelog import compact, latest_snapshot
from dostavka.streaming.daily_status import stream_daily_delivery_status
from dostavka.streaming.order_totals import stream_order_totals
from tests.builders import order


def _collect(df, key):
    return {r[key]: tuple(r) for r in df.collect()}


def test_order_totals_any_batch_split_and_restart(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(work, "in")
    lines = spark.read.parquet(os.path.join(sf0001, "pd_order_details.parquet"))
    products = spark.read.parquet(os.path.join(sf0001, "pd_products.parquet"))
    products.write.parquet(os.path.join(source, "pd_products"))
    parts = lines.randomSplit([0.5, 0.3, 0.2], seed=3)
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    folder = os.path.join(source, "pd_order_details")
    for i, part in enumerate(parts):
        part.write.mode("append").parquet(folder)
        result = stream_order_totals(spark, source, output=out, checkpoint=ck)
    # a restart with nothing new changes nothing
    again = stream_order_totals(spark, source, output=out, checkpoint=ck)
    expected = (
        lines.join(products.select("product_id", "price"), "product_id")
        .groupBy("order_id")
        .agg(F.sum(F.col("price") * F.col("quantity")).cast("decimal(38,2)").alias("order_total"))
    )
    assert _collect(result, "order_id") == _collect(expected, "order_id")
    assert _collect(again, "order_id") == _collect(expected, "order_id")


def test_daily_status_counts_late_entries_in_their_day(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(work, "in", "pd_orders")
    first = [order(1, placed="2024-01-01 10:00:00", due="2024-01-01 11:00:00",
                   done="2024-01-01 10:30:00"),
             order(2, placed="2024-01-05 10:00:00", due="2024-01-05 11:00:00",
                   done="2024-01-05 11:30:00")]
    # entered weeks after it was placed: it still belongs to 2024-01-01
    late_entry = [order(3, placed="2024-01-01 18:00:00", due="2024-01-01 19:00:00", done=None,
                        state="NEW")]
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    spark.createDataFrame(first, ORDERS).write.mode("append").parquet(folder)
    stream_daily_delivery_status(spark, os.path.join(work, "in"), output=out, checkpoint=ck)
    spark.createDataFrame(late_entry, ORDERS).write.mode("append").parquet(folder)
    result = stream_daily_delivery_status(spark, os.path.join(work, "in"), output=out, checkpoint=ck)
    got = {str(r.day): (r.orders, r.delivered, r.late, r.undelivered) for r in result.collect()}
    assert got == {"2024-01-01": (2, 1, 0, 1), "2024-01-05": (1, 1, 1, 0)}


def test_daily_status_equals_batch_counts(spark, sf0001):
    result = stream_daily_delivery_status(
        spark,
        sf0001,
        output=os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out"),
        checkpoint=os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "ck"),
    )
    orders = spark.read.parquet(os.path.join(sf0001, "pd_orders.parquet"))
    expected = orders.groupBy(F.to_date("order_date").alias("day")).agg(
        F.count("*"), F.count("exec_date"),
        F.count_if(F.col("exec_date") > F.col("delivery_date")),
        F.count_if(F.col("exec_date").isNull()),
    )
    assert _collect(result, "day") == _collect(expected, "day")



@pytest.mark.parametrize("compact_after", [1, 2])
def test_order_totals_with_compaction(spark, sf0001, compact_after):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(work, "in")
    lines = spark.read.parquet(os.path.join(sf0001, "pd_order_details.parquet"))
    products = spark.read.parquet(os.path.join(sf0001, "pd_products.parquet"))
    products.write.parquet(os.path.join(source, "pd_products"))
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    folder = os.path.join(source, "pd_order_details")
    expected_so_far = None
    for part in lines.randomSplit([0.4, 0.3, 0.2, 0.1], seed=5):
        part.write.mode("append").parquet(folder)
        result = stream_order_totals(
            spark, source, output=out, checkpoint=ck, compact_after=compact_after
        )
        seen = spark.read.parquet(folder)
        expected_so_far = (
            seen.join(products.select("product_id", "price"), "product_id")
            .groupBy("order_id")
            .agg(F.sum(F.col("price") * F.col("quantity")).cast("decimal(38,2)")
                 .alias("order_total"))
        )
        assert _collect(result, "order_id") == _collect(expected_so_far, "order_id")
    snapshot = latest_snapshot(spark, out)
    assert snapshot is not None and snapshot[0] >= 2
    # a snapshot alone holds the whole table up to its batch
    assert compact(spark, out, ["order_id"], result.schema) is None


def test_file_delivered_again_replaces_its_rows(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder, out, ck = (os.path.join(work, x) for x in ("in/pd_orders", "out", "ck"))
    os.makedirs(folder)

    def deliver(name, *ids):
        rows = [order(i, placed="2024-01-01 10:00:00", due="2024-01-01 11:00:00", done=None) for i in ids]
        made = spark.createDataFrame(rows, ORDERS).toArrow()
        pq.write_table(made, os.path.join(folder, name), coerce_timestamps="us")

    def counted():
        found = stream_daily_delivery_status(spark, os.path.join(work, "in"), output=out, checkpoint=ck)
        return [r.orders for r in found.collect()]

    deliver("a.parquet", 1, 2)
    assert counted() == [2]
    deliver("b.parquet", 3)
    assert counted() == [3]
    deliver("a.parquet", 1, 2, 4, 5)
    assert counted() == [5]
    deliver("c.parquet", 6)
    assert counted() == [6]
    assert counted() == [6]
