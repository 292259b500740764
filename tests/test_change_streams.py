"""Streams of order changes over files that arrive in any split and order."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dostavka.sources.schemas import ORDER_CHANGES, ORDERS
from dostavka.streaming.order_corrections import corrections, stream_order_corrections
from dostavka.streaming.overdue_orders import stream_overdue_order_alerts
from tests.builders import order, ts
from tests.oracle import duckdb_rows, reference_sql


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def change(n, at, action, row):
    return (n, ts(f"2024-12-01 {at}"), action, *row)


def test_late_changes_raise_and_withdraw_alerts(spark):
    work = new_folder()
    source, places = os.path.join(work, "in"), {"output": os.path.join(work, "out"), "checkpoint": os.path.join(work, "ck")}
    due = "2024-12-01 12:00:00"
    orders = [order(1, due=due, state="NEW"), order(2, due=due, state="CANCEL"), order(3, due=due, done=due), order(4, due="2024-11-30 12:00:00")]
    spark.createDataFrame(orders, ORDERS).write.parquet(f"{source}/pd_orders")

    def after(*changes):
        spark.createDataFrame(list(changes), ORDER_CHANGES).coalesce(1).write.mode("append").parquet(f"{source}/pd_order_changes")
        found = stream_overdue_order_alerts(spark, source, **places)
        return {(r.order_id, r.deadline.hour, r.emp_id) for r in found.collect()}

    assert after(change(1, "10:00:00", "I", order(5, due="2024-12-01 11:00:00", emp=7))) == set()
    # the feed passes both deadlines
    assert after(change(2, "12:00:00", "x", order(9))) == {(1, 12, 1), (5, 11, 7)}
    # written late: order 5 had been delivered, order 1 had another courier, order 2 was revived
    late = [
        change(3, "10:59:00", "U", order(5, due="2024-12-01 11:00:00", done="2024-12-01 10:58:00")),
        change(4, "11:30:00", "U", order(1, due=due, emp=8, state=None)),
        change(5, "12:00:00", "U", order(2, due=due)),
    ]
    assert after(*late) == {(1, 12, 8), (2, 12, 1)}
    # the feed turns out to have begun before the deadline of order 4
    assert after((6, ts("2024-11-30 12:00:00"), "D", 77, *[None] * 7)) == {(1, 12, 8), (2, 12, 1), (4, 12, 1)}


@pytest.mark.parametrize("job, sql", [(stream_overdue_order_alerts, "stream_overdue_order_alerts"), (stream_order_corrections, "stream_order_corrections")])
def test_any_split_gives_the_batch_result(spark, sf0001, job, sql):
    work = new_folder()
    orders, changes = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("pd_orders", "pd_order_changes"))
    halves = orders.randomSplit([0.5, 0.5], seed=1) if job is stream_order_corrections else [orders, orders.limit(0)]
    for own_orders, own_changes in zip(halves, changes.randomSplit([0.6, 0.4], seed=2)):
        own_orders.write.mode("append").parquet(f"{work}/in/pd_orders")
        own_changes.write.mode("append").parquet(f"{work}/in/pd_order_changes")
        found = job(spark, f"{work}/in", output=f"{work}/out", checkpoint=f"{work}/ck")
    expected = duckdb_rows(reference_sql(sql), sf0001)[2]
    assert expected and sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))


def test_corrections_within_days_drop_what_can_find_no_partner(spark):
    work = new_folder()
    rows = [order(1, placed="2024-11-25 10:00:00"), order(2, placed="2024-12-01 10:00:00")]
    spark.createDataFrame(rows, ORDERS).write.parquet(f"{work}/in/pd_orders")
    feed = [change(1, "12:00:00", "U", order(1)), change(2, "12:00:00", "U", order(2, emp=None)), change(3, "13:00:00", "D", order(2))]
    spark.createDataFrame(feed, ORDER_CHANGES).write.parquet(f"{work}/in/pd_order_changes")
    found = stream_order_corrections(spark, f"{work}/in", output=f"{work}/out", checkpoint=f"{work}/ck", within_days=3)
    assert [(r.change_id, r.courier_changed, r.address_changed) for r in found.collect()] == [(2, True, False)]


def test_changes_of_one_order_are_dealt_over_tasks(spark):
    orders = spark.createDataFrame([order(1)], ORDERS)
    changes = spark.createDataFrame([change(i, "12:00:00", "U", order(1)) for i in range(200)], ORDER_CHANGES)
    assert corrections(orders, changes).select(F.count("*"), F.count_distinct("change_id")).first()[:] == (200, 200)


@pytest.mark.parametrize("job", [stream_order_corrections, stream_overdue_order_alerts])
def test_orders_wait_in_tables_not_in_memory(spark, job):
    work = new_folder()
    due = "2024-12-01 12:00:00"
    spark.createDataFrame([order(i, due=due) for i in (1, 2, 3)], ORDERS).write.parquet(f"{work}/in/pd_orders")
    feed = [change(1, "11:00:00", "U", order(1, due=due, emp=8)), change(2, "12:30:00", "U", order(2, due=due)), change(3, "11:30:00", "D", order(3))]
    for row in feed:
        spark.createDataFrame([row], ORDER_CHANGES).write.mode("append").parquet(f"{work}/in/pd_order_changes")
        found = job(spark, f"{work}/in", output=f"{work}/out", checkpoint=f"{work}/ck", compact_after=1)
    expected = {stream_order_corrections: {(1, 1), (2, 2)}, stream_overdue_order_alerts: {(1, 8), (2, 1)}}[job]
    columns = ("order_id", "change_id" if job is stream_order_corrections else "emp_id")
    assert {tuple(r) for r in found.select(*columns).collect()} == expected
    assert os.listdir(f"{work}/out/arrived/snapshots") and not os.path.exists(f"{work}/ck/state")
