"""Forecasts and suggestions beat or match simple ones, repairs take out just what depends on a
fault, and lookups with two answers fail. All rows but the stored tables are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from dostavka.operators import update_from_lookup
from dostavka.plans import orders_feed, planning, repair
from dostavka.sources import open_v1, read_published
from tests.builders import CATEGORIES, database, order, product, ts

AS_OF = dt.date(2024, 11, 15)


def units(tables, first: dt.date, days: int) -> dict[int, int]:
    inside = (F.to_date("order_date") >= first) & (F.to_date("order_date") < first + dt.timedelta(days))
    sold = tables["pd_order_details"].join(tables["pd_orders"].where(inside), "order_id")
    rows = sold.where("quantity BETWEEN 1 AND 100").groupBy("product_id").agg(F.sum("quantity").alias("n"))
    return {r.product_id: r.n for r in rows.collect()}


def test_forecast_misses_by_less_than_repeating_the_last_weeks(spark, sf001):
    tables = open_v1(spark, sf001)
    expected = {r.product_id: r.expected_units for r in planning.product_demand_forecast(spark, tables).collect()}
    real, last = units(tables, AS_OF, 14), units(tables, AS_OF - dt.timedelta(14), 14)
    assert len(expected) == tables["pd_products"].count() and min(expected.values()) >= 0
    assert sum(abs(e - real.get(p, 0)) for p, e in expected.items()) < sum(
        abs(last.get(p, 0) - real.get(p, 0)) for p in expected
    )


def test_suggestions_are_new_to_the_customer(spark, monkeypatch):
    products = [product(i, 100, category=i % 3) for i in range(1, 9)]
    orders = [order(i, cust=i) for i in range(1, 6)] + [order(9, "2024-12-01 10:00:00", cust=1)]
    lines = [(i, p, 1) for i in range(1, 6) for p in range(1, 9 if i == 5 else i + 1)] + [(9, 8, 1), (1, 77, 1)]
    customers = [(i, "Имя", "Фамилия", None) for i in range(1, 8)]
    db = database(spark, products=products, orders=orders, order_details=lines, customers=customers)
    for head in (planning.HEAD, 2):
        monkeypatch.setattr(planning, "HEAD", head)
        found = planning.product_recommendations(spark, db).collect()
        assert {c: sorted(r.rank for r in found if r.cust_id == c) for c in range(1, 8)} == {
            1: [1, 2, 3, 4, 5], 2: [1, 2, 3, 4, 5], 3: [1, 2, 3, 4, 5], 4: [1, 2, 3, 4], 5: [], 6: [], 7: [],
        }
        assert not {(r.cust_id, r.product_id) for r in found} & {(i, p) for i, p, _ in lines}- {(1, 8)}
        assert len({(r.cust_id, r.product_id) for r in found}) == len(found)


def test_a_favourite_category_counts_from_far_down_the_list(spark, monkeypatch):
    products = [product(i, 100, category=int(i > 30)) for i in range(1, 33)]
    bought = {i: range(1, 31) for i in range(1, 11)} | {i: (31, 32) for i in range(11, 17)} | {17: (31,)}
    db = database(
        spark,
        products=products,
        orders=[order(i, cust=i) for i in bought],
        order_details=[(i, p, 1) for i, ps in bought.items() for p in ps],
        customers=[(i, "Имя", "Фамилия", None) for i in bought],
    )
    for head in (planning.HEAD, 2):
        monkeypatch.setattr(planning, "HEAD", head)
        found = planning.product_recommendations(spark, db).where("cust_id = 17").orderBy("rank").collect()
        assert [r.product_id for r in found] == [32, 1, 2, 3, 4]


def test_reports_of_empty_tables_are_empty(spark):
    db = database(spark)
    for report in (
        planning.product_demand_forecast,
        planning.product_recommendations,
        planning.customer_segments,
        planning.peak_open_orders_by_day,
        orders_feed.apply_order_changes,
    ):
        assert report(spark, db).count() == 0


def test_overlapping_orders_peak(spark):
    day = "2000-05-10 "
    spans = [("10:00", "11:00"), ("10:30", "12:00"), ("11:00", "11:30")]
    orders = [order(i, f"{day}{a}:00", done=f"{day}{b}:00") for i, (a, b) in enumerate(spans)]
    orders.append(order(9, "2000-05-12 23:00:00", done="2000-05-14 00:00:00"))
    found = sorted(map(tuple, planning.peak_open_orders_by_day(spark, database(spark, orders=orders)).collect()))
    assert found == [
        (dt.date(2000, 5, 10), 2, ts(day + "10:30:00")),
        (dt.date(2000, 5, 12), 1, ts("2000-05-12 23:00:00")),
        (dt.date(2000, 5, 13), 1, ts("2000-05-13 00:00:00")),
    ]


def test_rows_that_depend_on_a_fault_go(spark, scratch_dir):
    def employee(emp, manager):
        return (emp, "Имя", "Фамилия", None, "Курьер", manager, None, "1")

    db = database(
        spark,
        categories=CATEGORIES,
        products=[product(1, 100), product(2, -5)],
        employees=[employee(*e) for e in [(1, None), (2, 1), (3, 99), (4, 3), (5, 4), (6, 7), (7, 6), (8, 8)]],
        orders=[order(1), order(2, due="1999-01-01 00:00:00")],
        order_details=[(1, 1, 1), (1, 1, 1), (1, 2, 1), (2, 1, 1), (1, 1, 0), (7, 1, 1), (1, None, 2)],
    )
    target = f"{scratch_dir}/valid"
    found = {r.table_name: (r.rows_kept, r.rows_removed) for r in repair.enforce_v2_constraints(spark, db, target).collect()}
    assert len(found) == 11
    assert found["pd_employees"] == found["pd_employee_phone_number"] == found["pd_employee_post"] == (5, 3)
    assert found["pd_products"] == found["pd_orders"] == (1, 1)
    assert found["pd_order_details"] == (3, 4)
    published = read_published(spark, target)
    assert {r.emp_id for r in published["pd_employees"].collect()} == {1, 2, 6, 7, 8}
    removed = published["removed_rows"].where("table_name = 'pd_products'").collect()
    assert [r.broken_rules for r in removed] == [["price_range"]] and '"product_id":2' in removed[0].removed_row


def test_a_deleted_order_loses_its_lines_for_good(spark, scratch_dir):
    def change(number, at, action, oid, state="NEW"):
        return (number, ts(at), action, *order(oid, state=state))

    changes = [
        change(1, "2000-06-02 00:00:00", "I", 1, "back"),
        change(2, "2000-06-01 00:00:00", "D", 1),
        change(3, "2000-06-01 00:00:00", "u", 2, "ignored"),
        change(4, "2000-06-01 00:00:00", "D", 3),
    ]
    db = database(spark, orders=[order(1), order(2), order(3)], order_details=[(1, 1, 1), (2, 1, 1), (2, 1, 1)], order_changes=changes)
    target = f"{scratch_dir}/orders"
    found = {(r.order_id, r.order_state, r.lines) for r in orders_feed.apply_order_changes(spark, db, target).collect()}
    assert found == {(1, "back", 0), (2, "END", 2)}
    new = read_published(spark, target)
    assert [r.change_id for r in new["rejected_changes"].collect()] == [3]
    again = orders_feed.apply_order_changes(spark, {**db, **new}, f"{target}-again")
    assert {(r.order_id, r.order_state, r.lines) for r in again.collect()} == found


def test_a_lookup_with_two_answers_fails(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    lookup = spark.createDataFrame([(1, "x"), (3, "y"), (3, "z")], "k long, new string")
    assert sorted(map(tuple, update_from_lookup(rows, lookup, "k", {"v": "new"}).collect())) == [(1, "x"), (2, None)]
    kept = update_from_lookup(rows, lookup, "k", {"v": "new"}, keep_unmatched=True)
    assert sorted(map(tuple, kept.collect())) == [(1, "x"), (2, "b")]
    with pytest.raises(PySparkException, match="several values"):
        update_from_lookup(rows, lookup.union(lookup), "k", {"v": "new"}).collect()
