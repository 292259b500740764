"""The published migration and the laws of its steps."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dostavka.plans import audits, migration, reports
from dostavka.sources import SchemaMismatch, open_v1, read_v1
from dostavka.sources.publish import read_published


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_publish_reread_and_rerun_give_the_same_v2(spark, sf0001):
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "v2")
    first = {r.table_name: r.row_count
             for r in audits.migrate_v1_to_v2(spark, sf0001, target).collect()}
    assert len(first) == 11
    published = read_published(spark, target)
    assert set(published) == set(first) | {audits.RULE_REPORT}
    assert published[audits.RULE_REPORT].count() == 31
    lazy = migration.V2Tables(open_v1(spark, sf0001))
    for name in ("pd_products", "pd_orders", "pd_areas", "pd_employee_post"):
        assert _rows(published[name]) == _rows(lazy[name])
    # reports read a published folder as V2
    assert _rows(reports.order_totals(spark, target)) == _rows(reports.order_totals(spark, sf0001))
    again = {r.table_name: r.row_count
             for r in audits.migrate_v1_to_v2(spark, sf0001, target).collect()}
    assert again == first
    assert _rows(read_published(spark, target)["pd_posts"]) == _rows(published["pd_posts"])


def test_changed_input_schema_is_rejected(spark, sf0001):
    v1 = dict(open_v1(spark, sf0001))
    v1["pd_products"] = v1["pd_products"].withColumn("price", F.col("price").cast("double"))
    with pytest.raises(SchemaMismatch):
        audits.migrate_v1_to_v2(spark, v1, os.path.join(tempfile.mkdtemp(dir="/tmp"), "v2"))


def test_normalized_tables_join_back_to_the_input(spark, sf0001):
    v1 = open_v1(spark, sf0001)
    v2 = migration.V2Tables(v1)
    employees = v1["pd_employees"]
    phones = v2["pd_employee_phone_number"].select("emp_id", "phone")
    assert _rows(phones) == _rows(employees.select("emp_id", "phone"))
    posts = v2["pd_employee_post"].join(v2["pd_posts"], "post_id").select(
        F.col("employee_id").alias("emp_id"), "post")
    assert _rows(posts) == _rows(employees.filter(F.col("post").isNotNull()).select("emp_id", "post"))
    areas = v2["pd_locations"].join(
        v2["pd_areas"].select(F.col("area_id").cast("string").alias("area_id"), "area_name"),
        "area_id", "left").select("location_id", F.col("area_name").alias("area"))
    assert _rows(areas) == _rows(v1["pd_locations"].select("location_id", "area"))


def test_closing_is_idempotent_and_purge_leaves_no_cancelled_lines(spark, sf0001):
    v1 = open_v1(spark, sf0001)
    once = migration.close_orders(v1["pd_orders"])
    assert _rows(migration.close_orders(once)) == _rows(once)
    assert migration.closed_rows(once).count() == 0
    orders, lines = migration.purge_cancelled(once, v1["pd_order_details"])
    cancelled = once.filter(F.col("order_state") == "CANCEL").select("order_id")
    assert lines.join(cancelled, "order_id", "left_semi").count() == 0
    assert orders.filter(F.col("order_state") == "CANCEL").count() == 0


def test_v2_keys_pass_their_rules(spark, sf0001):
    report = {r.rule_name: r.violations
              for r in audits.audit_primary_keys(spark, sf0001).collect()}
    assert report == {"pk_phone_id": 0, "pk_post_id": 0, "pk_employee_post_id": 0, "pk_area_id": 0}


def test_single_steps_write_their_tables(spark, odd, scratch_dir):
    steps = {
        migration.normalize_phones: {"pd_employees", "pd_employee_phone_number"},
        migration.normalize_posts: {"pd_employees", "pd_posts", "pd_employee_post"},
        migration.normalize_areas: {"pd_locations", "pd_areas"},
        migration.normalize_areas_corrected: {"pd_locations", "pd_areas"},
        migration.purge_cancelled_orders: {"pd_orders", "pd_order_details", "constraint_violations"},
    }
    for step, names in steps.items():
        target = os.path.join(scratch_dir, step.__name__)
        returned = step(spark, odd, target)
        new = read_published(spark, target)
        assert new.keys() == names
        if "pd_employees" in new:
            assert set(new["pd_employees"].columns) < set(read_v1(spark, odd)["pd_employees"].columns)
        assert returned.count() == new[sorted(names & {"pd_employee_phone_number", "pd_employee_post", "pd_locations", "pd_order_details"})[0]].count()
    report = new["constraint_violations"].first()
    unknown = new["pd_order_details"].join(new["pd_orders"], "order_id", "left_anti").count()
    assert (report.rule_name, report.violations) == ("fk_order_id", unknown) and unknown > 0
