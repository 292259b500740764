"""Schema checks of table folders, the shared work folder, and what a migration leaves.

The rows and broken files are made up for these tests.
"""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from dostavka.plans import audits, reports, risk, selections
from dostavka.sources import SchemaMismatch
from tests.builders import CATEGORIES, database, order, product


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.drop("vegan"),
        lambda df: df.withColumn("colour", F.lit("red")),
        lambda df: df.withColumn("price", F.col("price").cast("double")),
    ],
)
def test_every_file_of_a_table_is_checked(spark, tmp_path, change):
    tables = database(spark, products=[product(1, 100)], categories=CATEGORIES)
    folder = str(tmp_path / "v1")
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    assert selections.products_in_category(spark, folder).count() == 1
    assert selections.products_in_category(spark, f"file://{folder}").count() == 1
    change(tables["pd_products"]).coalesce(1).write.mode("append").parquet(f"{folder}/pd_products.parquet")
    with pytest.raises(SchemaMismatch):
        selections.products_in_category(spark, folder).count()


def test_a_plain_local_session_is_enough(sf0001):
    code = (
        "import sys; from pyspark.sql import SparkSession; from dostavka.plans import migration;"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate();"
        "print('rows', migration.normalize_phones(spark, sys.argv[1]).count())"
    )
    env = os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}
    done = subprocess.run([sys.executable, "-c", code, sf0001], env=env, capture_output=True, text=True, timeout=300)
    assert "rows" in done.stdout, done.stderr[-2000:]


def test_views_follow_the_last_migration(spark, tmp_path):
    target, counts = str(tmp_path / "v2"), []
    for n in (1, 2):
        rows = [order(i, due="2000-05-10 13:00:00", done="2000-05-10 12:30:00") for i in range(n)]
        lines = [(i, 1, 20) for i in range(n)]
        tables = database(spark, orders=rows, order_details=lines, products=[product(1, 900)], categories=CATEGORIES)
        audits.migrate_v1_to_v2(spark, tables, target)
        wanted = reports.monthly_summary(spark, target).collect()
        assert wanted and spark.table("query_6").collect() == wanted
        counts.append(wanted)
    assert counts[0] != counts[1]


def test_the_purge_costs_reports_no_join(spark, sf0001):
    def joins(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("Join ")

    assert joins(reports.monthly_summary(spark, sf0001)) <= joins(
        reports.monthly_summary_before_migration(spark, sf0001)
    ) + 1  # the one lookup of the repriced category


def test_only_live_orders_are_scored_as_open(spark, sf001):
    scored = risk.train_and_score(spark, sf001).where("split = 'open'")
    orders = spark.read.parquet(os.path.join(sf001, "pd_orders.parquet")).drop("order_date")
    states = {r[0] for r in scored.join(orders, "order_id").select(F.upper(F.trim("order_state"))).distinct().collect()}
    assert states <= {"NEW", "PENDING", "DELIVERING"}
    overdue = scored.join(orders, "order_id").where("delivery_date <= timestamp_ntz'2024-11-15'")
    assert overdue.count() == 0
