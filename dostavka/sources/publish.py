"""All-or-nothing publishing of a set of tables.

A set of tables (for example the eleven V2 tables plus their rule report) is written into a
fresh attempt folder under the target. Only after every table is written does a single
append to ``<target>/_publications`` name that attempt, together with the row counts of the
written tables. Readers take the latest publication, so they see either the complete new set
or the previous one, never a mix. A job stopped half-way leaves an unpublished attempt
folder behind; a rerun writes a new attempt and publishes it. Nothing is ever deleted or
overwritten, which keeps publication safe on object stores without atomic renames.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from dostavka.sources.tables import shared_work_dir

PUBLICATIONS = "_publications"

_LOG_SCHEMA = StructType(
    [
        StructField("attempt", StringType(), False),
        StructField("published_at", TimestampNTZType(), False),
        StructField("table_name", StringType(), False),
        StructField("row_count", LongType(), False),
    ]
)


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def default_target(spark: SparkSession, job: str, source: object) -> str:
    """Where ``job`` publishes if no target is given: a folder of the cluster-shared work
    directory, named after the source path, or a new one if the source is no path."""
    name = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16] if isinstance(source, str) else uuid.uuid4().hex
    return _join(shared_work_dir(spark), job, name)


def new_attempt(target: str) -> tuple[str, str]:
    """A fresh attempt name and its folder under ``target``; nothing is created yet."""
    stamp = _dt.datetime.now(_dt.UTC).strftime("attempt-%Y%m%dT%H%M%S-")
    attempt = stamp + uuid.uuid4().hex[:12]
    return attempt, _join(target, attempt)


WRITERS = 4  # tables written at the same time; each write is itself a distributed job


def write_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each table as Parquet into ``folder`` and return the written tables, read back.

    Several tables are written at once from driver threads, so small tables do not leave
    the cluster idle while a large one finishes.
    """

    def write(name: str) -> tuple[str, str]:
        path = _join(folder, name)
        tables[name].write.mode("errorifexists").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=WRITERS) as pool:
        paths = dict(pool.map(write, list(tables)))
    return {name: spark.read.parquet(paths[name]) for name in tables}


def publish(
    spark: SparkSession, target: str, attempt: str, written: Mapping[str, DataFrame]
) -> DataFrame:
    """Make the written tables of ``attempt`` the current publication of ``target``.

    Returns the publication entry: ``table_name, row_count`` per table. Row counts come
    from the written files.
    """
    now = _dt.datetime.now(_dt.UTC).replace(tzinfo=None)
    counts = reduce(
        DataFrame.unionByName,
        [
            df.agg(F.count("*").alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name, df in written.items()
        ],
    )
    # one job counts every table; one row per table reaches the driver
    rows = [(attempt, now, r["table_name"], r["row_count"]) for r in counts.collect()]
    entry = spark.createDataFrame(rows, schema=_LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(_join(target, PUBLICATIONS))
    return entry.select("table_name", "row_count")


def publish_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], target: str
) -> DataFrame:
    """Write ``tables`` into a new attempt folder of ``target`` and publish them together."""
    attempt, folder = new_attempt(target)
    return publish(spark, target, attempt, write_tables(spark, folder, tables))


def latest_publication(spark: SparkSession, target: str) -> DataFrame:
    """Rows of the newest publication under ``target``: attempt, table_name, row_count."""
    log = spark.read.schema(_LOG_SCHEMA).parquet(_join(target, PUBLICATIONS))
    newest = log.agg(F.max(F.struct("published_at", "attempt")).alias("m")).select("m.attempt")
    return log.join(newest, "attempt", "left_semi").select("attempt", "table_name", "row_count")


def publication_paths(spark: SparkSession, target: str) -> dict[str, str]:
    """Table name to folder for the newest publication under ``target``; empty when
    nothing was published there. Only the publication entry reaches the driver."""
    try:
        rows = latest_publication(spark, target).collect()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return {}
        raise
    return {r.table_name: _join(target, r.attempt, r.table_name) for r in rows}


def read_published(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Open every table of the newest publication under ``target``."""
    paths = publication_paths(spark, target)
    if not paths:
        raise FileNotFoundError(f"nothing published under {target}")
    return {name: spark.read.parquet(path) for name, path in paths.items()}

