"""Keyed result tables kept up to date by a streaming query.

A streaming aggregation in ``update`` mode emits, at every micro-batch, the new values of
the keys that batch changed. :func:`append_changes` (used from ``foreachBatch``) appends
them to a Parquet table together with the batch id; :func:`read_latest` returns, per key,
the row of the latest batch. That is an upsert applied when reading, which needs no
rewrite of earlier files and no deletion.

It is exactly-once under failures: the streaming checkpoint fixes each batch's input
offsets and its state version, so a batch replayed after a crash emits exactly the same
rows as the lost attempt. Rows of a half-written attempt are therefore correct values of
that batch, and duplicates of one (key, batch) are identical; reading keeps one.

Layout of an output folder:

- ``changes/`` holds the rows of every batch, partitioned by batch id;
- ``snapshots/`` holds compacted tables: the latest row per key up to some batch;
- ``compactions/`` is a small log with one row per finished snapshot (``upto``, ``path``);
- ``arrived/`` is a table of the same layout with the input rows that later batches may need
  (see :func:`keep_arrived`);
- ``files/`` logs the input files seen, and ``again-N/`` holds all of the above for the Nth
  time that the work started over (see :func:`attempt_for`).

:func:`compact` writes a snapshot and only then logs it, so a stopped compaction is never
read. Readers take the latest logged snapshot plus the change partitions after it, which
partition pruning finds without listing older batches; the work of a read therefore stays
bounded by the table size and the batches since the last compaction, however long the
stream has run. Nothing is deleted.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from dostavka.sources.tables import first_found, shared_work_dir

BATCH_COLUMN = "_batch_id"
CHANGES, SNAPSHOTS, COMPACTIONS = "changes", "snapshots", "compactions"
ARRIVED = "arrived"
COMPACTIONS_SCHEMA = StructType(
    [StructField("upto", LongType()), StructField("path", StringType())]
)
FILES = "files"
FILES_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("length", LongType()),
        StructField("modificationTime", TimestampType()),
        StructField("attempt", LongType()),
    ]
)
# Batches appended after the last snapshot before a run compacts the output.
COMPACT_AFTER = 20


def stream_path(spark: SparkSession, root: str, table: str) -> str:
    """Where the appended Parquet files of ``table`` under ``root`` are: files or folders named
    ``<table>*.parquet`` (``pd_orders.parquet``, ``pd_orders-0002.parquet``, ...) if there are
    any, else the folder ``<root>/<table>``."""
    folder = root.rstrip("/")
    return first_found(spark, [f"{folder}/{table}*.parquet", f"{folder}/{table}"])


def attempt_for(spark: SparkSession, files: str | list[str], output: str, checkpoint: str) -> tuple[str, str]:
    """The output and checkpoint folders to go on with, below the given ones.

    A stream reads each file name once. If a file that an earlier run saw has been delivered
    again with other content (its size or time differs), its rows can't be taken out of the
    running sums, so the work starts over in new folders with all files. ``output/files`` logs
    the files that each attempt saw; it is written before they are read.
    """
    now = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .load(files)
        .select("path", "length", "modificationTime")
    )
    log = _read(spark, f"{output}/{FILES}", FILES_SCHEMA)
    attempt = log.agg(F.max("attempt")).first()[0] or 0
    seen = log.filter(F.col("attempt") == attempt).drop("attempt")
    same_name = now.join(seen, "path", "left_semi")
    if not same_name.exceptAll(seen).isEmpty():
        attempt, new = attempt + 1, now
    else:
        new = now.join(seen, "path", "left_anti")
    if not new.isEmpty():
        new = new.withColumn("attempt", F.lit(attempt).cast("long"))
        new.coalesce(1).write.mode("append").parquet(f"{output}/{FILES}")
    if not attempt:
        return output, checkpoint
    return f"{output}/again-{attempt}", f"{checkpoint}/again-{attempt}"


def append_changes(output: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending a batch's changed rows, tagged with its id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        tagged.write.mode("append").partitionBy(BATCH_COLUMN).parquet(f"{output}/{CHANGES}")

    return write


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path`` with ``schema``; empty when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def _with_batch(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])


def latest_snapshot(spark: SparkSession, output: str) -> tuple[int, str] | None:
    """``(upto, path)`` of the newest logged snapshot of ``output``, if any."""
    log = _read(spark, f"{output}/{COMPACTIONS}", COMPACTIONS_SCHEMA)
    newest = log.orderBy(F.col("upto").desc(), F.col("path")).limit(1).collect()
    return (newest[0]["upto"], newest[0]["path"]) if newest else None


def _rows(spark: SparkSession, output: str, schema: StructType, upto: int | None = None) -> DataFrame:
    """The rows of the latest snapshot and of every batch after it (at most ``upto``), batch id
    included."""
    full = _with_batch(schema)
    rows = _read(spark, f"{output}/{CHANGES}", full)
    snapshot = latest_snapshot(spark, output)
    if snapshot is not None:
        after = rows.filter(F.col(BATCH_COLUMN) > snapshot[0])
        rows = _read(spark, snapshot[1], full).unionByName(after)
    return rows if upto is None else rows.filter(F.col(BATCH_COLUMN) <= upto)


def _latest_rows(
    spark: SparkSession,
    output: str,
    keys: Sequence[str],
    schema: StructType,
    upto: int | None = None,
) -> DataFrame:
    """Per key, the row of the latest batch (at most ``upto``), batch id included."""
    changes = _rows(spark, output, schema, upto)
    values = [c for c in changes.columns if c not in keys and c != BATCH_COLUMN]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values, BATCH_COLUMN), F.col(BATCH_COLUMN)).alias("_row")
    )
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in [*values, BATCH_COLUMN]])


def keep_arrived(spark: SparkSession, output: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Add the rows of a batch to those kept below ``output``, and return all that arrived up to
    it, each with its batch id. A batch that is tried again may leave its rows there twice."""
    append_changes(f"{output}/{ARRIVED}")(batch, batch_id)
    return _rows(spark, f"{output}/{ARRIVED}", batch.schema, batch_id)


def compact_arrived(spark: SparkSession, output: str, schema: StructType, after: int) -> None:
    """Compact what :func:`keep_arrived` kept when ``after`` batches arrived since the last time."""
    compact_if_due(spark, f"{output}/{ARRIVED}", schema.names, schema, after)


def read_latest(
    spark: SparkSession, output: str, keys: Sequence[str], schema: StructType
) -> DataFrame:
    """Per key, the values of the latest batch that changed it. ``schema`` is the schema of
    the rows the stream emits; an output without any batch yet reads as empty."""
    return _latest_rows(spark, output, keys, schema).drop(BATCH_COLUMN)


def compact(
    spark: SparkSession, output: str, keys: Sequence[str], schema: StructType
) -> int | None:
    """Write the latest row per key, up to the newest batch now in ``output``, as a new
    snapshot and log it; return that batch id (None when there was nothing new)."""
    snapshot = latest_snapshot(spark, output)
    changes = _read(spark, f"{output}/{CHANGES}", _with_batch(schema))
    if snapshot is not None:
        changes = changes.filter(F.col(BATCH_COLUMN) > snapshot[0])
    upto = changes.agg(F.max(BATCH_COLUMN).alias("upto")).first()["upto"]
    if upto is None:
        return None
    path = f"{output}/{SNAPSHOTS}/upto-{upto}-{uuid.uuid4().hex[:12]}"
    _latest_rows(spark, output, keys, schema, upto=upto).write.parquet(path)
    entry = spark.createDataFrame([(upto, path)], COMPACTIONS_SCHEMA)
    entry.write.mode("append").parquet(f"{output}/{COMPACTIONS}")
    return upto


def compact_if_due(
    spark: SparkSession,
    output: str,
    keys: Sequence[str],
    schema: StructType,
    after: int = COMPACT_AFTER,
) -> int | None:
    """Compact ``output`` when at least ``after`` batches arrived since its last snapshot."""
    snapshot = latest_snapshot(spark, output)
    changes = _read(spark, f"{output}/{CHANGES}", _with_batch(schema)).select(BATCH_COLUMN)
    if snapshot is not None:
        changes = changes.filter(F.col(BATCH_COLUMN) > snapshot[0])
    if changes.distinct().count() < after:
        return None
    return compact(spark, output, keys, schema)


def default_locations(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """Output and checkpoint folders of a streaming job over ``source`` in the cluster-shared
    work directory, stable across runs so a rerun resumes where the last one stopped."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    base = f"{shared_work_dir(spark).rstrip('/')}/dostavka-streams/{job}/{digest}"
    return f"{base}/output", f"{base}/checkpoint"


def run_until_caught_up(
    updates: DataFrame,
    output: str,
    checkpoint: str,
    name: str | None = None,
    write: Callable[[DataFrame, int], None] | None = None,
):
    """Process everything available now in micro-batches, upserting each batch's changes
    into ``output`` (or handing it to ``write``), and return the finished query."""
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write or append_changes(output))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query
