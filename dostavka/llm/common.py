"""Helpers that the corpus operators share: tables, Arrow batches and tokenizer files."""

from __future__ import annotations

import ctypes
import os
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dostavka.sources.tables import shared_work_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Table ``<folder>/<table>.parquet``, by any path that Spark can read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that nothing uses yet, below the folder that all executors share."""
    return f"{shared_work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, **options) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again, which cuts its lineage:
    a lost executor costs no earlier step."""
    path = new_folder(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def map_texts(
    docs: DataFrame,
    schema: str,
    make: Callable[[], Callable[[list[bytes | None]], dict[str, Iterable]]],
    keep: list[str] | None = None,
    slice_bytes: int = 4 << 20,
) -> DataFrame:
    """Columns ``keep`` of ``docs`` and new ones made from its ``text``, without a shuffle.

    ``make`` runs once per task and returns a function from UTF-8 texts (None for null) to the
    new columns, in the order of ``schema``. It gets whole texts, about ``slice_bytes`` at a
    time, so a task's memory follows its longest text and not the row count of a batch.
    """
    keep = ["doc_id"] if keep is None else keep
    source = docs.select(*keep, F.col("text").cast("binary").alias("__text"))
    empty = docs.sparkSession.createDataFrame([], schema).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    new = to_arrow_schema(empty)
    kept = [docs.schema[c] for c in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns_of = make()
        for batch in batches:
            for part in byte_slices(batch, slice_bytes):
                made = columns_of(part.column(len(kept)).to_pylist())
                arrays = [made[f.name] for f in new]
                arrays = [a if isinstance(a, pa.Array) else pa.array(a, f.type) for a, f in zip(arrays, new)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[: len(kept)], *arrays],
                    names=[*(f.name for f in kept), *(f.name for f in new)],
                )

    return source.mapInArrow(run, type(empty)([*kept, *empty.fields]))


def byte_slices(batch: pa.RecordBatch, most: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose last column has about ``most`` bytes, one row at least."""
    import pyarrow.compute as pc

    sizes = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0)
    group = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)) // most
    cuts = np.flatnonzero(np.diff(group)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        if b > a:
            yield batch.slice(a, b - a)


_held: dict[object, object] = {}


def held(key: object, make: Callable[[], object]):
    """What ``make`` returns, kept by a Python worker for its next tasks with the same ``key``.
    It keeps one such object, so the steps of a job don't add up their memory."""
    if key not in _held:
        _held.clear()
        return_memory()
        _held[key] = make()
    return _held[key]


def return_memory() -> None:
    """Give freed memory back to the system. Workers outlive a step, and what their allocators
    keep would count against the executor's memory in the next one."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None
    if trim is not None:  # only glibc has it
        trim(0)


def bounded(cache: dict, most: int = 400_000) -> dict:
    """``cache``, emptied if it has grown over ``most`` entries: memory stays bounded."""
    if len(cache) > most:
        cache.clear()
    return cache
