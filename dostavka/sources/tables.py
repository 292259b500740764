"""Reading the delivery tables with their declared schemas.

Tables are Parquet folders or files named after the table (``<root>/pd_orders.parquet`` or
``<root>/pd_orders``). Reading checks the file schema against the declared one, so a
changed extract fails before any job runs instead of producing silently wrong reports.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from dostavka.sources.schemas import RAW_SCHEMAS, V1_SCHEMAS


class SchemaMismatch(ValueError):
    """Raised when a table's columns or types differ from its declared schema."""


def check_struct(found: StructType, declared: StructType, table: str) -> None:
    """Raise :class:`SchemaMismatch` if the names or types of ``found`` differ from
    ``declared``. Nullability is not compared: any column may hold NULL until a rule says
    otherwise."""
    actual = {f.name: f.dataType for f in found.fields}
    expected = {f.name: f.dataType for f in declared.fields}
    missing = [c for c in expected if c not in actual]
    extra = [c for c in actual if c not in expected]
    wrong = [
        f"{c}: {actual[c].simpleString()} instead of {expected[c].simpleString()}"
        for c in expected
        if c in actual and actual[c] != expected[c]
    ]
    if missing or extra or wrong:
        parts = []
        if missing:
            parts.append(f"missing {missing}")
        if extra:
            parts.append(f"unexpected {extra}")
        if wrong:
            parts.append("; ".join(wrong))
        raise SchemaMismatch(f"{table}: " + "; ".join(parts))


def check_schema(df: DataFrame, declared: StructType, table: str) -> DataFrame:
    """Return ``df`` with the declared column order, or raise if names or types differ."""
    check_struct(df.schema, declared, table)
    return df.select(*[f.name for f in declared.fields])


def first_found(spark: SparkSession, paths: Sequence[str]) -> str:
    """The first of ``paths``, which may hold patterns, that names any file; else the last."""
    for path in paths[:-1]:
        try:
            spark.read.format("binaryFile").load(path)
            return path
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
    return paths[-1]


def table_path(spark: SparkSession, root: str, table: str) -> str:
    """Path of ``table`` under ``root``: ``<table>.parquet`` if present, else ``<table>``."""
    if "://" not in root or root.startswith("file:"):
        local = root.removeprefix("file://").removeprefix("file:")
        candidate = os.path.join(local, f"{table}.parquet")
        return candidate if os.path.exists(candidate) else os.path.join(local, table)
    folder = root.rstrip("/")
    return first_found(spark, [f"{folder}/{table}.parquet", f"{folder}/{table}"])


def _local_parquet_files(path: str) -> list[str]:
    """The Parquet data files of a local table path (the file itself, or all data files of a
    folder); none for remote paths."""
    if "://" in path and not path.startswith("file:"):
        return []
    local = path[5:] if path.startswith("file:") else path
    if os.path.isfile(local):
        return [local]
    if os.path.isdir(local):
        names = [n for n in sorted(os.listdir(local)) if not n.startswith(("_", "."))]
        return [os.path.join(local, n) for n in names if n.endswith(".parquet")]
    return []


def _spark_type(arrow_type) -> DataType | None:
    import pyarrow as pa

    if pa.types.is_int64(arrow_type):
        return LongType()
    if pa.types.is_int32(arrow_type):
        return IntegerType()
    if pa.types.is_string(arrow_type) or pa.types.is_large_string(arrow_type):
        return StringType()
    if pa.types.is_decimal(arrow_type):
        return DecimalType(arrow_type.precision, arrow_type.scale)
    if pa.types.is_date32(arrow_type):
        return DateType()
    if pa.types.is_timestamp(arrow_type):
        return TimestampType() if arrow_type.tz else TimestampNTZType()
    if pa.types.is_float64(arrow_type):
        return DoubleType()
    if pa.types.is_boolean(arrow_type):
        return BooleanType()
    return None


def _footer_schema(data_file: str) -> StructType | None:
    """The schema in a local file's Parquet footer, read on the driver without a Spark job;
    None when a type has no direct counterpart."""
    import pyarrow.parquet as pq

    fields = []
    for field in pq.read_schema(data_file):
        dtype = _spark_type(field.type)
        if dtype is None:
            return None
        fields.append(StructField(field.name, dtype, True))
    return StructType(fields)


def read_table(spark: SparkSession, root: str, table: str, schema: StructType) -> DataFrame:
    """Read one table and check it against ``schema``.

    For local tables the footer of every file is checked and the table is then read with the
    declared schema. Elsewhere Spark merges the schemas of all files in a distributed job, and
    the result is checked: a column that is new or of another type in any file is rejected,
    while one that only some files lack reads as NULL there.
    """
    path = table_path(spark, root, table)
    found = [_footer_schema(data_file) for data_file in _local_parquet_files(path)]
    if found and None not in found:
        for file_schema in found:
            check_struct(file_schema, schema, table)
        return spark.read.schema(schema).parquet(path)
    return check_schema(spark.read.option("mergeSchema", True).parquet(path), schema, table)


def create_table(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Create an empty Parquet table with ``schema`` at ``path`` (which must not exist) and
    return it; rows are added later with ``write.mode("append")``."""
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return spark.read.schema(schema).parquet(path)


def read_v1(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read the seven raw tables of the V1 state from ``root``, schema-checked, at once."""
    return {name: read_table(spark, root, name, schema) for name, schema in V1_SCHEMAS.items()}


def _in_temporary_folder(path: str) -> bool:
    """Whether ``path`` names the machine's own folder for temporary files."""
    local = "/" + path.removeprefix("file:").lstrip("/")
    return (path.startswith("file:") or "://" not in path) and local.startswith(
        tempfile.gettempdir().rstrip("/") + "/"
    )


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and job outputs: the session's
    ``spark.checkpoint.dir``.

    The SparkContext's checkpoint directory is set to it when not set yet, so
    ``DataFrame.checkpoint`` writes there too. When the setting is missing on a cluster
    this raises, since a machine-local folder would lose data with an executor. Only a
    ``local`` master (one machine by definition) gets a fresh temporary folder instead.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = sc.getCheckpointDir()
        if current:
            return os.path.dirname(current.rstrip("/"))
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder that every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="dostavka-")
    elif not sc.master.startswith("local") and _in_temporary_folder(configured):
        raise RuntimeError(f"{configured} is local to a machine: other executors can't reach it")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured


class LazyTables(Mapping[str, DataFrame]):
    """Tables opened on first access, each checked against its declared schema.

    A report touching two tables reads the metadata of two tables only.
    """

    def __init__(self, schemas: Mapping[str, StructType], opener):
        self._schemas = schemas
        self._opener = opener
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if name not in self._schemas:
                raise KeyError(name)
            self._opened[name] = check_schema(self._opener(name), self._schemas[name], name)
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self._schemas

    def __iter__(self):
        return iter(self._schemas)

    def __len__(self) -> int:
        return len(self._schemas)


def open_v1(spark: SparkSession, source: str | Mapping[str, DataFrame]) -> Mapping[str, DataFrame]:
    """The V1 tables, the price history and the feed of order changes, from a folder path or
    from a mapping of already loaded DataFrames.

    Either way each table is checked against its declared schema when first used.
    """
    if isinstance(source, LazyTables):
        return source
    if isinstance(source, str):
        return LazyTables(
            RAW_SCHEMAS, lambda name: read_table(spark, source, name, RAW_SCHEMAS[name])
        )
    return LazyTables(RAW_SCHEMAS, lambda name: source[name])
