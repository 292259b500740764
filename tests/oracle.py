"""Comparing a Spark result with the rows of a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal
from importlib import resources

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "pd_categories",
    "pd_products",
    "pd_customers",
    "pd_employees",
    "pd_locations",
    "pd_orders",
    "pd_order_details",
    "pd_product_prices",
    "pd_order_changes",
)


def reference_sql(name: str) -> str:
    """The reference SQL shipped beside the plans for query ``name``."""
    return resources.files("dostavka.plans.sql").joinpath(f"{name}.sql").read_text("utf-8")


def has_reference_sql(name: str) -> bool:
    return resources.files("dostavka.plans.sql").joinpath(f"{name}.sql").is_file()


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(
            f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')"
        )
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    types = [str(d[1]) for d in cur.description]
    return names, types, cur.fetchall()


_TYPE_NAMES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
}


def spark_type_of(duck_type: str) -> str:
    if duck_type.startswith("DECIMAL"):
        return duck_type.lower()
    return _TYPE_NAMES.get(duck_type, duck_type.lower())


def _norm(value, digits: int):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits)
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral() else value
    return value


def _key(row: tuple) -> tuple:
    return tuple((v is None, repr(v)) for v in row)


def assert_same_rows(df: DataFrame, sql: str, folder: str, float_digits: int = 9) -> int:
    """Assert that ``df`` equals the DuckDB result as a multiset of rows, with the same
    column names and types. Returns the number of rows."""
    names, types, expected = duckdb_rows(sql, folder)
    assert df.columns == names, (df.columns, names)
    actual_types = [f.dataType.simpleString() for f in df.schema.fields]
    assert actual_types == [spark_type_of(t) for t in types], (actual_types, types)
    got = Counter(tuple(_norm(v, float_digits) for v in row) for row in df.collect())
    want = Counter(tuple(_norm(v, float_digits) for v in row) for row in expected)
    if got != want:
        extra = sorted((got - want).elements(), key=_key)[:5]
        missing = sorted((want - got).elements(), key=_key)[:5]
        raise AssertionError(f"rows differ; only in Spark: {extra}; only in DuckDB: {missing}")
    return sum(want.values())
