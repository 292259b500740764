"""Bulk data changes as transformations from DataFrames to new DataFrames.

Parquet tables do not change in place, so UPDATE, DELETE and column DDL become functions
whose results are written to a new location. Each is a projection, filter or join that
Spark runs without moving rows to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, functions as F


def _missing(df: DataFrame, columns: Iterable[str]) -> list[str]:
    return [c for c in columns if c not in df.columns]


def update_where(df: DataFrame, condition: Column, sets: Mapping[str, Column]) -> DataFrame:
    """``UPDATE df SET c = e WHERE condition``.

    Every expression reads the old row. Rows where ``condition`` is false or NULL keep their
    values. Each new value is cast back to the column's type.
    """
    bad = _missing(df, sets)
    if bad:
        raise KeyError(f"update of unknown columns {bad}")
    types = {f.name: f.dataType for f in df.schema.fields}
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns(
        {c: F.when(hit, e.cast(types[c])).otherwise(F.col(c)) for c, e in sets.items()}
    )


def updated_rows(df: DataFrame, condition: Column, sets: Mapping[str, Column]) -> DataFrame:
    """The rows that :func:`update_where` changes, with their new values (``RETURNING *``)."""
    return update_where(df.filter(F.coalesce(condition, F.lit(False))), F.lit(True), sets)


def update_from_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    sets: Mapping[str, str],
    keep_unmatched: bool = False,
) -> DataFrame:
    """``UPDATE df SET c = (SELECT v FROM lookup WHERE lookup.k = df.k)``.

    A row with no match gets NULL, or keeps its values with ``keep_unmatched``. The job fails
    if a key of ``df`` occurs more than once in ``lookup``, as the subquery does. The join is a
    left join on the key, planned by Spark as a broadcast or shuffle join by size.
    """
    picked = lookup.groupBy(F.col(on).alias("_key")).agg(
        F.count("*").alias("_matches"),
        *[F.any_value(src).alias(f"_new_{c}") for c, src in sets.items()],
    )
    found = F.when(F.col("_matches").isNull(), F.lit(False)).when(F.col("_matches") == 1, F.lit(True))
    found = found.otherwise(
        F.raise_error(F.concat(F.lit(f"several values to set for {on} "), F.col("_key").cast("string"))).cast("boolean")
    )
    values = {
        c: F.when(found, F.col(f"_new_{c}")).otherwise(F.col(c) if keep_unmatched else F.lit(None))
        for c in sets
    }
    return df.join(picked, df[on] == F.col("_key"), "left").withColumns(values).select(*df.columns)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """``DELETE FROM df WHERE condition``: a row whose condition is NULL stays."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def deleted_keys(parent: DataFrame, condition: Column, key: str) -> DataFrame:
    """Keys of the parent rows that :func:`delete_where` removes."""
    return parent.filter(F.coalesce(condition, F.lit(False))).select(key)


def delete_cascade(
    parent: DataFrame,
    condition: Column,
    key: str,
    children: Mapping[str, tuple[DataFrame, str]],
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete parents matching ``condition`` and, as ``ON DELETE CASCADE`` does, every child
    row referencing a deleted parent.

    ``children`` maps a name to ``(child, foreign_key)``. Children whose key is NULL or
    matches no parent stay. Returns the remaining parent and children.
    """
    gone = deleted_keys(parent, condition, key)
    kept_children = {
        name: child.join(gone.withColumnRenamed(key, fk), fk, "left_anti")
        if fk != key
        else child.join(gone, key, "left_anti")
        for name, (child, fk) in children.items()
    }
    return delete_where(parent, condition), kept_children


def drop_column(df: DataFrame, column: str) -> DataFrame:
    """``ALTER TABLE DROP COLUMN``; fails for an unknown column instead of ignoring it."""
    if column not in df.columns:
        raise KeyError(f"cannot drop unknown column {column!r}")
    return df.drop(column)


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """``ALTER TABLE RENAME COLUMN``; fails for an unknown or already used name."""
    if old not in df.columns:
        raise KeyError(f"cannot rename unknown column {old!r}")
    if new in df.columns:
        raise KeyError(f"column {new!r} already exists")
    return df.withColumnRenamed(old, new)


def insert_select(target: DataFrame, rows: DataFrame) -> DataFrame:
    """``INSERT INTO target (cols) SELECT ...``: columns absent from ``rows`` become NULL."""
    bad = _missing(target, rows.columns)
    if bad:
        raise KeyError(f"insert into unknown columns {bad}")
    types = {f.name: f.dataType for f in target.schema.fields}
    aligned = rows.select(
        *[
            (F.col(c) if c in rows.columns else F.lit(None)).cast(types[c]).alias(c)
            for c in target.columns
        ]
    )
    return target.unionByName(aligned)
