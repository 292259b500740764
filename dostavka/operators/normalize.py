"""Normalization: moving a column into its own table.

Each function returns the rewritten parent and the new tables. Keys of the new tables are
dense surrogate keys (:func:`dostavka.operators.keys.assign_keys`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from dostavka.operators.changes import drop_column, rename_column
from dostavka.operators.keys import assign_keys


#: Text up to this size is sent to every task instead of moving the rows that refer to it.
BROADCAST_BYTES = 4 << 20


def small_enough(dim: DataFrame, column: str) -> DataFrame:
    """``dim`` marked for broadcast if its rows and the text in ``column`` are small."""
    size = dim.agg(F.sum(F.coalesce(F.octet_length(column), F.lit(0)) + 32)).first()[0] or 0
    return F.broadcast(dim) if size <= BROADCAST_BYTES else dim


def extract_child(
    df: DataFrame,
    key: str,
    column: str,
    child_key: str,
    empty_columns: dict[str, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Move ``column`` into a 1:N child table with one row per parent row.

    The child is ``(child_key, column, *empty_columns, key)``, numbered by ascending ``key``;
    NULL values get a row too. ``empty_columns`` maps extra child columns to their SQL type;
    they start as NULL. Returns ``(parent without column, child)``.
    """
    empty = empty_columns or {}
    child = df.select(
        F.col(column),
        *[F.lit(None).cast(t).alias(c) for c, t in empty.items()],
        F.col(key),
    )
    child = assign_keys(child, child_key, [key])
    child = child.select(child_key, column, *empty, key)
    return drop_column(df, column), child


def extract_bridge(
    df: DataFrame,
    key: str,
    column: str,
    dim_key: str,
    link_key: str,
    link_parent_key: str,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Move ``column`` into a dimension and an M:N link table.

    The dimension holds every distinct value once, NULL included, numbered by ascending
    value (NULL last). The link has one row per parent row whose value is not NULL,
    numbered by ascending ``key``: ``(link_key, dim_key, link_parent_key)``.
    Returns ``(parent without column, dimension, link)``.
    """
    dim = assign_keys(df.select(column).distinct(), dim_key, [column]).select(dim_key, column)
    linked = df.filter(F.col(column).isNotNull()).select(key, column).join(
        small_enough(dim, column), column, "inner"
    )
    link = assign_keys(linked.select(key, dim_key), link_key, [key]).select(
        link_key, dim_key, F.col(key).alias(link_parent_key)
    )
    return drop_column(df, column), dim, link


def extract_dimension(
    df: DataFrame,
    column: str,
    dim_key: str,
    dim_name: str,
    key_type: str = "bigint",
) -> tuple[DataFrame, DataFrame]:
    """Replace ``column`` by a key into a new dimension of its distinct non-NULL values.

    The dimension ``(dim_key, dim_name)`` is numbered by ascending value. Each parent row
    gets the key of its value, cast to ``key_type``; NULL values stay NULL and get no
    dimension row. The column keeps its position. Returns ``(parent, dimension)``.
    """
    values = df.select(F.col(column).alias(dim_name)).filter(F.col(dim_name).isNotNull())
    dim = assign_keys(values.distinct(), dim_key, [dim_name]).select(dim_key, dim_name)
    lookup = small_enough(dim, dim_name).select(
        F.col(dim_name).alias(column), F.col(dim_key).cast(key_type).alias("_k")
    )
    joined = df.join(lookup, column, "left")
    parent = joined.select(
        *[F.col("_k").alias(column) if c == column else F.col(c) for c in df.columns]
    )
    return rename_column(parent, column, dim_key), dim
