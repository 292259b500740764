"""One-value lookups and keep-all-maxima filters, both as scalar subqueries.

A scalar subquery runs once, inside the same plan, and fails the job when it yields more
than one row; it yields NULL when it yields none. That is the behaviour the reports need
for "the one category whose name matches": a second match is an error, not a silent
duplication of rows, and no match gives an empty report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def single_value(df: DataFrame, column: str | Column) -> Column:
    """A Column holding the one value of ``column`` in ``df``.

    NULL when ``df`` is empty; the query fails (SCALAR_SUBQUERY_TOO_MANY_ROWS) when ``df``
    has several rows.
    """
    return df.select(column).scalar()


def top_with_ties(df: DataFrame, measure: str) -> DataFrame:
    """Rows of ``df`` whose ``measure`` equals the greatest ``measure``, ties all kept.

    The maximum is a global aggregate (partial per task, then one tiny final step), so no
    row has to move to a single partition; NULL measures never qualify.
    """
    best = df.agg(F.max(measure).alias("_best"))
    return df.filter(F.col(measure) == best.scalar())
