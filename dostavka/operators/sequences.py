"""Places, previous rows and running sums within a key, without gathering the key's rows.

A window over a key sorts all its rows in one task, which a hot key makes the slowest. Here rows
are sorted in ranges over key and order, so a hot key takes up several ranges. Windows then run
within a range, and what a key has in the ranges before is added from one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from dostavka.sources.tables import shared_work_dir

_RANGE = "_range"


def in_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    previous: Sequence[str] = (),
    add: str | None = None,
) -> DataFrame:
    """``df`` with the place of each row among those of equal ``keys``, ascending by ``order``
    with NULLs first.

    Adds ``place`` (1, 2, ...), ``previous`` (a struct of the columns ``previous`` of the row
    before, NULL for the first one) and ``total`` (the sum of the whole-number column ``add`` up
    to the row, 0 without one). Equal NULL keys are one key. ``order`` should leave no ties, or
    tied rows take places in any order.
    """
    spark = df.sparkSession
    shared_work_dir(spark)
    carried = previous or keys[:1]
    summed = F.coalesce(F.col(add).cast("long"), F.lit(0)) if add else F.lit(0).cast("long")
    by = [*keys, *order]
    rows = df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn(_RANGE, F.spark_partition_id()).checkpoint()

    ends = rows.groupBy(_RANGE).agg(
        F.min(F.struct(*keys)).alias("first"),
        F.max(F.struct(*keys)).alias("last"),
        F.max_by(F.struct(*carried), F.struct(*by)).alias("row"),
    )
    in_last = rows.join(F.broadcast(ends.select(_RANGE, "last")), _RANGE).where(F.struct(*keys).eqNullSafe(F.col("last")))
    tails = in_last.groupBy(_RANGE).agg(F.count("*").alias("n"), F.sum(summed).alias("total"))
    # One row per range: what the key it ends with has so far goes on to the next one.
    before, n, total, row, starts = None, 0, 0, None, []
    for end in ends.join(tails, _RANGE).orderBy(_RANGE).collect():
        if before is not None and end["first"] == before:
            starts.append((end[_RANGE], before, n, total, row))
        goes_on = end["first"] == end["last"] == before
        n, total = end["n"] + (n if goes_on else 0), end["total"] + (total if goes_on else 0)
        before, row = end["last"], end["row"]
    schema = ends.select(_RANGE, F.col("last").alias("_key"), F.lit(0).cast("long").alias("_n"), F.lit(0).cast("long").alias("_total"), F.col("row").alias("_row")).schema
    start = spark.createDataFrame(starts, schema)

    in_range = Window.partitionBy(_RANGE, *keys).orderBy(*order)
    up_to_now = in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumns(
        {
            "place": F.row_number().over(in_range),
            "previous": F.lag(F.struct(*carried)).over(in_range),
            "total": F.sum(summed).over(up_to_now),
        }
    ).join(F.broadcast(start), _RANGE, "left")
    goes_on = F.coalesce(F.struct(*keys).eqNullSafe(F.col("_key")), F.lit(False)) & F.col("_n").isNotNull()
    return placed.select(
        *df.columns,
        (F.col("place") + F.when(goes_on, F.col("_n")).otherwise(0)).cast("long").alias("place"),
        F.when(goes_on & (F.col("place") == 1), F.col("_row")).otherwise(F.col("previous")).alias("previous"),
        (F.col("total") + F.when(goes_on, F.col("_total")).otherwise(0)).alias("total"),
    )


def medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``keys``, ``rows`` and the exact ``median`` of ``value`` (never NULL) for each key; of an
    even number of values, the mean of the middle two."""
    placed = in_sequence(df.select(*keys, value), keys, [value]).select(*keys, value, "place")
    sizes = df.groupBy(*keys).agg(F.count("*").alias("rows"))
    middle = F.col("place").isin(F.floor((F.col("rows") + 1) / 2), F.floor(F.col("rows") / 2) + 1)
    return placed.join(sizes, list(keys)).where(middle).groupBy(*keys).agg(
        F.first("rows").alias("rows"), F.avg(value).alias("median")
    )
