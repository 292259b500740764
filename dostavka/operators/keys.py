"""Dense surrogate keys (1, 2, 3, ... without gaps) in a given sort order, at scale.

A global ``row_number()`` window would move every row into one task, and
``monotonically_increasing_id`` alone leaves gaps. Instead:

1. range-partition the rows on the sort order and sort each partition, then checkpoint, so
   the sampled range bounds and the row positions are fixed for both passes below;
2. count rows per partition (one small aggregate, one row per partition) and turn the
   counts into starting offsets;
3. key = offset of the row's partition + its position inside the partition + start.

Rows never leave their partition after step 1, and only one number per partition is
combined, so the work is spread evenly whatever the table size. The sort order must be
total (add a unique column last) for the keys to be the same on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

from dostavka.sources.tables import shared_work_dir

_POSITION_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def _order(c: str | Column) -> Column:
    return F.col(c).asc_nulls_last() if isinstance(c, str) else c


def assign_keys(
    df: DataFrame,
    name: str,
    order_by: Sequence[str | Column],
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add column ``name`` numbering the rows ``start, start+1, ...`` in ``order_by`` order.

    String columns in ``order_by`` sort ascending with NULLs last; pass Columns for other
    orders. Text compares by Unicode code point (UTF-8 byte order).
    """
    spark = df.sparkSession
    shared_work_dir(spark)
    order = [_order(c) for c in order_by]
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    fixed = (
        df.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    )
    mask = (1 << _POSITION_BITS) - 1
    located = fixed.withColumn("_mid", F.monotonically_increasing_id()).withColumns(
        {
            "_part": F.shiftrightunsigned("_mid", _POSITION_BITS),
            "_pos": F.col("_mid").bitwiseAND(F.lit(mask)),
        }
    )
    # One row per non-empty partition: a size bound of the partition count.
    sizes = sorted(
        (r["_part"], r["n"]) for r in located.groupBy("_part").agg(F.count("*").alias("n")).collect()
    )
    offsets, running = [], start
    for part, n in sizes:
        offsets.append((part, running))
        running += n
    offset_df = spark.createDataFrame(
        offsets,
        T.StructType(
            [T.StructField("_part", T.LongType()), T.StructField("_offset", T.LongType())]
        ),
    )
    keyed = located.join(F.broadcast(offset_df), "_part").withColumn(
        name, (F.col("_offset") + F.col("_pos")).cast("long")
    )
    return keyed.drop("_mid", "_part", "_pos", "_offset")
