"""Bought-together analysis over order lines.

``co_occurring`` keeps the lines of orders that contain an anchor item, as a semi join on
the order key: no pairs are formed, and an order's lines are only matched against the
(deduplicated) set of anchor order ids.

``pair_counts`` counts, for every pair of products, the orders holding both. Lines are dealt
by order and product, repeated ones are dropped there, and each order's products are then
gathered into one sorted array. Pairs are read off that array, each product with those after
it, so no join is needed; they are counted with a partial (map-side) aggregate.

Lines are dealt before anything is aggregated, to as many tasks as ``lines_per_task`` asks
for: hash tables over a whole file split, or over a merged shuffle partition, would grow with
the table. Copies of a line meet in one task, which reads them all but keeps a single one.

An order with very many products has quadratically many pairs. Its array is therefore sent to
several tasks, each of which pairs ``slice_size`` of the products with all later ones: at most
``slice_size * n`` pairs of one order. Ordinary orders (one slice) are not repeated.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F


def co_occurring(lines: DataFrame, anchor_orders: DataFrame, order_key: str) -> DataFrame:
    """Lines of ``lines`` whose ``order_key`` is among ``anchor_orders``' keys."""
    return lines.join(anchor_orders.select(order_key), order_key, "left_semi")


SLICE_SIZE = 256  # products of one order that one task pairs with the later ones
LINES_PER_TASK = 2_000_000  # order lines held by one task, on average


def pair_counts(
    lines: DataFrame,
    order_key: str,
    item: str,
    left: str = "item_a",
    right: str = "item_b",
    slice_size: int = SLICE_SIZE,
    lines_per_task: int = LINES_PER_TASK,
) -> DataFrame:
    """``left, right, orders_together``: for each pair of different non-NULL items
    (``left < right``) the number of distinct orders containing both."""
    bought = lines.select(order_key, item).filter(
        F.col(order_key).isNotNull() & F.col(item).isNotNull()
    )
    cores = lines.sparkSession.sparkContext.defaultParallelism
    tasks = max(cores, math.ceil(lines.count() / lines_per_task))
    orders = (
        bought.repartition(tasks, order_key, item)
        .distinct()
        .repartition(tasks, order_key)
        .groupBy(order_key)
        .agg(F.sort_array(F.collect_list(item)).alias("_items"))
        .withColumn("_n", F.size("_items"))
        .filter(F.col("_n") > 1)
    )
    slices = orders.withColumn(
        "_start", F.explode(F.sequence(F.lit(1), F.col("_n") - 1, F.lit(slice_size)))
    ).repartition(tasks, order_key, "_start")
    firsts = slices.select(
        "_items",
        "_n",
        "_start",
        F.posexplode(F.slice("_items", F.col("_start"), F.lit(slice_size))).alias("_at", left),
    )
    later = F.slice("_items", F.col("_start") + F.col("_at") + 1, F.col("_n"))
    pairs = firsts.select(left, F.explode(later).alias(right))
    return pairs.groupBy(left, right).agg(F.count("*").alias("orders_together"))
