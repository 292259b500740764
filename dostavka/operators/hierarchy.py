"""Walking parent links (employee -> manager) to any depth with pointer jumping.

Each node keeps an ancestor pointer and the number of links it spans. Every round replaces
the pointer by the pointer's own pointer, so the span doubles: a chain of length L is
resolved in about log2(L) rounds, each a single join of the table with itself. Nodes whose
span exceeds the number of nodes cannot reach a root and are on or below a cycle. The state
is checkpointed after each round to keep the plan short; only one count per round reaches
the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from dostavka.sources.tables import shared_work_dir


def chain_top(
    nodes: DataFrame,
    node: str,
    parent: str,
    stop_at: DataFrame | None = None,
) -> DataFrame:
    """For each row of ``nodes`` (unique ``node`` ids), follow ``parent`` links while they
    name an existing node, stopping early at nodes listed in ``stop_at`` (one column of
    node ids).

    Returns ``node, top, levels``: ``top`` is the last node reached (a node whose parent is
    NULL or dangling, or a stop node) and ``levels`` the number of links followed. Nodes
    whose chain runs into a cycle get NULL for both.
    """
    spark = nodes.sparkSession
    shared_work_dir(spark)
    edges = nodes.select(F.col(node).alias("n"), F.col(parent).alias("p"))
    existing = edges.select(F.col("n").alias("p"))
    resolved = edges.join(existing.withColumn("_exists", F.lit(True)), "p", "left")
    is_root = F.col("_exists").isNull()
    if stop_at is not None:
        stops = stop_at.select(F.col(stop_at.columns[0]).alias("n")).distinct()
        resolved = resolved.join(stops.withColumn("_stop", F.lit(True)), "n", "left")
        is_root = is_root | F.col("_stop").isNotNull()
    state = resolved.select(
        "n",
        F.when(is_root, F.col("n")).otherwise(F.col("p")).alias("anc"),
        F.when(is_root, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("d"),
        is_root.alias("done"),
    ).checkpoint(eager=True)

    total = state.count()
    limit = total  # a chain longer than the number of nodes repeats a node
    while state.filter(~F.col("done") & (F.col("d") <= limit)).limit(1).count() > 0:
        hop = state.select(
            F.col("n").alias("anc"),
            F.col("anc").alias("anc2"),
            F.col("d").alias("d2"),
            F.col("done").alias("done2"),
        )
        # Only nodes still on their way are joined; most end at few tops, which would be hot keys.
        moving = ~F.col("done") & (F.col("d") <= limit)
        moved = state.filter(moving).join(hop, "anc").select(
            "n", F.col("anc2").alias("anc"), (F.col("d") + F.col("d2")).alias("d"), F.col("done2").alias("done")
        )
        state = moved.union(state.filter(~moving)).checkpoint(eager=True)

    return state.select(
        F.col("n").alias(node),
        F.when(F.col("done"), F.col("anc")).alias("top"),
        F.when(F.col("done"), F.col("d")).cast("int").alias("levels"),
    )


def cycle_names(links: DataFrame) -> DataFrame:
    """The nodes on cycles of ``links`` (n, p), each node with one parent at most, as ``n, cycle``:
    ``cycle`` is the smallest node of the same cycle."""
    shared_work_dir(links.sparkSession)
    state = links.select("n", F.col("p").alias("anc"), F.least("n", "p").alias("cycle")).checkpoint()
    reach, before, left = 1, None, state.count()
    # Nodes below a top drop out as soon as their pointer passes it. Once none does, all that are
    # left lead into cycles, and pointers that span as many links as there are nodes end on them.
    while left and (left != before or reach < left):
        hop = state.select(F.col("n").alias("anc"), F.col("anc").alias("next"), F.col("cycle").alias("least"))
        state = state.join(hop, "anc").select(
            "n", F.col("next").alias("anc"), F.least("cycle", "least").alias("cycle")
        )
        state = state.checkpoint()
        reach, before, left = 2 * reach, left, state.count()
    on_cycle = state.select(F.col("anc").alias("n")).distinct()
    return state.join(on_cycle, "n", "left_semi").select("n", "cycle")


def totals_below(nodes: DataFrame, node: str, parent: str, values: Sequence[str]) -> DataFrame:
    """For each row of ``nodes`` (unique ``node`` ids), the sums of ``values`` over the node and
    all nodes below it at any depth. Nodes of one cycle are below each other and count once.

    Every round adds to each node the sums of those nodes whose pointer names it, then doubles
    the pointers' span, so no pairs of nodes and ancestors are ever formed.
    """
    rows = nodes.select(F.col(node).alias("n"), F.col(parent).alias("p"), *values)
    existing = rows.select(F.col("n").alias("p"))
    cycles = cycle_names(rows.select("n", "p").join(existing, "p", "left_semi"))
    rows = rows.join(cycles, "n", "left").withColumn("root", F.coalesce("cycle", "n")).checkpoint()
    # Each cycle becomes one node without a parent.
    above = rows.select(F.col("n").alias("p"), F.col("root").alias("anc"))
    parents = rows.where("cycle IS NULL").join(above, "p").select(F.col("n").alias("root"), "anc")
    sums = rows.groupBy("root").agg(*[F.sum(v).alias(v) for v in values])
    state = sums.join(parents, "root", "left").checkpoint()
    while state.where("anc IS NOT NULL").limit(1).count():
        moving = state.where("anc IS NOT NULL")
        below = moving.groupBy(F.col("anc").alias("root")).agg(*[F.sum(v).alias(f"{v}_below") for v in values])
        hop = state.where("anc IS NOT NULL").select(F.col("root").alias("anc"), F.col("anc").alias("next"))
        moved = moving.join(hop, "anc").select("root", F.col("next").alias("anc"))
        state = (
            state.drop("anc")
            .join(below, "root", "left")
            .join(moved, "root", "left")
            .select("root", *[(F.col(v) + F.coalesce(f"{v}_below", F.lit(0))).alias(v) for v in values], "anc")
            .checkpoint()
        )
    return rows.select(F.col("n").alias(node), "root").join(state.drop("anc"), "root").drop("root")
