"""Connected components of links, without ever gathering a component in one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dostavka.sources.tables import shared_work_dir


#: Tasks over which the links of a node are dealt if it has more than one in ``SHARES`` of them.
SHARES = 128


def with_lowest(edges: DataFrame, key: str, n: int, lowest: DataFrame) -> DataFrame:
    """Up to ``n`` ``edges`` with the ``low`` of their node ``key``, null where ``lowest`` has none.

    Fewer than ``SHARES`` nodes can have over one in ``SHARES`` of the edges. They are known to
    every task, and so the links of a star's centre never gather in one.
    """
    hubs = edges.groupBy(F.col(key).alias("hub")).count().where(F.col("count") * SHARES > n).select("hub")
    hubs = F.broadcast(hubs)
    other = "a" if key == "b" else "b"
    share = F.when(F.col("hub").isNull(), 0).otherwise(F.pmod(F.xxhash64(other), F.lit(SHARES)))
    dealt = edges.join(hubs, F.col(key) == F.col("hub"), "left").select("a", "b", share.cast("int").alias("share"))
    last = F.when(F.col("hub").isNull(), 0).otherwise(SHARES - 1)
    shares = F.explode(F.sequence(F.lit(0), last)).alias("share")
    known = lowest.join(hubs, F.col("node") == F.col("hub"), "left").select(F.col("node").alias(key), "low", shares)
    return dealt.join(known, [key, "share"], "left").select("a", "b", "low")


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node in ``links`` (columns a and b).

    Alternates two steps until nothing changes: each node links its larger neighbours to the
    smallest one, then its smaller neighbours. Both need only the smallest neighbour of a node,
    which tasks combine before the shuffle. Ends as stars around the smallest nodes, after about log(n)
    rounds; each is a checkpoint in the shared folder.
    """
    shared_work_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = edges.distinct().checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        lowest = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        larger = with_lowest(edges, "b", state[0], lowest).select("a", F.coalesce("low", "b").alias("b"))
        lowest = larger.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        smaller = with_lowest(larger, "a", state[0], lowest).where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = smaller.union(lowest).distinct().checkpoint()


class Forest:
    """Components among numbered rows of one task, fed with arrays of links."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (above := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = above

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Rows that aren't the first of their component, and the first ones."""
        rows = np.flatnonzero(self.root != np.arange(len(self.root)))
        return rows, self.root[rows]
