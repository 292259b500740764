"""Near-duplicate texts by SimHash fingerprints, joined through per-segment bit counts.

A fingerprint maps to the counts of set bits in its 32 two-bit segments. Two fingerprints
differ in at least as many bits as their counts differ in total (Manhattan distance), so only
points close to each other can link. The counts are cut into ``max_bits + g`` groups: points
within ``max_bits`` agree on ``g`` whole groups at least, which makes every choice of ``g``
groups a grid whose cells are joined. More fingerprints get a larger ``g``, so cells stay small.
Within a cell, a range join on the sum of all counts and then the Manhattan distance itself
bound the distance from below, and what is left is verified on the fingerprints themselves.

Counts are written in unary, two bits each (0, 1 and 2 as 00, 01 and 11). The Manhattan distance
of two points is then the number of bits in which their codes differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dostavka.llm.common import map_texts, read, stored
from dostavka.llm.components import Forest, components

LOW_BITS = 0x5555555555555555
#: Tasks over which the fingerprints of one component are dealt.
SHARES = 32
shingle_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: bytes | None, words_each: int = 4) -> int:
    """SimHash of a text's word shingles, repeats included, as a signed 64-bit integer."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= words_each:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*[words[i:] for i in range(words_each)]))
    hashes = np.fromiter(map(shingle_hash, shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words_each: int = 4) -> DataFrame:
    """doc_id and fingerprint (long) of every row, without a shuffle."""
    return map_texts(
        docs,
        "fingerprint long",
        lambda: lambda texts: {"fingerprint": [fingerprint(t, words_each) for t in texts]},
    )


def groups_to_agree(n: int) -> int:
    """How many groups a cell fixes for ``n`` fingerprints. A cell fixes about 1.5 bits for each of
    its segments; another group is added until chance leaves few fingerprints in a cell."""
    agree = 2
    while agree < 5 and n > 1 << (8 * agree + 6):
        agree += 1
    return agree


def grid_masks(max_bits: int, agree: int = 2) -> list[int]:
    """The bits of every ``agree`` of ``max_bits + agree`` groups of segments, as signed integers."""
    parts = np.array_split(np.arange(32), max_bits + agree)
    groups = [sum(3 << (2 * int(s)) for s in part) for part in parts]
    masks = [sum(chosen) for chosen in combinations(groups, agree)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """Set bits of each two-bit segment, in unary."""
    bits, low = prints.view(np.uint64), np.uint64(LOW_BITS)
    high = bits >> np.uint64(1)
    return ((bits | high) & low) | ((bits & high & low) << np.uint64(1))


def cell_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within cells, from rows sorted by cell and by bit count: for each set of linked
    fingerprints in a cell one link less than it has members, never all pairs."""
    rest = np.zeros((4, 0), np.int64)

    def joined(grid, cell, ones, prints) -> pa.RecordBatch:
        forest, left, step = Forest(len(prints)), np.arange(len(prints)), 0
        counts = segment_counts(prints)
        while len(left):
            step += 1
            left = left[left + step < len(prints)]
            right = left + step
            near = (grid[left] == grid[right]) & (cell[left] == cell[right])
            near &= ones[right] - ones[left] <= max_bits
            left, right = left[near], right[near]
            close = np.bitwise_count(counts[left] ^ counts[right]) <= max_bits
            nearest, other = left[close], right[close]
            same = np.bitwise_count((prints[nearest] ^ prints[other]).view(np.uint64)) <= max_bits
            forest.link(nearest[same], other[same])
        a, b = forest.edges()
        return pa.RecordBatch.from_arrays([pa.array(prints[a]), pa.array(prints[b])], names=["a", "b"])

    for batch in batches:
        rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
        rows = np.concatenate([rest, rows], axis=1)
        if rows.shape[1]:
            last = np.flatnonzero((rows[0] != rows[0, -1]) | (rows[1] != rows[1, -1]))
            cut = last[-1] + 1 if len(last) else 0
            rest = rows[:, cut:]
            yield joined(*rows[:, :cut])
    yield joined(*rest)


def fingerprint_links(prints: DataFrame, max_bits: int = 4, agree: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct ``prints`` differing in ``max_bits`` or fewer.
    ``agree`` changes the size of the cells, never the result."""
    bits, high, low = F.col("fingerprint"), F.shiftrightunsigned("fingerprint", 1), F.lit(LOW_BITS)
    counts = bits.bitwiseOR(high).bitwiseAND(low).bitwiseOR(F.shiftleft(bits.bitwiseAND(high).bitwiseAND(low), 1))
    grids = F.array(
        *[
            F.struct(F.lit(i).alias("grid"), F.col("counts").bitwiseAND(F.lit(m)).alias("cell"))
            for i, m in enumerate(grid_masks(max_bits, agree))
        ]
    )
    return (
        prints.select("fingerprint", counts.alias("counts"), F.bit_count("fingerprint").alias("ones"))
        .select("fingerprint", "ones", F.inline(grids))
        .repartition("grid", "cell")
        .sortWithinPartitions("grid", "cell", "ones")
        .select("grid", "cell", "ones", "fingerprint")
        .mapInArrow(partial(cell_links, max_bits=max_bits), "a long, b long")
    )


def near_duplicates(docs: DataFrame, words_each: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every row of ``docs``.

    Documents whose fingerprints differ in ``max_bits`` or fewer link; component_id is the
    smallest doc_id that links reach. Null and empty texts have fingerprint zero and link like
    any other. Null ids take part and get a component, but never name one unless a component
    has no other. Equal fingerprints are merged before the join, so copies cost nothing.
    """
    marked = stored(fingerprints(docs, words_each), "fingerprints")
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    links = fingerprint_links(classes.select("fingerprint"), max_bits, groups_to_agree(marked.count()))
    found = components(links)
    rooted = classes.join(found, classes.fingerprint == found.node, "left")
    alone = rooted.where("component IS NULL").select("fingerprint", F.col("first").alias("component_id"))
    # A component may have very many fingerprints: they are dealt over SHARES copies of its name.
    linked = rooted.where("component IS NOT NULL").withColumn("share", F.pmod(F.xxhash64("fingerprint"), F.lit(SHARES)))
    shares = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))).alias("share")
    named = linked.groupBy("component").agg(F.min("first").alias("component_id")).select("*", shares)
    together = linked.join(named, ["component", "share"]).select("fingerprint", "component_id")
    return marked.join(alone.union(together), "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate component of every document."""
    found = near_duplicates(read(spark, folder, "documents"), words_each=4, max_bits=4)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
