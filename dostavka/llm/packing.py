"""Pack documents into training sequences by conflict-constrained best fit.

Bins are ordered by the room left in them. A document goes into the tightest bin that takes it
and that holds nothing of the same source or the same group of near copies: each bin carries a
bitmap of its sources and one of its duplicate clusters, and the search moves on to the next
larger room until a bin is compatible.

Near copies are found by MinHash: all runs of RUN tokens in a text are hashed onto BAND rings, and a
key is made of the first run after a given point on each ring. Texts that share one of their KEYS
keys are near copies. Of long texts with four fifths of their runs in common, about one pair in
7,000 shares no key.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dostavka.llm.common import map_texts, read, stored, tokenizer_file
from dostavka.llm.components import Forest
from dostavka.llm.token_store import encoder

RUN, BAND, KEYS = 5, 8, 48
_random = np.random.RandomState(7)
RUN_FACTORS = _random.randint(1 << 62, size=RUN, dtype=np.uint64) * 2 + 1
RING_FACTORS = _random.randint(1 << 31, size=(BAND, 1), dtype=np.uint32) * 2 + 1
RINGS = np.arange(BAND, dtype=np.uint64)[:, None] << 32
POINTS = RINGS + _random.randint(1 << 32, size=(BAND, KEYS), dtype=np.uint64)
KEY_FACTORS = _random.randint(1 << 62, size=(BAND, 1), dtype=np.uint64) * 2 + 1


class Bins:
    """Open bins by the room left in them, and best fit among the compatible ones."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open = 0  # bit r: some bin has room for r tokens
        self.by_room: list[dict[int, list[int]]] = [{} for _ in range(capacity + 1)]
        self.clusters: list[int] = []

    def take(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Put a piece of ``size`` into the tightest compatible bin, or else a new one. Returns
        the bin and where in it the piece starts. ``source`` and ``cluster`` are single bits,
        or 0 for none."""
        room = size
        while above := self.open >> room:
            room += (above & -above).bit_length() - 1
            for sources, bins in self.by_room[room].items():
                if sources & source:
                    continue
                at = next((i for i in range(len(bins) - 1, -1, -1) if not self.clusters[bins[i]] & cluster), None)
                if at is not None:
                    chosen = bins.pop(at)
                    if not bins:
                        del self.by_room[room][sources]
                        if not self.by_room[room]:
                            self.open ^= 1 << room
                    return self.put(chosen, room, size, sources | source, cluster)
            room += 1
        self.clusters.append(0)
        return self.put(len(self.clusters) - 1, self.capacity, size, source, cluster)

    def put(self, chosen: int, room: int, size: int, sources: int, cluster: int) -> tuple[int, int]:
        self.clusters[chosen] |= cluster
        if room > size:
            self.by_room[room - size].setdefault(sources, []).append(chosen)
            self.open |= 1 << (room - size)
        return chosen, self.capacity - room


def bits(values: list) -> list[int]:
    """A bit for each value that occurs more than once; 0 for the others and for null, which
    conflict with nothing."""
    times = Counter(v for v in values if v is not None)
    bit = {v: 1 << i for i, v in enumerate(v for v, n in times.items() if n > 1)}
    return [bit.get(v, 0) for v in values]


def copy_keys(ids: np.ndarray) -> bytes | None:
    """KEYS 64-bit keys of a text's token ids; None if it has no token."""
    if not len(ids):
        return None
    ids = np.pad(ids.astype(np.uint64), (0, max(0, RUN - len(ids))))
    n = len(ids) - RUN + 1
    runs = sum(ids[i : i + n] * factor for i, factor in enumerate(RUN_FACTORS))
    runs = (((runs ^ (runs >> 32)) * RUN_FACTORS[0]) >> 32).astype(np.uint32)
    rings = runs * RING_FACTORS
    rings.sort(axis=1)
    after = np.searchsorted((rings + RINGS).ravel(), POINTS) - np.arange(BAND)[:, None] * n
    first = np.take_along_axis(rings, after % n, axis=1)
    return (first * KEY_FACTORS).sum(0, dtype=np.uint64).tobytes()


def near_copies(keys: list[bytes | None]) -> list[int | None]:
    """A number for each text, the same for those that shared keys connect; None for None."""
    rows = [i for i, k in enumerate(keys) if k is not None]
    table = np.frombuffer(b"".join([keys[i] for i in rows]), np.uint64).reshape(-1, KEYS)
    forest = Forest(len(rows))
    for column in table.T:
        _, first, which = np.unique(column, return_index=True, return_inverse=True)
        forest.link(np.arange(len(rows)), first[which])
    out: list[int | None] = [None] * len(keys)
    for i, root in zip(rows, forest.root.tolist()):
        out[i] = root
    return out


def pack(docs: DataFrame, capacity: int = 2048, group_rows: int = 20_000) -> DataFrame:
    """Sequences of at most ``capacity`` tokens from ``docs`` (doc_id, source, cluster: the
    ``copy_keys``, n_tokens).

    Returns a row for each piece: doc_id, first_token and n_tokens (what part of the document it
    is), bin, and offset (where in the bin it starts). Documents longer than ``capacity`` are cut
    into full bins and a rest. All tokens are placed, none twice; documents without a token give
    no row. Pieces are dealt at random into groups of about ``group_rows`` that are packed on
    their own, so a common source or cluster spreads over all of them. Only pieces of one group can
    meet in a bin, so near copies are looked for within each group.
    """
    n_pieces = docs.agg(F.sum(F.ceil(F.col("n_tokens") / capacity))).first()[0] or 0
    groups = int(n_pieces) // group_rows + 1
    starts = F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(capacity).cast("long"))
    pieces = (
        docs.where("n_tokens > 0")
        .select("doc_id", "source", "cluster", "n_tokens", F.explode(starts).alias("first_token"))
        .select(
            F.pmod(F.xxhash64("doc_id", "cluster", "first_token"), F.lit(groups)).alias("group"),
            "doc_id",
            F.col("source").cast("string").alias("source"),
            "cluster",
            "first_token",
            F.least(F.col("n_tokens") - F.col("first_token"), F.lit(capacity)).alias("n_tokens"),
        )
    )

    def best_fit(key, rows):
        order = [("n_tokens", "descending"), ("doc_id", "ascending"), ("first_token", "ascending")]
        rows, bins = rows.sort_by(order), Bins(capacity)
        clusters = near_copies(rows["cluster"].to_pylist())
        asked = zip(rows["n_tokens"].to_pylist(), bits(rows["source"].to_pylist()), bits(clusters))
        placed = [bins.take(*piece) for piece in asked]
        first = key[0].as_py() << 32
        return rows.select(["doc_id", "first_token", "n_tokens"]).append_column(
            "bin", pa.array([first + b for b, _ in placed], pa.int64())
        ).append_column("offset", pa.array([o for _, o in placed], pa.int64()))

    return pieces.groupBy("group").applyInArrow(
        best_fit, "doc_id long, first_token long, n_tokens long, bin long, offset long"
    )


def measured(docs: DataFrame, tokenizer_path: str, end_id: int | None = None) -> DataFrame:
    """doc_id, source, n_tokens (with one that ends the document) and cluster: the keys that
    near copies share. Null texts count as empty. With an ``end_id``, also the tokens, which it
    ends."""

    def make():
        coder = encoder(tokenizer_path)

        def columns(texts: list[bytes | None]) -> dict[str, list]:
            encoded = [coder.encode(t or b"") for t in texts]
            made = {"n_tokens": [len(e) // 4 + 1 for e in encoded]}
            made["cluster"] = [copy_keys(np.frombuffer(e, "<i4")) for e in encoded]
            if end_id is not None:
                # One buffer holds the tokens of all texts.
                end = np.array([end_id], "<i4").tobytes()
                flat = np.frombuffer(end.join([*encoded, b""]), "<i4")
                ends = np.cumsum([0, *made["n_tokens"]]).astype(np.int32)
                made["tokens"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
            return made

        return columns

    schema = "n_tokens long, cluster binary" + ("" if end_id is None else ", tokens array<int>")
    return map_texts(docs, schema, make, ["doc_id", "source"])


def pack_texts(docs: DataFrame, tokenizers: str | None = None, capacity: int = 2048) -> DataFrame:
    """``pack`` for documents with a text: counts tokens and finds copies first."""
    sizes = measured(docs, tokenizer_file("word_bpe_49k.json", tokenizers))
    return pack(stored(sizes, "token-counts"), capacity)


def pack_tokens(
    docs: DataFrame, tokenizers: str | None = None, capacity: int = 2048, end_id: int = 2
) -> DataFrame:
    """``pack_texts`` with the token ids of each piece (tokens), so that the sequences can be
    read without the texts: the pieces of a bin in the order of their offsets. ``end_id`` ends
    each document."""
    made = measured(docs, tokenizer_file("word_bpe_49k.json", tokenizers), end_id)
    # Several documents can have the same id or none, so pieces are matched by a number of their own.
    rows = stored(made.withColumn("row", F.monotonically_increasing_id()), "tokens")
    placed = pack(rows.select(F.col("row").alias("doc_id"), "source", "cluster", "n_tokens"), capacity)
    starts = F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(capacity).cast("long"))
    cut = F.transform(starts, lambda first: F.slice("tokens", first.cast("int") + 1, F.lit(capacity)))
    pieces = rows.select("row", "doc_id", F.posexplode(cut).alias("piece", "tokens")).select(
        "row", "doc_id", (F.col("piece").cast("long") * capacity).alias("first_token"), "tokens"
    )
    return pieces.join(placed.withColumnRenamed("doc_id", "row"), ["row", "first_token"]).select(
        "doc_id", "first_token", "n_tokens", "bin", "offset", "tokens"
    )


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_texts(read(spark, folder, "documents"))
