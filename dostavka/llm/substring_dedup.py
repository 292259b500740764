"""Remove passages that occur more than once, found by recompression.

Recompression parses each text by rules that only look at the symbols themselves. In each round
a symbol is a left or a right one by a hash of its name, and a left symbol joins a right one
after it into a new symbol, named by a hash of both. Names need no table: every task gives equal
pairs the same name. Equal symbols never join, so in a run of one word every word stays a
symbol of its own; its symbols share one name and are looked up once.

Where a window of ``w`` words occurs twice, each round can parse it differently only at its
edges, by one symbol there: after ``r`` rounds by ``e = 2**r - 1`` words at most. Both places
thus have a symbol that starts at the same offset up to ``e``, and from there the same symbols
over the next ``w - 2 * e`` words. So the names of these symbols, looked up over all documents,
reveal every repeat; the windows around them are then verified by 96-bit hashes of their words.

Documents are worked on in blocks. A block asks about each distinct name once, whatever the
number of copies in it, and the answer is one bit a question.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dostavka.llm.common import held, read

#: Odd bases of the polynomial hashes, modulo 2**64: of bytes, of words, and a second of words.
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95, 0xAF251AF3B0F025B5)
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit."""
    x = x ^ (x >> np.uint64(33))
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x *= np.uint64(factor)
        x ^= x >> np.uint64(33)
    return x


def powers(base: int, n: int) -> np.ndarray:
    """At least the first ``n`` powers of ``base``."""
    known = held("powers", dict)
    if len(known.get(base, ())) < n:
        factors = np.full(n + 1, base, np.uint64)
        factors[0] = 1
        known[base] = np.multiply.accumulate(factors)
    return known[base]


class Rolling:
    """Hashes of any stretches of an array, from its running sums."""

    def __init__(self, values: np.ndarray, base: int):
        self.size = 1 << max(10, int(len(values)).bit_length())
        self.powers = powers(base, self.size)
        self.unit = np.uint64(pow(base, -self.size, 1 << 64))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[: len(values)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        back = self.powers[self.size - start] * self.unit  # the base to the power of -start
        return mix((self.sums[end] - self.sums[start]) * back)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and how many words each text has."""
    hashes, counts, i = [np.zeros(0, np.uint64)], [], 0
    while i < len(texts):
        part, size = [], 0
        while i < len(texts) and (not part or size + len(texts[i]) < 1 << 20):
            part.append(texts[i])
            size += len(texts[i]) + 1
            i += 1
        data = np.frombuffer(b" ".join(part) + b" ", np.uint8)
        edges = np.flatnonzero(np.diff(SPACE[data], prepend=True))
        starts, ends = edges[::2], edges[1::2]
        hashes.append(Rolling(data.astype(np.uint64) + np.uint64(1), BASES[0]).of(starts, ends))
        limits = np.cumsum([len(t) + 1 for t in part])
        counts.append(np.diff(np.searchsorted(starts, limits), prepend=0))
    return np.concatenate(hashes), np.concatenate([*counts, np.zeros(0, np.int64)]).astype(np.int64)


def parse(words: np.ndarray, firsts: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of the symbols after ``rounds`` of recompression, and where they start. ``firsts``
    marks each document's first word, before which nothing is joined."""
    names, at, first = words, np.arange(len(words), dtype=np.int32 if len(words) < 1 << 30 else np.int64), firsts
    for step in range(rounds):
        right = mix(names + np.uint64(step + 1)) >> np.uint64(63) == 1
        joined = np.flatnonzero(~right[:-1] & right[1:] & ~first[1:])
        names = names.copy()
        names[joined] = mix(names[joined] * np.uint64(BASES[1]) + names[joined + 1])
        stays = np.ones(len(names), bool)
        stays[joined + 1] = False
        names, at, first = names[stays], at[stays], first[stays]
    return names, at


class Questions:
    """The distinct hashes of a block: which of them occur elsewhere too?"""

    def __init__(self, hashes: np.ndarray, more: np.ndarray, buckets: int):
        self.distinct, one, self.of, times = np.unique(
            hashes, return_index=True, return_inverse=True, return_counts=True
        )
        self.here, self.more = times > 1, more[one] if len(more) else more
        edges = [(b << 64) // buckets for b in range(1, buckets)]
        self.cuts = [0, *np.searchsorted(self.distinct, np.array(edges, np.uint64)).tolist(), len(self.distinct)]

    def rows(self, block: int) -> pa.Table:
        asked = [(b, i, j) for b, (i, j) in enumerate(zip(self.cuts, self.cuts[1:])) if j > i]
        return pa.table(
            {
                "bucket": pa.array([b for b, _, _ in asked], pa.int32()),
                "block": pa.array([block] * len(asked), pa.int64()),
                "hashes": pa.array([self.distinct[i:j].tobytes() for _, i, j in asked], pa.binary()),
                "more": pa.array([self.more[i:j].tobytes() for _, i, j in asked], pa.binary()),
            }
        )

    def repeated(self, answers: dict[int, bytes]) -> np.ndarray:
        """For each hash given, whether it occurs twice in the block or in another one."""
        there = self.here.copy()
        for bucket, bits in answers.items():
            i, j = self.cuts[bucket], self.cuts[bucket + 1]
            there[i:j] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=j - i).astype(bool)
        return there[self.of]


def answer(asked: pa.Table, step: int) -> pa.Table:
    """One bit for each hash of a bucket: whether another block asks about it too."""
    hashes = [np.frombuffer(x, np.uint64) for x in asked["hashes"].to_pylist()]
    more = [np.frombuffer(x, np.uint32) for x in asked["more"].to_pylist()]
    sizes, every, extra = [len(h) for h in hashes], np.concatenate(hashes), np.concatenate(more)
    order = np.lexsort((extra, every)) if len(extra) else np.argsort(every, kind="stable")
    same = every[order][1:] == every[order][:-1]
    if len(extra):
        same &= extra[order][1:] == extra[order][:-1]
    found = np.zeros(len(every), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    ends = np.cumsum(sizes)
    return pa.table(
        {
            "block": asked["block"],
            "step": pa.array([step] * len(sizes), pa.int32()),
            "bucket": asked["bucket"],
            "bits": pa.array([np.packbits(found[e - n : e]).tobytes() for e, n in zip(ends, sizes)], pa.binary()),
        }
    )


class Block:
    """The words of some documents, and what is asked about them."""

    def __init__(self, texts: list[bytes], window: int, buckets: int):
        self.window, self.buckets = window, buckets
        rounds = 0
        while 3 * 2 ** (rounds + 1) - 2 <= window:  # what both places share holds a whole symbol
            rounds += 1
        self.reach = 2**rounds - 1
        words, self.counts = word_hashes(texts)
        self.ends = np.cumsum(self.counts)
        # In nearly all blocks 32 bits hold a word's place.
        place = np.int32 if len(words) < 1 << 30 else np.int64
        self.begin = np.repeat((self.ends - self.counts).astype(place), self.counts)
        self.end = np.repeat(self.ends.astype(place), self.counts)
        self.words = words
        names, at = parse(words, self.begin == np.arange(len(words)), rounds)
        symbol_ends = np.append(at[1:], len(words))
        inside = np.flatnonzero(at + window - self.reach <= self.end[at])
        self.at = at[inside]
        shared = np.searchsorted(symbol_ends, self.at + window - 2 * self.reach, side="right")
        self.symbols = Questions(Rolling(names, BASES[1]).of(inside, shared), np.zeros(0, np.uint32), buckets)

    def windows(self, answers: dict[int, bytes]) -> tuple[np.ndarray, Questions]:
        """Starts of the windows that hold repeated symbols, and their hashes."""
        at = self.at[self.symbols.repeated(answers)]
        change = np.zeros(len(self.words) + 1, np.int32)
        np.add.at(change, np.maximum(at - self.reach, self.begin[at]), 1)
        np.add.at(change, at + 1, -1)
        start = np.flatnonzero(np.cumsum(change[:-1], dtype=np.int32) > 0)
        start = start[start + self.window <= self.end[start]]
        more = Rolling(self.words, BASES[2]).of(start, start + self.window) >> np.uint64(32)
        hashes = Rolling(self.words, BASES[1]).of(start, start + self.window)
        return start, Questions(hashes, more.astype(np.uint32), self.buckets)

    def removed(self, symbols: dict[int, bytes], windows: dict[int, bytes]) -> np.ndarray:
        """Marks the words that a repeated window covers."""
        start, asked = self.windows(symbols)
        start = start[asked.repeated(windows)]
        change = np.zeros(len(self.words) + 1, np.int32)
        change[start] += 1
        np.add.at(change, start + self.window, -1)
        return np.cumsum(change[:-1], dtype=np.int32) > 0


def block_of(docs: pa.Table, window: int, buckets: int) -> Block:
    return Block([t or b"" for t in docs["__text"].to_pylist()], window, buckets)


def answers_of(replies: pa.Table, step: int) -> dict[int, bytes]:
    rows = zip(*(replies[c].to_pylist() for c in ("step", "bucket", "bits")))
    return {bucket: bits for s, bucket, bits in rows if s == step}


def ask_symbols(key, docs: pa.Table, window: int, buckets: int) -> pa.Table:
    return block_of(docs, window, buckets).symbols.rows(key[0].as_py())


def ask_windows(key, docs: pa.Table, replies: pa.Table, window: int, buckets: int) -> pa.Table:
    if not docs.num_rows:
        docs = docs.slice(0, 0)
    return block_of(docs, window, buckets).windows(answers_of(replies, 0))[1].rows(key[0].as_py())


def cut(key, docs: pa.Table, replies: pa.Table, window: int, buckets: int, with_text: bool) -> pa.Table:
    block = block_of(docs, window, buckets)
    gone = block.removed(answers_of(replies, 0), answers_of(replies, 1))
    removed, digests, texts = [], [], []
    for text, end, n in zip(docs["__text"].to_pylist(), block.ends.tolist(), block.counts.tolist()):
        out = gone[end - n : end]
        removed.append(int(out.sum()))
        words = (text or b"").split()
        kept = b" ".join(compress(words, (~out).tolist()) if removed[-1] else words)
        digests.append(hashlib.sha256(kept).hexdigest())
        if with_text:
            texts.append(kept if removed[-1] else text)
    made = {"n_words": pa.array(block.counts), "n_removed": pa.array(removed, pa.int64()), "kept_sha256": pa.array(digests, pa.string())}
    if with_text:
        made["kept_text"] = pa.array(texts, pa.binary()).cast(pa.string())
    names = docs.column_names[1:-1]
    return pa.table([*(docs[c] for c in names), *made.values()], names=[*names, *made])


def remove_repeats(
    docs: DataFrame,
    window: int = 35,
    keep: list[str] | None = None,
    with_text: bool = True,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Columns ``keep`` (by default doc_id) of every row, n_words, n_removed, kept_sha256 and,
    with ``with_text``, kept_text.

    A word goes if a window of ``window`` words covers it whose words also start anywhere else,
    in the same document too. ``kept_text`` is the text itself where nothing goes, else the rest
    of its words joined by spaces; kept_sha256 is always of the joined words. Null and empty
    texts have no words; a null text stays null. Repeated rows count as copies, of which none is
    spared. A name in ``keep`` must not be one of the new columns.
    """
    keep = ["doc_id"] if keep is None else keep
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // block_bytes + 1
    options = {"window": window, "buckets": parts}
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts))
    blocks = docs.select(block.alias("__block"), *keep, F.col("text").cast("binary").alias("__text"))
    asked = "bucket int, block long, hashes binary, more binary"
    replied = "block long, step int, bucket int, bits binary"

    def replies(questions: DataFrame, step: int) -> DataFrame:
        def bits(asked: pa.Table) -> pa.Table:
            return answer(asked, step)

        return questions.groupBy("bucket").applyInArrow(bits, replied)

    def with_replies(function, found: DataFrame, schema, **more) -> DataFrame:
        def both(key, left, right):
            return function(key, left, right, **options, **more)

        return blocks.groupBy("__block").cogroup(found.groupBy("block")).applyInArrow(both, schema)

    def first(key, table):
        return ask_symbols(key, table, **options)

    symbols = replies(blocks.groupBy("__block").applyInArrow(first, asked), 0)
    windows = replies(with_replies(ask_windows, symbols, asked), 1)
    new = "n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text
    schema = StructType([*(docs.schema[c] for c in keep), *StructType.fromDDL(new).fields])
    return with_replies(cut, symbols.union(windows), schema, with_text=with_text)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats, and a digest of what is left."""
    return remove_repeats(read(spark, folder, "documents"), window=35, with_text=False)
