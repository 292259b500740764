"""Which tokens of two tokenizers stand for the same bytes, counted over a whole corpus.

Two tokens link where their bytes in a text overlap. For each pair of linked ids there is an
inverted list of documents, kept as compressed bitmaps: documents are numbered within blocks,
and of a block's bitmap only the 64-bit words with a bit in them are stored. One plane has the
documents that hold the pair at all, and further planes the binary digits of how often it occurs
beyond once. Bitmaps of different blocks hold different documents, so their union is simply all
of them, and counting bits gives a pair's documents and links. The same lists then bring a pair's
count back to the documents that hold it.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dostavka.llm.common import byte_slices, held, read, stored, tokenizer_file

#: White space other than space and line feed; one of the tokenizers may join it to letters.
OTHER_SPACE = re.compile(r"[^\S \n]").search
#: A run of white space with what follows it: no token of either tokenizer goes beyond.
UNITS = re.compile(r"[ \n]*[^ \n]+|[ \n]+").findall
#: Where the plane stands in a bitmap word's key; below it is the word's place in the block.
PLANE_BITS = 20
#: Up to this many pairs (of 30 bytes each) are sent to every task, more are joined by a shuffle.
MOST_BROADCAST = 1_000_000


class TokenPairs:
    """Encodes text with a byte-level and a sentencepiece tokenizer and links their tokens.

    Each distinct unit of text is encoded once and known by a number afterwards.
    """

    def __init__(self, byte_level: str, pieces: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces)
        # Byte-level vocabularies write visible Latin-1 characters as themselves and the other
        # bytes as the characters from 256 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in visible]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}
        self.a_bytes = {
            i: bytes(map(byte_of.get, t)) if set(t) <= byte_of.keys() else t.encode()
            for t, i in self.a.get_vocab().items()
        }
        self.b_size = self.b.get_piece_size()
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(i)[3:5], 16)])
            if self.b.is_byte(i)
            else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.b_size)
        ]
        self.letter = self.b.encode("a")
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str | None] = []
        self.counts = array("q")  # four for each unit: tokens of a and b, groups, links
        self.links = array("q")  # pairs of all units, one unit after the other

    def encode_pieces(self, units: list[str]) -> list[list[int]]:
        """Ids of ``units``. The tokenizer puts a space before a text; a letter with a token of its
        own goes between, so that a unit's white space stays as it is."""
        skip = len(self.letter)
        return [ids[skip:] for ids in self.b.encode(["a" + u for u in units], num_threads=1)]

    def learn(self, units: list[str]) -> None:
        encoded = self.a.encode_batch(units, add_special_tokens=False)
        for unit, a, b in zip(units, encoded, self.encode_pieces(units)):
            self.known[unit] = len(self.groups)
            self.add(unit.encode(), a.ids, b)

    def add(self, unit: bytes, a: list[int], b: list[int]) -> None:
        a_bytes, b_bytes = self.a_bytes, self.b_bytes
        if b"".join([a_bytes[x] for x in a]) != unit or b"".join([b_bytes[x] for x in b]) != unit:
            self.groups.append(None)
            self.counts.extend((0, 0, 0, 0))
            return
        links, groups = [], []
        i = j = first_i = first_j = 0
        end_a, end_b = len(a_bytes[a[0]]), len(b_bytes[b[0]])
        while True:
            links.append(a[i] * self.b_size + b[j])
            step_a, step_b = end_a <= end_b, end_b <= end_a
            i, j = i + step_a, j + step_b
            if step_a and step_b:
                groups.append(f"{','.join(map(str, a[first_i:i]))}|{','.join(map(str, b[first_j:j]))}")
                first_i, first_j = i, j
                if i == len(a):
                    break
            if step_a:
                end_a += len(a_bytes[a[i]])
            if step_b:
                end_b += len(b_bytes[b[j]])
        self.groups.append(";".join(groups))
        self.counts.extend((len(a), len(b), len(groups), len(links)))
        self.links.extend(links)

    def units(self, text: str) -> list[int]:
        """The numbers of the units of ``text``, which must not be empty."""
        text = " " + text
        units = [text] if OTHER_SPACE(text) else UNITS(text)
        new = [u for u in dict.fromkeys(units) if u not in self.known]
        if new:
            self.learn(new)
        return [self.known[u] for u in units]

    def documents(self, texts: list[bytes | None]) -> tuple[dict[str, list], np.ndarray, np.ndarray]:
        """Counts and digest of each text; and all pairs that occur, with the text they are in."""
        if len(self.known) > 300_000 or len(self.links) > 4_000_000:
            self.forget()
        numbers = [self.units(t.decode()) if t else [] for t in texts]
        digests = []
        for at, units in enumerate(numbers):
            groups = [self.groups[u] for u in units]
            if None in groups:
                groups, numbers[at] = [], []
            digests.append(hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        units = np.fromiter((u for n in numbers for u in n), np.int64)
        text_of = np.repeat(np.arange(len(texts)), [len(n) for n in numbers])
        counts = np.array(self.counts, np.int64).reshape(-1, 4)
        sums = np.zeros((len(texts), 4), np.int64)
        np.add.at(sums, text_of, counts[units])
        # Take the links of every unit from the list of all links.
        sizes = counts[units, 3]
        starts = np.cumsum(counts[:, 3])[units] - sizes
        places = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        names = ["n_a", "n_b", "n_groups", "n_links"]
        columns = dict(zip(names, sums.T)) | {"groups_sha256": digests}
        return columns, np.array(self.links, np.int64)[places], np.repeat(text_of, sizes)


def bitmaps(pairs: np.ndarray, docs: np.ndarray, times: np.ndarray) -> dict[str, object]:
    """One row for each pair: documents, links, and the keys and bits of its bitmap words.

    ``docs`` are numbers within a block; each (pair, document) is there once, with its ``times``.
    """
    planes = [(pairs, docs, np.zeros_like(docs))]
    more = times - 1
    for digit in range(int(more.max(initial=0)).bit_length()):
        has = (more >> digit) & 1 == 1
        planes.append((pairs[has], docs[has], np.full(has.sum(), digit + 1)))
    pair, doc, plane = (np.concatenate(c) for c in zip(*planes))
    key = (plane << PLANE_BITS) | (doc >> 6)
    order = np.lexsort((key, pair))
    pair, key, bit = pair[order], key[order], np.uint64(1) << (doc[order] & 63).astype(np.uint64)
    word = np.flatnonzero(np.r_[True, (pair[1:] != pair[:-1]) | (key[1:] != key[:-1])])
    bits, key, pair = np.bitwise_or.reduceat(bit, word), key[word], pair[word]
    first = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])
    ones = np.bitwise_count(bits).astype(np.int64)
    ends = pa.array(np.r_[first, len(pair)].astype(np.int32))
    return {
        "pair": pair[first],
        "documents": np.add.reduceat(np.where(key >> PLANE_BITS == 0, ones, 0), first),
        "links": np.add.reduceat(ones * weights(key), first),
        "keys": pa.ListArray.from_arrays(ends, pa.array(key.astype(np.int32))),
        "bits": pa.ListArray.from_arrays(ends, pa.array(bits.view(np.int64))),
    }


def weights(keys: np.ndarray) -> np.ndarray:
    """How many links a bit counts for: one in the first plane, then one, two, four and so on."""
    return 1 << np.maximum((keys >> PLANE_BITS) - 1, 0)


def link_tokens(
    docs: DataFrame, byte_level: str, pieces: str, block_links: int = 3_000_000
) -> tuple[DataFrame, DataFrame]:
    """Encode every whole text once and store two tables: the documents with their counts, and
    the bitmaps of pairs. ``block`` and ``slot`` number the documents.

    A block ends at about ``block_links`` (pair, document) entries, which bounds its memory.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"block long, slot int, doc_id {doc_type}, n_a long, n_b long, n_groups long, n_links long, "
        "groups_sha256 string, pair long, documents long, links long, keys array<int>, bits array<long>"
    )
    from pyspark.sql.pandas.types import to_arrow_schema

    fields = to_arrow_schema(docs.sparkSession.createDataFrame([], schema).schema)

    def rows(size: int, **columns) -> pa.RecordBatch:
        arrays = []
        for f in fields:
            made = columns.get(f.name)
            if made is None:
                made = pa.nulls(size, f.type)
            arrays.append(made.cast(f.type) if isinstance(made, pa.Array) else pa.array(made, f.type))
        return pa.RecordBatch.from_arrays(arrays, schema=fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = held(("pairs", byte_level, pieces), lambda: TokenPairs(byte_level, pieces))
        block, slots, entries = TaskContext.get().partitionId() << 32, 0, []

        def finished() -> Iterator[pa.RecordBatch]:
            if entries:
                made = bitmaps(*(np.concatenate(c) for c in zip(*entries)))
                size = len(made["pair"])
                yield rows(size, block=np.full(size, block), **made)

        for batch in batches:
            for part in byte_slices(batch, 2 << 20):
                columns, pair, text = coder.documents(part.column(1).to_pylist())
                places = np.arange(slots, slots + part.num_rows)
                where = {"block": np.full(part.num_rows, block), "slot": places, "doc_id": part.column(0)}
                yield rows(part.num_rows, **where, **columns)
                if len(pair):
                    held_pairs, times = np.unique(pair << PLANE_BITS | text, return_counts=True)
                    in_part = held_pairs & ((1 << PLANE_BITS) - 1)
                    entries.append((held_pairs >> PLANE_BITS, in_part + slots, times))
                slots += part.num_rows
                if sum(len(e[0]) for e in entries) > block_links or slots > 1 << PLANE_BITS:
                    yield from finished()
                    block, slots, entries = block + 1, 0, []
        yield from finished()

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    both = stored(texts.mapInArrow(run, schema), "token-links")
    of_docs, of_pairs = schema.split(", pair ")[0].split(", "), ["block", "pair", "documents", "links", "keys", "bits"]
    return (
        both.where("slot is not null").select([c.split()[0] for c in of_docs]),
        both.where("slot is null").select(of_pairs),
    )


def pair_counts(postings: DataFrame, b_size: int) -> DataFrame:
    """For each linked pair (and ids a and b): the documents and links that hold it, and whether
    no other pair of the same b has more links."""
    counts = postings.groupBy("pair").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    counts = counts.select("pair", F.expr(f"pair div {b_size}").alias("a"), (F.col("pair") % b_size).alias("b"), "documents", "links")
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    return counts.join(most, "b").select("pair", "a", "b", "documents", "links", (F.col("links") == F.col("most")).alias("best"))


def block_scores(block: pa.Table) -> pa.Table:
    """Sums over the links of each document of a block, from the bitmaps of all its pairs."""
    lists = [block.column(c).combine_chunks() for c in ("keys", "bits")]
    keys, bits = (c.flatten().to_numpy(zero_copy_only=False) for c in lists)
    sizes = lists[0].value_lengths().to_numpy(zero_copy_only=False)
    links = np.repeat(block.column("links").to_numpy(), sizes)
    best = np.repeat(block.column("best").combine_chunks().to_numpy(zero_copy_only=False), sizes)
    place, times = (keys & ((1 << PLANE_BITS) - 1)).astype(np.int64) << 6, weights(keys.astype(np.int64))
    sums = np.zeros((2, place.max(initial=0) + 64), np.int64)
    for at in range(0, len(bits), 1 << 18):
        chunk = slice(at, at + (1 << 18))
        ones = np.flatnonzero(np.unpackbits(bits[chunk].astype("<i8").view(np.uint8), bitorder="little"))
        word, slot = at + (ones >> 6), ones & 63
        np.add.at(sums[0], place[word] + slot, times[word] * best[word])
        np.add.at(sums[1], place[word] + slot, times[word] * links[word])
    slots = np.flatnonzero(sums[1])
    columns = [np.full(len(slots), block.column("block")[0].as_py()), slots.astype(np.int32), *sums[:, slots]]
    return pa.table(columns, names=["block", "slot", "n_best", "count_sum"])


def aligned_documents(docs: DataFrame, byte_level: str, pieces: str) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of a byte-level tokenizer (a) and a sentencepiece one (b) in all ``docs``.

    Returns two tables. One has a row for every row of ``docs``:

    - doc_id; n_a, n_b: its tokens; n_groups: the shortest stretches in which both end a token
    - n_links: pairs of tokens whose bytes overlap; n_best: those than which their b has none that
      is more frequent in the corpus; count_sum: the corpus-wide counts of all its links added up
    - groups_sha256: digest of the groups, written ``a1,a2|b1;a3|b2,b3``

    The other has a row for every linked pair of ids: see :func:`pair_counts`.

    A text is encoded with a space before it. Null and empty texts, and those that a tokenizer
    doesn't give back byte by byte, have no tokens: their counts are zero and the digest is empty.
    Repeated rows each count; other columns don't matter.
    """
    found, postings = link_tokens(docs, byte_level, pieces)
    from sentencepiece import SentencePieceProcessor

    b_size = SentencePieceProcessor(model_file=pieces).get_piece_size()
    pairs = stored(pair_counts(postings, b_size), "token-pairs")
    scores = pairs.select("pair", "links", "best")
    if pairs.count() <= MOST_BROADCAST:
        scores = F.broadcast(scores)
    scored = postings.select("block", "pair", "keys", "bits").join(scores, "pair").drop("pair")
    sums = scored.groupBy("block").applyInArrow(block_scores, "block long, slot int, n_best long, count_sum long")
    whole = found.join(sums, ["block", "slot"], "left").fillna(0, ["n_best", "count_sum"])
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return whole.select(names), pairs.drop("pair")


def document_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    files = [tokenizer_file(name, tokenizers) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return aligned_documents(read(spark, folder, "documents"), *files)[0]
