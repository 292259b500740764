"""Token ids of a corpus as Parquet list columns, in ascending document order.

The writer range-partitions documents by id, so the files together are one ascending token
stream and a row group covers a narrow range of ids. Ids are dictionary-encoded and fall back
to delta encoding (Parquet format 2); row-group and page sizes are parameters, and Parquet's
page indexes let a reader fetch some documents, or only their metadata, without the rest.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dostavka.llm.common import bounded, held, map_texts, new_folder, read, tokenizer_file

#: Latin letters that normalization only lower-cases: a word of them is one pre-token.
PLAIN_WORD = re.compile("[a-zA-Zß-öø-ÿÀ-ÖØ-Þ]+").fullmatch
#: After a letter or digit these start a pre-token of their own.
ENDINGS = ".,;:!?#*$%&|<>"


class WordEncoder:
    """A tokenizer of the tokenizers library that drops white space, applied word by word.

    Such a tokenizer never joins characters across white space, so each distinct word is
    encoded once and looked up afterwards. ASCII letters are lower-cased first, as the
    tokenizer's own normalizer does. Texts with ``<|``, which may hold special tokens, go to
    the library whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        to_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        letters = [chr(c) for c in range(0xDF, 0x100) if chr(c) != "÷"]
        self.byte_letters = {ord(c): to_bytes(c)[0][0] for c in letters}

    def library(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def word(self, word: bytes) -> bytes:
        ids = self.known.get(word)
        if ids is not None:
            return ids
        text = word.decode()
        stem = text.rstrip(ENDINGS)
        # "İ" lower-cases to two characters, of which the second joins what follows.
        if stem != text and stem[-1:].lower().isalnum():
            ids = self.word(stem.encode()) + self.word(text[len(stem) :].encode())
        elif PLAIN_WORD(text):
            tokens = self.tokenizer.model.tokenize(text.lower().translate(self.byte_letters))
            ids = np.array([t.id for t in tokens], dtype="<u4").tobytes()
        else:
            ids = self.library(text)
        if len(word) < 100:
            self.known[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        if b"<|" in text:
            return self.library(text.decode())
        known, words = bounded(self.known, 500_000), text.lower().split()
        return b"".join([known.get(w) or self.word(w) for w in words])


def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, shared by the tasks of a Python worker."""
    return held(("words", path), lambda: WordEncoder(path))


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int | None = None,
    row_group_bytes: int = 32 << 20,
    page_bytes: int = 256 << 10,
) -> None:
    """Encode every whole text and write the ids to ``path``, which must not exist.

    Columns: doc_id, part (the range of ids the row is in), part_start (tokens before it in
    that range), n_tokens and tokens. ``end_id`` is appended to each document. Null texts
    count as empty; rows that repeat a doc_id stay, next to each other; null ids come first.
    """

    def make():
        coder, part, total = encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        end = b"" if end_id is None else np.array([end_id], dtype="<u4").tobytes()

        def columns(texts: list[bytes | None]) -> dict[str, object]:
            nonlocal total
            tokens = [np.frombuffer(coder.encode(t or b"") + end, dtype="<i4") for t in texts]
            sizes = [len(t) for t in tokens]
            starts = (total + np.cumsum([0, *sizes])).tolist()
            total = starts[-1]
            return {
                "part": [part] * len(texts),
                "part_start": starts[:-1],
                "n_tokens": sizes,
                "tokens": tokens,
            }

        return columns

    # The second key spreads one id that many rows share, and orders them.
    ordered = (
        docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )
    encoded = map_texts(ordered, "part int, part_start long, n_tokens long, tokens array<int>", make)
    options = {
        "parquet.writer.version": "v2",
        "parquet.block.size": row_group_bytes,
        "parquet.page.size": page_bytes,
    }
    encoded.write.options(**options).parquet(path)


def open_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written rows with ``start``, the tokens of all documents before each.

    Where each range starts is added up from the metadata columns alone; there is one number
    per written range, so it is broadcast.
    """
    rows = spark.read.parquet(path)
    ranges = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.select("part", F.coalesce(before, F.lit(0)).alias("range_start"))
    return rows.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("range_start") + F.col("part_start")).alias("start"), "n_tokens", "tokens"
    )


def token_checksums(stored: DataFrame) -> DataFrame:
    """Checksum of each document's ids (as little-endian 32-bit integers), in place of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            ends = lists.offsets.to_numpy()
            crc = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends, ends[1:])]
            arrays = [*batch.columns[:3], pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return stored.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def stored_token_checksums(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Write the token ids of all documents, read the files back and return each document's
    place in the token stream, its length and a checksum of its ids."""
    path = new_folder(spark, "tokens")
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizers)
    write_tokens(read(spark, folder, "documents"), path, tokenizer, end_id=2)
    return token_checksums(open_tokens(spark, path))
