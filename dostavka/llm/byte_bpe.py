"""Byte-level BPE by prefix dynamic programming, with exact appends and edits.

For every prefix of a byte string there is exactly one token that can end its encoding. The
encoder stores that *last token* per prefix. A token ``t`` ends a prefix if it stands at the
end of it, and if the last token ``p`` of what comes before stays next to it, that is if
merging the bytes of ``p`` and ``t`` alone gives ``[p, t]`` again. Following the last tokens
backwards gives the encoding; appending bytes extends the table, and after an edit only the
prefixes from the first changed byte on are computed again.
"""

from __future__ import annotations

import base64
import hashlib
import re

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from dostavka.llm.common import bounded, held, map_texts, read, tokenizer_file

#: The split pattern published with the rank files; white space by its Unicode property.
SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
    r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
)
#: White space outside ASCII, as UTF-8.
WIDE_SPACE = re.compile(
    rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
)


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids, from a .tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


class PrefixEncoder:
    """Encodes byte strings that the split pattern has cut, by the last token of each prefix."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.width = max(map(len, ranks))
        self.adjacent: dict[tuple[int, int], bool] = {}
        self.found = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.found.add_word(token.decode("latin-1"), (len(token), rank))
        self.found.make_automaton()

    def merged(self, data: bytes) -> list[int]:
        """Plain BPE: join the neighbours of lowest rank until none can be joined. Only used
        on the bytes of two tokens."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranked = [self.ranks.get(a + b, 1 << 60) for a, b in zip(parts, parts[1:])]
            best = min(ranked)
            if best == 1 << 60:
                break
            i = ranked.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def stay_apart(self, left: int, right: int) -> bool:
        key = (left, right)
        known = self.adjacent.get(key)
        if known is None:
            data = self.tokens[left] + self.tokens[right]
            known = bounded(self.adjacent, 500_000)[key] = self.merged(data) == [left, right]
        return known

    def last_tokens(self, data: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of every non-empty prefix of ``data``. ``known``: those of its first
        prefixes, which stay as they are, so that an append costs what it adds."""
        last = list(known or ())
        start = len(last)
        back = max(0, start - self.width)
        adjacent, apart = self.adjacent, self.stay_apart
        for end, (size, token) in self.found.iter(data.decode("latin-1"), back):
            if end != start:  # the token that ends here is known already
                continue
            if end >= size:
                pair = (last[end - size], token)
                ok = adjacent.get(pair)
                if ok is None:
                    ok = apart(*pair)
                if not ok:
                    continue
            last.append(token)
            start += 1
        return last

    def edited(self, old: bytes, last: list[int], new: bytes) -> list[int]:
        """The table of ``new`` from that of ``old``: prefixes before the first changed byte
        are kept."""
        same = next((i for i, (a, b) in enumerate(zip(old, new)) if a != b), min(len(old), len(new)))
        return self.last_tokens(new, last[:same])

    def tokens_of(self, last: list[int]) -> list[int]:
        """The encoding that a table of last tokens stands for."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[out[-1]])
        return out[::-1]

    def encode(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        return [whole] if whole is not None else self.tokens_of(self.last_tokens(piece))


class TextEncoder:
    """Encodes whole texts: cuts them by the split pattern and encodes each distinct unit once.

    A unit is a run of white space and what follows it up to the next one. No match of the
    pattern goes from other characters into white space, so units can be cut separately;
    texts with white space outside ASCII are cut as a whole.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.prefixes = PrefixEncoder(ranks)
        self.split = regex.compile(SPLIT).findall
        self.units = re.compile(rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+").findall
        self.known_units: dict[bytes, bytes] = {}
        self.known_pieces: dict[bytes, bytes] = {}

    def piece(self, piece: bytes) -> bytes:
        ids = self.known_pieces.get(piece)
        if ids is None:
            ids = np.array(self.prefixes.encode(piece), dtype="<u4").tobytes()
            if len(piece) < 100:
                self.known_pieces[piece] = ids
        return ids

    def unit(self, unit: bytes) -> bytes:
        ids = self.known_units.get(unit)
        if ids is None:
            pieces = self.split(unit.decode())
            if len(pieces) == 1:
                ids = np.array(self.prefixes.encode(unit), dtype="<u4").tobytes()
            else:
                ids = b"".join([self.piece(p.encode()) for p in pieces])
            if len(unit) < 100:
                self.known_units[unit] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        bounded(self.known_units, 800_000), bounded(self.known_pieces, 400_000)
        if WIDE_SPACE.search(text):
            return b"".join([self.piece(p.encode()) for p in self.split(text.decode())])
        units, known = self.units(text), self.known_units
        try:
            return b"".join([known[u] for u in units])
        except KeyError:
            return b"".join([known.get(u) or self.unit(u) for u in units])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.prefixes.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encoder(path: str) -> TextEncoder:
    """The encoder of a rank file, shared by the tasks of a Python worker."""
    return held(("bytes", path), lambda: TextEncoder(load_ranks(path)))


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id and ``ids`` (binary: little-endian unsigned 32-bit integers) of each whole text.

    One row per input row, without a shuffle. Null and empty texts have no ids. Executors read
    ``ranks_path``, a file installed on each of them.
    """

    def make():
        coder = encoder(ranks_path)
        return lambda texts: {"ids": [coder.encode(t or b"") for t in texts]}

    return map_texts(docs, "ids binary", make)


def encoding_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids, and of what decoding them gives, per document."""
    path = tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)

    def make():
        coder = encoder(path)

        def digests(texts: list[bytes | None]) -> dict[str, list]:
            encoded = [coder.encode(t or b"") for t in texts]
            return {
                "n_tokens": [len(x) // 4 for x in encoded],
                "ids_sha256": [hashlib.sha256(x).hexdigest() for x in encoded],
                "decoded_sha256": [hashlib.sha256(coder.decode(x)).hexdigest() for x in encoded],
            }

        return digests

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(read(spark, folder, "documents"), schema, make)
