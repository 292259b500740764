"""Operators with one right answer, against brute-force versions on small rows.

The texts are made up for these tests.
"""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from dostavka.llm import byte_bpe, embedding_dedup, quality_rules, sharding, simhash_dedup
from dostavka.llm import substring_dedup, token_store
from dostavka.llm.common import new_folder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, bucket int"


def made_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["the", "Of", "and,", "rain", "über", "niño's", "12", "x=3;", "don't", "été", "…", "PARTİSİ", "a" * 70]
    texts = [" ".join(rng.choice(words) + rng.choice(["", "a", "b", ".", "?!"]) for _ in range(rng.choice([3, 60, 200]))) for _ in range(40)]
    passage = " ".join(f"w{i}" for i in range(60))
    texts += [texts[1], texts[1], texts[2].replace(" ", "\n"), texts[3] + " " + passage, passage + " " + texts[4]]
    texts += [" ".join(["same"] * 90), "b " + " ".join(["same"] * 36), passage + " once more " + passage]
    texts += [None, None, "", " \n\t", "one", "two  \n words", "tab\x1cbed  in  wide ", "<|endoftext|> The end", "a" * 30000]
    return texts + [" ".join(str(rng.random()) for _ in range(5000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i // 2 if i > 50 else i, t, None, "s", 1, "x", 0) for i, t in enumerate(made_texts())]
    return spark.createDataFrame([*rows, rows[1], (None, "no id", None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


def same(found, wanted) -> None:
    assert Counter(map(tuple, found)) == Counter(map(tuple, wanted))


def test_word_tokens_come_back_from_the_files(spark, docs, rows):
    from tokenizers import Tokenizer

    path, tokenizer = new_folder(spark, "tokens"), tokenizer_file("word_bpe_49k.json")
    token_store.write_tokens(docs, path, tokenizer, end_id=2, page_bytes=4096)
    found = token_store.open_tokens(spark, path).orderBy("start").collect()
    library = Tokenizer.from_file(tokenizer)
    wanted = [(d, tuple(library.encode(t or "", add_special_tokens=False).ids + [2])) for d, t in rows]
    same([(r.doc_id, tuple(r.tokens)) for r in found], wanted)
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    ids = [r.doc_id for r in found]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    sums = token_store.token_checksums(token_store.open_tokens(spark, path))
    same(
        [(r.doc_id, r.ids_crc32) for r in sums.collect()],
        [(d, zlib.crc32(np.array(ids, "<u4").tobytes())) for d, ids in wanted],
    )


def test_byte_tokens_are_those_of_the_library(docs, rows):
    import tiktoken

    path = tokenizer_file("byte_bpe_50k.tiktoken")
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    ranks = byte_bpe.load_ranks(path)
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    found = byte_bpe.encode_documents(docs, path).collect()
    same(
        [(r.doc_id, bytes(r.ids)) for r in found],
        [(d, np.array(library.encode_ordinary(t or ""), "<u4").tobytes()) for d, t in rows],
    )
    coder = byte_bpe.encoder(path)
    same([[coder.decode(bytes(r.ids))] for r in found], [[(t or "").encode()] for _, t in rows])


def test_appends_and_edits_give_the_same_table():
    coder = byte_bpe.encoder(tokenizer_file("byte_bpe_50k.tiktoken")).prefixes
    old, new = b"unbelievableinternationalisation", b"unbelievablyinternational"
    last = coder.last_tokens(old)
    assert coder.last_tokens(old, last[:7]) == last
    assert coder.edited(old, last, new) == coder.last_tokens(new)
    assert coder.tokens_of(last) == coder.merged(old)


def test_rule_measurements(docs, rows):
    def measured(text):
        text = text or ""
        words = text.encode().split()
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {
            i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)
        }
        lines = [x for x in text.split("\n") if x.encode().split()]
        earlier = sum(x in lines[:i] for i, x in enumerate(lines))
        chars = sum(len(w.decode()) for w in words)
        return len(words), chars, sum(c in "#*$%&|<>" for c in text), earlier, len(inside)

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    ledger = quality_rules.ledger(docs)
    found = ledger.select("doc_id", *names).collect()
    same(found, [(d, *measured(t)) for d, t in rows])
    failed = [r.failed for r in ledger.collect()]
    mask = quality_rules.mask("v1")
    for row in quality_rules.ablation(ledger, "v1").collect():
        bit = 1 << list(quality_rules.RULES).index(row.rule)
        assert (row.failed, row.only_this) == (sum(f & bit > 0 for f in failed), sum(f & mask == bit for f in failed))


def components_of(n: int, linked) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        for a in range(n):
            for b in range(a):
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_fingerprints_and_their_components(spark):
    texts = made_texts()
    words = [f"v{i}" for i in range(300)]
    for change in (5, 50, 200):
        texts.append(" ".join(w if i % change else "new" for i, w in enumerate(words)))
    texts += [" ".join(words), " ".join([*words, "end"]), " ".join(words[1:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    root = components_of(len(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    found = simhash_dedup.near_duplicates(docs).collect()
    same([(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found], zip(range(len(texts)), prints, root))
    assert len(set(root)) < len(set(prints))


@pytest.mark.parametrize("agree", [2, 3, 5])
def test_grid_join_finds_every_link(spark, agree):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for p in prints[:40]:
        for bits in range(1, 7):
            prints.append(p ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in set(signed)], "fingerprint long")
    links = simhash_dedup.fingerprint_links(table, agree=agree)
    found = {r.node: r.component for r in simhash_dedup.components(links).collect()}
    root = components_of(len(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    groups = {}
    for p, r in zip(signed, root):
        groups.setdefault(r, set()).add(p)
    same([[found.get(p, p)] for p in signed], [[min(groups[r])] for r in root])


def test_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 16))
    near = [base[i] + rng.normal(size=16) * s for i in range(30) for s in (0.05, 0.12, 0.15, 0.3)]
    vectors = [v.astype(np.float32).tolist() for v in [*base, *near, base[0], base[0], 3 * base[1]]]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3, [float("inf")] + [1.0] * 15]
    rows += [(len(rows) + i, v, 0) for i, v in enumerate(odd)] + [(900, vectors[0], None), (901, vectors[0], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    n = len(vectors)
    unit = np.array(vectors, float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & np.equal.outer(np.arange(n) % 2, np.arange(n) % 2)
    root = components_of(n, lambda a, b: near[a, b])
    wanted = [(i, int(near[i].sum()) - 1, root[i]) for i in range(n)] + [(r[0], 0, r[0]) for r in rows[n:]]
    for tile in (1024, 8):
        same(embedding_dedup.near_duplicate_vectors(table, tile=tile).collect(), wanted)


def test_near_vectors_share_a_cell_and_few_others_do():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 32))
    vectors = np.repeat(centres, 20, axis=0) + rng.normal(size=(800, 32)) * 0.1
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    batch = pa.RecordBatch.from_pydict(
        {"length": [32] * 800, "tiles": [64] * 800, "embedding": pa.array(vectors.tolist(), pa.list_(pa.float64()))}
    )
    placed = embedding_dedup.in_cells(batch, {32: unit[rng.permutation(800)[:64]]}, 0.98)
    home, cells = placed["home"].to_pylist(), placed["cells"].to_pylist()
    meet = np.array([[h in c for c in cells] for h in home])
    meet |= meet.T
    assert meet[unit @ unit.T >= 0.98].all()
    assert meet.mean() < 0.25


def test_components_of_stars_and_chains(spark):
    links = [(500, i) for i in range(500)] + [(i, i + 1) for i in range(600, 640)] + [(1000, i) for i in range(1001, 1400)]
    found = simhash_dedup.components(spark.createDataFrame(links, "a long, b long")).collect()
    wanted = [(i, 0) for i in range(501)] + [(i, 600) for i in range(600, 641)] + [(i, 1000) for i in range(1000, 1400)]
    same(found, wanted)


def brute_repeats(texts, window):
    docs = [(t or "").encode().split() for t in texts]
    times = Counter(tuple(d[i : i + window]) for d in docs for i in range(len(d) - window + 1))
    out = []
    for d in docs:
        gone = set()
        for i in range(len(d) - window + 1):
            if times[tuple(d[i : i + window])] > 1:
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(d) if i not in gone)
        out.append((len(d), len(gone), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("window, block_bytes", [(35, 8 << 20), (35, 20_000), (12, 20_000), (3, 50_000)])
def test_repeated_passages(docs, rows, window, block_bytes):
    found = substring_dedup.remove_repeats(docs, window, block_bytes=block_bytes).collect()
    wanted = brute_repeats([t for _, t in rows], window)
    same([r[:4] for r in found], [(d, *w) for (d, _), w in zip(rows, wanted)])
    texts = Counter(t for _, t in rows)
    assert all(texts[r.kept_text] for r in found if not r.n_removed)


def test_equal_windows_share_the_names_of_their_symbols():
    rng = random.Random(5)
    for window in (3, 4, 12, 22, 35):
        for letters in ("ab", "abcdefgh"):
            shared = rng.choices(letters, k=window)
            blocks = []
            for _ in range(50):
                before, after = (rng.choices("wxyz", k=rng.randrange(40)) for _ in range(2))
                blocks.append(substring_dedup.Block([" ".join(before + shared + after).encode()], window, 1))
            for one, other in zip(blocks, blocks[1:]):
                assert set(one.symbols.distinct.tolist()) & set(other.symbols.distinct.tolist())


def test_shards(spark, docs, rows):
    path = new_folder(spark, "shards")
    sharding.write_shards(docs, path, shards=5, bucket_bytes=20_000)
    written = spark.read.parquet(path)
    same(written.select("document.doc_id", "document.text").collect(), rows)
    assert written.select("document.*").columns == docs.columns
    small, large = (
        {r.doc_id: r.s for r in docs.select("doc_id", sharding.shard_of(n, 7).alias("s")).collect()} for n in (5, 6)
    )
    assert all(large[d] in (s, 5) for d, s in small.items()) and 5 in large.values()
    per_bucket = written.groupBy("shard", "bucket").agg({"position": "max", "*": "count"}).collect()
    assert all(r["max(position)"] + 1 == r["count(1)"] for r in per_bucket)


def test_shard_slots(spark):
    found = sharding.sharded_documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).collect()
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(slots) == 24 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert quality_rules.ledger(none).count() == 0
    assert byte_bpe.encode_documents(none, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
    assert simhash_dedup.near_duplicates(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_dedup.near_duplicate_vectors(vectors).count() == 0
    for write, read in ((sharding.write_shards, None), (token_store.write_tokens, token_store.open_tokens)):
        path = new_folder(spark, "empty")
        if read:
            write(none, path, tokenizer_file("word_bpe_49k.json"))
            assert read(spark, path).count() == 0
        else:
            write(none, path)
