"""Benchmark passages against comparing every window with every text. The texts are made up."""

import random
import re

import pytest

from dostavka.llm.benchmark_overlap import benchmark_matches, matched_words, without_benchmark


def words_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text: str | None, items: list[tuple], window: int) -> tuple[int, list[int], list[str]]:
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        its = words_of(item_text)
        size = min(window, len(its))
        windows = {tuple(its[i : i + size]) for i in range(len(its) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(words), sorted(hit), sorted(map(str, found))


def made_texts(seed: int, count: int, most: int) -> list[str]:
    rng = random.Random(seed)
    words = ["a", "B", "c", "Über", "x1", "a"]
    return [rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.randint(0, most))) for _ in range(count)]


@pytest.fixture(scope="module")
def items():
    own = [*made_texts(1, 12, 14), "a a a a a a a a", "c x1", "x1 c a", "c x1", None, "", "…", "über"]
    return [(i // 2 if i > 15 else i, t) for i, t in enumerate(own)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*made_texts(2, 150, 60), None, "", "--- !", "a " * 30000]
    rows = [(i, t, "n", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, spans string, n_words int").repartition(3)


@pytest.mark.parametrize("most_words", [1000, 40])
def test_matches_equal_brute_force(spark, docs, items, most_words):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_matches(docs, benchmark, 6, ["doc_id", "text", "n_words"], most_words)
    assert found.count() == docs.count()
    for row in found.toDF("doc_id", "text", "own", "n_words", "spans", "items").collect():
        if row.text and len(row.text) > 50000:
            assert [(s.first, s.last) for s in row.spans] == [(0, 29999)]
            continue
        hit = [i for s in row.spans for i in range(s.first, s.last + 1)]
        assert (row.n_words, hit, sorted(set(row.items))) == expected(row.text, items, 6), row.text
        for span in row.spans:
            passage = row.text.encode()[span.start : span.end].decode()
            assert words_of(passage) == words_of(row.text)[span.first : span.last + 1]


def test_passages_are_cut_and_copies_left_out(spark):
    item = "one two three four five six seven eight nine ten eleven"
    texts = ["Ünd so: one two, three four five six seven eight nine TEN! " + "more " * 20, item + ".", "clean  text", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = without_benchmark(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: r.text for r in left.collect()} == {0: "Ünd so: ! " + "more " * 20, 2: texts[2], 3: None}


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_matches(docs, none).where(matched_words("spans") > 0).count() == 0
    assert benchmark_matches(docs.limit(0), none).count() == 0
