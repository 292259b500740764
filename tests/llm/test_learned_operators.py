"""Learned operators by held-out accuracy, packing by its promises, and the pipeline's stages.

The odd rows and the texts of random words are made up for these tests.
"""

import math
import os
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dostavka.llm import language_id, packing, quality_classifier
from dostavka.llm.common import read, tokenizer_file

ODD = [(5001, None, None, None, None), (None, "", "en", None, 0), (5002, "12 34 !!", None, "s", 8)]


@pytest.fixture(scope="module")
def docs(spark):
    docs = read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "documents")
    return docs.union(spark.createDataFrame(ODD, docs.schema))


@pytest.fixture(scope="module")
def pieces():
    return language_id.load_pieces(tokenizer_file("piece_bpe_32k.model"))


def test_languages_of_unseen_documents(docs, pieces):
    model = language_id.train(docs, pieces)
    found = language_id.identify(docs, model, ["doc_id", "lang"]).withColumn("aside", language_id.held_out())
    unseen = found.where("aside AND lang IS NOT NULL AND lang_pred <> 'und'").collect()
    assert len(unseen) > 100
    assert sum(r.lang == r.lang_pred for r in unseen) >= 0.97 * len(unseen)
    odd = found.where("doc_id > 5000 OR doc_id IS NULL").collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}


def test_all_segmentations_are_summed():
    model = language_id.fit([("x", "abab", 3), ("y", "bbb", 2)], ["a", "b", "ab", "▁a", "▁", "▁b"])
    chance = dict(zip(model.pieces, model.probabilities[:, 0]))

    @cache
    def total(word):
        if not word:
            return 1.0
        ends = range(1, len(word) + 1)
        return sum(
            (chance.get(word[:i], 0) + (language_id.ANY_LETTER if i == 1 else 0)) * total(word[i:]) for i in ends
        )

    scorer = language_id.Scorer(model)
    long = "abbacab" * 6
    scorer.learn(["abab", "ba", long, "a" * 20_000])
    assert scorer.table[0, 0] == pytest.approx(math.log(total("▁abab")))
    assert scorer.table[1, 0] == pytest.approx(math.log(total("▁ba")))
    assert scorer.table[scorer.row[long], 0] == pytest.approx(math.log(total("▁" + long)))
    assert np.isfinite(scorer.table).all()


def test_no_labels_and_no_rows(spark, docs, pieces):
    none = docs.limit(0)
    model = language_id.train(none, pieces)
    assert {r.lang_pred for r in language_id.identify(docs, model).collect()} == {"und"}
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    unsure = quality_classifier.score(docs, quality_classifier.train(docs, labels)).collect()
    assert {r.score for r in unsure} == {0.5}
    assert packing.pack_texts(none).count() == 0


def test_quality_of_documents_outside_the_sample(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    learn = labels.where("doc_id % 4 <> 0")
    docs = docs.withColumns({"good": F.lit("own"), "metadata": F.lit(1), "words": F.lit(None)})
    scored = quality_classifier.score(docs, quality_classifier.train(docs, learn))
    unseen = scored.join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    right = sum((r.score >= 0.5) == (r.quality == 1 and r.toxic != 1) for r in unseen)
    assert right >= 0.93 * len(unseen)


def test_packing(docs):
    path = tokenizer_file("word_bpe_49k.json")
    sizes = packing.measured(docs, path)
    rows = {(r.doc_id, r.source, r.cluster, r.n_tokens) for r in sizes.collect()}
    pieces = packing.pack(sizes, capacity=512, group_rows=300).collect()
    assert sum(p.n_tokens for p in pieces) == sizes.agg(F.sum("n_tokens")).first()[0]
    bins, source = {}, {r[0]: r[1] for r in rows}
    for p in pieces:
        bins.setdefault(p.bin, []).append(p)
    for inside in bins.values():
        end = 0
        for p in sorted(inside, key=lambda p: p.offset):
            assert p.offset == end
            end += p.n_tokens
        assert end <= 512
        known = [source[p.doc_id] for p in inside if source[p.doc_id] is not None]
        assert len(set(known)) == len(known)
    full = sum(p.n_tokens for p in pieces) / (512 * len(bins))
    assert full > 0.9


def test_near_copies_are_kept_apart(spark):
    rng, rows = random.Random(4), []
    for i in range(40):
        words = [f"word{rng.randrange(1000)}" for _ in range(80)]
        rows += [(2 * i, " ".join(words), f"a{i}"), (2 * i + 1, " ".join([*words[1:], words[0]]), f"b{i}")]
    placed = packing.pack_texts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len({(p.doc_id // 2, p.bin) for p in placed}) == len(placed) == 80
    assert len({p.bin for p in placed}) < 40


def test_sequences_hold_the_tokens_of_the_texts(spark):
    from tokenizers import Tokenizer

    rows = [(1, "The end", "a"), (None, "no id", "a"), (None, "none either", None), (2, "long text " * 700, "b"), (3, None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    library, wanted = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        wanted += [(doc_id, i, tuple(ids[i : i + 512])) for i in range(0, len(ids), 512)]
    found = packing.pack_tokens(docs, capacity=512).collect()
    assert Counter((p.doc_id, p.first_token, tuple(p.tokens)) for p in found) == Counter(wanted)
    assert all(len(p.tokens) == p.n_tokens for p in found)


def test_the_tightest_compatible_bin_is_taken():
    bins = packing.Bins(10)
    assert [bins.take(*p) for p in [(6, 1, 0), (7, 2, 1), (3, 2, 0), (4, 4, 1), (1, 1, 0)]] == [
        (0, 0), (1, 0), (0, 6), (2, 0), (1, 7),
    ]


def test_pipeline(spark, docs):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for name, step in corpus_pipeline.STAGES[:-1]:
        left = step(spark, docs, folder)
        assert left.columns == docs.columns
        left = left.checkpoint()
        assert 0 < left.count() <= docs.count()
        assert step(spark, docs.limit(0), folder).count() == 0
        docs = left
    assert docs.count() == docs.select("doc_id").distinct().count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.count() > 0
    assert packed.where("size(tokens) = n_tokens").count() == packed.count()
