"""Spelling variants against comparing all words with each other. The texts are made up."""

import random
import re
from collections import Counter

from dostavka.llm.spelling_variants import near_pairs, numbered_words, spelling_variants, word_counts


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_words() -> dict[str, int]:
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))) for _ in range(500)}
    words |= {"house", "houses", "hose", "horse", "housee", "a" * 400, "a" * 401, "b" + "a" * 399, "", "ÿ", "zoo"}
    return {w: rng.choice([1, 1, 2, 3, 8, 20, 60]) for w in words}


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if v and w and one_letter_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best is not None and counts[best] >= 2 * counts[word] else None
    out = {}
    for word in counts:
        root = word
        while form[root] is not None:
            root = form[root]
        out[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return out


def test_forms_and_roots_equal_brute_force(spark):
    counts = made_words()
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 5, "x")], "word string, n long, id string")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(table).collect()}
    assert found == expected(counts)


def test_each_pair_is_found_once(spark):
    table = spark.createDataFrame(list(made_words().items()), "word string, n long").repartition(5)
    numbered = numbered_words(table)
    words = [r.word for r in numbered.orderBy("id").collect()]
    assert words == sorted(made_words())
    pairs = near_pairs(numbered)
    assert pairs.count() == pairs.select("id", "near_id").distinct().count()


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Été house HOUSE don't x1y", None, "", "no\nno×no", "ab " * 5000, "ÀB ab"]
    docs = spark.createDataFrame([(t, 1, "w") for t in texts * 2], "text string, n int, word string")
    found = {r.word: r.n for r in word_counts(docs, most_held=3).collect()}
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts * 2]
    assert found == Counter(w for t in lower for w in re.findall("[A-Za-zÀ-ÿ]+", t))


def test_no_words(spark):
    docs = spark.createDataFrame([], "text string")
    assert spelling_variants(word_counts(docs)).collect() == []
