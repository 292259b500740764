"""Words that differ by one letter, through a dictionary of pairs of trie nodes.

The words are kept in two tries: one of the words, one of the reversed words. Each node has a
number, so a number of the first stands for a beginning and one of the second for an ending. A
word of n letters is the same pair (beginning, ending) at n + 1 cuts, and n more pairs leave out
one of its letters. Two words share a pair

- that leaves out a letter of both if one letter was replaced, and
- that leaves out a letter of one of them only if it was inserted or deleted.

A pair of nodes names one whole word at most, and one word for each letter that may be left out.
So no pair gathers more rows than the alphabet has letters, however many words resemble each other.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dostavka.llm.common import byte_slices, stored
from dostavka.operators.hierarchy import chain_top

#: Lower-cased Latin letters, accents included.
WORD = re.compile("[a-zÀ-ÿ]+")
#: What a pair of nodes says of a word: all of it, or all but one letter. Of equal neighbouring
#: letters, leaving out any gives the same rest; only the last one stands for a deletion.
WHOLE, WITHOUT_LETTER, WITHOUT_TWIN = 0, 1, 2


def word_counts(docs: DataFrame, most_held: int = 300_000) -> DataFrame:
    """word and n, its occurrences in the whole texts of ``docs``. Only A-Z are lower-cased.

    Tasks add up their words before the shuffle and hold about ``most_held`` different ones at a
    time. Null and empty texts have no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            columns = [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

        for batch in batches:
            for part in byte_slices(batch, 4 << 20):
                for text in part.column(0).to_pylist():
                    words = WORD.finditer((text or b"").lower().decode(errors="replace"))
                    counts.update(map(re.Match.group, words))
                if len(counts) > most_held:
                    yield counted()
                    counts.clear()
        yield counted()

    texts = docs.select(F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def same_letters(a: str, b: str) -> int:
    """How many letters ``a`` and ``b`` share at the beginning."""
    size = min(len(a), len(b))
    return next((i for i in range(size) if a[i] != b[i]), size)


def number_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the trie nodes of sorted keys from 0 in each task: a key follows the path of the
    one before as far as they agree, then takes new numbers."""
    part, before, path, free = TaskContext.get().partitionId(), "", [], 0
    for batch in batches:
        for piece in byte_slices(batch, 1 << 20):
            keys, paths = piece.column(1).to_pylist(), []
            for key in keys:
                path = path[: same_letters(before, key) + 1] if path else []
                new = len(key) + 1 - len(path)
                path = path + list(range(free, free + new))
                before, free = key, free + new
                paths.append(path)
            columns = [piece.column(0), piece.column(1), pa.array([part] * len(keys), pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(paths, pa.list_(pa.int64()))], names=["word", "key", "part", "nodes"]
            )


def trie_nodes(words: DataFrame, key: Column, name: str) -> DataFrame:
    """word and ``name``: the numbers of the trie nodes on the way of its ``key``, root first.

    Keys are sorted in ranges and each range is numbered by itself. The first key of a range goes
    on from the last one of the range before as far as they agree; that takes one row per range,
    which is added up here. Numbers follow the order of the keys."""
    ordered = words.select("word", key.alias("key")).repartitionByRange("key").sortWithinPartitions("key")
    local = stored(ordered.mapInArrow(number_nodes, "word string, key string, part int, nodes array<long>"), name)
    ends = local.groupBy("part").agg(
        F.min("key").alias("first"), F.max("key").alias("last"), F.max_by("nodes", "key").alias("path")
    )
    starts, path, before, total = [], [], "", 0
    for row in ends.orderBy("part").toLocalIterator():
        shared = path[: same_letters(before, row.first) + 1]
        starts.append((row.part, total, shared))
        path = [shared[n] if n < len(shared) else total + n for n in row.path]
        before, total = row.last, total + row.path[-1] + 1
    offsets = words.sparkSession.createDataFrame(starts, "part int, start long, shared array<long>")
    moved = F.transform(
        "nodes",
        lambda n: F.when(n < F.size("shared"), F.get("shared", n.cast("int"))).otherwise(F.col("start") + n),
    )
    return local.join(F.broadcast(offsets), "part").select("word", moved.alias(name))


def numbered_words(counts: DataFrame) -> DataFrame:
    """``counts`` with id (ascending in code-point order) and the nodes of both tries."""
    begins = trie_nodes(counts, F.col("word"), "begins")
    ends = trie_nodes(counts, F.reverse("word"), "ends")
    both = counts.join(begins, "word").join(ends, "word")
    return stored(both.withColumn("id", F.element_at("begins", -1)), "numbered-words")


def near_pairs(numbered: DataFrame) -> DataFrame:
    """id, near_id and near_n of every two words that differ by exactly one letter, both ways."""
    size, letters = F.size("ends") - 1, F.split("word", "")

    def pair(cut: Column, left_out: int, role: Column) -> Column:
        begin, end = F.get("begins", cut), F.get("ends", size - cut - left_out)
        return F.struct(begin.alias("begin"), end.alias("end"), role.alias("role"))

    def without(i: Column) -> Column:
        twin = F.get(letters, i) == F.get(letters, i + 1)
        return pair(i, 1, F.when(twin, WITHOUT_TWIN).otherwise(WITHOUT_LETTER))

    whole = F.transform(F.sequence(F.lit(0), size), lambda i: pair(i, 0, F.lit(WHOLE)))
    pairs = F.concat(whole, F.transform(F.sequence(F.lit(0), size - 1), without))
    met = (
        numbered.where("word <> ''")
        .select("id", "n", F.inline(pairs))
        .groupBy("begin", "end")
        .agg(F.collect_list(F.struct("id", "n", "role")).alias("met"))
        .where(F.size("met") > 1)
    )
    one = met.select("met", F.inline("met"))
    two = one.select("id", "role", F.explode("met").alias("near"))
    replaced = (F.col("role") != WHOLE) & (F.col("near.role") != WHOLE) & (F.col("id") != F.col("near.id"))
    inserted = F.col("role") + F.col("near.role") == WHOLE + WITHOUT_LETTER
    return two.where(replaced | inserted).select("id", F.col("near.id").alias("near_id"), F.col("near.n").alias("near_n"))


def spelling_variants(counts: DataFrame, times: int = 2) -> DataFrame:
    """Group the distinct words of ``counts`` (word, n) by likely spelling.

    Returns word, form, root, n, n_near and form_n. Words are near if one inserted, deleted or
    replaced letter turns one into the other; n_near counts them. ``form`` is the near word of
    largest n (ties: the first in code-point order) if it occurs ``times`` as often or more, else
    null. ``root`` is where following forms ends: the word itself if it has none. Null words are
    left out; other columns don't matter.
    """
    words = numbered_words(stored(counts.where("word is not null").select("word", "n"), "word-counts"))
    near = near_pairs(words).groupBy("id").agg(
        F.count("*").alias("n_near"),
        F.max(F.struct(F.col("near_n").alias("n"), (-F.col("near_id")).alias("last"))).alias("best"),
    )
    frequent = F.col("best.n") >= times * F.col("n")
    chosen = words.join(near, "id", "left").select(
        "id",
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.last")).alias("form_id"),
        F.when(frequent, F.col("best.n")).alias("form_n"),
    )
    chosen = stored(chosen, "chosen-forms")
    # Only words that have a form, or are one, need following.
    moving = chosen.where("form_id is not null").select("id", "form_id")
    ends = moving.select(F.col("form_id").alias("id")).distinct().join(moving, "id", "left_anti")
    linked = moving.unionByName(ends, allowMissingColumns=True)
    roots = chain_top(linked, "id", "form_id").select("id", F.col("top").alias("root_id"))
    names = chosen.select("id", "word")
    forms = names.select(F.col("id").alias("form_id"), F.col("word").alias("form"))
    ends = names.select(F.col("id").alias("root_id"), F.col("word").alias("end"))
    named = chosen.join(roots, "id", "left").join(forms, "form_id", "left").join(ends, "root_id", "left")
    return named.select("word", "form", F.coalesce("end", "word").alias("root"), "n", "n_near", "form_n")
