"""Document quality by co-training on two views: the text, and the metadata beside it.

Each view has its own classifier. Over some rounds each labels documents that it is sure about
for the other one to learn from. Both are then calibrated on labelled documents that neither
has seen, and the evidence of the two calibrated views is added up to score every document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dostavka.llm.common import byte_slices, map_texts, read

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
EDGES = b".,;:!?\"'()[]{}" + SYMBOLS
N_SHAPES = 6
#: A view is sure about a document if its chance of being good is this far from one half.
SURE = 0.48
#: Groups of documents, for each class, that one view teaches the other, and what they weigh
#: together against the labelled documents.
LESSONS, LESSON_WEIGHT = 8, 0.3


def text_view(text: bytes | None) -> tuple[set[bytes], list[float]]:
    """The distinct words of a whole text, and numbers for its shape: shares of symbols, of
    exclamation marks, of capitals, of repeated words and of digits, and whether it is short."""
    text = text or b""
    words = text.split()
    n, size = max(1, len(words)), max(1, len(text))
    distinct = set(text.lower().split())

    def number_of(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    shape = [
        min(1, number_of(SYMBOLS) / n),
        min(1, text.count(b"!") / n),
        number_of(CAPITALS) / size,
        1 - len(distinct) / n,
        min(1, number_of(b"0123456789") / n),
        float(len(words) < 50),
    ]
    return {w.strip(EDGES) for w in distinct}, shape


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Features:
    """Sparse rows: row numbers, feature numbers and values of what is not zero."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column] * self.value, self.shape[0]) + weights[-1]

    def above(self, other: Features) -> Features:
        """These rows, followed by those of ``other``."""
        n = self.shape[0]
        parts = ((self.row, other.row + n), (self.column, other.column), (self.value, other.value))
        return Features(*map(np.concatenate, parts), (n + other.shape[0], self.shape[1]))

    def fit(self, target: np.ndarray, importance: np.ndarray, steps: int = 200, decay: float = 1e-3) -> np.ndarray:
        """Logistic regression; the last weight is the intercept. Rows of no importance don't
        count."""
        weights = np.zeros(self.shape[1] + 1)
        speed, mean = np.zeros_like(weights), np.zeros_like(weights)
        for step in range(1, steps + 1):
            wrong = importance * (sigmoid(self.scores(weights)) - target) / importance.sum()
            slope = np.append(np.bincount(self.column, wrong[self.row] * self.value, self.shape[1]), wrong.sum())
            slope[:-1] += decay * weights[:-1]
            mean, speed = 0.9 * mean + 0.1 * slope, 0.99 * speed + 0.01 * slope**2
            weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
        return weights


def calibration(scores: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Slope and intercept that turn scores into log-odds."""
    rows = np.arange(len(scores))
    return Features(rows, 0 * rows, scores, (len(rows), 1)).fit(target, np.ones(len(rows)), decay=0)


@dataclass
class QualityModel:
    """Weights of both views, already scaled to log-odds, and the log-odds of a good document."""

    words: dict[bytes, float]
    shape: list[float]
    metadata: dict[str, float]
    text_start: float
    metadata_start: float
    prior: float

    def text_score(self, text: bytes | None) -> float:
        words, shape = text_view(text)
        found = sum(map(self.words.__getitem__, words & self.words.keys()))
        return self.text_start + found + sum(a * b for a, b in zip(self.shape, shape))


def metadata_values() -> F.Column:
    """What is known beside the text, as words: source, language and order of length."""
    size = F.floor(F.log2(F.greatest("n_chars", F.lit(1)))).cast("string")
    known = [F.concat(F.lit(f"{k}="), F.coalesce(v, F.lit(""))) for k, v in (("source", F.col("source")), ("lang", F.col("lang")), ("size", size))]
    return F.array(*known)


def frequent_words(docs: DataFrame, share: float) -> list[bytes]:
    """Words that at least this ``share`` of all documents hold. Tasks count the documents of each
    word before the shuffle; how many words there can be depends on ``share`` only."""
    least = max(10, math.ceil(share * docs.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            columns = [pa.array(times.keys(), pa.binary()), pa.array(times.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

        for batch in batches:
            for part in byte_slices(batch, 4 << 20):
                for text in part.column(0).to_pylist():
                    times.update(text_view(text)[0])
                if len(times) > 300_000:
                    yield counted()
                    times.clear()
        yield counted()

    counts = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(run, "word binary, n long")
    often = counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return [r.word for r in often.orderBy("word").collect()]


@dataclass
class Lessons:
    """What one view learns from the other: means of the features of documents that the other one
    is sure about, in LESSONS groups for each class."""

    rows: Features
    target: np.ndarray
    importance: np.ndarray


def lessons(others: DataFrame, model: QualityModel, words: list[bytes], facts: list[str]) -> list[Lessons]:
    """Score all documents that have no label with both views, and add up the features of those that
    a view is sure about for the other one. Only sums reach the caller's process."""
    sizes = (len(words) + N_SHAPES, len(facts))
    known = [{w: i for i, w in enumerate(words)}, {f: i for i, f in enumerate(facts)}]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((2 * LESSONS, size + 1)) for size in sizes]
        weight = np.array([*(model.words.get(w, 0.0) for w in words), *model.shape])
        said = np.array([model.metadata.get(f, 0.0) for f in facts])
        for batch in batches:
            for part in byte_slices(batch, 4 << 20):
                rows = zip(*(part.column(i).to_pylist() for i in range(3)))
                for group, metadata, text in rows:
                    found, shape = text_view(text)
                    at = [known[0][w] for w in found & known[0].keys()]
                    have = [known[1][f] for f in metadata if f in known[1]]
                    odds = (
                        model.text_start + weight[at].sum() + weight[len(words) :] @ shape,
                        model.metadata_start + said[have].sum(),
                    )
                    if abs(sigmoid(odds[1]) - 0.5) > SURE:
                        row = sums[0][group + LESSONS * (odds[1] > 0)]
                        row[at] += 1
                        row[len(words) : -1] += shape
                        row[-1] += 1
                    if abs(sigmoid(odds[0]) - 0.5) > SURE:
                        row = sums[1][group + LESSONS * (odds[0] > 0)]
                        row[have] += 1
                        row[-1] += 1
        for view, table in enumerate(sums):
            row, feature = np.nonzero(table)
            columns = [np.full(len(row), view), row, feature, table[row, feature]]
            types = [pa.int32(), pa.int32(), pa.int32(), pa.float64()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays(arrays, names=["view", "row", "feature", "total"])

    group = F.pmod(F.xxhash64("text"), F.lit(LESSONS)).cast("int")
    texts = others.select(group.alias("group"), metadata_values().alias("metadata"), F.col("text").cast("binary").alias("text"))
    added = texts.mapInArrow(run, "view int, row int, feature int, total double")
    found = added.groupBy("view", "row", "feature").agg(F.sum("total").alias("total")).toArrow()
    view, row, feature, total = (found.column(i).to_numpy() for i in range(4))
    out = []
    for me, size in enumerate(sizes):
        counts = np.zeros(2 * LESSONS)
        own, documents = view == me, (view == me) & (feature == size)
        counts[row[documents]] = total[documents]
        own &= feature < size
        rows = Features(row[own], feature[own], total[own] / counts[row[own]], (2 * LESSONS, size))
        out.append(Lessons(rows, np.repeat([0.0, 1.0], LESSONS), counts / max(1, counts.sum())))
    return out


def train(
    docs: DataFrame, labels: DataFrame, sample: int = 4000, rounds: int = 2, word_share: float = 0.005
) -> QualityModel:
    """Fit on about ``sample`` labelled documents, drawn by a hash of their id, and on all others.

    Good documents have quality 1 and are not toxic; of labels that repeat an id the worst counts.
    A third of the labelled documents is kept for calibration. In each round, every document outside
    the sample is scored, and what one view is sure about teaches the other. Words count if 10
    documents of the sample or ``word_share`` of all documents hold them. Documents that repeat each
    count. Without labels every document scores one half.
    """
    usable = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("labelled")), F.lit(1 << 30))
    good = F.expr("min(CAST(quality = 1 AND coalesce(toxic, 0) <> 1 AS DOUBLE))")
    chosen = usable.where(drawn < F.lit(int((1 << 30) * min(1, sample / max(1, usable.count())))))
    known = chosen.groupBy("doc_id").agg(good.alias("good"))
    docs = docs.select("doc_id", "text", "source", "lang", "n_chars")

    def views(texts):
        both = [text_view(t) for t in texts]
        return {"words": [list(w) for w, _ in both], "shape": [s for _, s in both]}

    rows = docs.withColumn("metadata", metadata_values()).join(F.broadcast(known), "doc_id")
    found = map_texts(rows, "words array<binary>, shape array<double>", lambda: views, ["good", "metadata"]).toArrow()
    n, target = found.num_rows, found["good"].to_numpy()
    if not n:
        return QualityModel({}, [0.0] * N_SHAPES, {}, 0.0, 0.0, 0.0)
    common = frequent_words(docs, word_share)

    def sparse(column: str, always: list) -> tuple[list, np.ndarray, np.ndarray]:
        """Values that 10 rows have, or that count ``always``, and where they occur."""
        lists = found[column].combine_chunks()
        coded = pc.list_flatten(lists).dictionary_encode()
        at, code = pc.list_parent_indices(lists).to_numpy(), coded.indices.to_numpy()
        values = coded.dictionary.to_pylist()
        often = np.bincount(code, minlength=len(values)) >= 10
        counted = {v: None for v, o in zip(values, often) if o} | dict.fromkeys(always)
        place = {v: i for i, v in enumerate(counted)}
        number = np.array([place.get(v, -1) for v in values], np.int64)
        some = number[code] >= 0
        return list(counted), at[some], number[code][some]

    words, at, column = sparse("words", common)
    shape = np.array(found["shape"].to_pylist()).reshape(n, N_SHAPES)
    text = Features(
        np.concatenate([at, np.repeat(np.arange(n), N_SHAPES)]),
        np.concatenate([column, np.tile(np.arange(N_SHAPES) + len(words), n)]),
        np.concatenate([np.ones(len(at)), shape.ravel()]),
        (n, len(words) + N_SHAPES),
    )
    facts, at, column = sparse("metadata", [])
    metadata = Features(at, column, np.ones(len(at)), (n, len(facts)))

    aside = np.arange(n) % 3 == 2
    aside = aside if aside.any() else ~aside
    learn = ~aside if (~aside).any() else aside
    share = np.clip(target.mean(), 1e-3, 1 - 1e-3)
    taught: list[Lessons | None] = [None, None]
    others = docs.join(F.broadcast(known), "doc_id", "left_anti")
    for step in range(rounds + 1):
        weights, scale = [], []
        for view, lesson in zip((text, metadata), taught):
            rows, wanted, importance = view, target, learn.astype(float)
            if lesson is not None:
                rows = view.above(lesson.rows)
                wanted = np.concatenate([target, lesson.target])
                importance = np.concatenate([importance, lesson.importance * learn.sum() * LESSON_WEIGHT])
            weights.append(rows.fit(wanted, importance))
            scale.append(calibration(view.scores(weights[-1])[aside], target[aside]))
        (w, m), (a, b) = weights, scale
        model = QualityModel(
            dict(zip(words, (w[: len(words)] * a[0]).tolist())),
            (w[len(words) : -1] * a[0]).tolist(),
            dict(zip(facts, (m * b[0]).tolist())),
            float(w[-1] * a[0] + a[1]),
            float(m[-1] * b[0] + b[1]),
            float(np.log(share / (1 - share))),
        )
        if step < rounds:
            taught = lessons(others, model, words, facts)
    return model


def score(docs: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (by default doc_id), text_odds, metadata_odds and score of every row.

    The odds are the log-odds of each view alone. Both contain the share of good documents, so
    it is taken off once where they are added. Null texts count as empty, and metadata that the
    model hasn't met as average. One row per input row, without a shuffle.
    """
    keep = ["doc_id"] if keep is None else keep
    described = docs.select(*keep, "text", metadata_values().alias("__metadata"))

    def odds(texts):
        return {"text_odds": [model.text_score(t) for t in texts]}

    scored = map_texts(described, "text_odds double", lambda: odds, [*keep, "__metadata"])
    evidence = F.lit(model.metadata_start)
    if model.metadata:
        table = F.create_map(*[F.lit(x) for pair in model.metadata.items() for x in pair])
        parts = F.transform("__metadata", lambda fact: F.coalesce(F.element_at(table, fact), F.lit(0.0)))
        evidence += F.aggregate(parts, F.lit(0.0), lambda a, b: a + b)
    total = F.col("text_odds") + F.col("metadata_odds") - F.lit(model.prior)
    return scored.withColumn("metadata_odds", evidence).drop("__metadata").withColumn("score", 1 / (1 + F.exp(-total)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it is more likely good than not."""
    docs = read(spark, folder, "documents")
    scored = score(docs, train(docs, read(spark, folder, "labels")))
    return scored.withColumn("kept", F.col("score") >= 0.5)
