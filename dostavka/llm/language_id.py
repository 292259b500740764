"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. The likelihood
of a word is the sum, over all ways to cut it into pieces, of the product of their
probabilities; a forward pass adds them up without listing them. A text's likelihood is the
product over its words, and the languages' posterior follows with equal priors.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field
from itertools import chain

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dostavka.llm.common import bounded, held, map_texts, read, tokenizer_file

UNKNOWN = "und"
WORDS = re.compile(r"[^\W\d_]+").findall
#: Sums over words of at most this many letters stay above underflow. Longer words are scored one
#: at a time; to learn from them they are cut.
LONGEST = 32
#: Words that are scored at once.
BLOCK = 5_000
#: Probability of a letter that the vocabulary lacks, in every language.
ANY_LETTER = 1e-8


def load_pieces(path: str) -> list[str]:
    """The letter pieces of a sentencepiece model; "▁" marks the start of a word."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [p for p in pieces if p.strip("▁").isalpha() and "▁" not in p[1:]]


class Lattice:
    """All places where a piece fits into each of some words, ordered for a forward pass."""

    def __init__(self, words: list[str], found: ahocorasick.Automaton, n_pieces: int):
        word, start, end, piece = [], [], [], []
        for i, text in enumerate(words):
            for at, (size, p) in found.iter(text):
                word.append(i)
                start.append(at + 1 - size)
                end.append(at + 1)
                piece.append(p)
        sizes = np.array([len(w) for w in words])
        letters = np.repeat(np.arange(len(words)), sizes)
        at = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.sizes = sizes
        unknown = np.full(len(letters), n_pieces)
        self.word, self.start, self.end, self.piece = (
            np.concatenate([np.array(known, np.int32), any_letter], dtype=np.int32, casting="unsafe")
            for known, any_letter in ((word, letters), (start, at), (end, at + 1), (piece, unknown))
        )

    def sweep(self, weights: np.ndarray, to: np.ndarray, out_of: np.ndarray, first: np.ndarray, steps):
        """Sums over all paths from ``first``; ``weights``: one row per place."""
        total = np.zeros((len(self.sizes), self.sizes.max(initial=0) + 1, weights.shape[1]))
        total[np.arange(len(self.sizes)), first] = 1
        order = np.argsort(to, kind="stable")
        cuts = np.searchsorted(to[order], np.arange(total.shape[1] + 1))
        for step in steps(total.shape[1]):
            here = order[cuts[step] : cuts[step + 1]]
            if len(here):
                paths = total[self.word[here], out_of[here]] * weights[here]
                for k in range(weights.shape[1]):
                    total[:, step, k] += np.bincount(self.word[here], paths[:, k], len(self.sizes))
        return total

    def forward(self, weights: np.ndarray) -> np.ndarray:
        return self.sweep(weights, self.end, self.start, 0 * self.sizes, lambda n: range(1, n))

    def backward(self, weights: np.ndarray) -> np.ndarray:
        return self.sweep(weights, self.start, self.end, self.sizes, lambda n: range(n - 2, -1, -1))


@dataclass
class LanguageModel:
    """Piece probabilities: one row per piece (and one for any letter), one column a language."""

    languages: list[str]
    pieces: list[str]
    probabilities: np.ndarray
    key: str = field(default_factory=lambda: uuid.uuid4().hex)


def automaton(pieces: list[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for i, piece in enumerate(pieces):
        found.add_word(piece, (len(piece), i))
    found.make_automaton()
    return found


def parts(word: str) -> list[str]:
    """``word`` with its start mark, in parts of at most LONGEST letters."""
    marked = "▁" + word
    return [marked[i : i + LONGEST] for i in range(0, len(marked), LONGEST)]


def fit(
    counts: list[tuple[str, str, int]], pieces: list[str], rounds: int = 3, prior: float = 0.01
) -> LanguageModel:
    """Piece probabilities from (language, word, times) by expectation-maximisation.

    ``prior`` is the count that every piece has in every language beforehand. Starts from how
    often each piece fits anywhere; each round weighs a piece by the share of segmentations,
    by likelihood, that use it.
    """
    languages = sorted({c[0] for c in counts})
    column, times = {x: i for i, x in enumerate(languages)}, {}
    for language, word, n in counts:
        for part in parts(word):
            times.setdefault(part, np.zeros(len(languages)))[column[language]] += n
    words, found, size = list(times), automaton(pieces), BLOCK
    blocks = [
        (Lattice(words[i : i + size], found, len(pieces)), np.array([times[w] for w in words[i : i + size]]))
        for i in range(0, len(words), size)
    ]
    table = np.ones((len(pieces) + 1, len(languages)))
    for step in range(rounds + 1):
        expected = np.full(table.shape, prior)
        for places, n in blocks:
            if step:
                weights = table[places.piece]
                ahead, behind = places.forward(weights), places.backward(weights)
                whole = behind[:, 0]
                share = ahead[places.word, places.start] * weights * behind[places.word, places.end]
                share = share / whole[places.word] * n[places.word]
            else:
                share = n[places.word]
            for k in range(len(languages)):
                expected[:, k] += np.bincount(places.piece, share[:, k], len(table))
        expected[-1] = 0
        table = expected / np.maximum(expected.sum(0), 1e-300)
        table[-1] = ANY_LETTER
    return LanguageModel(languages, pieces, table)


class Scorer:
    """Log-likelihoods of texts; scores each distinct word once."""

    def __init__(self, model: LanguageModel):
        self.model, self.found = model, automaton(model.pieces)
        self.row: dict[str, int] = {}
        self.table = np.zeros((0, len(model.languages)))

    def learn(self, words: list[str]) -> None:
        """Add the log-likelihoods of ``words`` to the table."""
        long = [w for w in words if len(w) >= LONGEST]
        words = [w for w in words if len(w) < LONGEST]
        scores = np.zeros((len(words) + len(long), len(self.model.languages)))
        for i in range(0, len(words), BLOCK):
            places = Lattice(["▁" + w for w in words[i : i + BLOCK]], self.found, len(self.model.pieces))
            sums = places.forward(self.model.probabilities[places.piece])
            scores[i : i + len(places.sizes)] = np.log(sums[np.arange(len(places.sizes)), places.sizes])
        for i, word in enumerate(long, len(words)):
            scores[i] = self.long_word("▁" + word)
        self.row.update(zip([*words, *long], range(len(self.table), len(self.table) + len(scores))))
        self.table = np.concatenate([self.table, scores])

    def long_word(self, word: str) -> np.ndarray:
        """Log-likelihoods of a word of any length. The sums are scaled anew after each letter, and
        only as many are kept as the longest piece has letters."""
        probabilities, longest = self.model.probabilities, max(map(len, self.model.pieces), default=1)
        sums, scale = np.zeros((longest + 1, probabilities.shape[1])), np.zeros(probabilities.shape[1])
        sums[0] = 1
        matches = self.found.iter(word) if self.model.pieces else iter(())
        found = next(matches, None)
        for at in range(len(word)):
            total = sums[0] * probabilities[-1]
            while found is not None and found[0] == at:
                size, piece = found[1]
                total = total + sums[size - 1] * probabilities[piece]
                found = next(matches, None)
            sums = np.concatenate([[total], sums[:-1]]) / total
            scale += np.log(total)
        return scale

    def predict(self, texts: list[bytes | None]) -> dict[str, list]:
        """Most likely language and its posterior, or ``und`` and 0 without a letter."""
        if not bounded(self.row, 250_000):
            self.table = self.table[:0]
        words = [WORDS((t or b"").decode("utf-8", "replace").lower()) for t in texts]
        unseen = [w for w in dict.fromkeys(w for ws in words for w in ws) if w not in self.row]
        if unseen and self.model.languages:
            self.learn(unseen)
        out: dict[str, list] = {"lang_pred": [], "score": []}
        for found in words:
            # Signs like "²" count as word characters but are no letters.
            if not any(map(str.isalpha, chain.from_iterable(found))) or not self.model.languages:
                out["lang_pred"].append(UNKNOWN)
                out["score"].append(0.0)
                continue
            total = self.table[[self.row[w] for w in found]].sum(0)
            odds = np.exp(total - total.max())
            out["lang_pred"].append(self.model.languages[int(total.argmax())])
            out["score"].append(float(odds.max() / odds.sum()))
        return out


def scorer(model: LanguageModel) -> Scorer:
    """The scorer of ``model``, shared by the tasks of a Python worker."""
    return held(("languages", model.key), lambda: Scorer(model))


def held_out() -> F.Column:
    """Documents set aside for measuring accuracy: a fifth, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, pieces: list[str], per_language: int = 200) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language, drawn by a hash of their id.

    Only rows with a text and a language count, and none that ``held_out`` sets aside. The
    sample's word counts, whose size ``per_language`` bounds, are added up on the executors.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").where(~held_out())
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 30)) / (1 << 30)
    counts = (
        labelled.select("lang", "text", draw.alias("draw"))
        .join(F.broadcast(sizes), "lang")
        .where(F.col("draw") * F.col("n") < per_language)
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    return fit([tuple(r) for r in counts.collect()], pieces)


def identify(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (by default doc_id), lang_pred and score of every whole text.

    One row per input row, without a shuffle. Null texts and texts without a letter give
    ``und`` and 0, and so does every text if the model has no language.
    """
    return map_texts(docs, "lang_pred string, score double", lambda: scorer(model).predict, keep)


def document_languages(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Predicted language of every document, and whether it was set aside from training."""
    docs = read(spark, folder, "documents")
    model = train(docs, load_pieces(tokenizer_file("piece_bpe_32k.model", tokenizers)))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
