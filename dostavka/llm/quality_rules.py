"""Quality rules kept as a ledger: every rule is evaluated once per document.

``ledger`` measures each whole text and stores the measurements and one failure bit per rule.
A *policy* is a named set of rules; applying one, or asking what a policy would do without one
of its rules, only needs the stored bits and never reads a text again.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dostavka.llm.common import map_texts, read

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
    "n_repeat_words long"
)

#: Each rule and when a document fails it. A rule's place in this table is its bit, so new
#: rules go to the end and none is ever removed.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines >= 4 AND 100 * n_dup_lines > 50 * n_lines",
    "very_long_words": "word_chars > 25 * n_words",
}

#: Policies by version: the rules whose failure rejects a document.
POLICIES = {
    "base": ("too_few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which occurs at least twice in ``words``."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def measure(texts: list[bytes | None]) -> dict[str, list]:
    """The measurements of whole texts; a null text has no words."""
    out = {c.split()[0]: [] for c in MEASURES.split(", ")}
    for raw in texts:
        raw = raw or b""
        text, words = raw.decode("utf-8", "replace"), raw.split()
        lines = [x for x in text.split("\n") if x.strip(SPACES)]
        out["n_words"].append(len(words))
        out["word_chars"].append(len(text) - sum(map(text.count, SPACES)))
        out["n_symbols"].append(sum(map(text.count, SYMBOLS)))
        out["n_lines"].append(len(lines))
        out["n_dup_lines"].append(len(lines) - len(set(lines)))
        out["n_repeat_words"].append(repeated_words(words))
    return out


def ledger(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (by default doc_id), the measurements and ``failed``: one bit per rule.

    One row per input row, in one pass without a shuffle. Null and empty texts measure zero
    and so fail ``too_few_words``. Repeated rows are judged alike, an empty table gives none.
    """
    measured = map_texts(docs, MEASURES, lambda: measure, keep)
    bits = [F.expr(f"CASE WHEN {test} THEN {1 << i}L ELSE 0L END") for i, test in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def mask(policy: str) -> int:
    """The bits of the rules in ``policy``."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def passes(policy: str, failed: str = "failed") -> Column:
    """Whether a row of the ledger fails no rule of ``policy``."""
    return F.col(failed).bitwiseAND(F.lit(mask(policy))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """For each rule of ``policy``: documents that fail it, and documents that the policy
    would keep without it (``only_this``). Adds up bit patterns, of which there are few."""
    patterns = entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("bits")).agg(
        F.count("*").alias("n")
    )
    rules = F.array(
        *[
            F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).alias("bit"))
            for rule in POLICIES[policy]
        ]
    )
    return (
        patterns.select("bits", "n", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("only_this"),
        )
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and verdict of every document under the current policy."""
    return ledger(read(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes("base")).alias("base_failed"),
        passes("v1").alias("kept"),
        "n_lines",
        "failed",
    )
