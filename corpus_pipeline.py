"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step before
it left, and the folder of tables; what it returns is written as Parquet and read again as the
next step's documents. All steps but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dostavka.llm import language_id, packing, quality_rules, simhash_dedup, substring_dedup
from dostavka.llm.common import read, stored, tokenizer_file

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def follow_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the current policy of quality rules."""
    return quality_rules.ledger(docs, COLUMNS).where(quality_rules.passes("v1")).select(COLUMNS)


def have_a_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised with a posterior of one half or more."""
    model = language_id.train(docs, language_id.load_pieces(tokenizer_file("piece_bpe_32k.model")))
    found = language_id.identify(docs, model, COLUMNS)
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= 0.5)).select(COLUMNS)


def differ(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows that repeat an id with the same text are one document. Documents without an id stay if
    their group has none with one."""
    found = simhash_dedup.near_duplicates(docs, words_each=4, max_bits=4)
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    kept = docs.join(first, docs.doc_id.eqNullSafe(first.doc_id), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"]).select(COLUMNS)


def lose_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur more than once; empty ones go."""
    cut = substring_dedup.remove_repeats(docs, 35, ["doc_id", "lang", "source"])
    text = F.col("kept_text")
    left = cut.where("n_words > n_removed").withColumns({"text": text, "n_chars": F.length(text).cast("long")})
    return left.select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 2,048 tokens, with the token ids of the texts that are left."""
    return packing.pack_tokens(docs)


STAGES = [
    ("quality rules", follow_rules),
    ("language", have_a_language),
    ("near duplicates", differ),
    ("repeated passages", lose_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All steps over the ``documents`` of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, step in STAGES[:-1]:
        docs = stored(step(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
