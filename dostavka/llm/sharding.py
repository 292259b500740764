"""Shuffle a corpus into shards in two passes, each of which fits into memory.

The first pass scatters documents over memory-sized buckets by seeded hashes; the second
shuffles each bucket (Fisher-Yates) and writes it. A document's shard depends on its id and on
the number of shards alone: each shard draws a hash for the id and the highest one wins, so one
more shard only takes the documents that it wins and no others move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dostavka.llm.common import new_folder, read


def shard_of(shards: int, seed: int) -> Column:
    """The shard from 0 to ``shards - 1`` that wins ``doc_id``. Null ids share one shard."""
    draws = [
        F.struct(F.xxhash64("doc_id", F.lit(seed), F.lit(s)).alias("draw"), F.lit(s).alias("shard"))
        for s in range(shards)
    ]
    return F.array_max(F.array(*draws))["shard"]


def document_size() -> Column:
    """UTF-8 bytes of the text (none for null) and eight for the id."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long")


def write_shards(
    docs: DataFrame, path: str, shards: int = 24, seed: int = 7, bucket_bytes: int = 16 << 20
) -> None:
    """Write ``docs`` to ``path/shard=N/``, in random order within each shard.

    Every column stays, in the struct ``document``, so any names are allowed. ``bucket`` and
    ``position`` order the rows of a shard. Repeated rows stay. A shard that holds more, for
    instance because many rows share an id, gets more buckets, not larger ones.
    """
    sized = docs.select(
        shard_of(shards, seed).alias("shard"),
        document_size().alias("size"),
        F.xxhash64("doc_id", "text", F.lit(seed)).alias("order"),
        F.struct(*[docs[c] for c in docs.columns]).alias("document"),
    )
    buckets = sized.groupBy("shard").agg(F.ceil(F.sum("size") / bucket_bytes).alias("buckets"))
    known = {r.shard: r.buckets for r in buckets.collect()}  # one number a shard
    of_shard = F.element_at(F.array(*[F.lit(int(known.get(s, 1))) for s in range(shards)]), F.col("shard") + 1)
    scattered = sized.select(
        "shard", F.pmod("order", of_shard).cast("int").alias("bucket"), "order", "document"
    ).repartition(max(1, sum(known.values())), "shard", "bucket")
    in_order = F.array_sort(F.collect_list(F.struct("order", "document")))
    if any(f.dataType.typeName() == "map" for f in docs.schema.fields):
        in_order = F.collect_list(F.struct("order", "document"))
    (
        scattered.groupBy("shard", "bucket")
        .agg(F.shuffle(in_order, seed).alias("rows"))
        .select("shard", "bucket", F.posexplode("rows").alias("position", "row"))
        .select("shard", "bucket", "position", "row.document")
        .write.partitionBy("shard")
        .parquet(path)
    )


def sharded_documents(spark: SparkSession, folder: str, shards: int = 24, seed: int = 7) -> DataFrame:
    """Write all documents as shards, read them back and return where each one is.

    ``slot`` counts from 0 within a shard; ``grown_shard`` is the shard of the same document if
    there were one more.
    """
    docs, path = read(spark, folder, "documents"), new_folder(spark, "shards")
    write_shards(docs, path, shards, seed)
    schema = f"bucket int, position int, document struct<{docs.schema.simpleString()[7:-1]}>, shard int"
    written = spark.read.schema(schema).parquet(path)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = written.select("shard", "bucket", "position", "document.doc_id", "document.text").select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        "shard",
        "bucket",
        "position",
        shard_of(shards + 1, seed).alias("grown_shard"),
    )
    sizes = written.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return rows.join(starts, ["shard", "bucket"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        (F.col("first") + F.col("position")).cast("long").alias("slot"),
        "grown_shard",
    )
