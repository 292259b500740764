"""Order totals kept current while order lines arrive as appended files.

Lines are read as a stream and joined to the (static) product table; a streaming
aggregation keeps one running sum per order in the state store and emits the orders each
micro-batch changed. Those are upserted into the output table (see
:mod:`dostavka.streaming.changelog`). The streaming checkpoint makes a restart resume after
the last committed batch, so rows are neither lost nor counted twice, whatever the split of
the input into files and batches.

For very large order volumes, run the session with the RocksDB state store provider so the
per-order state lives on local disk rather than on the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from dostavka.functions import line_value
from dostavka.sources.schemas import ORDER_DETAILS, PRODUCTS
from dostavka.sources.tables import read_table
from dostavka.streaming.changelog import (
    COMPACT_AFTER,
    attempt_for,
    compact_if_due,
    default_locations,
    read_latest,
    run_until_caught_up,
    stream_path,
)


# Tasks that share the lines of one product where products are too many to broadcast.
SHARES = 16


def order_total_updates(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Running ``order_id, order_total`` over a stream of lines of existing products.

    Adaptive execution doesn't split joins in a stream, so each product is repeated once per
    share and its lines are dealt over the shares by order.
    """
    shares = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share")
    dealt = lines.withColumn("share", F.pmod(F.hash("order_id"), F.lit(SHARES)))
    priced = dealt.join(products.select("product_id", "price", shares), ["product_id", "share"])
    return priced.groupBy("order_id").agg(
        F.sum(line_value()).cast("decimal(38,2)").alias("order_total")
    )


def stream_order_totals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkpoint: str | None = None,
    products_source: str | None = None,
    compact_after: int = COMPACT_AFTER,
) -> DataFrame:
    """Bring the order-totals table up to date with every line file now in ``source`` and
    return it: one row per order with lines of existing products.

    ``source`` holds ``pd_order_details`` as a folder of appended files (or files named
    ``pd_order_details*.parquet``); products are read from ``products_source`` (default:
    the same folder). If a file is delivered again with other content, all files are processed
    anew. The output is compacted once ``compact_after`` batches have arrived
    since its last snapshot.
    """
    default_output, default_checkpoint = default_locations(spark, "order_totals", source)
    output = output or default_output
    checkpoint = checkpoint or default_checkpoint
    files = stream_path(spark, source, "pd_order_details")
    output, checkpoint = attempt_for(spark, files, output, checkpoint)
    products = read_table(spark, products_source or source, "pd_products", PRODUCTS)
    lines = spark.readStream.schema(ORDER_DETAILS).parquet(files)
    updates = order_total_updates(lines, products)
    run_until_caught_up(updates, output, checkpoint)
    compact_if_due(spark, output, ["order_id"], updates.schema, compact_after)
    return read_latest(spark, output, ["order_id"], updates.schema)
