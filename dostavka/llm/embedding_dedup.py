"""Near-duplicate embeddings by int8 tile products with rigorous error bounds.

Vectors of a label are dealt to the nearest of some reference vectors. Those close to the border
of another reference's cell are guests there, and pairs whose cells rule out the threshold never
meet. A cell is cut into tiles, and each pair of tiles is one matrix product of their int8 forms. Each vector knows how far its int8 form is from it, which bounds the error of every
product; only pairs that may reach the threshold within that bound are computed again in double
precision. A tile pair returns link counts and a spanning forest, not its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dostavka.llm.common import read, stored
from dostavka.llm.components import Forest, components


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors, their int8 forms, the forms' scales, and their distance from the vectors."""
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return unit, small, scale, np.linalg.norm(unit - small * scale[:, None], axis=1)


def tile_links(tile: pa.Table, threshold: float, block: int = 512) -> pa.Table:
    """Links between the two sides of one tile pair: for each vector with links how many
    (``n``, copies counted), and for the forest a smaller vector it is connected to (``to``)."""
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    side = tile["side"].to_numpy()
    wide = tile["vector"].combine_chunks()
    vectors = wide.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
    unit, small, scale, error = quantised(vectors)
    # Products of int8 values are whole numbers, which float32 holds exactly up to 2**24.
    exact = np.float32 if small.shape[1] <= 1040 else np.float64
    small = small.astype(exact)
    first, second = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
    links, forest = np.zeros(len(ids), np.int64), Forest(len(ids))
    for i in range(0, len(first), block):
        a = first[i : i + block]
        for j in range(0, len(second), block):
            b = second[j : j + block]
            near = (small[a] @ small[b].T) * scale[a, None] * scale[b]
            slack = error[a, None] * (1 + error[b]) + error[b] + 1e-6
            x, y = np.nonzero(near >= threshold - slack)
            x, y = a[x], b[y]
            if len(ids) == len(first):  # a tile with itself: each pair once
                x, y = x[x < y], y[x < y]
            sure = np.einsum("ij,ij->i", unit[x], unit[y]) >= threshold
            x, y = x[sure], y[sure]
            np.add.at(links, x, copies[y])
            np.add.at(links, y, copies[x])
            forest.link(x, y)
    some = np.flatnonzero(links)
    return pa.table({"id": ids[some], "n": links[some], "to": ids[forest.root[some]]})


def unit_vectors(lists: pa.ListArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix, scaled to length one."""
    wide = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    return quantised(wide)[0]


def in_cells(batch: pa.RecordBatch, references: dict[int, np.ndarray], threshold: float) -> pa.RecordBatch:
    """``batch`` (its last columns: length, tiles, embedding) with the ``home`` cell of each vector
    and all ``cells`` it takes part in.

    Home is the nearest of the first ``tiles`` references. If two vectors at most ``reach`` apart
    have different homes, each is at most ``reach`` from the border between them, so it is enough
    that the one with the higher home is a guest in the lower one.
    """
    reach = np.sqrt(max(0.0, 2 - 2 * threshold))
    lengths, tiles = batch["length"].to_numpy(), batch["tiles"].to_numpy()
    most = max([1, *map(len, references.values())])
    home, part = np.zeros(len(lengths), np.int32), np.zeros((len(lengths), most), bool)
    for length in np.unique(lengths):
        if length in references:
            rows, known = np.flatnonzero(lengths == length), references[length]
            near = unit_vectors(batch["embedding"].take(pa.array(rows))) @ known.T
            near[np.arange(len(known)) >= tiles[rows, None]] = -np.inf
            home[rows] = near.argmax(axis=1)
            apart = np.sqrt(np.maximum(0, 2 - 2 * (known @ known.T)))[home[rows]]
            border = near.max(axis=1, keepdims=True) - near <= reach * apart + 1e-6
            part[rows, : len(known)] = border & (np.arange(len(known)) < home[rows, None])
    part[np.arange(len(home)), home] = True
    ends = np.append(0, np.cumsum(part.sum(axis=1))).astype(np.int32)
    cells = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.nonzero(part)[1].astype(np.int32)))
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(home), cells], [*batch.schema.names, "home", "cells"])


def sampled_references(vectors: DataFrame, most: int) -> dict[int, np.ndarray]:
    """At most ``most`` of the vectors, scaled to length one, by their number of components."""
    sample = vectors.orderBy(F.xxhash64("id")).select("embedding").limit(most).collect()
    by_length: dict[int, list] = {}
    for (vector,) in sample:
        by_length.setdefault(len(vector), []).append(vector)
    return {n: unit_vectors(pa.array(found)) for n, found in by_length.items()}


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, tile: int = 1024, references: int = 512
) -> DataFrame:
    """vec_id, n_links and component_id of every row of ``vectors`` (vec_id, embedding, label).

    Rows link if their labels and lengths are equal and their cosine is ``threshold`` or more.
    Null labels, and vectors that are null, empty, zero or hold a null, NaN or infinity, link
    with nothing. Equal vectors are compared once and counted as often as they occur. Tasks
    compare ``tile`` by ``tile`` vectors. A label has a cell for each ``tile`` vectors, up to
    ``references`` cells; beyond that its cells grow, so raise it for labels of very many vectors.
    Neither setting changes the result.
    """
    usable = F.expr(
        "label IS NOT NULL AND size(embedding) > 0"
        " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
        " AND exists(embedding, x -> x <> 0)"
    )
    rows = vectors.select("vec_id", "label", "embedding")
    distinct = (
        rows.where(usable)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    distinct = stored(distinct, "vectors")
    sizes = distinct.groupBy("label", F.size("embedding").alias("length")).agg(
        F.ceil(F.count("*") / tile).cast("int").alias("tiles")
    )
    known = sampled_references(distinct, references)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield in_cells(batch, known, threshold)

    sized = distinct.withColumn("length", F.size("embedding")).join(sizes, ["label", "length"])
    sized = sized.select("id", "copies", "label", "length", "tiles", "embedding")
    found_cells = StructType([*sized.schema, *StructType.fromDDL("home int, cells array<int>")])
    members = sized.mapInArrow(placed, found_cells).withColumn("cell", F.explode("cells"))
    at_home = F.col("home") == F.col("cell")
    cells = members.groupBy("label", "length", "cell").agg(
        F.ceil(F.count_if(at_home) / tile).cast("int").alias("own"),
        F.ceil(F.count_if(~at_home) / tile).cast("int").alias("guests"),
    )
    # Tiles of a cell's own vectors come first; those of guests only meet these.
    mine = F.when(at_home, F.pmod(F.xxhash64("id"), F.greatest("own", F.lit(1)))).otherwise(
        F.col("own") + F.pmod(F.xxhash64("id"), F.greatest("guests", F.lit(1)))
    )
    met = F.col("own") + F.when(at_home, F.col("guests")).otherwise(0)
    dealt = (
        members.join(cells.where("own > 0"), ["label", "length", "cell"])
        .withColumn("mine", mine.cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
        .select(
            "label",
            "length",
            "cell",
            F.least("mine", "other").alias("i"),
            F.greatest("mine", "other").alias("j"),
            F.when(F.col("mine") == F.col("other"), 2).when(F.col("mine") < F.col("other"), 0).otherwise(1).alias("side"),
            "id",
            "copies",
            F.col("embedding").alias("vector"),
        )
    )

    def links(pair: pa.Table) -> pa.Table:
        return tile_links(pair, threshold)

    pairs = dealt.groupBy("label", "length", "cell", "i", "j")
    found = stored(pairs.applyInArrow(links, "id long, n long, to long"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    joined = components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    rooted = (
        distinct.join(counts, "id", "left")
        .join(joined, F.col("id") == F.col("node"), "left")
        .withColumn("root", F.coalesce("component", "id"))
    )
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = rooted.join(names, "root").select(
        "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    linked = rows.where(usable).join(classes, ["label", "embedding"])
    alone = rows.where(~F.coalesce(usable, F.lit(False)))
    return linked.select("vec_id", "n_links", "component_id").union(
        alone.select("vec_id", F.lit(0).cast("long"), "vec_id")
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding; the first vector of each component is kept."""
    found = near_duplicate_vectors(read(spark, folder, "embeddings"), threshold=0.98)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
