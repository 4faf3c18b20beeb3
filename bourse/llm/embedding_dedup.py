"""Near-duplicate vectors by tiles of int8 products with error bounds.

Every vector is scaled to unit length and rounded to 8-bit steps. The rounding
error's length bounds how far the product of two rounded vectors can be from
their cosine, so only pairs that may reach the threshold are computed again in
double precision. A tile pair returns a link count and one link per vector, not
the list of its pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.components import connected_components, smallest_reachable
from bourse.llm.storage import corpus_table, stored

STRIP = 1024  # rows of a tile multiplied at once, which bounds a task's memory
LARGEST_TILE = 8192  # rows
EXACT_SUM = 1024  # so many products of two int8 values still add up exactly in float32


def quantize(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row: the int8 values (as float32, which BLAS multiplies), their step and the error's length."""
    step = np.abs(unit).max(axis=1) / 127
    rounded = np.rint(unit / step[:, None])
    return rounded.astype(np.float32), step, np.linalg.norm(unit - rounded * step[:, None], axis=1)


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of unit rows whose product is at least `threshold`, some at a time."""
    (a, a_step, a_error), (b, b_step, b_error) = quantize(left), quantize(right)
    for at in range(0, len(left), STRIP):
        rows = slice(at, at + STRIP)
        product = np.zeros((len(a[rows]), len(b)), np.float32)
        for part in range(0, a.shape[1], EXACT_SUM):
            product += a[rows, part:part + EXACT_SUM] @ b[:, part:part + EXACT_SUM].T
        # |x.y - x'.y'| <= |x-x'||y| + |x'||y-y'| with |y| = 1 and |x'| <= 1 + |x-x'|
        least = threshold - a_error[rows, None] - (1 + a_error[rows, None]) * b_error - 1e-4
        i, j = np.nonzero(product >= least / (a_step[rows, None] * b_step))
        i += at
        for some in range(0, len(i), 1 << 16):
            x, y = i[some:some + (1 << 16)], j[some:some + (1 << 16)]
            sure = np.einsum("ij,ij->i", left[x], right[y]) >= threshold
            yield x[sure], y[sure]


def tile_links(threshold: float):
    """For the rows of one pair of tiles: each row's links to the other tile and the smallest id they reach."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("first")  # so that the smallest position is the smallest id
        ids, copies, tile = (table[c].to_numpy() for c in ("first", "copies", "tile"))
        vectors = table["vector"].combine_chunks().values.to_numpy(zero_copy_only=False).reshape(len(ids), -1).astype(np.float64)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        low, high = np.nonzero(tile == tile.min())[0], np.nonzero(tile == tile.max())[0]
        if table["row"][0] != table["column"][0] and tile.min() == tile.max():
            low = low[:0]
        links, smallest = np.zeros(len(ids)), np.arange(len(ids))
        for i, j in close_pairs(vectors[low], vectors[high], threshold):
            i, j = low[i], high[j]
            if table["row"][0] == table["column"][0]:
                i, j = i[i < j], j[i < j]
            links += np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
            joined = smallest[i] != smallest[j]
            if joined.any():
                smallest = smallest_reachable(np.arange(len(ids)), smallest[i[joined]], smallest[j[joined]])[smallest]
        linked = links > 0
        return pa.table({"id": ids[linked], "links": links[linked].astype(np.int64), "smallest": ids[smallest[linked]]})

    return compare


def near_vector_groups(vectors: DataFrame, threshold: float = 0.95, tile_rows: int = 2048, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """Per row of `vectors`: its id, `n_links` (other rows within `threshold`), `component_id` and `kept`.

    The component is the smallest id reachable by links; a row is kept if that
    is its own. Null, empty and zero vectors and those with null or non-finite
    components link with nothing, and neither do vectors of different length.
    Equal vectors are compared once and counted as often as they occur.

    There are at most 24 tiles until a tile would exceed 8,192 rows, which fit a
    task however many of them are close. Beyond that the number of tiles grows,
    and each vector is sent to as many tasks.
    """
    vector = F.col(vector_column)
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).alias("id"), F.when(usable, vector).alias("vector"))
    rows = rows.withColumn("key", F.when(F.col("vector").isNotNull(), F.struct(
        F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b"))))
    distinct = stored(rows.where("vector is not null and id is not null").groupBy("key").agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "vectors")

    count = distinct.count()
    tiles = math.ceil(count / max(tile_rows, min(LARGEST_TILE, math.ceil(count / 24)))) or 1
    tile = F.pmod(F.xxhash64("first"), F.lit(tiles)).cast("int")
    pairs = distinct.select("first", "copies", "vector", F.size("vector").alias("width"), tile.alias("tile")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))).select(
        "first", "copies", "vector", "tile", "width", F.least("tile", "other").alias("row"), F.greatest("tile", "other").alias("column"))
    found = stored(pairs.groupBy("width", "row", "column").applyInArrow(
        tile_links(threshold), "id long, links long, smallest long"), "vectors")

    groups = connected_components(found.select("id", "smallest"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    summary = stored(distinct.select("key", "first", "copies").join(counts, F.col("first") == counts["id"], "left").drop("id").join(
        groups, F.col("first") == groups["id"], "left").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first").alias("component_id")), "vectors")
    result = rows.select("id", "key").join(summary, "key", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(False)))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's links at cosine 0.95 or more, its group and whether it stays."""
    return near_vector_groups(corpus_table(spark, root, "embeddings"))
