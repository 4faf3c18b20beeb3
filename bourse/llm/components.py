"""Connected components of a link table, computed with joins and group minima."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach, itself included.

    `links` has two id columns; direction, repeats and self links don't matter,
    and links with a null end are ignored. Returns `id` and `component_id` for
    every id with a link to another one.

    Alternates two steps until nothing changes: each node's larger neighbours
    move to its smallest neighbour, then so do its smaller ones. The number of
    rounds grows with the logarithm of the longest chain. Minima are computed
    before the join, so a node with very many links never gathers them in a task.
    """
    first, second = links.columns
    pairs = links.where(F.col(first) != F.col(second)).select(
        F.greatest(first, second).alias("high"), F.least(first, second).alias("low")).distinct()
    pairs, before = stored(pairs, "links"), None
    while (state := _fingerprint(pairs)) != before:
        before = state
        both = pairs.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            pairs.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = stored(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("smallest")), "links")
        larger = both.join(least, "node").where("other > node").select(
            F.col("other").alias("high"), F.col("smallest").alias("low")).distinct()
        larger = stored(larger, "links")
        least = stored(larger.groupBy("high").agg(F.min("low").alias("smallest")), "links")
        moved = larger.join(least, "high").select(F.inline(F.array(
            F.struct(F.col("high").alias("high"), F.col("smallest").alias("low")),
            F.struct(F.col("low").alias("high"), F.col("smallest").alias("low")))))
        pairs = stored(moved.where("high != low").distinct(), "links")
    return pairs.select(F.col("high").alias("id"), F.col("low").alias("component_id")).union(
        pairs.select(F.col("low").alias("id"), F.col("low").alias("component_id")).distinct())


def _fingerprint(pairs: DataFrame) -> tuple:
    row = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
    return tuple(row)


def smallest_reachable(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For one block of links between positions of `ids`: the smallest id each position reaches."""
    label, before = ids.copy(), None
    while before is None or (label != before).any():
        before = label.copy()
        np.minimum.at(label, left, label[right])
        np.minimum.at(label, right, label[left])
    return label
