"""SimHash near-duplicate groups by a range join over bit counts.

A fingerprint's 64 bits are mapped to bit counts of two-bit segments. The
Manhattan distance between two such vectors never exceeds the number of
differing bits, so all fingerprints within three bits lie within distance
three. One half of the segments then lies within distance one, and a grid over
each half finds the pair by visiting the own cell and those one step up. Every
candidate is verified on the full fingerprints.
"""

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.components import connected_components, smallest_reachable
from bourse.llm.storage import corpus_table, stored
from bourse.llm.text import let

SEED = 42
EVEN_BITS = 0x55555555
BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingle hashes. Shorter
    texts are one shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle)), strict=False) if len(words) > shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
    by_place = hashes.view(np.uint8).reshape(-1, 8) + np.arange(8) * 256
    counts = np.bincount(by_place.ravel(), minlength=2048).reshape(8, 256) @ BITS_OF_BYTE
    return int(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text)


def near_links(points: DataFrame, max_distance: int = 3, dense_cell: int = 512) -> DataFrame:
    """Links (`a`, `b`) that connect all `points` within `max_distance` (at most 3) bits.

    `points` has a unique `id` and a distinct `print` per row. Cells with up to
    `dense_cell` points return each link found. Larger ones are compared in
    blocks, and each block returns one link per point to the smallest id it
    reaches, which joins the same points without listing all pairs.
    """
    if max_distance > 3:
        raise ValueError("two halves guarantee one within a single step only up to a distance of 3")
    cells = points.select("id", "print", F.explode(_cells()).alias("at")).select("id", "print", "at.*")
    homes = cells.where(~F.col("visits")).select("cell", F.col("id").alias("b"), F.col("print").alias("b_print"))
    guests = cells.select("cell", "visits", F.col("id").alias("a"), F.col("print").alias("a_print"))
    sizes = homes.groupBy("cell").agg(F.count("*").alias("n")).where(F.col("n") > dense_cell)
    dense = stored(sizes, "cells")
    near = F.bit_count(F.col("a_print").bitwiseXOR(F.col("b_print"))) <= max_distance
    once = F.col("visits") | (F.col("a") < F.col("b"))
    links = guests.join(homes, "cell").where(near & once)
    if dense.isEmpty():
        return links.select("a", "b")
    links = guests.join(dense, "cell", "left_anti").join(homes, "cell").where(near & once)
    return links.select("a", "b").union(_dense_links(cells.join(dense, "cell"), max_distance, dense_cell))


def _cells() -> Column:
    """Both halves' own cell, and the cells one step up in one segment."""
    def half(number: int) -> Column:
        bits = F.shiftrightunsigned("print", 32 * number).bitwiseAND(F.lit(0xFFFFFFFF))
        counts = bits.bitwiseAND(F.lit(EVEN_BITS)) + F.shiftright(bits, 1).bitwiseAND(F.lit(EVEN_BITS))
        return let(counts, lambda own: F.concat(
            F.array(place(own, number, False)),
            F.transform(F.filter(steps, lambda step: own.bitwiseAND(step * 2) == 0), lambda step: place(own + step, number, True))))

    def place(cell: Column, number: int, visits: bool) -> Column:
        return F.struct((cell * 2 + number).alias("cell"), F.lit(visits).alias("visits"))

    steps = F.lit([1 << k for k in range(0, 32, 2)]).cast("array<bigint>")
    return F.concat(half(0), half(1))


def _dense_links(cells: DataFrame, max_distance: int, block: int) -> DataFrame:
    parts = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("print"), parts).cast("int")
    every = F.sequence(F.lit(0), parts - 1)
    blocks = cells.withColumn("own", own).select(
        "cell", "id", "print", F.explode(F.array(F.lit(True), F.lit(False))).alias("home"), "visits", "own", every.alias("every")
    ).where("not (home and visits)").withColumn("other", F.explode("every")).select(
        "cell", "id", "print", "home",
        F.when(F.col("home"), F.col("own")).otherwise(F.col("other")).alias("row"),
        F.when(F.col("home"), F.col("other")).otherwise(F.col("own")).alias("column"))

    def connect(rows: pd.DataFrame) -> pd.DataFrame:
        home = rows["home"].to_numpy()
        at, prints, ids = np.arange(len(rows)), rows["print"].to_numpy(), rows["id"].to_numpy()
        left, right = [], []
        for i in at[home]:
            near = np.bitwise_count((prints[~home] ^ prints[i]).view(np.uint64)) <= max_distance
            right.append(at[~home][near])
            left.append(np.full(near.sum(), i))
        if not left:
            return pd.DataFrame({"a": ids[:0], "b": ids[:0]})
        return pd.DataFrame({"a": ids, "b": smallest_reachable(ids, np.concatenate(left), np.concatenate(right))}).query("a != b")

    kind = cells.schema["id"].dataType.simpleString()
    return blocks.groupBy("cell", "row", "column").applyInPandas(connect, f"a {kind}, b {kind}")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 3, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Per row of `docs`: its id, `print` and `component_id`, the smallest id linked to it through any chain.

    Null and empty texts share fingerprint zero and are linked like any other.
    Rows without an id get a null component unless an equal text has one.
    """
    prints = stored(docs.select(F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle).alias("print")), "prints")
    points = stored(prints.groupBy("print").agg(F.min("id").alias("first")), "prints")
    links = near_links(points.where("first is not null").select(F.col("first").alias("id"), "print"), max_distance)
    found = connected_components(links)
    groups = stored(points.join(found, points["first"] == found["id"], "left").select(
        "print", F.coalesce("component_id", "first").alias("component_id")), "prints")
    return prints.join(groups, "print").select(F.col("id").alias(id_column), "print", "component_id")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group: three-word shingles, at most three differing bits."""
    groups = near_duplicate_groups(corpus_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
