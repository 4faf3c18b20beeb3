"""Licence notices found by the Dice coefficient over word pairs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.storage import corpus_table
from bourse.llm.text import lines, let, window_hashes, words

#: Licence name and the wording of its notice.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("reserved", "All rights reserved."),
]


def plain_words(text: Column) -> Column:
    """The words of `text` without case and punctuation."""
    return words(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def best_windows(hits: Column, size: Column, least: float, reach: int) -> Column:
    """The passages from one of `hits` (at, code) to another that reach `least`, without those that overlap a better one.

    `hits` are a text's word pairs that a notice of `size` pairs has too, so the
    best passage starts and ends with one. None has more than `reach` pairs.
    """
    def best_from(hit: Column, k: Column) -> Column:
        def ending(last: Column, n: Column) -> Column:
            shared = F.size(F.array_distinct(F.transform(F.slice(hits, k + 1, n + 1), lambda h: h["code"])))
            return F.struct((2 * shared / (last["at"] - hit["at"] + 1 + size)).alias("dice"), (-hit["at"]).alias("start"), last["at"].alias("end"))

        return F.array_max(F.transform(F.slice(hits, k + 1, reach), ending))

    def apart(found: Column) -> Column:
        def beaten(one: Column, k: Column) -> Column:
            near = F.slice(found, F.greatest(k + 1 - reach, F.lit(1)), 2 * reach)
            return F.exists(near, lambda other: (other > one) & (-other["start"] <= one["end"]) & (-one["start"] <= other["end"]))

        return F.filter(found, lambda one, k: ~beaten(one, k))

    return let(F.filter(F.transform(hits, best_from), lambda one: one["dice"] >= least), apart)


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """The licence notices in `docs` (doc_id, text): doc_id, line (from 0), license and dice.

    A notice may stand anywhere in a text, within a line or across line ends; the
    latter have line -1. Two sets of sizes a and b can only reach a Dice
    coefficient d if d / (2 - d) <= a / b <= (2 - d) / d, so each template meets
    only passages of fitting size and texts that share enough word pairs with it.
    Passages that fit several licences return each of them; texts without a
    notice, empty and null ones return no row.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(templates, "license string, notice string").select(
        "license", F.array_distinct(window_hashes(plain_words(F.col("notice")), 2)).alias("notice")).where(F.size("notice") > 0)
    notices = [row.notice for row in known.collect()]
    codes = sorted({code for notice in notices for code in notice})
    reach = int(max(map(len, notices), default=0) * (2 - least) / least) + 1

    pairs = F.transform(window_hashes(plain_words(F.col("text")), 2), lambda code, at: F.struct(at.alias("at"), code.alias("code")))
    hits = F.filter(pairs, lambda pair: pair["code"].isin(codes))
    texts = docs.select("doc_id", "text", F.explode(F.array(hits)).alias("hits")).where(F.size("hits") > 0)
    own = F.filter("hits", lambda hit: F.array_contains("notice", hit["code"]))
    enough = F.size(F.array_intersect(F.transform("hits", lambda hit: hit["code"]), "notice")) >= F.size("notice") * least / (2 - least)
    found = texts.join(F.broadcast(known), enough).select(
        "doc_id", "text", "license", F.explode(let(own, lambda h: best_windows(h, F.size("notice"), least, reach))).alias("best"))

    def line_of(word: Column) -> Column:
        """The line of the text's `word`th word: how many lines end before it."""
        counts = F.transform(lines(F.col("text")), lambda line: F.size(plain_words(line)))
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("line"))
        return F.aggregate(counts, start, lambda now, n: F.struct(
            (now["words"] + n).alias("words"), (now["line"] + (now["words"] + n <= word).cast("int")).alias("line")))["line"]

    first, last = line_of(-F.col("best.start")), line_of(F.col("best.end") + 1)
    return found.select("doc_id", F.when(first == last, first).otherwise(-1).alias("line"), "license", F.col("best.dice").alias("dice"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents."""
    return scan_licenses(corpus_table(spark, root, "documents"))
