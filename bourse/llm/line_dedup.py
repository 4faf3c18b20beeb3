"""Removal of boilerplate lines by how many of a site's pages carry them, and of long passages that any two pages share.

Only hashes of lines are counted and compared. The texts themselves are moved
once, to meet the list of lines that their page loses.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.storage import corpus_table, stored, unpacked
from bourse.llm.text import lines, words


def page_lines(pages: DataFrame, site: str = "source") -> DataFrame:
    """Each distinct line with a word of each page, as a hash with its number of words."""
    distinct = F.transform(F.array_distinct(lines(F.col("text"))), lambda line: F.struct(
        F.xxhash64(line).alias("line"), F.size(words(line)).alias("n_words")))
    return pages.select(F.col("doc_id").alias("page"), F.col(site).alias("site"), F.inline(distinct)).where("n_words > 0")


def removed_lines(pages: DataFrame, site: str = "source", most_pages: float = 0.01, short_line: int = 5, most_pages_short: float = 0.1,
                  least_words: int = 50) -> DataFrame:
    """Per page, the hashes of the lines it loses; pages that lose none are left out.

    A line goes if it stands on more than `most_pages` of its site's pages, or if
    it has `least_words` or more words and any other page has it. Lines under
    `short_line` words, such as a closing bracket or a one-word sentence, repeat by
    chance and go only beyond `most_pages_short`. A line on a single page always
    stays, and the page with the smallest doc_id keeps each line in either case.
    """
    found = stored(page_lines(pages, site), "lines")
    totals = pages.groupBy(F.col(site).alias("of")).agg(F.count("*").alias("all"))
    ratio = F.when(F.col("n_words") < short_line, most_pages_short).otherwise(most_pages)
    counted = found.groupBy("site", "line", "n_words").agg(F.count("*").alias("pages"), F.min("page").alias("first")).where("pages > 1")
    frequent = counted.join(totals, F.col("site").eqNullSafe(F.col("of"))).where(F.col("pages") > F.col("all") * ratio).select(
        F.col("site").alias("of"), F.col("line").alias("common"), "first")
    long = found.where(F.col("n_words") >= least_words)
    shared = long.groupBy(F.col("line").alias("common")).agg(F.count("*").alias("pages"), F.min("page").alias("first")).where("pages > 1")
    lost = found.join(frequent, (F.col("line") == F.col("common")) & F.col("site").eqNullSafe(F.col("of"))).select("page", "site", "line", "first").union(
        long.join(shared, F.col("line") == F.col("common")).select("page", "site", "line", "first"))
    return stored(lost.where(~F.col("page").eqNullSafe(F.col("first"))).groupBy("page", "site").agg(F.collect_set("line").alias("lost")), "lines")


def clean_rows(pages: DataFrame, site: str = "source", **limits: float) -> DataFrame:
    """Each whole row of `pages` as the struct `row`, its `text` without the lines that `removed_lines` names, and `n_dropped_lines`.

    The list grows with the corpus, so it always meets the texts in a shuffle, however short it is.
    """
    lost = removed_lines(pages, site, **limits).hint("shuffle_hash")
    same_page = F.col("row.doc_id").eqNullSafe(F.col("page")) & F.col("row").getField(site).eqNullSafe(F.col("site"))
    joined = pages.select(F.struct("*").alias("row")).join(lost, same_page, "left")
    text = F.col("row.text")
    kept = F.when(F.col("lost").isNotNull(), F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("lost", F.xxhash64(line))))
    return joined.withColumn("kept", kept).select(
        "row", F.coalesce(F.array_join("kept", "\n"), text).alias("text"),
        F.coalesce(F.size(F.split(text, "\n")) - F.size("kept"), F.lit(0)).alias("n_dropped_lines"))


def drop_boilerplate(pages: DataFrame, site: str = "source", **limits: float) -> DataFrame:
    """`pages` with boilerplate lines and repeated passages removed from `text`, and `n_dropped_lines` added.

    `limits` are those of `removed_lines`. No text vanishes from the corpus, not even
    that of a page which the site repeats in many copies. Pages without a site count
    as one site; pages without an id lose the lines that a page with one has, as do
    repeated rows together; a null text stays null. Texts may be of any length. An
    `n_dropped_lines` that `pages` already has is replaced, all other columns pass through.
    """
    return unpacked(clean_rows(pages, site, **limits), "text", "n_dropped_lines")


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without its source's boilerplate lines and without long passages of earlier documents."""
    pages = drop_boilerplate(corpus_table(spark, root, "documents").select("doc_id", "source", "text"))
    return pages.select("doc_id", "n_dropped_lines", "text")
