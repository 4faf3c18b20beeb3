"""Quality rules whose failures also count against a document's host.

Each document is tested on its own. The share of a host's documents that fail a
rule is shrunk towards the rate of all hosts by a beta prior estimated from
them, so that a few bad pages don't condemn a small host. Documents of a host
with a high shrunk rate are rejected with it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.storage import carried, corpus_table, stored, unpacked
from bourse.llm.text import has_word, let, lines, repeated_window_words, words

BASE_RULES = ("too_short", "repetitive")
RULES = (*BASE_RULES, "symbols", "repeated_lines")


def text_statistics(text: Column) -> Column:
    """Word, symbol and repetition counts of a text; all zero for null."""
    symbols = F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0)).cast("long")

    def of_lines(found: Column) -> Column:
        return F.struct(F.size(found).alias("all"), F.size(F.array_distinct(found)).alias("different"))

    def of_words(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            symbols.alias("n_symbols"),
            let(let(F.filter(lines(text), has_word), of_lines), lambda n: F.struct(
                n["all"].cast("long").alias("n_lines"), (n["all"] - n["different"]).cast("long").alias("n_dup_lines"))).alias("lines"),
            repeated_window_words(tokens).alias("n_repeat_words"))

    return let(words(text), of_words)


def failed_rules(n: Column) -> Column:
    """Which of RULES a document with the statistics `n` fails, as a struct of booleans."""
    return F.struct(
        (n["n_words"] < 50).alias("too_short"),
        (100 * n["n_repeat_words"] > 50 * n["n_words"]).alias("repetitive"),
        (10 * n["n_symbols"] > n["n_words"]).alias("symbols"),
        ((n["lines"]["n_dup_lines"] >= 3) & (10 * n["lines"]["n_dup_lines"] > 3 * n["lines"]["n_lines"])).alias("repeated_lines"))


def host_verdicts(failures: DataFrame, most_failures: float = 0.5) -> DataFrame:
    """Per `site` (a host): whether the shrunk failure rate of any rule exceeds `most_failures`.

    `failures` has one row per document with `host` and the struct `failed`. The
    beta prior is matched to the mean and variance of the hosts' own rates; only
    these few numbers reach the Spark driver.
    """
    counts = stored(failures.groupBy("host").agg(F.count("*").alias("pages"), *[
        F.sum(F.col(f"failed.{rule}").cast("long")).alias(rule) for rule in RULES]), "hosts")
    moments = counts.agg(*[f(F.col(rule) / F.col("pages")).alias(f"{rule}_{name}") for rule in RULES
                           for name, f in (("mean", F.avg), ("spread", F.var_pop))]).first()
    rejected = F.lit(False)
    for rule in RULES:
        mean, spread = moments[f"{rule}_mean"] or 0.0, moments[f"{rule}_spread"] or 0.0
        strength = min(max(mean * (1 - mean) / spread - 1, 2.0), 1000.0) if spread > 0 else 1000.0
        rejected |= (F.col(rule) + strength * mean) / (F.col("pages") + strength) > most_failures
    return stored(counts.select(F.col("host").alias("site"), rejected.alias("rejected")), "hosts")


def judge_statistics(rows: DataFrame) -> DataFrame:
    """Add `failed` and `kept` to rows with a `host` and the struct `stats`.

    `kept` is one expression over both sides of the join. Were it a conjunction,
    a filter on it would move below the join and repeat the expression of the
    text statistics for each of their uses.
    """
    judged = rows.withColumn("failed", failed_rules(F.col("stats")))
    verdicts = host_verdicts(judged.select("host", "failed"))
    reasons = [F.col("rejected"), *[F.col(f"failed.{rule}") for rule in RULES]]
    return judged.join(verdicts, F.col("host").eqNullSafe(F.col("site")), "left").withColumn("kept", ~F.greatest(*reasons)).drop("site", "rejected")


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Add `stats`, `failed` and `kept` to `docs` (text and `host`).

    A document is kept if it fails no rule and its host isn't rejected. Documents
    without a host count as one host; null and empty texts are too short. Columns
    of `docs` with a result's name are replaced, all others pass through. Reads
    `docs` twice: once for the hosts' rates, once for the result.
    """
    rows = carried(docs, host=host, stats=text_statistics(F.col("text")))
    return unpacked(judge_statistics(rows), "stats", "failed", "kept")


def passing_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of `docs` that `judge_documents` keeps, with their own columns only."""
    return judge_statistics(carried(docs, host=host, stats=text_statistics(F.col("text")))).where("kept").select("row.*")


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document's statistics and whether the rules keep it."""
    stats = corpus_table(spark, root, "documents").select(
        "doc_id", F.col("source").alias("host"), text_statistics(F.col("text")).alias("stats"))
    return judge_statistics(stored(stats, "statistics")).select(
        "doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.lines.n_dup_lines", "stats.n_repeat_words",
        (F.col("failed.too_short") | F.col("failed.repetitive")).alias("base_failed"), "kept")
