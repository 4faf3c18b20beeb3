"""Company search over an article archive.

A listed company is searched as its quoted name plus the keyword 'stock'.
Here the search runs as a Spark job over the archive instead of a remote
service: an English article matches a ticker when one of the company's
aliases (the name split on ' OR ') occurs as a whole phrase in its title or
description and the word 'stock' occurs as a whole word, both ignoring case.
"Whole" means the neighbouring characters are not letters or digits.

Matching every article against every alias would cost articles x aliases.
Instead each alias is keyed by its sequence of words. Articles are split into
the word sequences of the lengths that aliases have and equi-joined to these
keys, and only those candidates are verified with the exact phrase test. A bit
set of the first words of all aliases keeps sequences that begin like none of
them from being generated. An
alias occurring as a whole phrase always has its words in a row in the text,
so no match is lost, and a word that many companies share attracts nothing.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions import timestamp_to_epoch_us

ALIAS_SEPARATOR = " OR "
KEYWORD = "stock"
UNKNOWN_SOURCE = "Unknown"
FILTER_BITS = 1 << 18
NOT_WORD = r"[^\p{L}\p{N}]+"
_BEFORE = r"(?<![\p{L}\p{N}])"
_AFTER = r"(?![\p{L}\p{N}])"


def search_terms(universe: DataFrame) -> DataFrame:
    """Each ticker's search phrase '"<company>" AND stock' and its alias list."""
    return universe.select(
        "ticker",
        "company",
        F.concat(F.lit('"'), F.col("company"), F.lit('" AND ' + KEYWORD)).alias("query"),
        F.split(F.col("company"), ALIAS_SEPARATOR, -1).alias("aliases"),
    )


def whole_phrase_pattern(phrase: Column) -> Column:
    """Case-insensitive regex matching `phrase` literally, as a whole phrase."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(phrase, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.concat(F.lit("(?iu)" + _BEFORE), quoted, F.lit(_AFTER))


def is_english(lang: Column) -> Column:
    lowered = F.lower(lang)
    return (lowered == F.lit("en")) | lowered.startswith("en-")


def _mentions(text: Column, pattern: Column) -> Column:
    return F.coalesce(F.regexp_like(text, pattern), F.lit(False))


def text_words(text: Column) -> Column:
    """The lower-case runs of letters and digits in `text`, in order."""
    return F.filter(F.split(F.lower(text), NOT_WORD), lambda w: w != "")


def alias_keys(universe: DataFrame) -> DataFrame:
    """One row per (ticker, alias) with the alias's words, space-joined, and their number."""
    aliases = search_terms(universe).select("ticker", F.explode("aliases").alias("alias"))
    words = text_words(F.col("alias"))
    return aliases.select(
        "ticker",
        F.size(words).alias("n_words"),
        F.array_join(words, " ").alias("phrase"),
        whole_phrase_pattern(F.col("alias")).alias("pattern"),
    ).filter(F.col("n_words") > 0)


def start_bit(word: Column, n_words: Column) -> Column:
    """The place in the filter of names that have `n_words` words and begin with `word`."""
    return F.pmod(F.xxhash64(word, n_words), F.lit(FILTER_BITS))


def name_starts(keys: DataFrame) -> Column:
    """The starts of all names in `keys` as a constant bit set of fixed size, an array of 64-bit words.

    It may let a start pass that no name has, but never holds back one that a name has.
    """
    bit = start_bit(F.split("phrase", " ", 2)[0], F.col("n_words"))
    words = keys.select(bit.alias("bit")).groupBy((F.col("bit") / 64).cast("int").alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("word"))
    filled = {row["at"]: row.word for row in words.collect()}  # FILTER_BITS / 64 numbers at most
    text = " ".join(str(filled.get(at, 0)) for at in range(FILTER_BITS // 64))
    return F.split(F.lit(text), " ").cast("array<bigint>")


def word_sequences(words: Column, lengths: list[int], known: Column) -> Column:
    """Runs of n neighbouring words, space-joined, for each n in `lengths`, where `known` has a name of n words starting."""

    def begins_name(i, n):
        bit = start_bit(F.element_at(words, i), F.lit(n))
        return F.getbit(known[(bit / 64).cast("int")], (bit % 64).cast("int")) == 1

    def of_length(n):
        starts = F.filter(F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - (n - 1))), lambda i: begins_name(i, n))
        return F.coalesce(F.transform(starts, lambda i: F.array_join(F.slice(words, i, n), " ")), F.array().cast("array<string>"))

    return F.concat(F.array().cast("array<string>"), *[of_length(n) for n in lengths])


def tag_articles(corpus: DataFrame, universe: DataFrame) -> DataFrame:
    """Matching (doc_id, ticker) pairs with the article's columns carried along."""
    keyword = F.lit("(?i)" + _BEFORE + KEYWORD + _AFTER)
    title, description = F.coalesce("title", F.lit("")), F.coalesce("description", F.lit(""))
    candidates = corpus.filter(
        is_english(F.col("lang")) & (_mentions(title, keyword) | _mentions(description, keyword))
    )
    keys = alias_keys(universe)
    # One small number per distinct length of a company name.
    lengths = sorted(row.n_words for row in keys.select("n_words").distinct().collect())
    split = candidates.withColumn("_title", text_words(title)).withColumn("_description", text_words(description))
    known = name_starts(keys)
    phrases = F.array_union(word_sequences(F.col("_title"), lengths, known), word_sequences(F.col("_description"), lengths, known))
    found = split.withColumn("phrase", F.explode(phrases)).drop("_title", "_description").join(keys, "phrase")
    verified = found.filter(_mentions(title, F.col("pattern")) | _mentions(description, F.col("pattern")))
    return verified.dropDuplicates(["doc_id", "ticker"]).drop("phrase", "n_words", "pattern")


def match_articles(corpus: DataFrame, universe: DataFrame) -> DataFrame:
    """One row per matching (doc_id, ticker)."""
    return tag_articles(corpus, universe).select("doc_id", "ticker")


def newest_matches(tagged: DataFrame, run_at_us: int, n: int = 20) -> DataFrame:
    """Per ticker the n newest dated matches published at or before the run time.

    Rows come out in the raw article layout; ingested_at is the run time.
    """
    published = timestamp_to_epoch_us("published_at")
    dated = tagged.filter(F.col("published_at").isNotNull()).withColumn("_pub_us", published).filter(
        F.col("_pub_us") <= F.lit(run_at_us)
    )
    w = Window.partitionBy("ticker").orderBy(F.col("published_at").desc(), F.col("doc_id").asc())
    kept = dated.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n)
    return kept.select(
        "ticker",
        "doc_id",
        F.coalesce(F.col("source"), F.lit(UNKNOWN_SOURCE)).alias("source"),
        "title",
        "description",
        "url",
        F.col("_pub_us").alias("published_at"),
        F.lit(run_at_us).cast("long").alias("ingested_at"),
    )


def mention_counts(tagged: DataFrame) -> DataFrame:
    """Matching articles per ticker and publication date (undated left out)."""
    return (
        tagged.filter(F.col("published_at").isNotNull())
        .groupBy("ticker", F.col("published_at").cast("date").alias("date"))
        .agg(F.count_distinct("doc_id").alias("n_articles"))
    )
