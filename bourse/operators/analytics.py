"""Analytical views over the silver and gold tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions import epoch_ms_to_date, epoch_us_to_timestamp
from bourse.operators.cleaning import PRICE_KEY, PRICE_VERSION, bar_is_usable, latest_versions

# Sketch size for approximate distinct counts: 2^14 slots, about 0.8%
# relative standard error; small sets are counted exactly (list mode).
HLL_LG_K = 14
# Rank accuracy of approximate percentiles: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10_000


def top_daily_movers(silver_prices: DataFrame, n: int = 5) -> DataFrame:
    """Per date, the n bars with the largest open-to-close return."""
    w = Window.partitionBy("date").orderBy(F.col("daily_return_pct").desc(), F.col("ticker").asc())
    return (
        silver_prices.filter(F.col("daily_return_pct").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("date", "rank", "ticker", "daily_return_pct")
    )


def busiest_news_days(volume: DataFrame, n: int = 5) -> DataFrame:
    """Per ticker, the n dated days with the most articles, later days first on ties."""
    w = Window.partitionBy("ticker").orderBy(F.col("article_count").desc(), F.col("date").desc())
    return (
        volume.filter(F.col("date").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("ticker", "rank", "date", "article_count")
    )


def source_ticker_counts(silver_news: DataFrame) -> DataFrame:
    """Articles per (ticker, source) with the first and last publication date."""
    return silver_news.groupBy("ticker", "source").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.min("published_date").alias("first_date"),
        F.max("published_date").alias("last_date"),
    )


def shared_articles(silver_news: DataFrame) -> DataFrame:
    """Urls carried by two or more tickers, with the sorted ticker list.

    Pairs are made distinct first (a partial aggregate), so a url carried by
    many rows only ships one row per ticker.
    """
    pairs = silver_news.filter(F.col("url").isNotNull() & (F.col("url") != "")).select("url", "ticker").distinct()
    return (
        pairs.groupBy("url")
        .agg(F.count(F.lit(1)).alias("n_tickers"), F.array_sort(F.collect_list("ticker")).alias("tickers"))
        .filter(F.col("n_tickers") >= 2)
    )


def unmatched_news_days(volume: DataFrame, silver_prices: DataFrame) -> DataFrame:
    """Dated news-volume rows whose ticker has no clean bar that date."""
    return (
        volume.filter(F.col("date").isNotNull())
        .join(silver_prices.select("ticker", "date"), ["ticker", "date"], "left_anti")
        .select("ticker", "date", "article_count")
    )


def performance_snapshot(performance: DataFrame) -> DataFrame:
    """Each ticker's newest rolling-metrics row."""
    w = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    return performance.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def pearson(x, y):
    """Pearson correlation; NULL for fewer than 2 rows or a constant series."""
    cov = F.covar_pop(x, y)
    spread = F.sqrt(F.var_pop(x) * F.var_pop(y))
    return F.when(F.count(F.lit(1)) < 2, F.lit(None).cast("double")).otherwise(F.try_divide(cov, spread))


def price_news_correlation(summary: DataFrame) -> DataFrame:
    """Per ticker, correlation of daily article count with the absolute return."""
    rows = summary.filter(F.col("daily_return_pct").isNotNull())
    x = F.col("news_article_count").cast("double")
    y = F.abs(F.col("daily_return_pct"))
    return rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_days"), pearson(x, y).alias("correlation")
    )


def approx_source_reach(silver_news: DataFrame) -> DataFrame:
    """Approximate distinct sources per ticker (mergeable HLL sketch) and exact row count.

    The sketch skips empty strings, so each source is counted with a character before it.
    """
    return silver_news.groupBy("ticker").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "source"), HLL_LG_K)).cast("long").alias("approx_sources"),
        F.count(F.lit(1)).alias("exact_articles"),
    )


def approx_return_quantiles(silver_prices: DataFrame) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of each ticker's daily return."""
    q = F.percentile_approx(F.col("daily_return_pct"), [0.05, 0.5, 0.95], PERCENTILE_ACCURACY)
    return (
        silver_prices.filter(F.col("daily_return_pct").isNotNull())
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
        .select("ticker", "n_values", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))
    )


def trimmed_url_collisions(silver_news: DataFrame) -> DataFrame:
    """(ticker, trimmed url) pairs held by more than one clean article."""
    return (
        silver_news.groupBy("ticker", "url")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def price_revisions(staged: DataFrame) -> DataFrame:
    """Bars whose raw versions carry more than one distinct set of values."""
    values = F.struct("open", "high", "low", "close", "volume")
    return (
        staged.groupBy("ticker", "date")
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.count_distinct(values).alias("n_variants"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
        .filter(F.col("n_variants") > 1)
    )


def ticker_coverage(staged: DataFrame) -> DataFrame:
    """Per staged ticker: clean bar count and span, and the latest load time.

    The latest version of each bar also carries its newest load time, so one
    pass over these versions gives all columns.
    """
    clean_date = F.when(bar_is_usable(), F.col("date"))
    return latest_versions(staged, PRICE_KEY, PRICE_VERSION).groupBy("ticker").agg(
        F.count_if(bar_is_usable()).alias("n_bars"),
        F.min(clean_date).alias("first_date"),
        F.max(clean_date).alias("last_date"),
        F.max("ingested_at").alias("last_loaded_at"),
    )


def missing_trading_days(silver_prices: DataFrame) -> DataFrame:
    """Weekdays strictly inside a ticker's clean history that have no bar.

    Each bar looks back at the previous one; only the days inside a gap are
    generated, so the work grows with the gaps, not with the calendar.
    """
    prev = F.lag("date").over(Window.partitionBy("ticker").orderBy("date"))
    gaps = silver_prices.select("ticker", "date", prev.alias("_prev")).filter(
        F.col("_prev").isNotNull() & (F.datediff("date", "_prev") > 1)
    )
    days = F.sequence(F.date_add("_prev", 1), F.date_sub("date", 1))
    return (
        gaps.select("ticker", F.explode(days).alias("date"))
        .filter(~F.dayofweek("date").isin(1, 7))
    )


def raw_load_batches(raw_prices: DataFrame) -> DataFrame:
    """One row per appended price load (ticker, ingested_at) with size and span."""
    unusable = F.col("volume").isNull() | (F.col("volume") <= 0) | F.col("close").isNull()
    return (
        raw_prices.groupBy("ticker", "ingested_at")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("date").alias("_first"),
            F.max("date").alias("_last"),
            F.count_if(unusable).cast("long").alias("n_unusable"),
        )
        .select(
            "ticker",
            epoch_us_to_timestamp("ingested_at").alias("loaded_at"),
            "n_rows",
            epoch_ms_to_date("_first").alias("first_date"),
            epoch_ms_to_date("_last").alias("last_date"),
            "n_unusable",
        )
    )
