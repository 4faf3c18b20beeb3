"""Gold tables built from silver.

* daily stock summary: each clean bar with its same-day article count;
* ticker performance: trailing 7- and 30-bar metrics per bar;
* news volume: per ticker and publication day, count, sources and time span.

Article counts are aggregated before the join, so the join sees one row per
(ticker, day) on each side and lets adaptive execution pick its strategy;
neither side is forced into a broadcast since both grow with the data.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions import round_half_away

SUMMARY_COLUMNS = [
    "ticker", "date", "open", "high", "low", "close", "volume",
    "daily_return_pct", "price_range", "news_article_count", "ingested_at",
]
PERFORMANCE_COLUMNS = [
    "ticker", "date", "close", "volume", "avg_close_7d", "avg_close_30d",
    "total_volume_7d", "avg_daily_return_7d",
]
NEWS_VOLUME_COLUMNS = [
    "ticker", "date", "article_count", "sources", "earliest_article", "latest_article",
]


def daily_article_counts(silver_news: DataFrame) -> DataFrame:
    """Articles per ticker and publication date (dated articles only)."""
    return (
        silver_news.filter(F.col("published_date").isNotNull())
        .groupBy("ticker", F.col("published_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("news_article_count"))
    )


def daily_stock_summary(silver_prices: DataFrame, silver_news: DataFrame) -> DataFrame:
    """Each clean bar with the number of clean articles of its ticker that day.

    Bar dates are exchange-local and article dates UTC; they are compared as
    they are. News on a day without a bar does not appear.
    """
    counts = daily_article_counts(silver_news)
    joined = silver_prices.join(counts, ["ticker", "date"], "left")
    return joined.withColumn(
        "news_article_count", F.coalesce(F.col("news_article_count"), F.lit(0).cast("long"))
    ).select(*SUMMARY_COLUMNS)


def trailing(rows: int):
    """A frame of the current bar and up to `rows - 1` earlier bars of the ticker."""
    return Window.partitionBy("ticker").orderBy("date").rowsBetween(-(rows - 1), Window.currentRow)


def rolling_metrics(silver_prices: DataFrame) -> DataFrame:
    """Trailing 7- and 30-bar close means, 7-bar volume total and mean return.

    Frames count bars, not days, and early bars use the shorter frame. All
    four frames share one partitioning and ordering, so Spark evaluates them
    in a single window operator after one shuffle on ticker.
    """
    w7, w30 = trailing(7), trailing(30)
    return silver_prices.select(
        "ticker",
        "date",
        "close",
        "volume",
        round_half_away(F.avg("close").over(w7), 4).alias("avg_close_7d"),
        round_half_away(F.avg("close").over(w30), 4).alias("avg_close_30d"),
        F.sum("volume").over(w7).alias("total_volume_7d"),
        round_half_away(F.avg("daily_return_pct").over(w7), 4).alias("avg_daily_return_7d"),
    )


def ticker_performance(silver_prices: DataFrame) -> DataFrame:
    """Gold rolling-metrics table, one row per clean bar."""
    return rolling_metrics(silver_prices).select(*PERFORMANCE_COLUMNS)


def sorted_source_list(source):
    """Distinct non-NULL sources in binary order, joined with ', ' ('' when none)."""
    return F.array_join(F.array_sort(F.collect_set(source)), ", ")


def news_volume(silver_news: DataFrame) -> DataFrame:
    """Per ticker and publication day: count, source list, first and last time.

    Undated articles form one group per ticker with a NULL date.
    """
    return (
        silver_news.groupBy("ticker", F.col("published_date").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("article_count"),
            sorted_source_list(F.col("source")).alias("sources"),
            F.min("published_at").alias("earliest_article"),
            F.max("published_at").alias("latest_article"),
        )
        .select(*NEWS_VOLUME_COLUMNS)
    )
