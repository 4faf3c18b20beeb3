"""Serving queries read by the dashboard.

Each takes an optional ticker; without one it returns every ticker with a
`ticker` column. A given ticker must be a listed symbol. Per-ticker top-n
uses `row_number` with a limit, which Spark runs as a partial group limit
before the shuffle, so a ticker with many rows never ships them all.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions import html_escape
from bourse.functions.display import money, signed_two_decimals, thousands


def for_ticker(df: DataFrame, ticker: str | None, universe: DataFrame | None = None) -> DataFrame:
    """Keep one ticker's rows; the ticker must be listed in `universe`."""
    if ticker is None:
        return df
    if universe is not None and universe.filter(F.col("ticker") == F.lit(ticker)).limit(1).count() == 0:
        raise ValueError(f"unknown ticker: {ticker!r}")
    return df.filter(F.col("ticker") == F.lit(ticker))


def list_tickers(summary: DataFrame) -> DataFrame:
    """Distinct non-NULL tickers of the summary, ascending in binary order."""
    return summary.select("ticker").filter(F.col("ticker").isNotNull()).distinct().orderBy("ticker")


def price_history(summary: DataFrame) -> DataFrame:
    """Daily bars with return, range and article count; newest first."""
    return summary.select(
        "ticker", "date", "open", "high", "low", "close", "volume",
        "daily_return_pct", "price_range", "news_article_count",
    ).orderBy(F.col("ticker"), F.col("date").desc())


def performance_history(performance: DataFrame) -> DataFrame:
    """Rolling averages and return per bar; newest first."""
    return performance.select(
        "ticker", "date", "close", "avg_close_7d", "avg_close_30d", "avg_daily_return_7d"
    ).orderBy(F.col("ticker"), F.col("date").desc())


def news_volume_history(volume: DataFrame) -> DataFrame:
    """Daily article count and source list; newest first, undated last."""
    return volume.select("ticker", "date", "article_count", "sources").orderBy(
        F.col("ticker"), F.col("date").desc_nulls_last()
    )


def moving_average_series(performance: DataFrame) -> DataFrame:
    """Close with its 7- and 30-bar moving averages; oldest first."""
    return performance.select("ticker", "date", "close", "avg_close_7d", "avg_close_30d").orderBy(
        "ticker", "date"
    )


def price_vs_news_series(summary: DataFrame) -> DataFrame:
    """Close and same-day article count per bar; oldest first."""
    return summary.select("ticker", "date", "close", "news_article_count").orderBy("ticker", "date")


def _by_date_desc():
    return Window.partitionBy("ticker").orderBy(F.col("date").desc())


def with_close_change(bars: DataFrame) -> DataFrame:
    """Previous close, change and percent change against the previous bar.

    The first bar of a ticker is compared with itself. The percent change is
    NULL when the previous close is 0. Neither value is rounded.
    """
    prev = F.lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    return (
        bars.withColumn("prev_close", F.coalesce(prev, F.col("close")))
        .withColumn("change", F.col("close") - F.col("prev_close"))
        .withColumn("change_pct", F.try_divide(F.col("change"), F.col("prev_close")) * F.lit(100))
    )


def close_changes(silver_prices: DataFrame) -> DataFrame:
    """Close-to-close change of every clean bar."""
    return with_close_change(silver_prices).select(
        "ticker", "date", "close", "prev_close", "change", "change_pct"
    )


def latest_snapshot(summary: DataFrame) -> DataFrame:
    """Each ticker's newest bar with its close-to-close change.

    Only the two newest bars of a ticker are kept (a partial top-2 before the
    shuffle), so the change never needs the whole history.
    """
    w = _by_date_desc()
    top2 = summary.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= 2)
    prev = F.coalesce(F.lead("close").over(w), F.col("close"))
    latest = top2.withColumn("prev_close", prev).filter(F.col("_rank") == 1)
    return latest.select(
        "ticker",
        "date",
        "close",
        "prev_close",
        (F.col("close") - F.col("prev_close")).alias("change"),
        (F.try_divide(F.col("close") - F.col("prev_close"), F.col("prev_close")) * F.lit(100)).alias(
            "change_pct"
        ),
        "volume",
        "price_range",
        "news_article_count",
    )


def snapshot_display(snapshot: DataFrame) -> DataFrame:
    """Card texts: '$107.00', '$+3.00 (+2.88%)', '1,234,567', '$-0.50'."""
    change_text = F.concat(
        F.lit("$"), signed_two_decimals(F.col("change")), F.lit(" ("), signed_two_decimals(F.col("change_pct")), F.lit("%)")
    )
    return snapshot.select(
        "ticker",
        money(F.col("close")).alias("close_text"),
        F.when(F.col("change_pct").isNull(), F.lit(None).cast("string")).otherwise(change_text).alias(
            "change_text"
        ),
        thousands(F.col("volume")).alias("volume_text"),
        money(F.col("price_range")).alias("range_text"),
        F.col("news_article_count").alias("news_count"),
    )


def latest_articles(silver_news: DataFrame, n: int = 10) -> DataFrame:
    """Each ticker's n newest articles: published_at desc, url, ingested_at desc."""
    order = [
        F.col("published_at").desc_nulls_last(),
        F.col("url").asc_nulls_last(),
        F.col("ingested_at").desc_nulls_last(),
    ]
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(*order))
    return (
        silver_news.withColumn("rank", rank)
        .filter(F.col("rank") <= n)
        .select("ticker", "rank", "published_at", "source", "title", "description", "url", "ingested_at")
    )


def news_feed(articles: DataFrame) -> DataFrame:
    """Display rows of ranked articles: 'Jul 04, 2026' dates and HTML-escaped text."""
    return articles.select(
        "ticker",
        "rank",
        F.date_format(F.col("published_at").cast("date"), "MMM dd, yyyy").alias("display_date"),
        *[html_escape(c).alias(c) for c in ["source", "title", "description", "url"]],
    )


def article_texts(feed: DataFrame) -> DataFrame:
    """Each ticker's display rows as Markdown texts in order of rank: the linked title, source and date, description."""
    def shown(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(""))

    text = F.concat(
        F.lit("### ["), shown("title"), F.lit("]("), shown("url"), F.lit(")\n**Source:** *"), shown("source"),
        F.lit("* | **Published:** *"), shown("display_date"), F.lit("*\n"), shown("description"))
    ranked = feed.groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct("rank", text.alias("text")))).alias("ranked"))
    return ranked.select("ticker", F.col("ranked.text").alias("articles"))


def ticker_pages(summary: DataFrame, performance: DataFrame, news: DataFrame) -> DataFrame:
    """Everything shown for a ticker in one row: its newest figures, its history oldest first and its newest articles.

    A ticker has one bar a day, so its history stays short. Tickers without a bar have no page.
    """
    newest = latest_snapshot(summary)
    averages = performance.select("ticker", "date", "avg_close_7d", "avg_close_30d")
    bars = summary.join(averages, ["ticker", "date"]).groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct(
        "date", "close", "avg_close_7d", "avg_close_30d", "news_article_count"))).alias("history"))
    pages = newest.select("ticker", "date").join(snapshot_display(newest), "ticker").join(bars, "ticker").join(
        article_texts(news_feed(latest_articles(news))), "ticker", "left")
    return pages.withColumn("articles", F.coalesce("articles", F.array().cast("array<string>"))).select(
        "ticker", "date", "close_text", "change_text", "volume_text", "range_text", "news_count", "history", "articles")
