"""Longer trends, the tone and effect of news, and the health of the raw loads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions import epoch_us_to_timestamp
from bourse.operators.gold import daily_article_counts
from bourse.operators.serving import with_close_change

PERIODS = ["week", "month", "year"]
POSITIVE_WORDS = ["rallies", "jumps", "climbs", "surges", "rebounds", "higher", "beat", "upgrade"]
NEGATIVE_WORDS = ["slips", "falls", "tumbles", "stalls", "lower", "cut", "probe", "lawsuit"]


def _with_periods(df: DataFrame) -> DataFrame:
    """Each row of a dated table once per period kind, with the period's first day."""
    starts = [F.struct(F.lit(p).alias("period"), F.date_trunc(p, "date").cast("date").alias("period_start")) for p in PERIODS]
    return df.select("*", F.inline(F.array(*starts)))


def long_range_trends(silver_prices: DataFrame, silver_news: DataFrame) -> DataFrame:
    """Weekly, monthly and yearly bars with the return since the period before and the article count.

    Articles on days without a bar count too; a period without any bar has no row.
    """
    key = ["ticker", "period", "period_start"]
    bars = _with_periods(silver_prices).groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.sum("volume").alias("volume"),
    )
    before = F.lag("close").over(Window.partitionBy("ticker", "period").orderBy("period_start"))
    articles = _with_periods(daily_article_counts(silver_news)).groupBy(*key).agg(F.sum("news_article_count").alias("article_count"))
    return (
        bars.withColumn("return_pct", F.try_divide(F.col("close") - before, before) * 100)
        .join(articles, key, "left")
        .withColumn("article_count", F.coalesce("article_count", F.lit(0).cast("long")))
    )


def news_sentiment(silver_news: DataFrame, positive: list[str] = POSITIVE_WORDS, negative: list[str] = NEGATIVE_WORDS) -> DataFrame:
    """Per ticker and publication date, how many headlines hold more positive than negative words or fewer.

    `sentiment` is the difference of both counts over all articles, from -1 to 1.
    """
    words = F.split(F.lower("title"), r"[^\p{L}\p{N}]+")

    def found(listed: list[str]) -> Column:
        return F.size(F.filter(words, lambda w: w.isin([word.lower() for word in listed])))

    tone = found(positive) - found(negative)
    n_positive, n_negative = F.count_if(F.col("tone") > 0), F.count_if(F.col("tone") < 0)
    return silver_news.withColumn("tone", tone).groupBy("ticker", F.col("published_date").alias("date")).agg(
        F.count(F.lit(1)).alias("n_articles"),
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        ((n_positive - n_negative) / F.count(F.lit(1))).alias("sentiment"),
    )


def news_burst_returns(summary: DataFrame, quiet_bars: int = 6, reach: int = 5) -> DataFrame:
    """Mean price change at each bar around a burst of news, beside the ticker's usual change.

    A burst is a bar with more articles than each of the `quiet_bars` bars before
    it. Every bar looks for bursts up to `reach` bars away, so bursts need no join.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    earlier = by_date.rowsBetween(-quiet_bars, -1)
    most_before = F.max("news_article_count").over(earlier)
    is_burst = (F.count(F.lit(1)).over(earlier) == quiet_bars) & (F.col("news_article_count") > most_before)
    bars = with_close_change(summary).withColumn("is_burst", is_burst)
    offsets = range(-reach, reach + 1)
    near = bars.select("ticker", "change_pct", F.array(*[F.coalesce(F.lag("is_burst", k).over(by_date), F.lit(False)) for k in offsets]).alias("near"))
    changes = [F.when(F.col("near")[i], F.col("change_pct")) for i in range(len(offsets))]
    rows = [
        F.struct(F.lit(k).alias("bar_offset"), F.count(change).alias("n_bursts"), F.avg(change).alias("mean_change_pct"))
        for k, change in zip(offsets, changes)
    ]
    tickers = near.groupBy("ticker").agg(F.array(*rows).alias("rows"), F.avg("change_pct").alias("usual_change_pct"))
    return tickers.select("ticker", F.inline("rows"), "usual_change_pct").filter(F.col("n_bursts") > 0).select(
        "ticker", "bar_offset", "n_bursts", "mean_change_pct", "usual_change_pct"
    )


def load_profile(raw: DataFrame, table_name: str) -> DataFrame:
    """Per load date, the row count (column '*') and each column's share of NULLs."""
    columns = [c for c in raw.columns if c != "ingested_at"]
    n_rows = F.count(F.lit(1)).cast("double")
    values = [F.struct(F.lit("*").alias("column_name"), n_rows.alias("value"))] + [
        F.struct(F.lit(c).alias("column_name"), (F.count_if(F.col(c).isNull()) / n_rows).alias("value")) for c in columns
    ]
    days = raw.groupBy(epoch_us_to_timestamp("ingested_at").cast("date").alias("load_date")).agg(F.array(*values).alias("values"))
    return days.select(F.lit(table_name).alias("table_name"), "load_date", F.inline("values"))


def load_anomalies(profile: DataFrame, days: int = 14, deviations: float = 3.0) -> DataFrame:
    """Values of `load_profile` that are out of line with those of the `days` load dates before."""
    before = Window.partitionBy("table_name", "column_name").orderBy("load_date").rowsBetween(-days, -1)
    value = F.col("value")
    full = F.count(value).over(before) == days
    low, high, mean = F.min(value).over(before), F.max(value).over(before), F.avg(value).over(before)
    unusual = F.when(low == high, value != low).otherwise(F.abs(value - mean) > deviations * F.stddev_samp(value).over(before))
    return profile.select(
        "table_name", "load_date", "column_name", "value",
        F.when(full, mean).alias("usual_value"), (full & unusual).alias("anomalous"),
    )
