"""Loading landed price-service answers into the raw price table.

Each request of the price service lands as rows of (ticker, local date
string, prices, error, fetched_at). A run is every request fetched on one
UTC date. The loader keeps the bars of listed tickers that fall in the 30
calendar days up to the fetch day, converts them to the raw layout and
appends them; a run that keeps nothing fails before anything is written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions import date_to_epoch_ms, nan_to_null, timestamp_to_epoch_us

RAW_PRICE_COLUMNS = ["date", "ticker", "open", "high", "low", "close", "volume", "ingested_at"]
WINDOW_DAYS = 30


def _local_day():
    # The date text is local midnight with its offset; the offset is dropped.
    return F.try_to_date(F.substring("date", 1, 10), "yyyy-MM-dd")


def _fetch_day():
    return F.col("fetched_at").cast("date")


def _holds_bar(window_days: int = WINDOW_DAYS):
    day = _local_day()
    in_window = (day <= _fetch_day()) & (day >= F.date_sub(_fetch_day(), window_days - 1))
    return F.col("error").isNull() & F.col("date").isNotNull() & in_window


def kept_feed_rows(feed: DataFrame, listed: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Feed rows the load keeps: no error, a date, a listed ticker, inside the window."""
    return feed.filter(_holds_bar(window_days)).join(listed.select("ticker"), "ticker", "left_semi")


def conform_prices(kept: DataFrame) -> DataFrame:
    """Kept feed rows in the raw price layout.

    date: epoch ms of the local day; prices: NaN -> NULL; volume: truncated
    to BIGINT, NULL for NaN; ingested_at: fetched_at as epoch µs.
    """
    volume = F.when(F.isnan("volume"), F.lit(None).cast("long")).otherwise(F.col("volume").try_cast("long"))
    return kept.select(
        date_to_epoch_ms(_local_day()).alias("date"),
        "ticker",
        *[nan_to_null(c).alias(c) for c in ["open", "high", "low", "close"]],
        volume.alias("volume"),
        timestamp_to_epoch_us("fetched_at").alias("ingested_at"),
    )


def ingest_price_feed(feed: DataFrame, listed: DataFrame) -> DataFrame:
    """Raw price rows of every run in `feed`; repeated feed rows stay repeated."""
    return conform_prices(kept_feed_rows(feed, listed))


def price_feed_status(feed: DataFrame, listed: DataFrame) -> DataFrame:
    """Per run day and requested ticker: kept bars, failure flag, latest error.

    A ticker fails a run when it keeps no bar there (an error, an empty
    answer, an unknown ticker or only out-of-window bars). The message is the
    error of the ticker's latest failed request in the run, smallest text on
    ties.
    """
    run = _fetch_day().alias("run_date")
    flags = listed.select("ticker").distinct().withColumn("listed", F.lit(True))
    requested = feed.join(flags, "ticker", "left").groupBy(run, "ticker").agg(
        F.count_if(_holds_bar() & F.col("listed").isNotNull()).alias("n_rows"),
        F.min_by(
            F.col("error"),
            F.when(F.col("error").isNotNull(), F.struct((-timestamp_to_epoch_us("fetched_at")).alias("t"), F.col("error").alias("e"))),
        ).alias("message"),
    )
    return requested.select("run_date", "ticker", "n_rows", (F.col("n_rows") == 0).alias("failed"), "message")
