"""Staging: decode the raw tables' epoch values, nothing else.

Staging keeps every raw row, repeats included, and leaves text untouched.
"""

from pyspark.sql import DataFrame

from bourse.functions import epoch_ms_to_date, epoch_us_to_timestamp

STAGE_PRICE_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume", "ingested_at"]
STAGE_NEWS_COLUMNS = ["ticker", "source", "title", "description", "url", "published_at", "ingested_at"]


def stage_prices(raw: DataFrame) -> DataFrame:
    """Trading date from epoch ms and load time from epoch µs, zone-free."""
    return raw.select(
        "ticker",
        epoch_ms_to_date("date").alias("date"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        epoch_us_to_timestamp("ingested_at").alias("ingested_at"),
    )


def stage_news(raw: DataFrame) -> DataFrame:
    """Publication and load times from epoch µs; text passes through untrimmed."""
    return raw.select(
        "ticker",
        "source",
        "title",
        "description",
        "url",
        epoch_us_to_timestamp("published_at").alias("published_at"),
        epoch_us_to_timestamp("ingested_at").alias("ingested_at"),
    )
