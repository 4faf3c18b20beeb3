"""Declared schemas of the landed and raw tables.

Reading with a declared schema keeps a job from depending on what a writer
happened to infer, and lets the Parquet reader prune columns up front.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(*pairs):
    return StructType([StructField(name, kind, True) for name, kind in pairs])


# Appended raw price table: date is epoch milliseconds of the exchange-local
# midnight, ingested_at is the load time in epoch microseconds (UTC).
PRICE_BARS = _fields(
    ("date", LongType()),
    ("ticker", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("ingested_at", LongType()),
)

# Appended raw news table: both times are epoch microseconds (UTC).
RAW_ARTICLES = _fields(
    ("ticker", StringType()),
    ("source", StringType()),
    ("title", StringType()),
    ("description", StringType()),
    ("url", StringType()),
    ("published_at", LongType()),
    ("ingested_at", LongType()),
)

# Landed answers of the price service, one row per bar per request.
PRICE_FEED = _fields(
    ("ticker", StringType()),
    ("date", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", DoubleType()),
    ("dividends", DoubleType()),
    ("stock_splits", DoubleType()),
    ("error", StringType()),
    ("fetched_at", TimestampNTZType()),
)

# Landed answers of the news search service, one JSON body per request.
NEWS_RESPONSES = _fields(
    ("ticker", StringType()),
    ("body", StringType()),
    ("error", StringType()),
    ("fetched_at", TimestampNTZType()),
)

# Article archive searched for company mentions.
NEWS_CORPUS = _fields(
    ("doc_id", LongType()),
    ("lang", StringType()),
    ("source", StringType()),
    ("author", StringType()),
    ("title", StringType()),
    ("description", StringType()),
    ("content", StringType()),
    ("url", StringType()),
    ("published_at", TimestampNTZType()),
)

# Listed symbols with the company phrase used for news search.
TICKER_UNIVERSE = _fields(
    ("ticker", StringType()),
    ("company", StringType()),
    ("exchange", StringType()),
    ("listed_on", DateType()),
)

TABLES = {
    "price_bars": PRICE_BARS,
    "raw_articles": RAW_ARTICLES,
    "price_feed": PRICE_FEED,
    "news_responses": NEWS_RESPONSES,
    "news_corpus": NEWS_CORPUS,
    "ticker_universe": TICKER_UNIVERSE,
}
