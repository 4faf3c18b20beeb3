"""Loading landed news-search answers into the raw article table.

Each request lands as (ticker, JSON body, transport error, fetched_at). A
body is parsed into a VARIANT, which keeps a missing key (SQL NULL) apart
from a JSON null (a variant null): missing text fields default to '' and a
missing source to 'Unknown', while JSON nulls stay NULL. Service keys are
masked in every message before it reaches a table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.functions import redact, timestamp_to_epoch_us

RAW_NEWS_COLUMNS = ["ticker", "source", "title", "description", "url", "published_at", "ingested_at"]
UNKNOWN_SOURCE = "Unknown"
INVALID_JSON_MESSAGE = "response body is not valid JSON"
NO_BODY_MESSAGE = "empty response"

# ISO 8601 in extended or basic form: date, optional time with fraction, optional offset.
ISO_INSTANT = (
    r"^(\d{4})(-?)(\d{2})\2(\d{2})(?:[Tt ](\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d{1,6})\d*)?)?)?)?"
    r"(?:([Zz])|([+-]\d{2})(?::?(\d{2}))?)?$"
)


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Responses with the parsed body `v` (NULL when not valid JSON) and `ok`."""
    v = F.try_parse_json(F.col("body"))
    status = F.try_variant_get(F.col("v"), "$.status", "string")
    return responses.withColumn("v", v).withColumn("ok", F.coalesce(status == F.lit("ok"), F.lit(False)))


def _field_or(v: Column, path: str, default: str) -> Column:
    """Text at `path`; `default` when the key is missing, NULL when it is JSON null."""
    present = F.try_variant_get(v, path, "variant").isNotNull()
    return F.when(present, F.try_variant_get(v, path, "string")).otherwise(F.lit(default))


def iso_to_epoch_us(text: Column) -> Column:
    """ISO 8601 text to epoch µs of the instant; else NULL.

    A date alone means 00:00, and a text without offset is in UTC.
    """
    def part(group: int, missing: str) -> Column:
        found = F.regexp_extract(text, ISO_INSTANT, group)
        return F.when(found == "", missing).otherwise(found)

    day = F.concat_ws("-", part(1, ""), part(3, ""), part(4, ""))
    time = F.concat(part(5, "00"), F.lit(":"), part(6, "00"), F.lit(":"), part(7, "00"), F.lit("."), part(8, "0"))
    offset = F.concat(part(10, "+00"), F.lit(":"), part(11, "00"))
    # A zone-qualified text names one instant whatever the session zone.
    return F.when(text.rlike(ISO_INSTANT), F.unix_micros(F.try_to_timestamp(F.concat(day, F.lit("T"), time, offset))))


def article_rows(parsed: DataFrame) -> DataFrame:
    """One row per article element of every valid 'ok' body, in raw layout."""
    articles = F.try_variant_get(F.col("v"), "$.articles", "array<variant>")
    exploded = parsed.filter(F.col("ok")).select("ticker", "fetched_at", F.explode(articles).alias("a"))
    a = F.col("a")
    source_name = F.try_variant_get(a, "$.source.name", "variant")
    source = F.when(source_name.isNotNull(), F.try_variant_get(a, "$.source.name", "string")).otherwise(
        F.lit(UNKNOWN_SOURCE)
    )
    published = F.try_variant_get(a, "$.publishedAt", "string")
    return exploded.select(
        "ticker",
        source.alias("source"),
        _field_or(a, "$.title", "").alias("title"),
        _field_or(a, "$.description", "").alias("description"),
        _field_or(a, "$.url", "").alias("url"),
        iso_to_epoch_us(published).alias("published_at"),
        timestamp_to_epoch_us("fetched_at").alias("ingested_at"),
    )


def ingest_news_responses(responses: DataFrame, listed: DataFrame) -> DataFrame:
    """Raw article rows of listed tickers from every landed response."""
    known = responses.join(listed.select("ticker"), "ticker", "left_semi")
    return article_rows(parsed_responses(known))


def failure_message(secret: str | None = None) -> Column:
    """Why a response failed: transport error, service message, or invalid body."""
    service_message = F.try_variant_get(F.col("v"), "$.message", "string")
    text = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("body").isNull(), F.lit(NO_BODY_MESSAGE))
        .when(F.col("v").isNull(), F.lit(INVALID_JSON_MESSAGE))
        .otherwise(F.coalesce(service_message, F.concat(F.lit("status "), F.coalesce(
            F.try_variant_get(F.col("v"), "$.status", "string"), F.lit("missing")))))
    )
    return redact(text, secret)


def news_feed_status(responses: DataFrame, secret: str | None = None) -> DataFrame:
    """Per run day and ticker: articles loaded, failure flag, redacted message."""
    parsed = parsed_responses(responses)
    articles = F.try_variant_get(F.col("v"), "$.articles", "array<variant>")
    n_articles = F.when(F.col("ok") & articles.isNotNull(), F.size(articles)).otherwise(F.lit(0))
    failure_order = F.when(
        ~F.col("ok"), F.struct((-timestamp_to_epoch_us("fetched_at")).alias("t"), F.col("_msg").alias("m"))
    )
    rows = parsed.withColumn("_msg", failure_message(secret)).withColumn("_n", n_articles.cast("long"))
    status = rows.groupBy(F.col("fetched_at").cast("date").alias("run_date"), "ticker").agg(
        F.sum("_n").alias("n_articles"),
        (~F.bool_or("ok")).alias("failed"),
        F.min_by(F.col("_msg"), failure_order).alias("_last_failure"),
    )
    message = F.when(F.col("failed"), F.col("_last_failure"))
    return status.select("run_date", "ticker", "n_articles", "failed", message.alias("message"))
