"""Silver: the last-ingested version of each key, cleaned.

The version of a key is picked *before* rows are judged: when the newest
version is unusable the key is dropped, and an older good version is never
brought back. Picking uses `max(struct(...))`, an aggregate with a partial
(map-side) step, so every raw version of a hot key is reduced to one row per
task before the shuffle. Ties on load time are broken on the remaining
columns, NULL lowest, so the choice never depends on input order.

The quarantine views (`dropped_bars`, `dropped_articles`) compare every staged
row with the chosen version of its key and report the rows silver leaves out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.functions import is_blank, round_half_away, strip_spaces

PRICE_KEY = ["ticker", "date"]
# Version order of a bar: newest load first, then the greatest values.
PRICE_VERSION = ["ingested_at", "close", "volume", "open", "high", "low"]
NEWS_KEY = ["ticker", "url"]
# Version order of an article: newest load first, then the greatest texts.
NEWS_VERSION = ["ingested_at", "title", "description", "source", "published_at"]

SILVER_PRICE_COLUMNS = [
    "ticker", "date", "open", "high", "low", "close", "volume",
    "daily_return_pct", "price_range", "ingested_at",
]
SILVER_NEWS_COLUMNS = [
    "ticker", "source", "title", "description", "url",
    "published_at", "ingested_at", "published_date",
]

REMOVED_TITLE = "[Removed]"


def latest_versions(staged: DataFrame, keys, version_cols) -> DataFrame:
    """One row per key: the row that is greatest by `version_cols`, NULL lowest."""
    latest = F.max(F.struct(*[F.col(c) for c in version_cols])).alias("_v")
    picked = staged.groupBy(*keys).agg(latest)
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in version_cols])


def bar_is_usable():
    """A bar is usable with a positive volume and a close."""
    return F.col("volume").isNotNull() & (F.col("volume") > 0) & F.col("close").isNotNull()


def with_bar_metrics(bars: DataFrame) -> DataFrame:
    """Open-to-close return in percent and the high-low range, both to 4 places."""
    ret = F.try_divide(F.col("close") - F.col("open"), F.col("open")) * F.lit(100)
    return bars.withColumn("daily_return_pct", round_half_away(ret, 4)).withColumn(
        "price_range", round_half_away(F.col("high") - F.col("low"), 4)
    )


def clean_prices(staged: DataFrame) -> DataFrame:
    """silver prices: latest version per (ticker, date), usable bars only."""
    latest = latest_versions(staged, PRICE_KEY, PRICE_VERSION)
    return with_bar_metrics(latest.filter(bar_is_usable())).select(*SILVER_PRICE_COLUMNS)


def headline_is_usable():
    """A headline is usable unless NULL, blank or exactly '[Removed]' (untrimmed)."""
    title = F.col("title")
    return ~is_blank(title) & (title != F.lit(REMOVED_TITLE))


def trim_articles(articles: DataFrame) -> DataFrame:
    """Trim the text columns of chosen articles and add the publication date."""
    return articles.select(
        "ticker",
        strip_spaces("source").alias("source"),
        strip_spaces("title").alias("title"),
        strip_spaces("description").alias("description"),
        strip_spaces("url").alias("url"),
        "published_at",
        "ingested_at",
        F.col("published_at").cast("date").alias("published_date"),
    )


def clean_news(staged: DataFrame) -> DataFrame:
    """silver news: latest version per (ticker, untrimmed url), usable headlines, trimmed."""
    latest = latest_versions(staged, NEWS_KEY, NEWS_VERSION)
    return trim_articles(latest.filter(headline_is_usable())).select(*SILVER_NEWS_COLUMNS)


def left_out(staged: DataFrame, keys: list[str], version_cols: list[str], unusable: Column) -> DataFrame:
    """Every staged row that silver leaves out, with the `reason`.

    `unusable` gives the reason for which a chosen version is dropped, else
    NULL. Identical rows are counted first and compared as one with the chosen
    version, so no key's versions are ever ranked together in a task.
    """
    rows = staged.groupBy(*keys, *version_cols).agg(F.count(F.lit(1)).alias("_copies"))
    version = F.struct(*version_cols)
    chosen = rows.groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys]).agg(F.max(version).alias("_chosen"))
    same_key = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    is_chosen = (version == F.col("_chosen")).cast("long")
    reasons = F.array(
        F.struct(F.lit("superseded").alias("reason"), (F.col("_copies") - is_chosen).alias("_times")),
        F.struct(unusable.alias("reason"), is_chosen.alias("_times")),
    )
    judged = rows.join(chosen, same_key).select(*keys, *version_cols, F.inline(reasons))
    return repeat_rows(judged.filter((F.col("_times") > 0) & F.col("reason").isNotNull()), "_times")


def repeat_rows(df: DataFrame, times: str, block: int = 10_000) -> DataFrame:
    """Each row as often as its column `times` says; two steps keep the generated arrays short."""
    last = F.col(times) - 1
    blocks = df.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(block).cast("long"))))
    one_each = F.sequence(F.col("_from"), F.least(last, F.col("_from") + (block - 1)))
    return blocks.withColumn("_copy", F.explode(one_each)).drop("_from", "_copy", times)


def dropped_bars(staged: DataFrame) -> DataFrame:
    """Every staged bar silver leaves out: superseded, no_volume or no_close."""
    volume_bad = F.col("volume").isNull() | (F.col("volume") <= 0)
    unusable = F.when(volume_bad, F.lit("no_volume")).when(F.col("close").isNull(), F.lit("no_close"))
    return left_out(staged, PRICE_KEY, PRICE_VERSION, unusable).select("ticker", "date", "ingested_at", "reason")


def dropped_articles(staged: DataFrame) -> DataFrame:
    """Every staged article silver leaves out: superseded, no_title or removed."""
    unusable = F.when(is_blank("title"), F.lit("no_title")).when(F.col("title") == F.lit(REMOVED_TITLE), F.lit("removed"))
    return left_out(staged, NEWS_KEY, NEWS_VERSION, unusable).select("ticker", "url", "title", "ingested_at", "reason")
