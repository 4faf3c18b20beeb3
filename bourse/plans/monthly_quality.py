"""Violations of each data check per month of data, kept current by rechecking changed months only.

The newest versions of bars and articles are kept as in `incremental`. A load
changes the months of the bars it brings and all months in which a version of its
articles was published. These are checked again as a whole, and their counts are
appended as a new step; the counts of the greatest step hold. A load is recorded
last, so after a stop it is merged again and leaves the same counts.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import cleaning, gold, quality, staging
from bourse.plans import incremental
from bourse.plans.change_tables import MONTH, ChangeTables
from bourse.sources.tables import listed_tickers, read_table
from bourse.sources.workspace import job_dir, work_root

SCHEMAS = {
    "bars": incremental.SCHEMAS["bars"],
    "articles": incremental.SCHEMAS["articles"],
    "bars_loads": incremental.SCHEMAS["loads"],
    "articles_loads": incremental.SCHEMAS["loads"],
    "counts": "table_name string, rule string, column_name string, month date, n_rows bigint, n_bad bigint, step bigint, listing bigint",
}
SOURCES = {"bars": ("price_bars", staging.stage_prices), "articles": ("raw_articles", staging.stage_news)}
CHECK = ["table_name", "rule", "column_name"]


def newest_counts(store: ChangeTables) -> DataFrame:
    """The counts of every check and month by their last recheck, months that have become empty included."""
    newest = F.max_by(F.struct("n_rows", "n_bad", "listing"), "step").alias("newest")
    return store.changes("counts").groupBy(*CHECK, MONTH).agg(newest).select(*CHECK, MONTH, "newest.*")


def one_of(day: str, months: list[date | None]) -> Column:
    """Whether `day` lies in one of `months`; None stands for rows without a day."""
    inside = F.trunc(day, MONTH).isin([m for m in months if m])
    return F.coalesce(inside, F.lit(None in months))


def recheck(store: ChangeTables, months: list[date | None], listed: DataFrame, listing: int):
    """Count all checks anew on the rows of `months`; only these months' bars are read."""
    bars = store.changes("bars").where(F.coalesce(F.col(MONTH).isin([m for m in months if m]), F.lit(None in months)))
    prices = incremental.silver_prices(cleaning.latest_versions(bars, *incremental.VERSIONS["bars"])).checkpoint()
    news = incremental.silver_news(incremental.current(store, "articles")).where(one_of("published_date", months)).checkpoint()
    tables = {
        "silver_prices": (prices, "date"),
        "silver_news": (news, "published_date"),
        "daily_stock_summary": (gold.daily_stock_summary(prices, news), "date"),
        # Its checks read keys only; averages at the start of a month would lack the bars before it.
        "ticker_performance": (gold.ticker_performance(prices), "date"),
        "news_volume": (gold.news_volume(news), "date"),
    }
    rules = quality.table_rules()
    counted = [quality.monthly_counts(*tables[name], rules[name], listed) for name in tables]
    # A month that lost its last row needs a count too, one that replaces the stored one.
    empty = store.spark.createDataFrame(
        [(r.table_name, r.rule, r.column_name, m, 0, 0) for checks in rules.values() for r in checks for m in months],
        f"{SCHEMAS['counts'].split(', step')[0]}")
    for part in counted:
        empty = empty.union(part)
    step = (store.changes("counts").agg(F.max("step")).first()[0] or 0) + 1
    fresh = empty.groupBy(*CHECK, MONTH).agg(F.sum("n_rows").alias("n_rows"), F.sum("n_bad").alias("n_bad"))
    store.append("counts", fresh.select("*", F.lit(step).cast("long").alias("step"), F.lit(listing).cast("long").alias("listing")))


def update_counts(store: ChangeTables, raw: dict[str, DataFrame], listed: DataFrame) -> list[date | None]:
    """Merge the loads of `raw` (`bars`, `articles`) that aren't merged yet; returns the months that were rechecked.

    A changed list of known tickers changes verdicts everywhere: all months are
    rechecked then.
    """
    work_root(store.spark)
    loads = {kind: incremental.unmerged(rows, store, f"{kind}_loads").checkpoint() for kind, rows in raw.items()}
    loads = {kind: new for kind, new in loads.items() if not new.isEmpty()}
    newest = {}
    for kind, new in loads.items():
        staged = SOURCES[kind][1](raw[kind].join(new, "ingested_at", "left_semi"))
        newest[kind] = cleaning.latest_versions(staged, *incremental.VERSIONS[kind]).checkpoint()
        store.append(kind, newest[kind])
    listing = listed.distinct().agg(F.coalesce(F.bit_xor(F.xxhash64("ticker")), F.lit(0))).first()[0]
    changed = newest_counts(store).where(F.col("listing") != listing).select(MONTH)
    if newest:
        changed = changed.union(incremental.touched_days(store, newest).select(F.trunc("date", MONTH)))
    months = [row[0] for row in changed.distinct().collect()]  # calendar months: a few hundred at most
    if months:
        recheck(store, months, listed, listing)
    for kind, new in loads.items():
        store.append(f"{kind}_loads", new)
    return months


def monthly_quality(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Rows and violations of each data check per month of data, after all loads under `root`."""
    store = ChangeTables(spark, store_root or job_dir(spark, "monthly_quality", root), SCHEMAS)
    update_counts(store, {kind: read_table(spark, root, table) for kind, (table, _) in SOURCES.items()}, listed_tickers(spark, root))
    return newest_counts(store).where("n_rows > 0").drop("listing")
