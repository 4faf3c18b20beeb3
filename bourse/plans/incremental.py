"""Upkeep of the clean and gold tables from new raw rows.

Each step appends the newest version of the bars and articles it brings, unusable
ones included, and readers take the greatest version of a key. So it makes no
difference whether rows arrive late, out of order or twice. The clean tables are
the usable versions. Gold is recomputed for the days that a step can change, and
only rows that come out different are written.

A step works out what it may change from its own rows and from stored versions,
never from a comparison with the state before it. It can therefore be repeated
after a stop at any point.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.operators import cleaning, gold, staging
from bourse.plans.change_tables import ChangeTables, within
from bourse.sources.tables import read_table
from bourse.sources.workspace import job_dir, work_root

SCHEMAS = {
    "bars": "ticker string, date date, ingested_at timestamp_ntz, close double, volume bigint, open double, high double, low double",
    "articles": "ticker string, url string, ingested_at timestamp_ntz, title string, description string, source string, published_at timestamp_ntz",
    "performance": (
        "ticker string, date date, close double, volume bigint, avg_close_7d double, avg_close_30d double, "
        "total_volume_7d bigint, avg_daily_return_7d double"),
    "summary": (
        "ticker string, date date, open double, high double, low double, close double, volume bigint, "
        "daily_return_pct double, price_range double, news_article_count bigint, ingested_at timestamp_ntz"),
    "volume": (
        "ticker string, date date, article_count bigint, sources string, "
        "earliest_article timestamp_ntz, latest_article timestamp_ntz"),
    "loads": "ingested_at bigint, n_rows bigint",
}
VERSIONS = {"bars": (cleaning.PRICE_KEY, cleaning.PRICE_VERSION), "articles": (cleaning.NEWS_KEY, cleaning.NEWS_VERSION)}
LONGEST_FRAME = 30


def silver_prices(bars: DataFrame) -> DataFrame:
    """Clean prices from the newest version of each bar."""
    return cleaning.with_bar_metrics(bars.filter(cleaning.bar_is_usable())).select(*cleaning.SILVER_PRICE_COLUMNS)


def silver_news(articles: DataFrame) -> DataFrame:
    """Clean articles from the newest version of each article."""
    return cleaning.trim_articles(articles.filter(cleaning.headline_is_usable())).select(*cleaning.SILVER_NEWS_COLUMNS)


def current(store: ChangeTables, name: str, tickers: DataFrame | None = None) -> DataFrame:
    """The newest version of every bar or article, or of those of some tickers."""
    rows = store.changes(name)
    return cleaning.latest_versions(rows if tickers is None else rows.join(tickers, "ticker", "left_semi"), *VERSIONS[name])


def changed_since(store: ChangeTables, newest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rolling metrics of each ticker from its first new bar on, and the scope they cover.

    Of earlier bars only those that the longest trailing frame needs are used.
    """
    since = newest.groupBy("ticker").agg(F.min("date").alias("since"))
    history = silver_prices(current(store, "bars", since)).join(since, "ticker")
    back = F.row_number().over(Window.partitionBy("ticker", F.col("date") < F.col("since")).orderBy(F.col("date").desc()))
    needed = history.withColumn("back", back).where((F.col("date") >= F.col("since")) | (F.col("back") < LONGEST_FRAME))
    fresh = gold.rolling_metrics(needed).join(since, "ticker").where(F.col("date") >= F.col("since")).select(*gold.PERFORMANCE_COLUMNS)
    return fresh, since


def touched_days(store: ChangeTables, newest: dict[str, DataFrame]) -> DataFrame:
    """Each ticker and day whose bars or articles the new rows may change, as a scope.

    An article's older versions count too, since it may have stood on another day.
    """
    days = []
    if "bars" in newest:
        days.append(newest["bars"].select("ticker", "date"))
    if "articles" in newest:
        keys = newest["articles"].select("ticker", F.col("url").alias("of"))
        versions = store.changes("articles").alias("v").join(keys.alias("k"), F.expr("v.ticker <=> k.ticker and url <=> of"), "left_semi")
        days.append(versions.select("ticker", F.col("published_at").cast("date").alias("date")))
    return (days[0] if len(days) == 1 else days[0].union(days[1])).distinct()


def merge(store: ChangeTables, new: dict[str, DataFrame], derived: tuple[str, ...] = ()):
    """Merge staged rows (`bars`, `articles`) and bring the `derived` gold tables up to date."""
    work_root(store.spark)
    newest = {name: cleaning.latest_versions(rows, *VERSIONS[name]).checkpoint() for name, rows in new.items()}
    for name, rows in newest.items():
        store.append(name, rows)
    if "performance" in derived:
        store.update("performance", *changed_since(store, newest["bars"]))
    if "summary" in derived or "volume" in derived:
        days = touched_days(store, newest).checkpoint()
        tickers = days.select("ticker").distinct()
        news = silver_news(current(store, "articles", tickers))
        news = within(news.withColumn("date", F.col("published_date")), days).drop("date")
        if "summary" in derived:
            store.update("summary", gold.daily_stock_summary(silver_prices(within(current(store, "bars", tickers), days)), news), days)
        if "volume" in derived:
            store.update("volume", gold.news_volume(news), days)


def unmerged(raw: DataFrame, store: ChangeTables, log: str = "loads") -> DataFrame:
    """Loads (`ingested_at`, `n_rows`) that table `log` doesn't hold yet, or holds with fewer rows."""
    merged = store.changes(log).groupBy("ingested_at").agg(F.max("n_rows").alias("n_merged"))
    loads = raw.groupBy("ingested_at").agg(F.count("*").alias("n_rows")).join(merged, "ingested_at", "left")
    return loads.where("n_merged is null or n_rows > n_merged").select("ingested_at", "n_rows")


def merge_loads(store: ChangeTables, raw: DataFrame, kind: str, derived: tuple[str, ...] = ()):
    """Merge every load of `raw` that isn't recorded in full yet.

    Loads are recorded after they were merged, with the number of rows they had
    before: one that is stopped halfway or still being written is merged again.
    """
    stage = {"bars": staging.stage_prices, "articles": staging.stage_news}[kind]
    work_root(store.spark)
    loads = unmerged(raw, store).checkpoint()
    if not loads.isEmpty():
        merge(store, {kind: stage(raw.join(loads, "ingested_at", "left_semi"))}, derived)
        store.append("loads", loads)


def upsert_silver_prices(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Clean prices, kept current by merging the loads not merged before."""
    store = ChangeTables(spark, store_root or job_dir(spark, "upsert_silver_prices", root), SCHEMAS)
    merge_loads(store, read_table(spark, root, "price_bars"), "bars")
    return silver_prices(current(store, "bars"))


def upsert_silver_news(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Clean articles, kept current by merging the loads not merged before."""
    store = ChangeTables(spark, store_root or job_dir(spark, "upsert_silver_news", root), SCHEMAS)
    merge_loads(store, read_table(spark, root, "raw_articles"), "articles")
    return silver_news(current(store, "articles"))


def incremental_ticker_performance(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Rolling metrics, recomputed only where merged loads changed a bar's values."""
    store = ChangeTables(spark, store_root or job_dir(spark, "incremental_ticker_performance", root), SCHEMAS)
    merge_loads(store, read_table(spark, root, "price_bars"), "bars", ("performance",))
    return store.derived("performance")
