"""Gold as stored tables, laid out so that one ticker's request reads a small part of them.

Rows are dealt by ticker into a fixed number of folders and lie in order of ticker
and date within their files. A request for a ticker opens the files of one folder,
and of those only the parts that may hold the ticker.
"""

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import cleaning, gold, serving, staging
from bourse.sources.tables import read_table, table_path
from bourse.sources.workspace import job_dir, new_run_dir

GROUP = "ticker_group"
GROUPS = 32
BUILT_SCHEMA = "raw_state string, path string, built_at timestamp_ntz"


def ticker_group(ticker: Column) -> Column:
    return (F.crc32(ticker) % GROUPS).cast("int")


def write_by_ticker(table: DataFrame, path: str) -> DataFrame:
    """Write a table with ticker and date in the serving layout, and return it read back."""
    order = [GROUP, "ticker", "date"]
    grouped = table.withColumn(GROUP, ticker_group(F.col("ticker")))
    grouped.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy(GROUP).parquet(path)
    return read_by_ticker(table.sparkSession, path)


def read_by_ticker(spark: SparkSession, path: str, ticker: str | None = None) -> DataFrame:
    """A table in the serving layout, or only what may hold rows of `ticker`."""
    table = spark.read.parquet(path)
    if ticker is not None:
        table = table.where((F.col(GROUP) == ticker_group(F.lit(ticker))) & (F.col("ticker") == ticker))
    return table.drop(GROUP)


def build(spark: SparkSession, raw_root: str, run_path: str) -> dict[str, DataFrame]:
    """Write silver and gold from the raw tables to `run_path`; return them read back."""
    prices, news = f"{run_path}/silver_prices", f"{run_path}/silver_news"
    cleaning.clean_prices(staging.stage_prices(read_table(spark, raw_root, "price_bars"))).write.parquet(prices)
    cleaning.clean_news(staging.stage_news(read_table(spark, raw_root, "raw_articles"))).write.parquet(news)
    prices, news = spark.read.parquet(prices), spark.read.parquet(news)
    return {
        "silver_prices": prices,
        "silver_news": news,
        "daily_stock_summary": write_by_ticker(gold.daily_stock_summary(prices, news), f"{run_path}/daily_stock_summary"),
        "ticker_performance": write_by_ticker(gold.ticker_performance(prices), f"{run_path}/ticker_performance"),
        "news_volume": write_by_ticker(gold.news_volume(news), f"{run_path}/news_volume"),
    }


def raw_state(spark: SparkSession, raw_root: str) -> str:
    """Size, number of files and last change of the raw tables, from their folders alone."""
    found = []
    for name in ("price_bars", "raw_articles"):
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(raw_root, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        content = files.getContentSummary(path)
        found.append(f"{content.getLength()}/{content.getFileCount()}/{files.getFileStatus(path).getModificationTime()}")
    return " ".join(found)


def stored_run(spark: SparkSession, raw_root: str, kind: str = "stored_gold", write: Callable[[SparkSession, str, str], object] = build) -> str:
    """The folder that `write` has filled from the raw tables as they are now; it is filled if there is none yet.

    It is recorded when it is complete, so what a stopped build left is never read,
    and readers change from one build to the next in one step.
    """
    log, state = f"{job_dir(spark, kind, raw_root)}/_built", raw_state(spark, raw_root)
    try:
        known = spark.read.schema(BUILT_SCHEMA).parquet(log).where(F.col("raw_state") == state).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = None
    if known:
        return known.path
    path = new_run_dir(spark, f"{kind}_runs")
    write(spark, raw_root, path)
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(state, path, now)], BUILT_SCHEMA).coalesce(1).write.mode("append").parquet(log)
    return path


def gold_table(spark: SparkSession, raw_root: str, name: str, ticker: str | None = None) -> DataFrame:
    """A stored gold table, current with the raw tables under `raw_root`."""
    return read_by_ticker(spark, f"{stored_run(spark, raw_root)}/{name}", ticker)


def write_pages(spark: SparkSession, raw_root: str, path: str):
    """Write every ticker's page from stored gold and clean articles."""
    run = stored_run(spark, raw_root)
    summary, performance = [read_by_ticker(spark, f"{run}/{name}") for name in ("daily_stock_summary", "ticker_performance")]
    write_by_ticker(serving.ticker_pages(summary, performance, spark.read.parquet(f"{run}/silver_news")), f"{path}/pages")


def ticker_pages(spark: SparkSession, raw_root: str, ticker: str | None = None) -> DataFrame:
    """The stored pages, or only that of `ticker`."""
    return read_by_ticker(spark, f"{stored_run(spark, raw_root, 'ticker_pages', write_pages)}/pages", ticker)
