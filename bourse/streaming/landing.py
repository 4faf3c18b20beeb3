"""Landing: appending the services' new answers to the raw tables, each landed file once.

Landed answers are read as a file stream and written by Spark's file sink. The
stream's checkpoint knows which files were read and the sink's log which files
were written whole, so a stop at any point neither loses nor repeats a row, and
a run's cost follows the files that are new. Landed files are never changed in
place: a further landing adds files.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions import epoch_us_to_timestamp
from bourse.schemas import TABLES
from bourse.sources import news_feed, price_feed
from bourse.sources.tables import listed_tickers, read_table, stream_table, table_path
from bourse.sources.workspace import job_dir

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    """A service whose `landed` answers become rows of the table `raw`."""

    name: str
    landed: str
    raw: str
    rows: Callable[[DataFrame, DataFrame], DataFrame]


PRICES = Feed("price", "price_feed", "price_bars", price_feed.ingest_price_feed)
NEWS = Feed("news", "news_responses", "raw_articles", news_feed.ingest_news_responses)


class EmptyLoadError(RuntimeError):
    """The answers of a load gave no raw row."""


def land(spark: SparkSession, root: str, raw_root: str, feed: Feed, files_per_batch: int | None = None) -> int:
    """Append the rows of all answers of `feed` landed since the last call to its raw table, and return their number.

    Rows are counted while they are written.
    """
    rows = feed.rows(stream_table(spark, root, feed.landed, files_per_batch), listed_tickers(spark, root))
    query = (
        rows.observe("appended", F.count(F.lit(1)).alias("n_rows"))
        .writeStream.format("parquet").option("path", table_path(raw_root, feed.raw))
        .option("checkpointLocation", f"{raw_root.rstrip('/')}/_progress/{feed.raw}").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    observed = [progress["observedMetrics"].get("appended") for progress in query.recentProgress]
    appended = sum(row["n_rows"] for row in observed if row)
    log.info("%s: %d rows appended", feed.raw, appended)
    return appended


def raw_rows(spark: SparkSession, raw_root: str, feed: Feed) -> DataFrame:
    """All rows that `land` has appended for `feed`; none before the first landing."""
    try:
        return spark.read.schema(TABLES[feed.raw]).parquet(table_path(raw_root, feed.raw))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], TABLES[feed.raw])


def landed_rows(spark: SparkSession, root: str, feed: Feed, raw_root: str | None = None) -> DataFrame:
    """Append what has newly landed, and return the raw rows of all answers in the landing folder.

    Raises EmptyLoadError if none of them gives a row: such a run has failed, not loaded nothing.
    """
    raw_root = raw_root or job_dir(spark, "raw", root)
    rows = feed.rows(read_table(spark, root, feed.landed), listed_tickers(spark, root))
    if rows.isEmpty():
        raise EmptyLoadError(f"the answers in {feed.landed} gave no row; nothing was appended to {feed.raw}")
    land(spark, root, raw_root, feed)
    return rows


def ingest_price_feed(spark: SparkSession, root: str, raw_root: str | None = None) -> DataFrame:
    """Append newly landed price answers to the raw price table and return the rows of the landing folder."""
    return landed_rows(spark, root, PRICES, raw_root)


def ingest_news_responses(spark: SparkSession, root: str, raw_root: str | None = None) -> DataFrame:
    """Append the articles of newly landed news answers to the raw article table and return those of the landing folder."""
    return landed_rows(spark, root, NEWS, raw_root)


def run_report(spark: SparkSession, root: str, raw_root: str, feed: Feed) -> DataFrame:
    """Per run (the UTC date of the requests): landed rows, appended raw rows, and whether the run failed for having none."""
    landed = read_table(spark, root, feed.landed).groupBy(F.col("fetched_at").cast("date").alias("run_date")).agg(F.count("*").alias("n_landed"))
    appended = raw_rows(spark, raw_root, feed).groupBy(epoch_us_to_timestamp("ingested_at").cast("date").alias("run_date")).agg(
        F.count("*").alias("n_appended"))
    counts = landed.join(appended, "run_date", "left").withColumn("n_appended", F.coalesce("n_appended", F.lit(0).cast("long")))
    return counts.select(F.lit(feed.name).alias("feed"), "run_date", "n_landed", "n_appended", (F.col("n_appended") == 0).alias("failed"))


def stream_landing(spark: SparkSession, root: str, raw_root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Append what has newly landed of both feeds, and report every run so far."""
    raw_root = raw_root or job_dir(spark, "landed", root)
    for feed in (PRICES, NEWS):
        land(spark, root, raw_root, feed, files_per_batch)
    return run_report(spark, root, raw_root, PRICES).union(run_report(spark, root, raw_root, NEWS))
