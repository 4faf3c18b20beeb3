"""Streaming upkeep of the clean and gold tables.

Raw rows are read as a file stream and merged in the same way as the batch loads
(`bourse.plans.incremental`). The stored tables hold the newest version of each
key, so the stream needs no state of its own, late rows are never dropped, and a
micro-batch that is replayed after a stop merges to the same tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import staging
from bourse.plans.change_tables import ChangeTables
from bourse.plans.incremental import SCHEMAS, current, merge, silver_prices
from bourse.sources.tables import stream_table
from bourse.sources.workspace import job_dir

STAGED = {"bars": ("price_bars", staging.stage_prices), "articles": ("raw_articles", staging.stage_news)}


def staged_stream(spark: SparkSession, root: str, kind: str, files_per_batch: int | None = None) -> DataFrame:
    """A raw table as a stream of staged rows, with their `kind`."""
    name, stage = STAGED[kind]
    return stage(stream_table(spark, root, name, files_per_batch)).withColumn("kind", F.lit(kind))


def keep_current(spark: SparkSession, root: str, work: str, kinds: tuple[str, ...], derived: tuple[str, ...] = (),
                 files_per_batch: int | None = None) -> ChangeTables:
    """Merge all raw rows not seen yet into the tables under `work`, micro-batch by micro-batch."""
    store = ChangeTables(spark, f"{work.rstrip('/')}/tables", SCHEMAS)
    streams = [staged_stream(spark, root, kind, files_per_batch) for kind in kinds]
    stream = streams[0] if len(streams) == 1 else streams[0].unionByName(streams[1], allowMissingColumns=True)

    def step(batch: DataFrame, _: int):
        columns = {kind: [c.split()[0] for c in SCHEMAS[kind].split(", ")] for kind in kinds}
        merge(store, {kind: batch.where(F.col("kind") == kind).select(*columns[kind]) for kind in kinds}, derived)

    query = stream.writeStream.foreachBatch(step).option("checkpointLocation", f"{work.rstrip('/')}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
    return store


def stream_silver_prices(spark: SparkSession, root: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Keep the clean price table current from the raw price stream."""
    work = work or job_dir(spark, "stream_silver_prices", root)
    return silver_prices(current(keep_current(spark, root, work, ("bars",), (), files_per_batch), "bars"))


def stream_news_volume(spark: SparkSession, root: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Keep daily news volume current from the raw article stream."""
    work = work or job_dir(spark, "stream_news_volume", root)
    return keep_current(spark, root, work, ("articles",), ("volume",), files_per_batch).derived("volume")


def stream_daily_summary(spark: SparkSession, root: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Keep the daily summary current from both raw streams, whichever rows come first."""
    work = work or job_dir(spark, "stream_daily_summary", root)
    return keep_current(spark, root, work, ("bars", "articles"), ("summary",), files_per_batch).derived("summary")
