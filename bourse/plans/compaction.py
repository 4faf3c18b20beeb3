"""Upkeep of the raw price table's size: old versions that no reader can need are removed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions import epoch_micros, epoch_ms_to_date
from bourse.operators.cleaning import PRICE_VERSION
from bourse.schemas import PRICE_BARS
from bourse.sources.tables import read_table
from bourse.sources.workspace import new_run_dir

DEFAULT_BEFORE = datetime(2026, 1, 1)
STORED_PRICES = "raw_stock_prices"


def without_superseded(raw: DataFrame, before: datetime = DEFAULT_BEFORE) -> DataFrame:
    """Raw bars without the versions that were superseded by loads before `before` (UTC).

    All rows loaded from then on stay. Of the older ones each ticker and trading day
    keeps the version that the clean table would choose among them, even an unusable
    one: it hides the versions before it. So clean prices are the same now and as of
    any later time.
    """
    recent = F.col("ingested_at") >= F.lit(epoch_micros(before))
    version = F.struct(*PRICE_VERSION, "date")
    chosen = raw.where(~recent).groupBy("ticker", epoch_ms_to_date("date").alias("day")).agg(F.max(version).alias("kept"))
    return raw.where(recent).select(*PRICE_BARS.names).union(
        chosen.select(*[F.col("ticker" if c == "ticker" else f"kept.{c}").alias(c) for c in PRICE_BARS.names]))


def replace_table(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Make `rows`, which may come from the table itself, the content of the catalog's table `name`.

    They are written to a new folder first and the table is then pointed at it, one
    change of the catalog. Readers see the old files or the new ones, and a stop
    before it leaves the table as it was. The old files stay for those still
    reading them.
    """
    folder = new_run_dir(spark, name)
    rows.write.parquet(folder)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, folder, "parquet")
    return spark.table(name)


def compact_table(spark: SparkSession, name: str = STORED_PRICES, before: datetime = DEFAULT_BEFORE) -> DataFrame:
    """Compact the stored raw price table `name` in place."""
    return replace_table(spark, name, without_superseded(spark.table(name), before))


def compact_raw_prices(spark: SparkSession, root: str, before: datetime = DEFAULT_BEFORE) -> DataFrame:
    """The raw price table of `root` as the stored table `raw_stock_prices`, compacted."""
    return replace_table(spark, STORED_PRICES, without_superseded(read_table(spark, root, "price_bars"), before))
