"""Scans of the tables under a data root.

A root is a folder holding one Parquet dataset per table, named
`<table>.parquet`. Scans always use the declared schema.
"""

from pyspark.sql import DataFrame, SparkSession

from bourse.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table `name` under `root` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Table `name` as a stream of its files, all of them or `files_per_batch` in a micro-batch.

    The path is given as a pattern that only the table fits, as a stream takes a
    single file that way too and not just a folder.
    """
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(root, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def listed_tickers(spark: SparkSession, root: str) -> DataFrame:
    """The ticker column of the universe."""
    return read_table(spark, root, "ticker_universe").select("ticker")
