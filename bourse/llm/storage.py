"""Intermediate tables in the cluster's shared folder, and rows carried through an operator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.sources.tables import table_path
from bourse.sources.workspace import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new shared folder and return a scan of it.

    The scan survives lost executors, cuts the lineage and tells Spark the
    real size, so that later joins broadcast it only if it is small.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan the corpus table `name` under `root` with the columns it has."""
    return spark.read.parquet(table_path(root, name))


def carried(table: DataFrame, **needed: Column | str) -> DataFrame:
    """The `needed` columns by name, and each whole row of `table` as the struct `row`.

    An operator that works beside `row` can't clash with columns it doesn't know.
    """
    return table.select(*[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in needed.items()], F.struct("*").alias("row"))


def unpacked(rows: DataFrame, *results: str) -> DataFrame:
    """The columns of `row` with `results` after them; a result replaces a column of its name."""
    replaced = {name.lower() for name in results}
    kept = [name for name in rows.schema["row"].dataType.names if name.lower() not in replaced]
    return rows.select(*[F.col("row").getField(name).alias(name) for name in kept], *results)
