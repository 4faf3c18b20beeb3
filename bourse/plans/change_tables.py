"""Tables kept current by appending what changed; the newest change of a row is what counts.

They are ordinary Parquet tables. Appending a change twice, or again after a
stop, leaves the same rows current, so upkeep needs no commits of its own.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MONTH = "month"
KEY = ["ticker", "date"]


class ChangeTables:
    """The tables under `path`; `schemas` gives each one's columns. Those with a date are partitioned by month."""

    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, str]):
        self.spark, self.path, self.schemas = spark, path.rstrip("/"), schemas

    def append(self, name: str, rows: DataFrame):
        """Append changes of table `name`, rows of a month together and large months split."""
        if "date" in rows.columns:
            rows.withColumn(MONTH, F.trunc("date", MONTH)).hint("rebalance", MONTH).write.partitionBy(MONTH).mode("append").parquet(f"{self.path}/{name}")
        else:
            rows.hint("rebalance").write.mode("append").parquet(f"{self.path}/{name}")

    def changes(self, name: str, extra: str = "") -> DataFrame:
        """All changes appended to a table, outdated ones included."""
        month = f", {MONTH} date" if "date date" in self.schemas[name] else ""
        schema = f"{self.schemas[name]}{extra}{month}"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def derived(self, name: str) -> DataFrame:
        """The current rows of a derived table with the key ticker and date."""
        rows = self.changes(name, ", step bigint, present boolean")
        values = [c for c in rows.columns if c not in (*KEY, MONTH, "step", "present")]
        newest = rows.groupBy(*KEY).agg(F.max_by(F.struct("present", *values), "step").alias("newest")).where("newest.present")
        return newest.select(*KEY, *[f"newest.{c}" for c in values])

    def update(self, name: str, fresh: DataFrame, scope: DataFrame):
        """Make `fresh` the rows of a derived table within `scope`; only rows that differ are written.

        `scope` says where `fresh` is complete, as `within` takes it.
        """
        last_step = self.changes(name, ", step bigint, present boolean").agg(F.max("step")).first()[0] or 0
        old = within(self.derived(name), scope)
        values = [c for c in fresh.columns if c not in KEY]
        before = old.select(*[F.col(c).alias(f"old_{c}") for c in KEY], F.struct(*values).alias("old"))
        after = fresh.select(*KEY, F.struct(*values).alias("new"))
        same = F.col("ticker").eqNullSafe(F.col("old_ticker")) & F.col("date").eqNullSafe(F.col("old_date"))
        present = F.col("new").isNotNull()
        changed = before.join(after, same, "full").where(~F.col("old").eqNullSafe(F.col("new")))
        self.append(name, changed.select(
            *[F.when(present, F.col(c)).otherwise(F.col(f"old_{c}")).alias(c) for c in KEY], *[F.col(f"new.{c}").alias(c) for c in values],
            F.lit(last_step + 1).cast("long").alias("step"), present.alias("present")))


def within(rows: DataFrame, scope: DataFrame) -> DataFrame:
    """The rows of `rows` on the days of `scope` (ticker, date), or from each ticker's day `since` on."""
    of = scope.withColumnsRenamed({"ticker": "of", "date": "day"})
    on_day = F.col("date") >= F.col("since") if "since" in scope.columns else F.col("date").eqNullSafe(F.col("day"))
    return rows.join(of, F.col("ticker").eqNullSafe(F.col("of")) & on_day, "left_semi")
