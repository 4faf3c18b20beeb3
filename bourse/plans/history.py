"""Replaying the quality suite over the load history.

For every run day D (a UTC date on which prices were loaded) the question
is: had the daily refresh run at the end of D, how many summary rows would
have broken each suite rule? Rebuilding the summary once per day would cost
days x history. Instead each bar's version history is reduced to the state
it had at the end of each day it changed; a state holds from that day until
the next change. Each broken rule of a state adds +1 on its first day and
-1 on the day it is replaced, and a running sum over the run days gives
every day's count in one pass. Only bars matter here: the suite rules never
read the article count, and each summary row is one clean bar.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions import epoch_us_to_timestamp
from bourse.operators import cleaning, quality, staging

REPLAY_COLUMNS = ["run_date", "rule", "column_name", "n_bad", "success"]


def _day_end_states(raw_prices: DataFrame) -> DataFrame:
    """Per bar and load day: the version current at the end of that day."""
    staged = staging.stage_prices(raw_prices).withColumn("run_date", F.col("ingested_at").cast("date"))
    latest = cleaning.latest_versions(staged, ["ticker", "date", "run_date"], cleaning.PRICE_VERSION)
    until = F.lead("run_date").over(Window.partitionBy("ticker", "date").orderBy("run_date"))
    return latest.withColumn("until", until)


def replay_suite(raw_prices: DataFrame) -> DataFrame:
    """Suite violation counts per run day, as of the end of that day."""
    states = _day_end_states(raw_prices).filter(cleaning.bar_is_usable())
    states = cleaning.with_bar_metrics(states)
    rules = quality.suite_rules()
    broken = F.filter(
        F.array(*[F.when(r.bad, F.struct(F.lit(r.rule).alias("rule"), F.lit(r.column_name).alias("column_name"))) for r in rules]),
        lambda e: e.isNotNull(),
    )
    hits = states.select("run_date", "until", F.explode(broken).alias("b")).select("run_date", "until", "b.*")
    starts = hits.select(F.col("run_date").alias("day"), "rule", "column_name", F.lit(1).alias("delta"))
    ends = hits.filter(F.col("until").isNotNull()).select(
        F.col("until").alias("day"), "rule", "column_name", F.lit(-1).alias("delta")
    )
    deltas = starts.unionByName(ends).groupBy("day", "rule", "column_name").agg(F.sum("delta").alias("delta"))

    days = raw_prices.select(epoch_us_to_timestamp("ingested_at").cast("date").alias("run_date")).distinct()
    rule_names = F.array(*[F.struct(F.lit(r.rule).alias("rule"), F.lit(r.column_name).alias("column_name")) for r in rules])
    grid = days.select("run_date", F.inline(rule_names))
    w = Window.partitionBy("rule", "column_name").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    counts = (
        grid.join(deltas.withColumnRenamed("day", "run_date"), ["run_date", "rule", "column_name"], "left")
        .withColumn("n_bad", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(w).cast("long"))
    )
    return counts.withColumn("success", F.col("n_bad") == 0).select(*REPLAY_COLUMNS)
