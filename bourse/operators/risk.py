"""How stocks swing and fall, and what trading on moving averages would have earned."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LONGEST_AVERAGE = 30


def risk_profile(silver_prices: DataFrame, listed: DataFrame, min_days: int = 30) -> DataFrame:
    """Volatility, market slope and deepest fall of each listed ticker with at least `min_days` returns.

    A return is the change of close since the ticker's previous bar, in percent; the
    market's is the mean of all returns of the day. Only this mean, one row per
    trading day, is joined back, so bars are shuffled once, by ticker.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    before = F.lag("close").over(by_date)
    peak = F.max("close").over(by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    bars = silver_prices.where("close > 0").join(listed.select("ticker"), "ticker", "left_semi").select(
        "ticker", "date", ((F.col("close") - before) / before * 100).alias("change"), ((peak - F.col("close")) / peak * 100).alias("fall"))
    market = bars.groupBy("date").agg(F.avg("change").alias("market"))
    paired = F.when(F.col("change").isNotNull(), F.col("market"))
    deepest = F.max(F.struct("fall", (-F.unix_date("date")).alias("earliest")))
    profile = bars.join(market, "date").groupBy("ticker").agg(
        F.count("change").alias("n_days"),
        F.stddev_samp("change").alias("volatility_pct"),
        F.when(F.min(paired) < F.max(paired), F.regr_slope("change", "market")).alias("beta"),
        deepest.alias("deepest"))
    return profile.where(F.col("n_days") >= min_days).select(
        "ticker", "n_days", "volatility_pct", "beta", F.col("deepest.fall").alias("max_drawdown_pct"),
        F.when(F.col("deepest.fall") > 0, F.date_from_unix_date(-F.col("deepest.earliest"))).alias("trough_date"))


def moving_average_backtest(performance: DataFrame) -> DataFrame:
    """Gain from holding a stock only while its 7-bar average is above its 30-bar average, beside holding it throughout.

    It starts at the first bar with a full 30-bar average. A bar's averages decide
    about the time up to the next bar, so no decision uses a later price.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    numbered = performance.where("close > 0").select(
        "*", F.row_number().over(by_date).alias("n"), F.lead("close").over(by_date).alias("next_close"))
    started = numbered.where(F.col("n") >= LONGEST_AVERAGE)
    held = F.col("next_close").isNotNull() & (F.col("avg_close_7d") > F.col("avg_close_30d"))
    bars = started.withColumn("held", held).withColumn("held_before", F.coalesce(F.lag("held").over(by_date), F.lit(False)))
    result = bars.groupBy("ticker").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        ((F.product(F.when(F.col("held"), F.col("next_close") / F.col("close")).otherwise(1.0)) - 1) * 100).alias("strategy_return_pct"),
        ((F.max_by("close", "date") / F.min_by("close", "date") - 1) * 100).alias("hold_return_pct"),
        F.count_if("held").alias("n_held"),
        F.count_if(F.col("held") & ~F.col("held_before")).alias("n_trades"))
    return result.where("start_date < end_date")
