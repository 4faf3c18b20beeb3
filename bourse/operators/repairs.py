"""Repairs of the price history: splits that came after a load, and bars that loads lost or left stale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions import nan_to_null

PRICES = ["open", "high", "low", "close"]
COMPARED = [*PRICES, "volume"]


def known_splits(feed: DataFrame) -> DataFrame:
    """Each ticker's splits (`day`, `ratio`) by the latest answer about that day; 2 is two new shares for one old."""
    answers = feed.where("error is null and date is not null").withColumn("day", F.try_to_date(F.substring("date", 1, 10), "yyyy-MM-dd"))
    newest = F.max(F.struct("fetched_at", nan_to_null("stock_splits").alias("ratio"))).alias("newest")
    return answers.where("day is not null").groupBy("ticker", "day").agg(newest).select("ticker", "day", "newest.ratio").where("ratio > 0")


def split_adjusted_prices(silver_prices: DataFrame, feed: DataFrame) -> DataFrame:
    """Clean bars on today's share basis.

    The service's prices allow for the splits up to the day of the request, so a
    bar is adjusted by the splits after the day it was loaded. A ticker's splits
    travel as one short list, at most an entry for each day it was split on.
    """
    splits = known_splits(feed).groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct("day", "ratio"))).alias("splits"))
    later = F.filter("splits", lambda s: s["day"] > F.col("ingested_at").cast("date"))
    factor = F.coalesce(F.aggregate(later, F.lit(1.0), lambda product, s: product * s["ratio"]), F.lit(1.0))
    bars = silver_prices.join(splits, "ticker", "left").withColumn("factor", factor)
    return bars.select(
        "ticker", "date", *[(F.col(c) / F.col("factor")).alias(c) for c in PRICES], (F.col("volume") * F.col("factor")).alias("volume"), "factor")


def reconcile_prices(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Delivered clean bars that the stored clean bars lack or show with other values.

    Both load times are given, so that a stale stored bar can be told from one that
    was revised after the delivery. Bars that only the stored side has are no fault.
    """
    ours = stored.select("ticker", "date", F.struct(*COMPARED, "ingested_at").alias("ours"))
    names = [F.when(~F.col(c).eqNullSafe(F.col(f"ours.{c}")), F.lit(c)) for c in COMPARED]
    missing = F.col("ours").isNull()
    differing = F.when(missing, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*names)))
    compared = delivered.join(ours, ["ticker", "date"], "left").withColumn("differing", differing)
    return compared.where(missing | (F.size("differing") > 0)).select(
        "ticker", "date", F.when(missing, "missing").otherwise("different").alias("kind"), "differing",
        F.col("ingested_at").alias("delivered_at"), F.col("ours.ingested_at").alias("stored_at"))
