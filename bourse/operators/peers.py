"""Which tickers' daily returns move alike.

Every pair of tickers is compared, but never as rows: tickers are dealt into
blocks, and a task turns two blocks into matrices of tickers by days, whose
products hold all sums a correlation needs, gaps handled per pair. Only each
ticker's best peers leave a task.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1024


def return_matrix(table: pa.Table, days: np.ndarray) -> np.ndarray:
    """Returns by ticker and day, NaN where there is none."""
    lengths = table["days"].combine_chunks().value_lengths().to_numpy()
    matrix = np.full((len(table), len(days)), np.nan)
    places = np.searchsorted(days, table["days"].combine_chunks().flatten().to_numpy())
    matrix[np.repeat(np.arange(len(table)), lengths), places] = table["returns"].combine_chunks().flatten().to_numpy()
    return matrix


def correlations(left: np.ndarray, right: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Shared days and Pearson correlation of each row of `left` with each of `right`; NaN where not comparable.

    Each row is centred on its own mean, which keeps the sums small. A variance that
    is only rounding is told from a real one by looking at the shared returns.
    """
    (has_left, x), (has_right, y) = [
        ((~np.isnan(m)).astype(float), np.nan_to_num(m - np.nanmean(m, axis=1, keepdims=True))) for m in (left, right)]
    n = has_left @ has_right.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_x, sum_y = x @ has_right.T, has_left @ y.T
        square_x, square_y = (x * x) @ has_right.T, has_left @ (y * y).T
        spread_x, spread_y = square_x - sum_x ** 2 / n, square_y - sum_y ** 2 / n
        found = (x @ y.T - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y)
    found[n < min_days] = np.nan
    doubtful = (n >= min_days) & ((spread_x <= 1e-9 * square_x) | (spread_y <= 1e-9 * square_y))
    for i, j in zip(*np.nonzero(doubtful), strict=True):
        a, b = (m[~np.isnan(left[i]) & ~np.isnan(right[j])] for m in (left[i], right[j]))
        found[i, j] = np.nan if np.ptp(a) == 0 or np.ptp(b) == 0 else np.corrcoef(a, b)[0, 1]
    return n.astype(np.int64), np.clip(found, -1, 1)


def best_peers(tickers: np.ndarray, peers: np.ndarray, days: np.ndarray, found: np.ndarray, n: int) -> pa.Table:
    """The `n` best of `peers`, which are in order, for each of `tickers`."""
    ranked = np.argsort(np.where(np.isnan(found), np.inf, -np.round(found, 6)), axis=1, kind="stable")[:, :n]
    rows = np.repeat(np.arange(len(tickers)), ranked.shape[1])
    columns = ranked.ravel()
    known = ~np.isnan(found[rows, columns])
    rows, columns = rows[known], columns[known]
    return pa.table({"ticker": pa.array(tickers[rows], pa.string()), "peer": pa.array(peers[columns], pa.string()),
                     "n_days": days[rows, columns], "correlation": found[rows, columns]})


def compare_blocks(min_days: int, n: int) -> Callable[[pa.Table], pa.Table]:
    """Compares the tickers of one pair of blocks; the first block's come from the row `low`, the second's from `high`."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("ticker")
        block, low, high = (table[c].to_numpy() for c in ("block", "low", "high"))
        first, second = table.filter(pa.array(block == low)), table.filter(pa.array(block == high))
        calendar = np.unique(table["days"].combine_chunks().flatten().to_numpy())
        days, found = correlations(return_matrix(first, calendar), return_matrix(second, calendar), min_days)
        names = [np.array(t["ticker"].to_pylist(), object) for t in (first, second)]
        if len(block) and low[0] == high[0]:
            found = np.triu(found, 1) + np.triu(found, 1).T
            np.fill_diagonal(found, np.nan)
            return best_peers(*names, days, found, n)
        return pa.concat_tables([best_peers(*names, days, found, n), best_peers(*names[::-1], days.T, found.T, n)])

    return compare


def correlated_tickers(silver_prices: DataFrame, n: int = 5, min_days: int = 30, block: int = BLOCK) -> DataFrame:
    """Each ticker's `n` peers with the most similar daily returns on at least `min_days` shared days.

    Peers are ranked by the correlation to six places, then by name. A ticker whose
    returns are all equal on the shared days is not comparable.
    """
    returns = silver_prices.where(F.col("daily_return_pct").isNotNull() & ~F.isnan("daily_return_pct"))
    series = returns.groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct(
        F.unix_date("date").alias("day"), F.col("daily_return_pct").alias("value")))).alias("series")).where(F.size("series") >= min_days).select(
        "ticker", F.col("series.day").alias("days"), F.col("series.value").alias("returns")).checkpoint()
    blocks = max(1, -(-series.count() // block))
    own = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    dealt = series.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "ticker", "days", "returns", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    best = dealt.groupBy("low", "high").applyInArrow(compare_blocks(min_days, n), "ticker string, peer string, n_days long, correlation double")
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.round("correlation", 6).desc(), "peer"))
    return best.withColumn("rank", rank).where(F.col("rank") <= n).select("ticker", "rank", "peer", "n_days", "correlation")
