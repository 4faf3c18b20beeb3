"""Risk, backtest, split adjustment and reconciliation on rows made up for the tests."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from bourse.functions import date_to_epoch_ms
from bourse.operators import cleaning, repairs, risk, staging
from bourse.plans import jobs
from bourse.schemas import PRICE_BARS
from bourse.sources.tables import read_table

from conftest import data_dir

START = date(2026, 1, 1)
SILVER = "ticker string, date date, open double, high double, low double, close double, volume bigint, ingested_at timestamp_ntz"


def closes(spark, **series):
    rows = [(ticker, START + timedelta(days=i), float(close)) for ticker, values in series.items() for i, close in enumerate(values)]
    return spark.createDataFrame(rows, "ticker string, date date, close double")


def test_risk_profile(spark):
    prices = closes(spark, A=[100, 50, 100, 50, 0, 75], B=[10, 10, 10, 10, 10, 10], SHORT=[1, 2], GONE=[1, 9, 1, 9, 1, 9])
    listed = spark.createDataFrame([("A",), ("B",), ("SHORT",)], "ticker string")
    found = {r.ticker: r for r in risk.risk_profile(prices, listed, min_days=4).collect()}
    a, b = found["A"], found["B"]
    assert set(found) == {"A", "B"}
    # A's returns are -50, 100, -50 and, across the bar without a price, 50.
    assert (a.n_days, a.max_drawdown_pct, a.trough_date) == (4, 50.0, START + timedelta(days=1))
    assert a.volatility_pct == pytest.approx(75.0)
    # The market: (-50 + 0 + 100) / 3, 100 / 2, -50 / 2, 50 / 2.
    market, returns = [50 / 3, 50.0, -25.0, 25.0], [-50, 100, -50, 50]
    centre = sum(market) / 4
    slope = sum((m - centre) * r for m, r in zip(market, returns)) / sum((m - centre) ** 2 for m in market)
    assert a.beta == pytest.approx(slope)
    assert (b.n_days, b.volatility_pct, b.max_drawdown_pct, b.trough_date) == (5, 0.0, 0.0, None)
    assert b.beta == pytest.approx(0.0)
    flat = risk.risk_profile(closes(spark, B=[10] * 6), listed, min_days=4).first()
    assert flat.n_days == 5 and flat.beta is None


def test_backtest_holds_only_above_the_long_average(spark):
    above = [False] * 29 + [True, True, False, True, True]
    rows = [("A", START + timedelta(days=i), close, 2.0 if up else 1.0, 1.0) for i, (close, up) in enumerate(zip([1.0] * 29 + [10.0, 20.0, 10.0, 5.0, 10.0], above))]
    rows += [("SHORT", START + timedelta(days=i), 1.0, 2.0, 1.0) for i in range(30)]
    performance = spark.createDataFrame(rows, "ticker string, date date, close double, avg_close_7d double, avg_close_30d double")
    row, = risk.moving_average_backtest(performance).collect()
    # Held from 10 to 20 to 10 and from 5 to 10; the last bar has no next close.
    assert (row.start_date, row.end_date) == (START + timedelta(days=29), START + timedelta(days=33))
    assert (row.strategy_return_pct, row.hold_return_pct, row.n_held, row.n_trades) == (pytest.approx(100.0), pytest.approx(0.0), 3, 2)


def test_splits_after_a_load_adjust_its_bars(spark):
    loads = [("A", START, datetime(2026, 1, 10, 23)), ("A", START + timedelta(days=1), datetime(2026, 1, 11)), ("B", START, datetime(2026, 1, 1))]
    silver = spark.createDataFrame([(t, d, 10.0, None, 8.0, 12.0, 6, at) for t, d, at in loads], SILVER)
    nan, first, second = float("nan"), datetime(2026, 2, 1), datetime(2026, 2, 2)
    feed = spark.createDataFrame([
        ("A", "2026-01-11 00:00:00-05:00", 2.0, None, first), ("A", "2026-01-11 00:00:00-05:00", nan, None, first),
        ("A", "2026-01-20 00:00:00-05:00", 0.5, None, first), ("A", "2026-01-21 00:00:00-05:00", 3.0, None, first),
        ("A", "2026-01-21 00:00:00-05:00", nan, None, second),  # the later answer knows of no split
        ("A", "2026-01-22 00:00:00-05:00", 7.0, "failed", first), ("A", None, 7.0, None, first),
    ], "ticker string, date string, stock_splits double, error string, fetched_at timestamp_ntz")
    found = {(r.ticker, r.date.day): r for r in repairs.split_adjusted_prices(silver, feed).collect()}
    assert {key: row.factor for key, row in found.items()} == {("A", 1): 1.0, ("A", 2): 0.5, ("B", 1): 1.0}
    row = found["A", 2]
    assert (row.open, row.high, row.low, row.close, row.volume) == (20.0, None, 16.0, 24.0, 3.0)


def test_reconciled_bars(spark):
    old, new = datetime(2026, 1, 5), datetime(2026, 1, 6)
    bar = (1.0, 2.0, None, 1.5, 10)
    days = [START + timedelta(days=i) for i in range(4)]
    stored = spark.createDataFrame([("A", days[0], *bar, old), ("A", days[1], 1.0, 2.0, 1.0, 1.5, 11, old), ("A", days[3], *bar, old)], SILVER)
    delivered = spark.createDataFrame([("A", day, *bar, new) for day in days[:3]], SILVER)
    found = sorted(tuple(r) for r in repairs.reconcile_prices(stored, delivered).collect())
    assert found == [("A", days[1], "different", ["low", "volume"], new, old), ("A", days[2], "missing", [], new, None)]


def test_loading_the_delivered_bars_again_repairs_the_history(spark):
    root = data_dir("odd")
    raw, reported = read_table(spark, root, "price_bars"), jobs.reconcile_prices(spark, root)
    assert not reported.isEmpty()
    later = raw.agg(F.max("ingested_at")).first()[0] + 10**15
    landed = jobs.price_loader.ingest_price_feed(read_table(spark, root, "price_feed"), jobs.listed_tickers(spark, root))
    delivered = cleaning.clean_prices(staging.stage_prices(landed))
    again = delivered.withColumn("date", date_to_epoch_ms("date")).withColumn("ingested_at", F.lit(later)).select(*PRICE_BARS.names)
    repaired = cleaning.clean_prices(staging.stage_prices(raw.select(*PRICE_BARS.names).union(again)))
    assert repairs.reconcile_prices(repaired, delivered).isEmpty()
