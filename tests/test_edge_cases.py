"""Hand-made rows with expected values worked out by reading the rules."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from bourse.functions import epoch_micros
from bourse.operators import analytics, cleaning, gold, quality, serving, staging
from bourse.schemas import PRICE_BARS, RAW_ARTICLES

BASE = epoch_micros(datetime(2026, 6, 30))


def ms(day: str) -> int:
    return epoch_micros(datetime.fromisoformat(day)) // 1000


def us(moment: str) -> int:
    return epoch_micros(datetime.fromisoformat(moment))


@pytest.fixture(scope="module")
def raw_prices(spark):
    rows = [
        # ticker, date, open, high, low, close, volume, load order
        ("NVDA", "2026-06-22", 100.0, 105.0, 99.0, 101.0, 1000, 1),
        ("NVDA", "2026-06-22", 100.0, 105.0, 99.0, 102.0, 1100, 2),
        ("NVDA", "2026-06-23", 102.0, 104.0, 101.0, 103.0, 900, 1),
        ("NVDA", "2026-06-23", 102.0, 104.0, 101.0, 103.0, 0, 2),
        ("NVDA", "2026-06-24", 0.0, 106.0, 0.0, 104.0, 500, 1),
        ("NVDA", "2026-06-25", 104.0, 107.0, 103.0, None, 700, 1),
        ("NVDA", "2026-06-26", 105.0, 108.0, 104.0, 107.0, 800, 1),
        ("AAPL", "2026-06-26", 200.0, 201.0, 190.0, 190.0, 300, 1),
    ]
    data = [(ms(d), t, o, h, lo, c, v, BASE + k) for t, d, o, h, lo, c, v, k in rows]
    return spark.createDataFrame(data, PRICE_BARS)


@pytest.fixture(scope="module")
def raw_news(spark):
    rows = [
        # ticker, source, title, url, published_at, load order
        ("NVDA", "Wire", "Old", "u1", "2026-06-22 09:00:00", 1),
        ("NVDA", " Wire ", " New ", "u1", "2026-06-22 09:00:00", 2),
        ("AAPL", "Wire", "New", "u1", "2026-06-22 09:00:00", 1),
        ("NVDA", "Blog", "Padded", "u1 ", "2026-06-22 23:59:00", 1),
        ("NVDA", "Wire", "[Removed]", "u2", "2026-06-22 10:00:00", 1),
        ("NVDA", "Wire", " [Removed] ", "u3", "2026-06-22 11:00:00", 1),
        ("NVDA", "Wire", "   ", "u4", "2026-06-22 12:00:00", 1),
        ("NVDA", "Wire", None, "u5", "2026-06-22 13:00:00", 1),
        ("NVDA", None, "Weekend", "u6", "2026-06-27 08:00:00", 1),
    ]
    data = [(t, s, ti, "d", u, us(p), BASE + k) for t, s, ti, u, p, k in rows]
    return spark.createDataFrame(data, RAW_ARTICLES)


def by_key(rows, *keys):
    if len(keys) == 1:
        return {getattr(r, keys[0]): r for r in rows}
    return {tuple(getattr(r, k) for k in keys): r for r in rows}


def test_silver_prices_versions_and_metrics(raw_prices):
    silver = by_key(cleaning.clean_prices(staging.stage_prices(raw_prices)).collect(), "ticker", "date")
    assert set(silver) == {
        ("NVDA", date(2026, 6, 22)), ("NVDA", date(2026, 6, 24)), ("NVDA", date(2026, 6, 26)), ("AAPL", date(2026, 6, 26))
    }
    first = silver[("NVDA", date(2026, 6, 22))]
    assert (first.close, first.daily_return_pct, first.price_range) == (102.0, 2.0, 6.0)
    zero_open = silver[("NVDA", date(2026, 6, 24))]
    assert zero_open.daily_return_pct is None and zero_open.price_range == 106.0
    assert silver[("NVDA", date(2026, 6, 26))].daily_return_pct == 1.9048
    assert silver[("AAPL", date(2026, 6, 26))].daily_return_pct == -5.0


def test_rolling_metrics_use_bars_not_days(raw_prices):
    perf = by_key(gold.ticker_performance(cleaning.clean_prices(staging.stage_prices(raw_prices))).collect(), "ticker", "date")
    expected = {date(2026, 6, 22): (102.0, 1100, 2.0), date(2026, 6, 24): (103.0, 1600, 2.0), date(2026, 6, 26): (104.3333, 2400, 1.9524)}
    for day, (avg7, vol7, ret7) in expected.items():
        row = perf[("NVDA", day)]
        assert (row.avg_close_7d, row.avg_close_30d, row.total_volume_7d, row.avg_daily_return_7d) == (avg7, avg7, vol7, ret7)


def test_frame_eviction(spark):
    bars = spark.createDataFrame(
        [("T", date(2026, 1, 1).fromordinal(date(2026, 1, 1).toordinal() + i), float(i + 1), 1, 0.0) for i in range(31)],
        "ticker string, date date, close double, volume bigint, daily_return_pct double",
    )
    last = gold.ticker_performance(bars).orderBy(F.col("date").desc()).first()
    assert (last.avg_close_7d, last.avg_close_30d) == (28.0, 16.5)


def test_silver_news_and_volume(raw_news):
    silver = cleaning.clean_news(staging.stage_news(raw_news))
    rows = silver.collect()
    assert len(rows) == 5
    kept = {(r.ticker, r.url, r.title) for r in rows}
    assert ("NVDA", "u1", "New") in kept and ("AAPL", "u1", "New") in kept
    assert ("NVDA", "u1", "Padded") in kept and ("NVDA", "u3", "[Removed]") in kept
    volume = by_key(gold.news_volume(silver).collect(), "ticker", "date")
    nvda = volume[("NVDA", date(2026, 6, 22))]
    assert (nvda.article_count, nvda.sources) == (3, "Blog, Wire")
    assert volume[("NVDA", date(2026, 6, 27))].sources == ""
    assert volume[("AAPL", date(2026, 6, 22))].sources == "Wire"


def test_summary_counts_and_snapshot(raw_prices, raw_news):
    prices = cleaning.clean_prices(staging.stage_prices(raw_prices))
    news = cleaning.clean_news(staging.stage_news(raw_news))
    summary = gold.daily_stock_summary(prices, news)
    counts = {(r.ticker, r.date): r.news_article_count for r in summary.collect()}
    assert counts[("NVDA", date(2026, 6, 22))] == 3 and sum(counts.values()) == 3 and len(counts) == 4
    snap = by_key(serving.latest_snapshot(summary).collect(), "ticker")
    assert (snap["NVDA"].prev_close, snap["NVDA"].change) == (104.0, 3.0)
    assert round(snap["NVDA"].change_pct, 4) == 2.8846
    assert (snap["AAPL"].change, snap["AAPL"].change_pct) == (0.0, 0.0)
    display = by_key(serving.snapshot_display(serving.latest_snapshot(summary)).collect(), "ticker")
    assert display["NVDA"].close_text == "$107.00" and display["NVDA"].change_text == "$+3.00 (+2.88%)"
    report = quality.quality_report(
        {"silver_prices": prices, "silver_news": news, "daily_stock_summary": summary,
         "ticker_performance": gold.ticker_performance(prices), "news_volume": gold.news_volume(news)},
        summary.sparkSession.createDataFrame([("NVDA",), ("AAPL",)], "ticker string"),
    ).collect()
    assert len(report) == 29 and all(r.success for r in report)


def test_display_rounds_exact_binary_value(spark):
    # 2.675 is stored as 2.67499999..., and 0.125 is an exact tie (to even).
    snap = spark.createDataFrame(
        [("X", 2.675, 0.125, 1.0, 1234567, -0.5, 0)],
        "ticker string, close double, change double, change_pct double, volume bigint, price_range double, news_article_count bigint",
    )
    row = serving.snapshot_display(snap).first()
    assert (row.close_text, row.change_text, row.volume_text, row.range_text) == ("$2.67", "$+0.12 (+1.00%)", "1,234,567", "$-0.50")


GATE_BASE = [("NVDA", date(2026, 6, 22), 100.0, 105.0, 99.0, 102.0, 1100, 2.0)]
SUMMARY_SCHEMA = "ticker string, date date, open double, high double, low double, close double, volume bigint, daily_return_pct double"


@pytest.mark.parametrize(
    "change, failing",
    [
        ({"ticker": "ZZZ"}, {("accepted_values", "ticker")}),
        ({"ticker": None}, {("not_null", "ticker"), ("suite_not_null", "ticker")}),
        ({"close": 0.0}, {("positive_close", "close")}),
        ({"open": None}, {("suite_not_null", "open")}),
        ({"volume": -1}, {("volume_min", "volume")}),
        ({"daily_return_pct": 50.0}, set()),
        ({"daily_return_pct": -50.0}, set()),
        ({"daily_return_pct": None}, set()),
        ({"daily_return_pct": 50.0001}, {("return_bounds", "daily_return_pct")}),
        ({"high": 98.0}, {("high_ge_low", "high,low"), ("high_ge_close", "high,close")}),
        ({"low": 101.0}, set()),
        ({"repeat": True}, {("unique_key", "ticker,date")}),
    ],
)
def test_quality_gate_cases(spark, change, failing):
    names = ["ticker", "date", "open", "high", "low", "close", "volume", "daily_return_pct"]
    row = dict(zip(names, GATE_BASE[0]))
    repeat = change.pop("repeat", False) if "repeat" in change else False
    row.update(change)
    rows = [tuple(row[n] for n in names)] * (2 if repeat else 1)
    summary = spark.createDataFrame(rows, SUMMARY_SCHEMA)
    rules = quality.table_rules()["daily_stock_summary"]
    listed = spark.createDataFrame([("NVDA",)], "ticker string")
    report = quality.evaluate(summary, rules, listed).collect()
    assert {(r.rule, r.column_name) for r in report if not r.success} == failing


def test_empty_table_passes(spark):
    empty = spark.createDataFrame([], SUMMARY_SCHEMA)
    listed = spark.createDataFrame([("NVDA",)], "ticker string")
    report = quality.evaluate(empty, quality.table_rules()["daily_stock_summary"], listed).collect()
    assert all(r.success for r in report) and len(report) == 16


def test_suite_gate_raises_with_rule_names(spark):
    summary = spark.createDataFrame([("NVDA", date(2026, 6, 22), None, 105.0, 99.0, 102.0, 1100, 2.0)], SUMMARY_SCHEMA)
    with pytest.raises(quality.QualityGateError, match="suite_not_null"):
        quality.require_success(quality.evaluate(summary, quality.suite_rules()))


def test_missing_days_skip_weekends(spark):
    bars = spark.createDataFrame(
        [("T", date(2026, 6, 19)), ("T", date(2026, 6, 24))], "ticker string, date date"
    )
    gaps = sorted(r.date for r in analytics.missing_trading_days(bars).collect())
    assert gaps == [date(2026, 6, 22), date(2026, 6, 23)]
