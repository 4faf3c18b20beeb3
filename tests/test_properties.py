"""Properties of the approximate, incremental, streaming and gated jobs."""

import bisect

import pytest
from pyspark.sql import functions as F

from bourse.operators import analytics
from bourse.plans import incremental, jobs, refresh
from bourse.plans.change_tables import ChangeTables
from bourse.schemas import TABLES
from bourse.sources.tables import read_table
from bourse.streaming import upkeep

from conftest import data_dir


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_approx_source_reach_within_bounds(spark, root):
    approx = {r.ticker: r for r in jobs.approx_source_reach(spark, root).collect()}
    silver = jobs.silver_news(spark, root)
    exact = {r.ticker: r for r in silver.groupBy("ticker").agg(
        F.count_distinct("source").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    assert set(approx) == set(exact)
    for t, e in exact.items():
        a = approx[t]
        assert a.exact_articles == e.rows
        if e.n <= 10:
            assert a.approx_sources == e.n
        else:
            assert abs(a.approx_sources - e.n) <= 0.05 * e.n


def test_approx_quantiles_rank_error(spark, root):
    result = {r.ticker: r for r in jobs.approx_return_quantiles(spark, root).collect()}
    values = {}
    for r in jobs.silver_prices(spark, root).filter(F.col("daily_return_pct").isNotNull()).collect():
        values.setdefault(r.ticker, []).append(r.daily_return_pct)
    for t, xs in values.items():
        xs.sort()
        n = len(xs)
        row = result[t]
        assert row.n_values == n
        for q, v in [(0.05, row.p05), (0.5, row.p50), (0.95, row.p95)]:
            lo, hi = bisect.bisect_left(xs, v) + 1, bisect.bisect_right(xs, v)
            target = q * n
            assert v in xs and (lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1)


class Stopped(RuntimeError):
    pass


def stop_once(monkeypatch, place):
    """Stop the first upkeep step before, within or after one of its writes."""
    append, state = ChangeTables.append, {"left": {"first write": 0, "second write": 1, "after writing": 0}[place]}

    def stopping(self, name, rows):
        state["left"] -= 1
        if state["left"] != -1:
            return append(self, name, rows)
        if place == "after writing":
            append(self, name, rows)
        raise Stopped(place)

    monkeypatch.setattr(ChangeTables, "append", stopping)


def small_raw(spark, tmp_path, files=3):
    """A raw folder whose rows lie in shuffled files, so that load times come out of order."""
    root = str(tmp_path / "raw")
    for name in ["price_bars", "raw_articles"]:
        read_table(spark, data_dir("odd"), name).repartition(files).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("place", ["first write", "second write", "after writing"])
def test_stopped_jobs_resume_to_the_batch_result(spark, tmp_path, monkeypatch, place):
    root = small_raw(spark, tmp_path)
    for job, batch in [
        (incremental.incremental_ticker_performance, jobs.ticker_performance),
        (upkeep.stream_silver_prices, jobs.silver_prices),
        (upkeep.stream_daily_summary, jobs.daily_stock_summary),
    ]:
        if place == "second write" and job == upkeep.stream_silver_prices:
            continue  # a step writes once
        work = str(tmp_path / job.__name__)
        stop_once(monkeypatch, place)
        with pytest.raises(Exception, match=place):
            job(spark, root, work)
        assert same_rows(job(spark, root, work), batch(spark, root))
        monkeypatch.undo()


def test_late_rows_are_merged_and_repeats_change_nothing(spark, tmp_path):
    """One load is missing at first and another one incomplete; both are completed later."""
    source, root, store = read_table(spark, data_dir("odd"), "price_bars"), str(tmp_path / "raw"), str(tmp_path / "store")
    late, partial = source.agg(F.percentile_approx("ingested_at", [0.3, 0.6])).first()[0]
    missing = (F.col("ingested_at") == late) | ((F.col("ingested_at") == partial) & (F.col("date") % 2_000_000_000 < 1_000_000_000))
    source.where(~missing).write.parquet(f"{root}/price_bars.parquet")
    incremental.incremental_ticker_performance(spark, root, store)
    tables = ChangeTables(spark, store, incremental.SCHEMAS)
    before = {name: tables.changes(name).count() for name in ("bars", "performance", "loads")}
    incremental.incremental_ticker_performance(spark, root, store)
    assert before == {name: tables.changes(name).count() for name in before}
    source.where(missing).write.mode("append").parquet(f"{root}/price_bars.parquet")
    assert source.where(missing).count() and same_rows(incremental.incremental_ticker_performance(spark, root, store), jobs.ticker_performance(spark, root))
    assert tables.changes("performance").count() - before["performance"] < before["performance"] / 2


def test_upserts_equal_batch(spark, root, tmp_path):
    assert same_rows(incremental.upsert_silver_prices(spark, root, str(tmp_path / "a")), jobs.silver_prices(spark, root))
    assert same_rows(incremental.upsert_silver_news(spark, root, str(tmp_path / "b")), jobs.silver_news(spark, root))


def test_stream_summary_equals_batch(spark, root, tmp_path):
    assert same_rows(upkeep.stream_daily_summary(spark, root, str(tmp_path)), jobs.daily_stock_summary(spark, root))


def test_failed_refresh_keeps_published_gold(spark, root, tmp_path):
    target = str(tmp_path / "gold")
    with pytest.raises(refresh.quality.QualityGateError):
        refresh.refresh(spark, root, target)
    assert refresh.published_run(spark, target) is None
    report = refresh.daily_refresh(spark, root, str(tmp_path / "again")).collect()
    assert len(report) == 29


def test_bad_data_leaves_the_published_version(spark, tmp_path):
    root, target = str(tmp_path / "raw"), str(tmp_path / "gold")

    def add(table, rows):
        spark.createDataFrame(rows, TABLES[table]).write.mode("append").parquet(f"{root}/{table}.parquet")

    day, micros = 1782345600000, 1782381600000000
    add("ticker_universe", [("GOOD", "Good Company", "XNAS", None)])
    add("price_bars", [(day, "GOOD", 1.0, 2.0, 0.5, 1.5, 10, micros)])
    add("raw_articles", [("GOOD", "Paper", "Title", "Text", "http://a", micros, micros)])
    assert refresh.refresh(spark, root, target).published
    first = refresh.published_run(spark, target)
    add("price_bars", [(day, "WRONG", 1.0, 2.0, 0.5, 1.5, 10, micros)])
    with pytest.raises(refresh.quality.QualityGateError):
        refresh.refresh(spark, root, target)
    assert refresh.published_run(spark, target) == first
    assert refresh.published_table(spark, target, "daily_stock_summary").count() == 1
    runs = spark.read.parquet(f"{target}/_runs").orderBy("finished_at").collect()
    assert [r.published for r in runs] == [True, False] and runs[1].failed_checks


def test_landing_to_gold_twice(spark, root, tmp_path):
    first = refresh.landing_to_gold(spark, root, str(tmp_path))
    again = refresh.landing_to_gold(spark, root, str(tmp_path))
    assert first.count() > 0 and same_rows(first, again)


def test_every_layer_has_a_name(spark, tmp_path):
    listing = {r.name: r for r in refresh.register_views(spark, data_dir("odd")).collect()}
    assert len(listing) == 7
    for name, row in listing.items():
        assert spark.sql(f"SELECT * FROM {name}").count() == row.n_rows
    assert {r.name: r.n_rows for r in refresh.register_views(spark, data_dir("odd")).collect()} == {n: r.n_rows for n, r in listing.items()}


def test_empty_source_is_counted(spark):
    rows = spark.createDataFrame([("T", ""), ("T", "a"), ("T", None)], "ticker string, source string")
    assert analytics.approx_source_reach(rows).first().approx_sources == 2


def test_plans_have_no_python_udfs(spark, root):
    for name in ["silver_prices", "daily_stock_summary", "ticker_performance", "news_volume", "quality_report"]:
        plan = getattr(jobs, name)(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ticker_filter_reaches_scan(spark, root):
    plan = jobs.price_history(spark, root, ticker="FYYB")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ticker), EqualTo(ticker,FYYB)]" in plan


def test_unknown_ticker_is_refused(spark, root):
    with pytest.raises(ValueError):
        jobs.price_history(spark, root, ticker="NOT-LISTED")


def test_streams_over_many_out_of_order_batches(spark, tmp_path):
    """Rows arrive in several micro-batches, out of load order."""
    root = small_raw(spark, tmp_path)
    volume = upkeep.stream_news_volume(spark, root, str(tmp_path / "volume"), files_per_batch=1)
    assert same_rows(volume, jobs.news_volume(spark, root))
    summary = upkeep.stream_daily_summary(spark, root, str(tmp_path / "summary"), files_per_batch=1)
    assert same_rows(summary, jobs.daily_stock_summary(spark, root))
