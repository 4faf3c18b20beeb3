"""Peer correlations, compaction of raw prices and serving from stored gold."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from bourse.operators import peers
from bourse.plans import compaction, jobs, stored_gold
from bourse.sources.tables import read_table

from conftest import data_dir


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_peers_over_several_blocks_match_brute_force(spark):
    draw, names = np.random.default_rng(4), [f"T{k:02d}" for k in range(40)]
    market = draw.normal(size=60)
    returns = {name: market * draw.random() + draw.normal(size=60) for name in names}
    returns["T05"] = np.full(60, 0.1)  # never moves
    returns["T07"] = returns["T06"] * 2  # tied with T06 for every peer
    gone = {name: draw.random(60) < (0.6 if k % 9 == 0 else 0.1) for k, name in enumerate(names)}
    gone["T07"] = gone["T06"]
    rows = [(name, date(2026, 1, 1) + timedelta(days=d), None if gone[name][d] else float(returns[name][d])) for name in names for d in range(60)]
    prices = spark.createDataFrame(rows, "ticker string, date date, daily_return_pct double")
    found = {(r.ticker, r.rank): r for r in peers.correlated_tickers(prices, n=3, block=7).collect()}
    expected = 0
    for name in names:
        ranked = []
        for peer in names:
            shared = ~gone[name] & ~gone[peer]
            a, b = returns[name][shared], returns[peer][shared]
            if peer != name and len(a) >= 30 and np.ptp(a) > 0 and np.ptp(b) > 0:
                ranked.append((-round(np.corrcoef(a, b)[0, 1], 6), peer, len(a)))
        for rank, (value, peer, days) in enumerate(sorted(ranked)[:3], 1):
            row, expected = found[name, rank], expected + 1
            assert (row.peer, row.n_days) == (peer, days) and row.correlation == pytest.approx(-value, abs=1e-6)
    assert len(found) == expected > 90
    assert peers.correlated_tickers(prices.limit(0)).collect() == []


def test_compaction_changes_no_clean_price(spark):
    root, before = data_dir("odd"), datetime(2026, 1, 1)
    raw = read_table(spark, root, "price_bars")
    compacted = compaction.compact_raw_prices(spark, root)
    assert compacted.count() < raw.count()
    clean = jobs.cleaning.clean_prices(jobs.staging.stage_prices(compacted))
    assert same_rows(clean, jobs.silver_prices(spark, root))
    later = F.col("ingested_at") <= jobs.epoch_micros(datetime(2026, 3, 1))
    assert same_rows(jobs.cleaning.clean_prices(jobs.staging.stage_prices(compacted.where(later))), jobs.as_of_silver_prices(spark, root, datetime(2026, 3, 1)))
    rows = compacted.collect()
    assert sorted(map(str, compaction.compact_table(spark, before=before).collect())) == sorted(map(str, rows))


def test_a_stopped_compaction_leaves_the_table(spark, tmp_path, monkeypatch):
    root = data_dir("odd")
    table = compaction.replace_table(spark, "stopped_prices", read_table(spark, root, "price_bars"))
    count, files = table.count(), table.inputFiles()

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(compaction.SparkSession, "sql", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        compaction.compact_table(spark, "stopped_prices")
    monkeypatch.undo()
    assert spark.table("stopped_prices").inputFiles() == files
    assert compaction.compact_table(spark, "stopped_prices").count() < count
    assert table.count() == count  # a reader of the old files finishes


def test_a_ticker_request_reads_few_files_of_stored_gold(spark, root):
    ticker = jobs.list_tickers(spark, root).first().ticker
    history = jobs.price_history(spark, root, ticker=ticker)
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert "price_bars" not in plan and "raw_articles" not in plan and f"EqualTo(ticker,{ticker})" in plan
    history.write.format("noop").mode("overwrite").save()
    whole = jobs.gold_table(spark, root, "daily_stock_summary")
    assert history.count() == jobs.daily_stock_summary(spark, root).where(F.col("ticker") == ticker).count() > 0
    group = spark.range(1).select(stored_gold.ticker_group(F.lit(ticker))).first()[0]
    part = [f for f in whole.inputFiles() if f"{stored_gold.GROUP}={group}/" in f]
    assert f"{stored_gold.GROUP}#" in plan.split("PartitionFilters: [")[1].split("]")[0] and 0 < len(part) < len(whole.inputFiles()) / 8


def test_stored_gold_follows_the_raw_tables(spark, tmp_path):
    raw = str(tmp_path / "raw")
    for name in ("price_bars", "raw_articles", "ticker_universe"):
        read_table(spark, data_dir("odd"), name).write.parquet(f"{raw}/{name}.parquet")
    first = stored_gold.stored_run(spark, raw)
    assert stored_gold.stored_run(spark, raw) == first
    read_table(spark, data_dir("sf0.001"), "price_bars").write.mode("append").parquet(f"{raw}/price_bars.parquet")
    assert stored_gold.stored_run(spark, raw) != first
    assert same_rows(jobs.price_history(spark, raw), jobs.serving.price_history(jobs.daily_stock_summary(spark, raw)))


def test_pages_show_what_the_serving_queries_show(spark):
    root = data_dir("odd")
    pages = stored_gold.ticker_pages(spark, root)
    bars = pages.select("ticker", F.inline("history"))
    assert same_rows(bars.drop("news_article_count"), jobs.moving_average_series(spark, root))
    assert same_rows(bars.select("ticker", "date", "close", "news_article_count"), jobs.price_vs_news_series(spark, root))
    assert same_rows(pages.select("ticker", "close_text", "change_text", "volume_text", "range_text", "news_count"), jobs.snapshot_display(spark, root))
    feed = {(r.ticker, r["rank"]): {k: v or "" for k, v in r.asDict().items()} for r in jobs.news_feed(spark, root).collect()}
    rows, shown = pages.collect(), 0
    for row in rows:
        assert row.date == row.history[-1].date and list(row.history) == sorted(row.history, key=lambda bar: bar.date)
        for rank, text in enumerate(row.articles, 1):
            a, shown = feed[row.ticker, rank], shown + 1
            assert text == f"### [{a['title']}]({a['url']})\n**Source:** *{a['source']}* | **Published:** *{a['display_date']}*\n{a['description']}"
    paged = {row.ticker for row in rows}
    assert shown == sum(ticker in paged for ticker, _ in feed) > 0
    one = stored_gold.ticker_pages(spark, root, rows[0].ticker)
    assert one.collect() == rows[:1]
