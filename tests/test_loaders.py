"""Feed loaders on hand-made responses (all bodies and keys are made up for the test)."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from bourse.operators import cleaning, staging
from bourse.plans import checksql
from bourse.schemas import NEWS_RESPONSES, PRICE_FEED
from bourse.sources import news_feed, price_feed
from bourse.sources.tables import read_table
from bourse.streaming import landing

from conftest import assert_same_rows, data_dir

FETCHED = datetime(2026, 6, 30, 12, 0, 0)
# Made-up service key for the test.
FAKE_KEY = "nk-test-0123456789abcdef0123456789abcdef"


@pytest.fixture(scope="module")
def listed(spark):
    return spark.createDataFrame([("NVDA",), ("AAPL",)], "ticker string")


def test_news_response_edge_cases(spark, listed):
    bodies = [
        ("NVDA", '{"status":"error","message":"bad key ' + FAKE_KEY + '"}', None),
        ("AAPL", '{"status":"ok","articles":[]}', None),
        ("NVDA", '{"status":"ok","articles":[{}, {"title":null,"source":null,"url":"u","publishedAt":"2026-06-25T00:00:00+09:00"}]}', None),
    ]
    responses = spark.createDataFrame([(t, b, e, FETCHED) for t, b, e in bodies], NEWS_RESPONSES)
    rows = news_feed.ingest_news_responses(responses, listed).collect()
    assert len(rows) == 2
    empty = [r for r in rows if r.url == ""][0]
    assert (empty.source, empty.title, empty.description, empty.published_at) == ("Unknown", "", "", None)
    nulls = [r for r in rows if r.url == "u"][0]
    assert nulls.title is None and nulls.source == "Unknown"
    assert nulls.published_at == int(datetime(2026, 6, 24, 15).timestamp()) * 1_000_000 or nulls.published_at == 1782313200000000
    status = {r.ticker: r for r in news_feed.news_feed_status(responses).collect()}
    assert status["AAPL"].failed is False and status["AAPL"].message is None
    assert status["NVDA"].failed is False
    failed_only = responses.filter("ticker = 'NVDA'").limit(1)
    row = news_feed.news_feed_status(failed_only).first()
    assert row.failed and row.message == "bad key ***REDACTED***"


def test_price_feed_window_nan_and_errors(spark, listed):
    nan = float("nan")
    rows = [
        ("NVDA", "2026-06-29 00:00:00-04:00", 1.0, 2.0, 0.5, nan, 10.7, 0.0, 0.0, None, FETCHED),
        ("NVDA", "2026-05-01 00:00:00-04:00", 1.0, 2.0, 0.5, 1.5, 10.0, 0.0, 0.0, None, FETCHED),
        ("AAPL", None, None, None, None, None, None, None, None, "timeout", FETCHED),
        ("ZZZZ", "2026-06-29 00:00:00-04:00", 1.0, 2.0, 0.5, 1.5, 10.0, 0.0, 0.0, None, FETCHED),
    ]
    feed = spark.createDataFrame(rows, PRICE_FEED)
    kept = price_feed.ingest_price_feed(feed, listed).collect()
    assert len(kept) == 1
    assert kept[0].close is None and kept[0].volume == 10 and kept[0].date == 1782691200000
    status = {r.ticker: r for r in price_feed.price_feed_status(feed, listed).collect()}
    assert status["NVDA"].n_rows == 1 and not status["NVDA"].failed
    assert status["AAPL"].failed and status["AAPL"].message == "timeout"
    assert status["ZZZZ"].failed and status["ZZZZ"].n_rows == 0


def land_answers(spark, root, rows):
    spark.createDataFrame(rows, PRICE_FEED).coalesce(1).write.mode("append").parquet(f"{root}/price_feed.parquet")


def price_answer(close, hour, ticker="NVDA"):
    return (ticker, "2026-06-29 00:00:00-04:00", 1.0, 2.0, 0.5, close, 10.0, 0.0, 0.0, None, FETCHED.replace(hour=hour))


def test_two_landings_on_one_date_are_both_kept(spark, listed, tmp_path):
    root, raw = str(tmp_path / "landed"), str(tmp_path / "raw")
    listed.selectExpr("ticker", "'Company' company", "'XNAS' exchange", "date'2020-01-01' listed_on").write.parquet(f"{root}/ticker_universe.parquet")
    land_answers(spark, root, [price_answer(1.5, 9)])
    assert landing.land(spark, root, raw, landing.PRICES) == 1
    assert landing.land(spark, root, raw, landing.PRICES) == 0
    land_answers(spark, root, [price_answer(1.6, 12), price_answer(1.6, 12), price_answer(9.9, 12, "ZZZZ")])
    assert landing.land(spark, root, raw, landing.PRICES) == 2
    rows = landing.raw_rows(spark, raw, landing.PRICES)
    assert sorted(r.close for r in rows.collect()) == [1.5, 1.6, 1.6]
    clean = cleaning.clean_prices(staging.stage_prices(rows)).collect()
    land_answers(spark, root, [price_answer(1.6, 12)])  # the same answer lands again
    assert landing.land(spark, root, raw, landing.PRICES) == 1
    assert cleaning.clean_prices(staging.stage_prices(landing.raw_rows(spark, raw, landing.PRICES))).collect() == clean
    report = landing.run_report(spark, root, raw, landing.PRICES).collect()
    assert [tuple(r) for r in report] == [("price", FETCHED.date(), 5, 4, False)]


def test_a_load_without_rows_fails_before_it_writes(spark, listed, tmp_path):
    root, raw = str(tmp_path / "landed"), tmp_path / "raw"
    listed.selectExpr("ticker", "'Company' company", "'XNAS' exchange", "date'2020-01-01' listed_on").write.parquet(f"{root}/ticker_universe.parquet")
    land_answers(spark, root, [price_answer(1.5, 9, "ZZZZ")])
    with pytest.raises(landing.EmptyLoadError):
        landing.ingest_price_feed(spark, root, str(raw))
    assert not raw.exists() and landing.raw_rows(spark, str(raw), landing.PRICES).isEmpty()
    land_answers(spark, root, [price_answer(1.5, 12)])
    assert landing.ingest_price_feed(spark, root, str(raw)).count() == landing.raw_rows(spark, str(raw), landing.PRICES).count() == 1


def test_landing_report_equals_sql_in_batches_of_any_size(spark, duck, tmp_path):
    folder = str(tmp_path / "landed")
    for name in ("price_feed", "news_responses", "ticker_universe"):
        read_table(spark, data_dir(), name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    report = landing.stream_landing(spark, folder, str(tmp_path / "raw"), files_per_batch=1)
    assert_same_rows(report.toPandas(), duck.execute(checksql.statement("stream_landing")).df())


def test_iso_instants(spark):
    ten = 1782381600000000  # 2026-06-25 10:00 UTC
    texts = {
        "2026-06-25T10:00:00Z": ten, "2026-06-25T10:00Z": ten, "2026-06-25T10:00:00": ten, "20260625T100000Z": ten,
        "2026-06-25T19:00:00+09": ten, "2026-06-25T19:00+09:00": ten, "2026-06-25 05:30:00-0430": ten,
        "2026-06-25T10:00:00.250Z": ten + 250_000, "2026-06-25": ten - 36_000_000_000,
        "25-06-2026": None, "25/06/2026 10:00": None, "2026-13-25T10:00:00Z": None, "": None, None: None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", news_feed.iso_to_epoch_us(F.col("text")).alias("at")).collect()
    assert {r.text: r["at"] for r in rows} == texts
