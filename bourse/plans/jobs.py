"""Batch jobs over a data root: each takes (spark, root) and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. They only wire
scans to operators; all logic lives in `bourse.operators`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions import epoch_micros
from bourse.operators import analytics, answer_fields, cleaning, corpus, gold, peers, quality, repairs, risk, serving, staging, trends
from bourse.plans.stored_gold import gold_table
from bourse.sources import news_feed as news_loader
from bourse.sources import price_feed as price_loader
from bourse.sources.tables import listed_tickers, read_table
from bourse.sources.workspace import work_root


def stage_prices(spark: SparkSession, root: str) -> DataFrame:
    """Raw price bars with the trading date and load time decoded."""
    return staging.stage_prices(read_table(spark, root, "price_bars"))


def stage_news(spark: SparkSession, root: str) -> DataFrame:
    """Raw articles with publication and load times decoded."""
    return staging.stage_news(read_table(spark, root, "raw_articles"))


def silver_prices(spark: SparkSession, root: str) -> DataFrame:
    """Clean daily bars: latest usable version per (ticker, date)."""
    return cleaning.clean_prices(stage_prices(spark, root))


def silver_news(spark: SparkSession, root: str) -> DataFrame:
    """Clean articles: latest version per (ticker, url) with a usable headline."""
    return cleaning.clean_news(stage_news(spark, root))


def daily_stock_summary(spark: SparkSession, root: str) -> DataFrame:
    """Gold: each clean bar with its same-day clean article count."""
    return gold.daily_stock_summary(silver_prices(spark, root), silver_news(spark, root))


def ticker_performance(spark: SparkSession, root: str) -> DataFrame:
    """Gold: trailing 7- and 30-bar metrics of every clean bar."""
    return gold.ticker_performance(silver_prices(spark, root))


def news_volume(spark: SparkSession, root: str) -> DataFrame:
    """Gold: daily article count, sources and time span per ticker."""
    return gold.news_volume(silver_news(spark, root))


def dropped_bars(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine: staged bars left out of silver, with the reason."""
    return cleaning.dropped_bars(stage_prices(spark, root))


def dropped_articles(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine: staged articles left out of silver, with the reason."""
    return cleaning.dropped_articles(stage_news(spark, root))


def gold_tables(spark: SparkSession, root: str) -> dict:
    """Silver and gold tables by name, built over silver computed once.

    Silver is written to the shared checkpoint folder before gold is built:
    the checks read each table with a different column set, so without the
    cut every use would scan and deduplicate the raw history again.
    """
    work_root(spark)
    prices = silver_prices(spark, root).checkpoint(eager=True)
    news = silver_news(spark, root).checkpoint(eager=True)
    return {
        "silver_prices": prices,
        "silver_news": news,
        "daily_stock_summary": gold.daily_stock_summary(prices, news),
        "ticker_performance": gold.ticker_performance(prices),
        "news_volume": gold.news_volume(news),
    }


# Quality


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of the 29 data checks on silver and gold."""
    return quality.quality_report(gold_tables(spark, root), listed_tickers(spark, root))


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the ten-rule expectation suite on the daily summary."""
    tables = {"daily_stock_summary": daily_stock_summary(spark, root)}
    report = quality.evaluate(tables["daily_stock_summary"], quality.suite_rules())
    return quality.suite_summary(report)


def require_suite_pass(spark: SparkSession, root: str):
    """Raise QualityGateError naming the failed suite rules, if any."""
    report = quality.evaluate(daily_stock_summary(spark, root), quality.suite_rules())
    return quality.require_success(report)


def duplicate_ticker_dates(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the daily summary occurring more than once."""
    return quality.duplicate_keys(daily_stock_summary(spark, root))


def nonpositive_close_rows(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary rows with a close of zero or less."""
    summary = daily_stock_summary(spark, root)
    return quality.violations(summary, F.col("close") <= 0, ["ticker", "date", "close"])


def suite_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every (daily summary row, broken suite rule)."""
    return quality.suite_violations(daily_stock_summary(spark, root))


def unknown_ticker_rows(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows per table and ticker whose ticker is not listed."""
    tables = gold_tables(spark, root)
    gold_only = {k: tables[k] for k in ["daily_stock_summary", "ticker_performance", "news_volume"]}
    return quality.unknown_tickers(gold_only, listed_tickers(spark, root))


# Serving


def _universe(spark, root):
    return read_table(spark, root, "ticker_universe").select("ticker")


def stored_table(spark: SparkSession, root: str, name: str, ticker: str | None) -> DataFrame:
    """Stored gold for serving, of all tickers or of a listed one."""
    return serving.for_ticker(gold_table(spark, root, name, ticker), ticker, _universe(spark, root))


def list_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Ticker picker: distinct summary tickers, ascending."""
    return serving.list_tickers(daily_stock_summary(spark, root))


def price_history(spark: SparkSession, root: str, ticker: str | None = None) -> DataFrame:
    """A ticker's (or every ticker's) daily price history, newest first."""
    return serving.price_history(stored_table(spark, root, "daily_stock_summary", ticker))


def performance_history(spark: SparkSession, root: str, ticker: str | None = None) -> DataFrame:
    """Rolling averages and return per bar, newest first."""
    return serving.performance_history(stored_table(spark, root, "ticker_performance", ticker))


def news_volume_history(spark: SparkSession, root: str, ticker: str | None = None) -> DataFrame:
    """Daily article counts and sources, newest first."""
    return serving.news_volume_history(stored_table(spark, root, "news_volume", ticker))


def latest_snapshot(spark: SparkSession, root: str, ticker: str | None = None) -> DataFrame:
    """Headline metrics of each ticker's newest bar."""
    return serving.latest_snapshot(stored_table(spark, root, "daily_stock_summary", ticker))


def snapshot_display(spark: SparkSession, root: str, ticker: str | None = None) -> DataFrame:
    """Display texts of the headline metric cards."""
    return serving.snapshot_display(latest_snapshot(spark, root, ticker))


def moving_average_series(spark: SparkSession, root: str, ticker: str | None = None) -> DataFrame:
    """Close with 7- and 30-bar averages, oldest first."""
    return serving.moving_average_series(stored_table(spark, root, "ticker_performance", ticker))


def price_vs_news_series(spark: SparkSession, root: str, ticker: str | None = None) -> DataFrame:
    """Close and same-day article count, oldest first."""
    return serving.price_vs_news_series(stored_table(spark, root, "daily_stock_summary", ticker))


def latest_articles(spark: SparkSession, root: str, n: int = 10, ticker: str | None = None) -> DataFrame:
    """Each ticker's n newest clean articles."""
    news = serving.for_ticker(silver_news(spark, root), ticker, _universe(spark, root))
    return serving.latest_articles(news, n)


def news_feed(spark: SparkSession, root: str, ticker: str | None = None) -> DataFrame:
    """Display-ready list of each ticker's ten newest articles."""
    return serving.news_feed(latest_articles(spark, root, 10, ticker))


def close_changes(spark: SparkSession, root: str) -> DataFrame:
    """Close-to-close change of every clean bar."""
    return serving.close_changes(silver_prices(spark, root))


# Analytics


def top_daily_movers(spark: SparkSession, root: str) -> DataFrame:
    """Per trading day, the five largest open-to-close gains."""
    return analytics.top_daily_movers(silver_prices(spark, root))


def busiest_news_days(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, the five days with the most clean articles."""
    return analytics.busiest_news_days(news_volume(spark, root))


def source_ticker_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clean articles per ticker and outlet with the active day span."""
    return analytics.source_ticker_counts(silver_news(spark, root))


def shared_articles(spark: SparkSession, root: str) -> DataFrame:
    """Clean article urls carried by more than one ticker."""
    return analytics.shared_articles(silver_news(spark, root))


def unmatched_news_days(spark: SparkSession, root: str) -> DataFrame:
    """News days the daily summary cannot show (no clean bar that day)."""
    return analytics.unmatched_news_days(news_volume(spark, root), silver_prices(spark, root))


def performance_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Latest rolling metrics of every ticker."""
    return analytics.performance_snapshot(ticker_performance(spark, root))


def price_news_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, correlation of news volume with the size of the price move."""
    return analytics.price_news_correlation(daily_stock_summary(spark, root))


def approx_source_reach(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct outlets per ticker."""
    return analytics.approx_source_reach(silver_news(spark, root))


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5/50/95th percentiles of each ticker's daily return."""
    return analytics.approx_return_quantiles(silver_prices(spark, root))


def trimmed_url_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Clean articles that collide once their url is trimmed."""
    return analytics.trimmed_url_collisions(silver_news(spark, root))


def price_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose raw versions disagree."""
    return analytics.price_revisions(stage_prices(spark, root))


def ticker_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per raw ticker: clean history span and latest load."""
    return analytics.ticker_coverage(stage_prices(spark, root))


def missing_trading_days(spark: SparkSession, root: str) -> DataFrame:
    """Weekdays without a bar inside each ticker's clean history."""
    return analytics.missing_trading_days(silver_prices(spark, root))


def long_range_trends(spark: SparkSession, root: str) -> DataFrame:
    """Weekly, monthly and yearly bars with return and news volume."""
    return trends.long_range_trends(silver_prices(spark, root), silver_news(spark, root))


def news_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Daily tone of each ticker's headlines."""
    return trends.news_sentiment(silver_news(spark, root))


def news_burst_returns(spark: SparkSession, root: str) -> DataFrame:
    """How prices move in the bars around a burst of news."""
    return trends.news_burst_returns(daily_stock_summary(spark, root))


def correlated_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's five peers whose daily returns move most like its own."""
    work_root(spark)
    return peers.correlated_tickers(silver_prices(spark, root))


def risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Volatility, market slope and deepest fall of every listed ticker."""
    return risk.risk_profile(silver_prices(spark, root), listed_tickers(spark, root))


def moving_average_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What trading each stock on its 7- and 30-bar averages would have earned, beside holding it."""
    return risk.moving_average_backtest(ticker_performance(spark, root))


def split_adjusted_prices(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars on today's share basis."""
    return repairs.split_adjusted_prices(silver_prices(spark, root), read_table(spark, root, "price_feed"))


def reconcile_prices(spark: SparkSession, root: str) -> DataFrame:
    """Bars that the price service delivered and clean prices lack or show differently."""
    landed = price_loader.ingest_price_feed(read_table(spark, root, "price_feed"), listed_tickers(spark, root))
    return repairs.reconcile_prices(silver_prices(spark, root), cleaning.clean_prices(staging.stage_prices(landed)))


def load_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Load days whose size or missing values are out of line with the days before."""
    profiles = [trends.load_profile(read_table(spark, root, name), name) for name in ["price_bars", "raw_articles"]]
    return trends.load_anomalies(profiles[0].union(profiles[1]))


def raw_load_batches(spark: SparkSession, root: str) -> DataFrame:
    """Audit of the appended price loads."""
    return analytics.raw_load_batches(read_table(spark, root, "price_bars"))


# Time travel

DEFAULT_CUTOFF = datetime(2025, 1, 1)


def as_of_silver_prices(spark: SparkSession, root: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """silver prices as they stood after every load up to `cutoff` (UTC).

    The cutoff is compared with the raw epoch column, so the filter reaches
    the Parquet scan and row groups past the cutoff are skipped.
    """
    raw = read_table(spark, root, "price_bars").filter(F.col("ingested_at") <= F.lit(epoch_micros(cutoff)))
    return cleaning.clean_prices(staging.stage_prices(raw))


# Feed status


def price_feed_status(spark: SparkSession, root: str) -> DataFrame:
    """Per run and requested ticker: bars kept and whether the ticker failed."""
    return price_loader.price_feed_status(read_table(spark, root, "price_feed"), listed_tickers(spark, root))


def news_feed_status(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Per run and ticker: articles loaded, failure flag and redacted message."""
    return news_loader.news_feed_status(read_table(spark, root, "news_responses"), secret)


def response_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Every field and value type in the news service's answers, with when it was first and last seen."""
    return answer_fields.response_schema_drift(read_table(spark, root, "news_responses"))


# Company search over the article archive

DEFAULT_RUN_AT = datetime(2026, 12, 31, 23, 59, 59)


def news_search_terms(spark: SparkSession, root: str) -> DataFrame:
    """Each listed ticker's news search phrase and aliases."""
    return corpus.search_terms(read_table(spark, root, "ticker_universe"))


def _tagged_corpus(spark, root):
    return corpus.tag_articles(read_table(spark, root, "news_corpus"), read_table(spark, root, "ticker_universe"))


def match_corpus_articles(spark: SparkSession, root: str) -> DataFrame:
    """English archive articles naming a listed company together with 'stock'."""
    return corpus.match_articles(read_table(spark, root, "news_corpus"), read_table(spark, root, "ticker_universe"))


def fetch_news_from_corpus(spark: SparkSession, root: str, run_at: datetime = DEFAULT_RUN_AT) -> DataFrame:
    """One raw news batch: each ticker's 20 newest matches as of `run_at` (UTC)."""
    return corpus.newest_matches(_tagged_corpus(spark, root), epoch_micros(run_at))


def corpus_mention_counts(spark: SparkSession, root: str) -> DataFrame:
    """Uncapped daily count of matching archive articles per ticker."""
    return corpus.mention_counts(_tagged_corpus(spark, root))


# Replay


def replay_quality_history(spark: SparkSession, root: str) -> DataFrame:
    """Per run day, how the ten suite checks would have turned out."""
    from bourse.plans.history import replay_suite

    return replay_suite(read_table(spark, root, "price_bars"))
