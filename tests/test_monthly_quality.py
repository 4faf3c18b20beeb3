"""Monthly counts of the data checks, kept current load by load."""

from datetime import date

import pytest

from bourse.plans import  monthly_quality
from bourse.plans.change_tables import ChangeTables
from bourse.sources.tables import listed_tickers, read_table


def counts(store):
    return monthly_quality.newest_counts(store).where("n_rows > 0").drop("listing").toPandas()


def raw_tables(spark, root):
    return {kind: read_table(spark, root, table) for kind, (table, _) in monthly_quality.SOURCES.items()}


def test_only_changed_months_are_rechecked(spark, tmp_path):
    """A correction that takes a month's only bar away, and an article that moves to another month."""
    store = ChangeTables(spark, str(tmp_path / "store"), monthly_quality.SCHEMAS)
    listed = spark.createDataFrame([("AAAA",)], "ticker string")
    day, micros = 86_400_000, 86_400_000_000
    bars = "date bigint, ticker string, open double, high double, low double, close double, volume bigint, ingested_at bigint"
    articles = "ticker string, source string, title string, description string, url string, published_at bigint, ingested_at bigint"
    first = {
        "bars": spark.createDataFrame([(0, "AAAA", 1.0, 2.0, 1.0, 0.0, 5, 1), (40 * day, "BBBB", 1.0, 2.0, 1.0, 1.0, 5, 1)], bars),
        "articles": spark.createDataFrame([("AAAA", "s", "t", None, "u", 70 * micros, 1), ("AAAA", "s", "t", None, "v", None, 1)], articles)}
    assert set(monthly_quality.update_counts(store, first, listed)) == {date(1970, 1, 1), date(1970, 2, 1), date(1970, 3, 1), None}
    then = {
        "bars": first["bars"].union(spark.createDataFrame([(0, "AAAA", 1.0, 2.0, 1.0, None, 5, 2)], bars)),
        "articles": first["articles"].union(spark.createDataFrame([("AAAA", "s", "t", None, "u", 100 * micros, 2)], articles))}
    assert set(monthly_quality.update_counts(store, then, listed)) == {date(1970, 1, 1), date(1970, 3, 1), date(1970, 4, 1)}
    left = {tuple(r)[:4]: r.n_bad for r in monthly_quality.newest_counts(store).where("n_rows > 0").collect()}
    assert {(check[0], check[3]) for check in left} == {
        *[(name, date(1970, 2, 1)) for name in ("silver_prices", "daily_stock_summary", "ticker_performance")],
        *[(name, month) for name in ("silver_news", "news_volume") for month in (date(1970, 4, 1), None)]}
    unknown = ("daily_stock_summary", "accepted_values", "ticker", date(1970, 2, 1))
    assert left[unknown] == 1
    more = listed.union(spark.createDataFrame([("BBBB",)], "ticker string"))
    assert len(monthly_quality.update_counts(store, then, more)) == 5  # every month, once a ticker was listed
    assert {tuple(r)[:4]: r.n_bad for r in monthly_quality.newest_counts(store).collect()}[unknown] == 0
