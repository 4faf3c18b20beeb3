"""Company search, dropped versions and news measures on rows made up for the tests."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from bourse.operators import answer_fields, cleaning, corpus, trends


def test_company_search(spark):
    universe = spark.createDataFrame(
        [("AAPL", "Apple"), ("ACM", "Acme Corp OR Acme"), ("BIG", "Big Lots"), ("YHO", "Yahoo!")], "ticker string, company string")
    articles = spark.createDataFrame(
        [
            (1, "en", "Apple's stock climbs", None),
            (2, "en", "Pineapple and AppleCare stock", ""),
            (3, "en-US", "ACME CORP stock: Acme beats Apple", "Acme"),
            (4, "en", "Stock of the big", "lots of news"),
            (5, "en", "Big  Lots stock", "big lots"),
            (6, "en", "Yahoo! stock", None),
            (7, "en", "Yahoo stock", None),
            (8, "de", "Apple stock", None),
            (9, "en", "Apple stocks", "Apple"),
            (10, "en", None, None),
        ],
        "doc_id long, lang string, title string, description string",
    )
    found = sorted(tuple(row) for row in corpus.match_articles(articles, universe).collect())
    assert found == [(1, "AAPL"), (3, "AAPL"), (3, "ACM"), (5, "BIG"), (6, "YHO")]


def test_only_word_sequences_that_begin_like_a_name_are_generated(spark):
    universe = spark.createDataFrame([("AAPL", "Apple"), ("BIG", "Big Lots OR Big"), ("NYT", "New York Times")], "ticker string, company string")
    known = corpus.name_starts(corpus.alias_keys(universe))
    text = spark.createDataFrame([("new apple of new york times in a big new york",), ("",), (None,)], "text string")
    found = text.select(corpus.word_sequences(corpus.text_words(F.col("text")), [1, 2, 3], known)).collect()
    assert [sorted(row[0] or []) for row in found] == [["apple", "big", "big new", "new apple of", "new york times"], [], []]


def test_search_without_companies(spark):
    articles = spark.createDataFrame([(1, "en", "Apple stock", None)], "doc_id long, lang string, title string, description string")
    assert corpus.match_articles(articles, spark.createDataFrame([], "ticker string, company string")).count() == 0


def test_repeated_versions_are_dropped_one_by_one(spark):
    first, second = datetime(2026, 6, 1), datetime(2026, 6, 2)
    rows = [("A", "s", "old", None, None, None, first)] * 2 + [("A", "s", "[Removed]", None, None, None, second)] * 3
    rows += [("A", "s", "good", None, "u", None, second)] * 2
    staged = spark.createDataFrame(
        rows, "ticker string, source string, title string, description string, url string, published_at timestamp_ntz, ingested_at timestamp_ntz")
    dropped = cleaning.dropped_articles(staged).groupBy("url", "title", "reason").count().collect()
    assert {tuple(row) for row in dropped} == {
        (None, "old", "superseded", 2), (None, "[Removed]", "superseded", 2), (None, "[Removed]", "removed", 1), ("u", "good", "superseded", 1)}


def test_rows_repeat_over_several_blocks(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 7), ("c", 6)], "name string, times long")
    repeated = cleaning.repeat_rows(rows, "times", block=3).groupBy("name").count().collect()
    assert {tuple(row) for row in repeated} == {("a", 1), ("b", 7), ("c", 6)}


def test_tone_of_headlines(spark):
    day = date(2026, 6, 1)
    news = spark.createDataFrame(
        [("A", "Profit SURGES, outlook higher; one cut", day), ("A", "Share falls", day), ("A", "Upgraded", day), ("A", "Lawsuit", None)],
        "ticker string, title string, published_date date")
    tones = {(r.date, r.n_articles, r.n_positive, r.n_negative, r.sentiment) for r in trends.news_sentiment(news).collect()}
    assert tones == {(day, 3, 1, 1, 0.0), (None, 1, 0, 1, -1.0)}


def test_prices_around_a_burst(spark):
    start = date(2026, 6, 1)
    closes = [100.0] * 7 + [110.0, 110.0]
    bars = [("A", start + timedelta(days=i), close, 5 if i == 6 else 0) for i, close in enumerate(closes)]
    summary = spark.createDataFrame(bars, "ticker string, date date, close double, news_article_count long")
    found = {r.bar_offset: (r.n_bursts, round(r.mean_change_pct, 6)) for r in trends.news_burst_returns(summary).collect()}
    assert found == {k: (1, 10.0 if k == 1 else 0.0) for k in range(-5, 3)}


def test_load_out_of_line(spark):
    start = date(2026, 6, 1)
    profile = spark.createDataFrame(
        [("t", start + timedelta(days=i), "*", 90.0 if i == 14 else 10.0) for i in range(16)],
        "table_name string, load_date date, column_name string, value double")
    flagged = [r.load_date for r in trends.load_anomalies(profile).collect() if r.anomalous]
    assert flagged == [start + timedelta(days=14)]


def test_fields_of_answers(spark):
    first, second = datetime(2026, 6, 1, 23), datetime(2026, 6, 2)
    bodies = [
        ('{"a": [{"b": 1}, {"b": null, "B": true}, [2.5]], "c": {}}', first), ('{"a": "text", "c": {}}', second), ('{"a": "text", "c": {}}', second),
        ('{"a": 1', second), ('{"a": NaN}', second), (None, second), ("", second), ("7", second), ('{"long": ' + "9" * 5000 + "}", first)]
    found = answer_fields.response_schema_drift(spark.createDataFrame(bodies, "body string, fetched_at timestamp_ntz"))
    one, two = first.date(), second.date()
    assert {tuple(r) for r in found.collect()} == {
        ("a", "array", one, one, 1, 1), ("a[]", "object", one, one, 1, 2), ("a[]", "array", one, one, 1, 1), ("a[][]", "number", one, one, 1, 1),
        ("a[].b", "number", one, one, 1, 1), ("a[].b", "null", one, one, 1, 1), ("a[].B", "boolean", one, one, 1, 1),
        ("a", "string", two, two, 2, 2), ("c", "object", one, two, 3, 3), ("long", "number", one, one, 1, 1)}
