"""The physical plans keep the properties the jobs rely on at scale."""

from bourse.plans import jobs


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_cutoff_reaches_the_scan(spark, root):
    plan = jobs.as_of_silver_prices(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(ingested_at,1735689600000000)" in plan


def test_search_has_no_pairwise_join(spark, root):
    plan = executed(jobs.match_corpus_articles(spark, root))
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_top_n_is_limited_before_the_shuffle(spark, root):
    for name in ["latest_articles", "top_daily_movers", "latest_snapshot"]:
        assert "WindowGroupLimit" in executed(getattr(jobs, name)(spark, root)), name


def test_version_choice_is_partially_aggregated(spark, root):
    plan = jobs.silver_prices(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan


def test_raw_history_scanned_once_in_quality_report(spark, root):
    plan = executed(jobs.quality_report(spark, root))
    assert "price_bars" not in plan and "raw_articles" not in plan
