"""The daily refresh: rebuild, check, then publish.

Silver and the three gold tables are rebuilt in full from raw into a fresh
run folder, and the 29 data checks run on those written candidate tables.
Then one row is appended to the `_runs` log, which says whether every check
passed; readers always follow the newest published run. So the gold
tables change together or not at all, a failed run leaves the previous ones
in place, and a stop mid-run never exposes partly written files.
"""

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import quality
from bourse.plans import jobs
from bourse.plans.incremental import SCHEMAS
from bourse.plans.stored_gold import build, read_by_ticker
from bourse.sources.tables import listed_tickers
from bourse.sources.workspace import job_dir, new_run_dir
from bourse.streaming import landing

GOLD_TABLES = ["daily_stock_summary", "ticker_performance", "news_volume"]
RUN_SCHEMA = "run_id string, run_path string, finished_at timestamp_ntz, published boolean, failed_checks array<string>"
SUMMARY_SCHEMA = SCHEMAS["summary"]
REPORT_SCHEMA = "table_name string, rule string, column_name string, n_bad bigint, success boolean"


@dataclass
class RefreshResult:
    run_id: str
    run_path: str
    report_rows: list
    published: bool


def refresh(spark: SparkSession, raw_root: str, target_root: str, fail_on_check: bool = True,
            listed: DataFrame | None = None) -> RefreshResult:
    """Rebuild, check and (only if every check passes) publish the gold tables.

    Every run is recorded with the checks it failed. Raises QualityGateError
    when a check fails and `fail_on_check` is set; the previously published
    tables stay current either way. `listed` are the known tickers, by default
    those of the universe under `raw_root`.
    """
    run_id = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    run_path = f"{target_root.rstrip('/')}/runs/{run_id}"
    tables = build(spark, raw_root, run_path)
    rows = quality.quality_report(tables, listed_tickers(spark, raw_root) if listed is None else listed).collect()
    failed = [(r.table_name, r.rule, r.column_name) for r in rows if not r.success]
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    record = spark.createDataFrame([(run_id, run_path, now, not failed, [" ".join(map(str, f)) for f in failed])], RUN_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{target_root.rstrip('/')}/_runs")
    if failed and fail_on_check:
        raise quality.QualityGateError(failed, rows)
    return RefreshResult(run_id, run_path, rows, not failed)


def published_run(spark: SparkSession, target_root: str) -> str | None:
    """Folder of the newest published run, or None before the first publish."""
    try:
        log = spark.read.schema(RUN_SCHEMA).parquet(f"{target_root.rstrip('/')}/_runs")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = log.where("published").orderBy(F.col("finished_at").desc(), F.col("run_id").desc()).first()
    return row.run_path if row else None


def published_table(spark: SparkSession, target_root: str, name: str, ticker: str | None = None) -> DataFrame | None:
    """A published gold table by name, or one ticker's part of it; None before the first publish."""
    run_path = published_run(spark, target_root)
    return None if run_path is None else read_by_ticker(spark, f"{run_path}/{name}", ticker)


def daily_refresh(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Run the refresh over the raw tables under `root` and return its check report.

    The report comes back whether or not the run was published; schedulers call
    `refresh`, which raises if a check fails.
    """
    result = refresh(spark, root, target_root or job_dir(spark, "gold", root), fail_on_check=False)
    return spark.createDataFrame([tuple(r) for r in result.report_rows], REPORT_SCHEMA)


def landing_to_gold(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Load both landed feeds into raw, then rebuild, check and publish gold from it.

    Returns the new daily summary with whether it was published. If either raw
    table holds no row at all, nothing is built and no row is returned.
    """
    target_root = target_root or job_dir(spark, "landing", root)
    raw_root = f"{target_root.rstrip('/')}/raw"
    for feed in (landing.PRICES, landing.NEWS):
        landing.land(spark, root, raw_root, feed)
    if any(landing.raw_rows(spark, raw_root, feed).isEmpty() for feed in (landing.PRICES, landing.NEWS)):
        return spark.createDataFrame([], f"{SUMMARY_SCHEMA}, published boolean")
    result = refresh(spark, raw_root, target_root, fail_on_check=False, listed=listed_tickers(spark, root))
    return read_by_ticker(spark, f"{result.run_path}/daily_stock_summary").withColumn("published", F.lit(result.published))


def register_views(spark: SparkSession, root: str) -> DataFrame:
    """Make all layers queryable by name in this session, and list them with their row counts.

    Staging and silver become views; gold is written and registered as tables.
    """
    views = {
        "stg_stock_prices": ("bronze", jobs.stage_prices), "stg_news_articles": ("bronze", jobs.stage_news),
        "silver_stock_prices": ("silver", jobs.silver_prices), "silver_news_articles": ("silver", jobs.silver_news),
    }
    stored = {"daily_stock_summary": jobs.daily_stock_summary, "ticker_performance": jobs.ticker_performance, "news_volume": jobs.news_volume}
    listing = []
    for name, (layer, query) in views.items():
        query(spark, root).createOrReplaceTempView(name)
        listing.append((name, layer, "view"))
    folder = new_run_dir(spark, "gold_tables")
    for name, query in stored.items():
        spark.sql(f"DROP TABLE IF EXISTS gold_{name}")
        query(spark, root).write.option("path", f"{folder}/{name}").saveAsTable(f"gold_{name}")
        listing.append((f"gold_{name}", "gold", "table"))
    counts = [(*entry, spark.table(entry[0]).count()) for entry in listing]
    return spark.createDataFrame(counts, "name string, layer string, kind string, n_rows bigint")
