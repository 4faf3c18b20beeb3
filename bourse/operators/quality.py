"""Data-quality rules and the gate that decides whether gold is published.

A rule is a table, a rule name, the column(s) it checks and a "row is bad"
expression. All row rules of one table are evaluated in a single pass (one
aggregate of `count_if`s), the key-uniqueness rule in one grouped count.
A NULL operand never violates a range, pair or accepted-values rule; NULLs
are the not-null rules' business.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["table_name", "rule", "column_name", "n_bad", "success"]
SUITE_RULES = ["suite_not_null", "volume_min", "return_bounds", "high_ge_low", "high_ge_close"]
_LISTED = "_listed"


@dataclass(frozen=True)
class Rule:
    table_name: str
    rule: str
    column_name: str
    bad: Column | None = None  # None for the grouped unique-key rule


def not_null(table, column, rule="not_null"):
    return Rule(table, rule, column, F.col(column).isNull())


def accepted_ticker(table):
    bad = F.col("ticker").isNotNull() & F.col(_LISTED).isNull()
    return Rule(table, "accepted_values", "ticker", bad)


def suite_rules(table="daily_stock_summary"):
    """The ten-rule expectation suite on the daily summary."""
    ret = F.col("daily_return_pct")
    return [
        *[not_null(table, c, "suite_not_null") for c in ["open", "high", "low", "close", "volume", "ticker"]],
        Rule(table, "volume_min", "volume", F.col("volume") < 0),
        Rule(table, "return_bounds", "daily_return_pct", (ret < -50) | (ret > 50)),
        Rule(table, "high_ge_low", "high,low", F.col("high") < F.col("low")),
        Rule(table, "high_ge_close", "high,close", F.col("high") < F.col("close")),
    ]


def table_rules():
    """The 29 checks, grouped by the table they run on."""
    summary = "daily_stock_summary"
    return {
        "silver_prices": [not_null("silver_prices", c) for c in ["ticker", "date", "close"]],
        "silver_news": [not_null("silver_news", c) for c in ["ticker", "title", "url"]],
        summary: [
            *[not_null(summary, c) for c in ["ticker", "date", "close"]],
            accepted_ticker(summary),
            Rule(summary, "positive_close", "close", F.col("close") <= 0),
            Rule(summary, "unique_key", "ticker,date"),
            *suite_rules(summary),
        ],
        "ticker_performance": [
            *[not_null("ticker_performance", c) for c in ["ticker", "date"]],
            accepted_ticker("ticker_performance"),
        ],
        "news_volume": [
            *[not_null("news_volume", c) for c in ["ticker", "date", "article_count"]],
            accepted_ticker("news_volume"),
        ],
    }


def evaluate(df: DataFrame, rules, listed: DataFrame | None = None) -> DataFrame:
    """Violation counts of `rules` on `df`, one report row per rule."""
    if any(r.rule == "accepted_values" for r in rules):
        flags = listed.select("ticker").distinct().withColumn(_LISTED, F.lit(True))
        df = df.join(flags, "ticker", "left")
    row_rules = [r for r in rules if r.bad is not None]
    parts = []
    if row_rules:
        counts = df.agg(*[F.count_if(r.bad).cast("long").alias(f"_r{i}") for i, r in enumerate(row_rules)])
        entries = [
            F.struct(
                F.lit(r.table_name).alias("table_name"),
                F.lit(r.rule).alias("rule"),
                F.lit(r.column_name).alias("column_name"),
                F.col(f"_r{i}").alias("n_bad"),
            )
            for i, r in enumerate(row_rules)
        ]
        parts.append(counts.select(F.inline(F.array(*entries))))
    for r in rules:
        if r.bad is None:
            keys = r.column_name.split(",")
            dupes = df.groupBy(*keys).count().filter(F.col("count") > 1).agg(F.count(F.lit(1)).alias("n_bad"))
            parts.append(
                dupes.select(
                    F.lit(r.table_name).alias("table_name"),
                    F.lit(r.rule).alias("rule"),
                    F.lit(r.column_name).alias("column_name"),
                    F.col("n_bad").cast("long").alias("n_bad"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("success", F.col("n_bad") == 0).select(*REPORT_COLUMNS)


def quality_report(tables: dict, listed: DataFrame) -> DataFrame:
    """The 29 checks on the silver and gold tables in `tables` (name -> DataFrame)."""
    reports = [evaluate(tables[name], rules, listed) for name, rules in table_rules().items()]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def suite_summary(report: DataFrame) -> DataFrame:
    """Verdict of the ten-rule suite: success, evaluated, passed, failed, percent."""
    suite = report.filter(
        (F.col("table_name") == "daily_stock_summary") & F.col("rule").isin(SUITE_RULES)
    )
    evaluated = F.lit(len(suite_rules())).cast("long")
    passed = F.count_if(F.col("success")).cast("long")
    return suite.agg(passed.alias("passed")).select(
        (evaluated - F.col("passed") == 0).alias("success"),
        evaluated.alias("evaluated"),
        F.col("passed"),
        (evaluated - F.col("passed")).alias("failed"),
        (F.col("passed") / evaluated * 100).cast("double").alias("success_percent"),
    )


class QualityGateError(RuntimeError):
    """Raised when checks fail; carries the failed (table, rule, column) rows."""

    def __init__(self, failed_rules, report_rows=None):
        self.failed_rules = list(failed_rules)
        self.report_rows = report_rows
        names = ", ".join(f"{t}.{r}({c})" for t, r, c in self.failed_rules)
        super().__init__(f"{len(self.failed_rules)} data checks failed: {names}")


def require_success(report: DataFrame):
    """Collect the (small) report and raise QualityGateError if any rule failed."""
    rows = report.collect()
    failed = [(r.table_name, r.rule, r.column_name) for r in rows if not r.success]
    if failed:
        raise QualityGateError(failed, rows)
    return rows


def duplicate_keys(df: DataFrame, keys=("ticker", "date")) -> DataFrame:
    """Keys occurring more than once, with their row count; NULL keys group together."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("num_records"))
        .filter(F.col("num_records") > 1)
    )


def violations(df: DataFrame, bad: Column, columns) -> DataFrame:
    """Rows for which `bad` holds, projected to `columns`."""
    return df.filter(bad).select(*columns)


def suite_violations(summary: DataFrame) -> DataFrame:
    """One row per (summary row, broken suite rule)."""
    entries = [
        F.when(r.bad, F.struct(F.lit(r.rule).alias("rule"), F.lit(r.column_name).alias("column_name")))
        for r in suite_rules()
    ]
    broken = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return summary.select("ticker", "date", F.explode(broken).alias("_b")).select(
        "ticker", "date", "_b.rule", "_b.column_name"
    )


def unknown_tickers(tables: dict, listed: DataFrame) -> DataFrame:
    """Per table and ticker, rows whose non-NULL ticker is not a listed symbol."""
    parts = []
    for name, df in tables.items():
        unknown = df.filter(F.col("ticker").isNotNull()).join(listed, "ticker", "left_anti")
        parts.append(
            unknown.groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(name).alias("table_name"), "ticker", "n_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def monthly_counts(df: DataFrame, day: str, rules: list[Rule], listed: DataFrame) -> DataFrame:
    """Per calendar month of column `day`, the rows of `df` and the violations of each rule.

    Keys that must be unique hold the day, so their repeats all fall in one month.
    """
    flags = listed.select("ticker").distinct().withColumn(_LISTED, F.lit(True))
    keys = [c for r in rules if r.bad is None for c in r.column_name.split(",")]
    found = [F.count_if(r.bad).alias(f"_r{i}") for i, r in enumerate(rules) if r.bad is not None]
    groups = df.join(flags, "ticker", "left").groupBy(F.trunc(day, "month").alias("month"), *keys).agg(F.count(F.lit(1)).alias("_n"), *found)
    counts = [
        F.struct(
            *[F.lit(value).alias(name) for name, value in [("table_name", r.table_name), ("rule", r.rule), ("column_name", r.column_name)]],
            (F.count_if(F.col("_n") > 1) if r.bad is None else F.sum(f"_r{i}")).alias("n_bad"))
        for i, r in enumerate(rules)
    ]
    months = groups.groupBy("month").agg(F.sum("_n").alias("n_rows"), F.array(*counts).alias("counts"))
    return months.select("month", "n_rows", F.inline("counts")).select("table_name", "rule", "column_name", "month", "n_rows", "n_bad")
