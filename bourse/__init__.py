"""bourse: a Spark-native data platform for daily market prices and news.

Raw price bars and articles are appended as they are loaded; the library
cleans and deduplicates them into silver tables, builds the gold tables the
serving queries read (daily summary, rolling performance, news volume),
checks data quality before publishing, and answers per-ticker queries.

Every operator is a DataFrame -> DataFrame transformation, so Catalyst plans
the whole chain from the Parquet scans to the result.
"""

__version__ = "0.1.0"
