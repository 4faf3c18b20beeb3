"""Which fields and value types the news service's answers hold, and since when."""

import json
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELDS = "array<struct<path: string, type: string, n: bigint>>"
TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _reject(constant: str):
    raise ValueError(f"{constant} is not valid JSON")


def count_fields(body: str | None) -> list[dict] | None:
    """Each path and type inside a JSON text with its number of values; None if the text isn't valid JSON."""
    try:
        whole = json.loads(body or "", parse_int=float, parse_constant=_reject)
    except ValueError:
        return None
    found, open_values = Counter(), [("", whole)]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{key}" if path else key, v) for key, v in value.items()]
        elif isinstance(value, list):
            inner = [(f"{path}[]", v) for v in value]
        else:
            continue
        found.update((p, TYPES[type(v)]) for p, v in inner)
        open_values += inner
    return [{"path": path, "type": kind, "n": n} for (path, kind), n in found.items()]


def response_schema_drift(responses: DataFrame) -> DataFrame:
    """Every path and value type in valid answers, with the first and last day and how often it occurs.

    An answer is reduced to its distinct fields before rows are made of it, so what
    is shuffled depends on the number of fields and not on that of articles.
    """

    @F.pandas_udf(FIELDS)
    def fields(bodies: pd.Series) -> pd.Series:
        return bodies.map(count_fields)

    day = F.col("fetched_at").cast("date")
    return responses.select(day.alias("day"), F.inline(fields("body"))).groupBy("path", "type").agg(
        F.min("day").alias("first_seen"),
        F.max("day").alias("last_seen"),
        F.count(F.lit(1)).alias("n_responses"),
        F.sum("n").alias("n_values"))
