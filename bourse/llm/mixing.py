"""Sampling documents so that tokens follow target shares of source, language and topic."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.storage import carried, corpus_table, stored, unpacked

MARGINS = ("source", "lang", "topic")


def text_topic(text: Column) -> Column:
    """The kind of text, which stands in for a topic where documents carry none."""
    return F.when(F.col("text").isNull() | (text == ""), "empty").when(text.contains(" | "), "table").when(
        text.rlike("(?i)licen[sc]e|rights reserved"), "legal").when(text.rlike("[0-9]{3}"), "figures").otherwise("prose")


def small_table(df: DataFrame, name: str, task_rows: int = 1_000_000) -> DataFrame:
    """Store `df` and read it with a task per `task_rows` rows.

    Loops over a table that fits one task then need no shuffles, and larger ones
    are still dealt over as many tasks as they need.
    """
    table = stored(df, name)
    return table.coalesce(1 + table.count() // task_rows)


def tempered_targets(cells: DataFrame, margin: str, temperature: float) -> DataFrame:
    """Target share per value of `margin`: its tokens to the power `temperature`, so that small values gain."""
    sums = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens")).withColumn("part", F.pow("tokens", F.lit(temperature)))
    total = sums.agg(F.sum("part")).first()[0] or 1.0
    return sums.select(F.col(margin).alias("value"), (F.col("part") / total).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], rounds: int = 20, tolerance: float = 0.005) -> DataFrame:
    """Iterative proportional fitting: add `share` to `cells` so that its sums meet `targets` (value, target).

    Each round scales the shares to one margin after the other, until no sum is
    off by more than `tolerance` of its target. Values without a target keep
    their share; null is a value like any other.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    cells = small_table(cells.withColumn("share", F.col("tokens") / total), "mixture")
    for _ in range(rounds):
        worst = F.lit(0.0)
        for margin, target in targets.items():
            sums = cells.groupBy(F.col(margin).alias("of")).agg(F.sum("share").alias("now"))
            scale = sums.join(target, F.col("of").eqNullSafe(F.col("value"))).select("of", (F.col("target") / F.col("now")).alias("scale"))
            cells = cells.join(scale, F.col(margin).eqNullSafe(F.col("of")), "left").drop("of").withColumn(
                "share", F.col("share") * F.coalesce("scale", F.lit(1.0))).withColumnRenamed("scale", f"{margin}_scale")
            worst = F.greatest(worst, F.abs(F.coalesce(f"{margin}_scale", F.lit(1.0)) - 1))
        cells = small_table(cells.withColumn("worst", worst).drop(*[f"{margin}_scale" for margin in targets]), "mixture")
        done = (cells.agg(F.max("worst")).first()[0] or 0.0) <= tolerance
        cells = cells.drop("worst")
        if done:
            break
    return cells


def sampling_rates(cells: DataFrame, budget: float) -> DataFrame:
    """Add `rate`: how often to draw each document on average, so that a `budget` share of all tokens is expected.

    Rates are proportional to share over tokens. They exceed one where a cell
    has fewer tokens than its share asks for: a rate held at one would leave the
    smallest values short of their targets.
    """
    tokens, shares = cells.agg(F.sum("tokens"), F.sum("share")).first()
    return cells.withColumn("rate", F.col("share") / F.col("tokens") * (budget * (tokens or 0.0) / (shares or 1.0)))


def draw_rows(rows: DataFrame, budget: float, temperature: float, targets: dict[str, DataFrame] | None) -> DataFrame:
    """Sample `rows` (doc_id, text and MARGINS) and add each one's `rate`; its whole part is drawn for certain."""
    tokens = F.greatest(F.lit(1), F.ceil(F.coalesce(F.length("text"), F.lit(0)) / 4))
    cells = small_table(rows.groupBy(*MARGINS).agg(F.sum(tokens).cast("double").alias("tokens")), "mixture")
    targets = targets or {m: small_table(tempered_targets(cells, m, temperature), "mixture") for m in MARGINS}
    rates = stored(sampling_rates(rake(cells, targets), budget).select(*[F.col(m).alias(f"of_{m}") for m in MARGINS], "rate"), "mixture")
    same = reduce(Column.__and__, [F.col(m).eqNullSafe(F.col(f"of_{m}")) for m in MARGINS])
    draw = F.pmod(F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", F.lit("mix"))).otherwise(F.xxhash64("text")), F.lit(1 << 30)) / (1 << 30)
    times = (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long")).cast("int")
    drawn = rows.join(rates, same).withColumn("times", times).where("times > 0")
    return drawn.withColumn("time", F.explode(F.sequence(F.lit(1), F.col("times")))).drop("time", "times", *[f"of_{m}" for m in MARGINS])


def with_margins(docs: DataFrame) -> DataFrame:
    return carried(docs, doc_id="doc_id", text="text", source="source", lang="lang", topic=text_topic(F.col("text")))


def mix_documents(docs: DataFrame, budget: float = 0.7, temperature: float = 0.7, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """The sampled rows of `docs` (doc_id, text, source, lang) with `topic` and `rate` added.

    Tokens are estimated as a quarter of the characters, at least one. Without
    `targets`, each margin's shares are tempered, which cuts a dominant source.
    A document is drawn by a hash of its id, so repeated runs and repeated rows
    agree; rows without an id are drawn by their text. Documents with a rate
    above one are returned several times. A `topic` or `rate` that `docs` already
    has is replaced, all other columns pass through.
    """
    return unpacked(draw_rows(with_margins(docs), budget, temperature, targets), "topic", "rate")


def sampled_documents(docs: DataFrame, budget: float = 0.7, temperature: float = 0.7) -> DataFrame:
    """The rows that `mix_documents` draws, with their own columns only."""
    return draw_rows(with_margins(docs), budget, temperature, None).select("row.*")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents drawn for the mixture, with the cell they stand for and their sampling rate."""
    return mix_documents(corpus_table(spark, root, "documents")).select("doc_id", "source", "lang", "topic", "rate")
