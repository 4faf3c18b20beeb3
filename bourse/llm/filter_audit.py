"""How text filters act together: what each removes in any order, and what it costs in wanted documents.

With up to five filters there are at most 32 sets of them. Each document becomes
a 32-bit word, one bit per set, that says whether it would survive that set. The
sums of each bit over many words are then all that is needed: the documents kept
after any steps in any order are the survivors of the set of filters applied so
far. A task adds its words up with carry-save adders, which take three words of
one weight to one of the same and one of twice the weight, 32 sums at once.
"""

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.storage import corpus_table, stored
from bourse.llm.text import let, words

MOST_FILTERS = 5
EVERY = "every document"


def survival_words(filters: int) -> np.ndarray:
    """For each set of failed filters (a bit each), the word of the filter sets that such a document survives."""
    sets = np.arange(1 << filters)
    survives = (sets[:, None] & sets[None, :]) == 0
    return (survives.astype(np.uint64) << sets.astype(np.uint64)).sum(axis=1).astype(np.uint32)


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit `words` have each bit set."""
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            either = a ^ b
            carries.append(a & b | either & c)
            words = np.concatenate([either ^ c, words[3 * third:]])
        counts += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries), weight * 2
    return counts


def count_survivors(docs: DataFrame, filters: list[str], part: str, labels: list[str]) -> DataFrame:
    """Per `part`, label and set of filters: how many documents survive the set.

    `filters` and `labels` are boolean columns; a null counts as false. Each task
    returns one row per part, label and set that it has met, so the shuffle doesn't
    grow with the number of documents in a task.
    """
    if not 0 < len(filters) <= MOST_FILTERS:
        raise ValueError(f"between one and {MOST_FILTERS} filters fit a 32-bit word")
    table, groups = survival_words(len(filters)), [EVERY, *labels]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, str], np.ndarray] = {}
        for batch in batches:
            parts = batch["part"].dictionary_encode()
            code, survival = parts.indices.to_numpy(), table[batch["failed"].to_numpy()]
            for label in groups:
                marked = np.ones(len(code), bool) if label == EVERY else batch[f"is {label}"].to_numpy(zero_copy_only=False)
                for number, name in enumerate(parts.dictionary.to_pylist()):
                    sums[name, label] = sums.get((name, label), 0) + positional_popcount(survival[marked & (code == number)])
        size = 1 << len(filters)
        yield pa.RecordBatch.from_arrays([
            pa.array([name for name, _ in sums for _ in range(size)], pa.string()), pa.array([label for _, label in sums for _ in range(size)], pa.string()),
            pa.array(list(range(size)) * len(sums), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *[n[:size] for n in sums.values()]]))],
            ["part", "label", "applied", "survivors"])

    failed = sum((F.when(F.col(name), 1 << k).otherwise(0) for k, name in enumerate(filters)), F.lit(0))
    marks = [F.coalesce(F.col(label), F.lit(False)).alias(f"is {label}") for label in labels]
    coded = docs.select(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), failed.cast("int").alias("failed"), *marks)
    counted = coded.mapInArrow(count, "part string, label string, applied int, survivors long")
    return counted.groupBy("part", "label", "applied").agg(F.sum("survivors").alias("survivors"))


def audit_filters(docs: DataFrame, filters: list[str], part: str, labels: list[str]) -> DataFrame:
    """What each filter does at each step of each order, per `part`; documents without a part form the part ''.

    `filters` are boolean columns that say whether a document fails, named by one
    letter each; `labels` are boolean columns whose losses are counted. Per part,
    `filter_order` (such as "BAC") and `step`: documents `kept` after the step and
    `removed` by it; `redundant`, failing its filter but removed earlier;
    `unique_fails`, failing no other filter; per label `<label>_lost`, marked
    documents removed by it; `shapley`, what the filter removes summed over all
    orders. An empty table gives no rows; repeated rows count as often as they occur.
    """
    every = (1 << len(filters)) - 1
    counts = [*("kept", "removed", "redundant", "unique_fails"), *[f"{label}_lost" for label in labels], "shapley"]

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        left = {label: of.set_index("applied")["survivors"].to_dict() for label, of in rows.groupby("label")}
        all_left, steps, shapley = left[EVERY], [], dict.fromkeys(filters, 0)
        for order in permutations(range(len(filters))):
            before = 0
            for step, k in enumerate(order, 1):
                after = before | 1 << k
                removed = all_left[before] - all_left[after]
                shapley[filters[k]] += removed
                steps.append((rows["part"].iloc[0], "".join(filters[i] for i in order), step, all_left[after], removed,
                              all_left[0] - all_left[1 << k] - removed, all_left[every ^ 1 << k] - all_left[every],
                              *[left[label][before] - left[label][after] for label in labels], filters[k]))
                before = after
        found = pd.DataFrame(steps, columns=["part", "filter_order", "step", *counts])
        return found.assign(shapley=found["shapley"].map(shapley))

    columns = ", ".join(f"{name} long" for name in counts)
    return count_survivors(docs, filters, part, labels).groupBy("part").applyInPandas(audit, f"part string, filter_order string, step int, {columns}")


def with_repeats(docs: DataFrame, digest: str, name: str) -> DataFrame:
    """Add the boolean column `name`: a document with a smaller doc_id has the same `digest`.

    Rows are matched with the first document of their digest by id, not by digest,
    so a text with very many copies is spread over all tasks. A row without an id
    repeats nothing.
    """
    first = docs.groupBy(F.col(digest).alias("of")).agg(F.min("doc_id").alias("first")).withColumn("is_first", F.lit(True))
    joined = docs.join(first, (F.col("doc_id") == F.col("first")) & (F.col(digest) == F.col("of")), "left")
    return joined.withColumn(name, F.col("doc_id").isNotNull() & F.col("is_first").isNull()).drop("of", "first", "is_first")


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Five common filters over all documents, by language, with the good and toxic documents they remove.

    A: under 100 words. B: under 80 % distinct words. C: over 10 % capital letters.
    D: a markup symbol. E: the text of an earlier document. A null text is empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = let(words(text), lambda found: F.struct(F.size(found).alias("all"), F.size(F.array_distinct(found)).alias("distinct")))
    judged = corpus_table(spark, root, "documents").select(
        "doc_id", "lang", F.md5(text).alias("digest"), sizes.alias("n"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text)).alias("C"), text.rlike("[#$%&*|]").alias("D"))
    judged = judged.select("doc_id", "lang", "digest", (F.col("n.all") < 100).alias("A"), (100 * F.col("n.distinct") < 80 * F.col("n.all")).alias("B"), "C", "D")
    labels = corpus_table(spark, root, "labels").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    rows = with_repeats(stored(judged, "audit"), "digest", "E").join(labels, F.col("doc_id") == F.col("labelled"), "left")
    return audit_filters(rows, ["A", "B", "C", "D", "E"], "lang", ["good", "toxic"])
