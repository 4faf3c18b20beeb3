"""A factorization machine over hashed features, for scoring documents.

The score of a document with active features A is the logistic function of

    bias + sum w[i] + sum over pairs <v[i], v[j]>        (i, j in A)

where the pair sum takes time linear in |A|: half of |sum v|^2 - sum |v|^2.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zlib
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 20


def bucket(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "surrogatepass")) % BUCKETS


@dataclass
class FactorizationMachine:
    """Weights of the features in `buckets` (sorted); all others weigh nothing."""

    bias: float
    buckets: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, documents: Iterable[np.ndarray]) -> np.ndarray:
        """Probability of label 1 for each document's array of distinct feature buckets."""
        at, owner, count = self._positions(documents)
        return _logistic(self._margins(at, owner, count))

    def _positions(self, documents: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
        documents = [np.asarray(d, np.int64) for d in documents]
        owner = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
        flat = np.concatenate([np.zeros(0, np.int64), *documents])
        at = np.searchsorted(self.buckets, flat)
        known = at < len(self.buckets)
        known[known] = self.buckets[at[known]] == flat[known]
        return at[known], owner[known], len(documents)

    def _margins(self, at: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
        linear = np.bincount(owner, self.weights[at], count)
        pairs = np.zeros(count)
        for factor in self.factors.T:
            pairs += np.bincount(owner, factor[at], count) ** 2 - np.bincount(owner, factor[at] ** 2, count)
        return self.bias + linear + pairs / 2


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def telling_pairs(flat: np.ndarray, sizes: list[int], labels: np.ndarray, names: np.ndarray, least: float, min_support: int) -> np.ndarray:
    """Those of the features `names` that tell more about the label beside another one of them.

    Each of the two must be associated with the label among the documents that have
    the other; else any word beside a telling one would pass. Pairs are counted by
    matrix products over some documents at a time and judged for some features at a
    time, so two tables of counts are all that stays in memory.
    """
    known = np.isin(flat, names)
    place, owner = np.searchsorted(names, flat[known]), np.repeat(np.arange(len(sizes)), sizes)[known]
    having, with_label = np.zeros((2, len(names), len(names)), np.float32)
    for first in range(0, len(sizes), 1000):
        low, high = np.searchsorted(owner, (first, first + 1000))
        present = np.zeros((min(1000, len(sizes) - first), len(names)), np.float32)
        present[owner[low:high] - first, place[low:high]] = 1
        having += present.T @ present
        present = present[labels[first:first + 1000] == 1]
        with_label += present.T @ present
    own = np.diag(having).astype(np.float64)
    share = np.diag(with_label) / np.maximum(own, 1)

    def beside(both: np.ndarray, labelled: np.ndarray, count: np.ndarray, rate: np.ndarray) -> np.ndarray:
        """The statistic of having both features among the `count` documents that have one, of which `rate` have the label."""
        expected = both * rate
        return (labelled - expected) ** 2 / np.maximum(expected * (1 - rate) * (1 - both / np.maximum(count, 1)), 1)

    telling = np.zeros(len(names), bool)
    for first in range(0, len(names), 256):
        some = slice(first, first + 256)
        both, labelled = having[some].astype(np.float64), with_label[some].astype(np.float64)
        pairs = (beside(both, labelled, own[some, None], share[some, None]) >= least) & (beside(both, labelled, own, share) >= least)
        pairs &= (both >= min_support) & (np.arange(len(names)) != np.arange(first, first + len(both))[:, None])
        telling[some] = pairs.any(axis=1)
    return names[telling]


def fit(documents: list[np.ndarray], labels: np.ndarray, factors: int = 4, steps: int = 500, batch: int = 1024,
        rate: float = 0.05, shrink: float = 1e-4, min_support: int = 4, min_association: float = 12.0,
        min_strength: float = 0.004, paired_features: int = 3000) -> FactorizationMachine:
    """Fit to documents given as arrays of distinct feature buckets, with labels 0 and 1.

    Only features in at least `min_support` documents get weights, and only if they
    tell something: the many words that occur by chance would otherwise drown the
    few that do. A feature tells if its chi-square statistic with the label reaches
    `min_association` and its ratio to the number of documents `min_strength`, or if
    it does so beside another feature, even where both are neutral alone. There are
    many more pairs, so they need three times as much. Pairs are counted
    among the `paired_features` that most documents have. Without both labels, the
    model returns the smoothed share of label 1.
    """
    labels = np.asarray(labels, np.float64)
    total, positive = len(labels), labels.sum()
    share = (positive + 0.5) / (total + 1)
    model = FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(0, np.int64), np.zeros(0), np.zeros((0, factors)))
    if positive in (0, total):
        return model

    sizes = [len(d) for d in documents]
    flat = np.concatenate([np.asarray(d, np.int64) for d in documents])
    names, place = np.unique(flat, return_inverse=True)
    having = np.bincount(place, minlength=len(names)).astype(np.float64)
    with_label = np.bincount(place, np.repeat(labels, sizes), len(names))
    least = max(min_association, min_strength * total)
    common = (having >= min_support) & (having < total)
    expected = having * positive / total
    spread = expected * (1 - positive / total) * (1 - having / total)
    alone = names[common & ((with_label - expected) ** 2 >= least * spread)]
    frequent = np.flatnonzero(common)[np.argsort(-having[common], kind="stable")[:paired_features]]
    model.buckets = np.union1d(alone, telling_pairs(flat, sizes, labels, names[np.sort(frequent)], 3 * least, min_support))
    model.weights = np.zeros(len(model.buckets))
    model.factors = np.random.default_rng(7).normal(0, 0.02, (len(model.buckets), factors))
    order = np.random.default_rng(7).permutation(total)
    batches = []
    for rows in np.array_split(order, -(-total // batch)):
        batches.append((*model._positions([documents[r] for r in rows]), labels[rows]))

    state = [np.array([model.bias]), model.weights, model.factors]
    first, second = [np.zeros_like(p) for p in state], [np.zeros_like(p) for p in state]
    for step in range(1, steps + 1):
        at, owner, count, target = batches[step % len(batches)]
        error = ((_logistic(model._margins(at, owner, count)) - target) / count)
        own, near = error[owner], np.empty((len(at), factors))
        for k in range(factors):
            factor = model.factors[at, k]
            near[:, k] = np.bincount(owner, factor, count)[owner] - factor
        slopes = [
            np.array([error.sum()]),
            np.bincount(at, own, len(model.buckets)) + shrink * model.weights,
            np.stack([np.bincount(at, own * near[:, k], len(model.buckets)) for k in range(factors)], axis=1) + shrink * model.factors,
        ]
        slower = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for value, slope, mean, square in zip(state, slopes, first, second, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            value -= slower * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        model.bias = float(state[0][0])
    return model


def held_out(id_column: str = "doc_id") -> Column:
    """The fifth of all documents, by a checksum of the id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def fit_to_labels(docs: DataFrame, labels: DataFrame, label: str, features: Callable[[str | None], np.ndarray],
                  max_rows: int = 10_000) -> FactorizationMachine:
    """Fit on the labelled documents outside the held-out fifth, at most `max_rows` of them.

    Beyond that number the rows with the smallest hash of their id are taken, so
    what reaches the Spark driver is bounded. Rows with a null label are left out.
    """
    @F.pandas_udf("array<int>")
    def extract(texts: pd.Series) -> pd.Series:
        return texts.map(features, na_action=None)

    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).select(
        "doc_id", F.col(label).cast("int").alias("target")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "target", extract("text").alias("features")).toPandas().sort_values("doc_id", kind="stable")
    return fit(list(rows["features"]), rows["target"].to_numpy())


def with_scores(docs: DataFrame, model: FactorizationMachine, features: Callable[[str | None], np.ndarray],
                threshold: float) -> DataFrame:
    """Per document: doc_id, held_out, score and whether the score reaches `threshold`."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(features(t) for t in texts))

    return docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
