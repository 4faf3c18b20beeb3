"""Toxicity scores from a factorization machine over the words of a text.

Pairwise factors let a word count more beside another one, as an insult next to
a group's name does, which a sum of single weights can't express.
"""

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from bourse.llm.factorization import bucket, fit_to_labels, with_scores
from bourse.llm.storage import corpus_table

WORD = re.compile(r"\w+")


def word_features(text: str | None) -> np.ndarray:
    """Hash buckets of the distinct lower-cased words; none for a null or empty text."""
    return np.unique(np.array([bucket(w) for w in set(WORD.findall((text or "").lower()))], np.int32))


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Learn from `labels` (doc_id, toxic) and score every whole text of `docs` (doc_id, text).

    Null and empty texts get the score of a document without any word.
    """
    model = fit_to_labels(docs, labels, "toxic", word_features)
    return with_scores(docs, model, word_features, threshold)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score."""
    return score_toxicity(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"))
