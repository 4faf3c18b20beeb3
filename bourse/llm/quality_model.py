"""Quality scores from a factorization machine over words, structure and length.

Structure statistics and the text's length are cut into levels, each a feature
of its own, so that their pairs with words and with each other are learned too.
"""

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from bourse.llm.factorization import bucket, fit_to_labels, with_scores
from bourse.llm.storage import corpus_table

SHARE_LEVELS = (0.0, 0.01, 0.03, 0.1, 0.2, 0.35, 0.5, 0.75)
NUMBER = re.compile(r"\d+")
SYMBOLS = re.compile(r"[#*$%&|<>!]")


def structure(text: str) -> dict[str, int]:
    """Levels of a text's structure statistics."""
    words, lines = text.split(), text.split("\n")
    count = max(len(words), 1)
    shares = {
        "symbols": len(SYMBOLS.findall(text)) / count,
        "distinct words": len(set(words)) / count,
        "upper-case words": sum(map(str.isupper, words)) / count,
        "repeated lines": 1 - len(set(lines)) / len(lines),
        "numbers": len(NUMBER.findall(text)) / count,
        "ended lines": sum(line.rstrip().endswith((".", "!", "?")) for line in lines) / len(lines),
    }
    levels = {name: int(np.searchsorted(SHARE_LEVELS, share)) for name, share in shares.items()}
    return levels | {"word length": min(len(text) // count, 20), "length": len(text).bit_length()}


def quality_features(text: str | None) -> np.ndarray:
    """Buckets of the distinct words and the structure levels; an empty text has only the latter."""
    text = text or ""
    names = {w.lower() for w in text.split()} | {f"\n{name}={level}" for name, level in structure(text).items()}
    return np.unique(np.array([bucket(n) for n in names], np.int32))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Learn from `labels` (doc_id, quality) and score every whole text of `docs` (doc_id, text).

    The threshold lies below one half because a good text lost costs more than a poor one kept.
    """
    model = fit_to_labels(docs, labels, "quality", quality_features)
    return with_scores(docs, model, quality_features, threshold)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score."""
    return score_quality(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"))
