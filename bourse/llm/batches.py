"""Words of whole batches of texts as flat arrays, for operators that compute on them inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def portions(texts: pa.Array, most_bytes: int = 8_000_000) -> Iterator[pa.Array]:
    """`texts` in order, in slices of about `most_bytes`; a longer text is a slice of its own.

    This bounds a task's memory by its longest text rather than by the number of rows in a batch.
    """
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield texts.slice(first, last - first)
        first = last


def words_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The number of words of each text, and all words in order; a null text has none."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = lists.flatten()
    filled = pc.not_equal(words, "")
    owners = pc.list_parent_indices(lists).filter(filled).to_numpy()
    return np.bincount(owners, minlength=len(texts)), words.filter(filled)
