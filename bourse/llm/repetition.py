"""Runs of words that repeat with a period, as stuck generators and broken pages leave them.

A run is a longest stretch of words in which any two words `period` apart are
equal, with the smallest such period. It counts from a number of copies of its
period and a number of words on.

Every word of a run stands in it once per copy at least. So a word that is rarer
than that within a segment of a text is in no run there and splits the segment;
the pieces are split again by their own counts until all words are frequent
enough. Only what survives is scanned for lags. A block of words at least as long
as the period recurs within a run at that period exactly, so the lag between a
block and its previous occurrence is constant along a run and names the smallest
period. Blocks double in length, hence n words take n log n steps times a sort.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.batches import portions, words_of

RUN = "struct<start: bigint, length: bigint, period: bigint>"
MOST_SPLITS = 100


def frequent_segments(words: np.ndarray, text: np.ndarray, copies: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The positions that can lie in a run, and the segment of each.

    Splitting goes on until no segment has a rare word. It stops early after
    MOST_SPLITS turns, which costs time in the scan but loses no run.
    """
    at, segment = np.arange(len(words)), text
    for _ in range(MOST_SPLITS):
        _, place, count = np.unique(segment * (len(words) + 1) + words[at], return_inverse=True, return_counts=True)
        frequent = count[place] >= copies
        before, at, segment = len(at), at[frequent], segment[frequent]
        segment = np.cumsum((np.diff(at, prepend=-2) != 1) | (np.diff(segment, prepend=-1) != 0))
        long = np.bincount(segment)[segment] >= least if len(segment) else frequent[:0]
        at, segment = at[long], segment[long]
        if frequent.all() or len(at) == 0 or before == 0:
            break
    return at, segment


def _previous_lags(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far back each block occurred last (0 if never), and the blocks renumbered from 0."""
    order = np.argsort(blocks, kind="stable")
    again = blocks[order[1:]] == blocks[order[:-1]]
    lags, numbers = np.zeros(len(blocks), np.int64), np.empty(len(blocks), np.int64)
    lags[order[1:]] = np.where(again, np.diff(order), 0)
    numbers[order] = np.concatenate([[0], np.cumsum(~again)])
    return lags, numbers


def scan_lags(words: np.ndarray, at: np.ndarray, segment: np.ndarray, copies: int, least: int) -> np.ndarray:
    """All runs within the segments as rows of start, length and period, by start and period.

    The arrays are laid out with a unique mark after each segment, so that no
    block that reaches beyond its segment ever recurs.
    """
    none = np.zeros((0, 3), np.int64)
    if len(at) == 0:
        return none
    ends = np.flatnonzero(np.diff(segment, append=-1)) + 1
    sizes = np.diff(ends, prepend=0)
    size = np.insert(np.repeat(sizes, sizes), ends, sizes)
    blocks = np.insert(words[at], ends, words.max() + 1 + np.arange(len(ends)))
    place = np.insert(at, ends, -1)
    runs, width = [none], 1
    while True:
        # This width finds the periods over half of it; segments too short for them are done.
        useful = size >= copies * (width // 2 + 1)
        if not useful.any():
            break
        blocks, place, size = blocks[useful], place[useful], size[useful]
        lags, blocks = _previous_lags(blocks)
        period = np.where((lags > width // 2) & (lags <= width), lags, 0)
        first = np.flatnonzero(np.diff(period, prepend=0) != 0)
        last = np.append(first[1:], len(period)) - 1
        found = period[first] > 0
        first, last, period = first[found], last[found], period[first[found]]
        length = last + width - (first - period)
        whole = length >= np.maximum(least, copies * period)
        runs.append(np.stack([place[first - period], length, period], axis=1)[whole])
        follow = np.full(len(blocks), -1)
        follow[:-width] = blocks[width:]
        blocks, width = blocks * (len(blocks) + 1) + follow + 1, width * 2
    found = np.concatenate(runs)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _analysed(texts: pa.Array, copies: int, least: int) -> pa.Array:
    """Runs and text without repeats of each text."""
    sizes, flat = words_of(texts)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    codes = flat.dictionary_encode().indices.to_numpy().astype(np.int64)
    runs = scan_lags(codes, *frequent_segments(codes, np.repeat(np.arange(len(texts)), sizes), copies, least), copies, least)
    owner = np.searchsorted(starts, runs[:, 0], "right") - 1
    depth = np.zeros(len(codes) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(depth)[:-1] == 0
    left = np.concatenate([[0], np.cumsum(kept)])[starts]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), flat.filter(pa.array(kept))), " ")
    columns = [runs[:, 0] - starts[owner], runs[:, 1], runs[:, 2]]
    rows = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"])
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1))
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows), collapsed], ["runs", "collapsed"])


def periodic_runs(text: Column, copies: int = 4, least: int = 6) -> Column:
    """A struct of the `runs` of a text (start word, length, period) and the text `collapsed` to their first period.

    A run has `copies` times its period and `least` words or more. `runs` are sorted
    by start, then period; `collapsed` joins the words left by single spaces. A null,
    empty or blank text has no run and collapses to an empty text. Each row is judged
    by itself, so repeated rows get the same result.
    """
    if copies < 3:
        raise ValueError("fewer than 3 copies don't hold a whole block of each length beside its previous occurrence")

    @F.arrow_udf(f"struct<runs: array<{RUN}>, collapsed: string>")
    def analyse(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_analysed(portion, copies, least) for portion in portions(texts)] or [_analysed(texts, copies, least)])

    return analyse(text)


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its longest one, and checksums of all runs and of the collapsed text.

    The longest run is the earliest of the longest, then the one with the smallest
    period; its columns are null if there is none. `docs` has doc_id and text; other
    columns are left out.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.shorter")).alias("period"), F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
