"""Repeated runs, languages and filter audits against plain computations, on small invented rows."""

import random
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bourse.llm import filter_audit, language, repetition

#: Odd texts made up for the tests.
ODD = [None, "", " \n\t", "one", "12 34 !!", "a a a a a a", "\x0ba\x0bb " * 4, "é x " * 9, "x y " * 60_000]


def plain_runs(words, copies=4, least=6):
    """All runs by trying every period at every place, and the words they leave."""
    found = {}
    for period in range(1, len(words) // copies + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, copies * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    runs = sorted((start, length, period) for (start, length), period in found.items())
    runs.sort(key=lambda run: (run[0], run[2]))
    dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
    return runs, " ".join(word for k, word in enumerate(words) if k not in dropped)


def test_runs_match_brute_force():
    draw, texts = random.Random(5), []
    for _ in range(1500):
        words = []
        for _ in range(draw.randint(0, 6)):
            words += [draw.choice("abcde"[:draw.randint(1, 5)]) for _ in range(draw.randint(1, 9))] * draw.randint(1, 7)
            words = words[:len(words) - draw.randint(0, 3)]
        texts.append(" ".join(words))
    for text, found in zip(texts, repetition._analysed(pa.array(texts), 4, 6).to_pylist(), strict=True):
        runs = [(run["start"], run["length"], run["period"]) for run in found["runs"]]
        assert (runs, found["collapsed"]) == plain_runs(text.split()), text


def test_runs_of_odd_texts(spark):
    docs = spark.createDataFrame([(k, text, "own") for k, text in enumerate(ODD)], "doc_id long, text string, runs string")
    rows = docs.withColumn("found", repetition.periodic_runs(F.col("text"))).orderBy("doc_id").collect()
    assert [len(row.found.runs) for row in rows] == [0, 0, 0, 0, 0, 1, 1, 1, 1] and all(row.runs == "own" for row in rows)
    assert [row.found.collapsed for row in rows] == ["", "", "", "one", "12 34 !!", "a", "a b", "é x", "x y"]
    report = {row.doc_id: row for row in repetition.repetition_report(docs).collect()}
    assert report[0].n_runs == 0 and report[0].start is None and report[0].runs_sha256 == report[1].runs_sha256
    assert (report[8].start, report[8].length, report[8].period, report[8].exponent_milli) == (0, 120_000, 2, 60_000_000)
    assert repetition.repetition_report(docs.limit(0)).collect() == []


#: Invented training texts in the everyday words of three languages, one in another script.
SENTENCES = {
    "en": "the house with the old garden was there when they thought about what she would bring",
    "de": "das haus mit dem alten garten war schon dort als sie sich fragten was er wohl bringen würde",
    "ru": "старый дом с садом стоял там когда они думали что она принесёт",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text, lang) for lang, text in SENTENCES.items() for _ in range(5)] + [("the das", None), (None, "en"), ("123", "en")]
    return language.learn_languages(spark.createDataFrame(rows, "text string, lang string"))


def test_mixed_text_is_cut_into_spans(spark, model):
    texts = [f"{SENTENCES['en']} {SENTENCES['de']}", f"{SENTENCES['en']} дом {SENTENCES['en']}", SENTENCES["ru"], *ODD[:5]]
    docs = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "doc_id long, text string")
    found = [row.found for row in docs.select("doc_id", language.identify(F.col("text"), model).alias("found")).orderBy("doc_id").collect()]
    assert [(s.lang, s.start, s.length) for s in found[0].spans] == [("en", 0, 16), ("de", 16, 18)]
    assert [s.lang for s in found[1].spans] == ["en", "ru", "en"] and found[1].lang == "en" and 0.9 < found[1].score < 1
    assert (found[2].lang, found[2].score) == ("ru", 1.0)
    assert [f.lang for f in found[3:6]] == ["und"] * 3 and found[7].lang == "und" and found[7].spans == [] and found[6].lang in model.languages


def test_best_sequences_match_all_paths():
    draw = np.random.default_rng(3)
    scores, sizes = draw.normal(0, 3, (9, 3)), np.array([4, 0, 1, 6, 4])
    word = draw.integers(0, 9, sizes.sum())
    path, first = language.best_sequences(scores, word, sizes, 2.0), 0

    def worth(choice, words):
        return sum(scores[w, c] for w, c in zip(words, choice, strict=True)) - 2.0 * np.count_nonzero(np.diff(choice))

    for size in sizes:
        own = word[first:first + size]
        best = max((worth(choice, own) for choice in np.ndindex(*[3] * size)), default=0)
        assert np.isclose(worth(path[first:first + size], own), best)
        first += size


def test_nothing_learned_is_undetermined(spark):
    docs = spark.createDataFrame([("some text", None)], "text string, lang string")
    row = docs.select(language.identify(F.col("text"), language.learn_languages(docs)).alias("found")).first().found
    assert (row.lang, row.score, row.spans) == ("und", 0.0, [])


def test_popcounts_by_position():
    words = np.random.default_rng(1).integers(0, 2**32, 10_007, dtype=np.uint64).astype(np.uint32)
    for some in (words, words[:1], words[:0]):
        assert filter_audit.positional_popcount(some).tolist() == [int((some >> np.uint32(k) & 1).sum()) for k in range(32)]


def test_audit_matches_applying_each_order(spark):
    draw = random.Random(2)
    rows = [(draw.choice(["x", "y", None]), *[draw.random() < 0.3 for _ in range(4)], draw.choice([True, False, None])) for _ in range(300)]
    docs = spark.createDataFrame(rows, "lang string, P boolean, Q boolean, R boolean, S boolean, good boolean").withColumn("part", F.lit("own"))
    found = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit_filters(docs, ["P", "Q", "R", "S"], "lang", ["good"]).collect()}
    assert len(found) == 3 * 24 * 4
    for part in ("x", "y", ""):
        own, totals = [r for r in rows if (r[0] or "") == part], dict.fromkeys("PQRS", 0)
        for order in permutations("PQRS"):
            left = own
            for step, name in enumerate(order, 1):
                k, row = "PQRS".index(name) + 1, found[part, "".join(order), step]
                gone, left = [r for r in left if r[k]], [r for r in left if not r[k]]
                totals[name] += len(gone)
                assert (row.kept, row.removed, row.redundant) == (len(left), len(gone), sum(r[k] for r in own) - len(gone))
                assert row.unique_fails == sum(r[k] and sum(r[1:5]) == 1 for r in own) and row.good_lost == sum(r[5] is True for r in gone)
        assert all(row.shapley == totals[row.filter_order[row.step - 1]] for key, row in found.items() if key[0] == part)
    assert filter_audit.audit_filters(docs.limit(0), ["P"], "lang", []).collect() == []


def test_repeats_are_told_by_smaller_ids(spark):
    rows = [(3, "a"), (1, "a"), (2, "b"), (1, "a"), (None, "a"), (4, "b"), (5, "c")]
    found = filter_audit.with_repeats(spark.createDataFrame(rows, "doc_id long, text string"), "text", "again").collect()
    assert sorted(row.doc_id for row in found if row.again) == [3, 4] and len(found) == len(rows)
