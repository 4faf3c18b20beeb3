"""Corpus operators against brute force, round trips and held-out labels, on small invented rows."""

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bourse.llm import embedding_dedup, factorization, licenses, line_dedup, mixing, packing, quality_model, quality_rules, simhash, toxicity, url_filter
from bourse.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, stats_note string"
PROSE = " ".join(f"word{k} and" for k in range(60))
#: Odd rows made up for the tests: null, empty, blank, very long, repeated and with a clashing extra column.
ODD = [
    (1, None, None, None, None, "x"),
    (2, "", "en", "a", 0, None),
    (3, " \n\t ", "en", "a", 4, None),
    (4, "one two", "en", None, 7, "y"),
    (5, PROSE, "en", "a", len(PROSE), None),
    (6, PROSE, "de", "b", len(PROSE), None),
    (7, "a b c " * 20000, "en", "b", 120000, None),
    (8, "é ÄB <|endoftext|> \u2003x\x0by", "fr", "b", 3, None),
    (9, "same line\n" * 9 + PROSE, "en", "a", 9, None),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


def shape(docs):
    return docs.limit(0)


def window_words(words):
    seen = Counter(zip(words, words[1:], words[2:], strict=False))
    return len({p + k for p in range(len(words) - 2) for k in range(3) if seen[tuple(words[p:p + 3])] > 1})


def test_text_statistics_match_brute_force(odd):
    rows = odd.select("doc_id", "text", quality_rules.text_statistics(F.col("text")).alias("n")).collect()
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        lines = [x for x in (row.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert row.n.n_words == len(words)
        assert row.n.word_chars == sum(map(len, words))
        assert row.n.n_symbols == len(re.findall(r"[#*$%&|<>]", row.text or ""))
        assert row.n.lines.n_dup_lines == len(lines) - len(set(lines))
        assert row.n.n_repeat_words == window_words(words)


def test_bad_host_takes_its_documents_along(spark):
    good = " ".join(f"w{k}" for k in range(80))
    rows = [(k, "short", "bad") for k in range(60)] + [(100 + k, good, "bad") for k in range(3)]
    rows += [(200 + k, good, f"fine{k % 5}") for k in range(60)] + [(300, "short", "small"), (301, good, "small"), (302, good, None)]
    kept = {r.doc_id for r in quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()}
    assert kept == {*range(200, 260), 301, 302}


def test_empty_tables(spark, odd):
    none = shape(odd)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (quality_rules.judge_documents(none), line_dedup.drop_boilerplate(none), simhash.near_duplicate_groups(none),
                   mixing.mix_documents(none), packing.pack_documents(none), licenses.scan_licenses(none),
                   toxicity.score_toxicity(none, labels), quality_model.score_quality(none, labels),
                   embedding_dedup.near_vector_groups(vectors), url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"))):
        assert result.collect() == []


def test_site_lines_go_but_stay_once(spark):
    rows = [(k, f"menu\ntext {k}\n", "a") for k in range(20)] + [(50 + k, "menu\nrare", "b") for k in range(3)] + [(90, None, None)]
    result = {r.doc_id: r for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(result) == 24 and result[90].text is None
    assert result[0].text == "menu\ntext 0\n" and result[7].text == "text 7\n" and result[7].n_dropped_lines == 1
    assert result[50].text == "menu\nrare" and result[51].text == ""


def test_long_passages_stay_once_over_all_sites(spark):
    rows = [(k, f"short\n{PROSE}\nown {k}", f"s{k}") for k in range(3)] + [(10 + k, f"text {k}", "s0") for k in range(400)]
    result = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [result[k] for k in range(3)] == [rows[0][1], "short\nown 1", "short\nown 2"]


def test_removed_lines_match_brute_force(spark):
    draw = random.Random(6)
    known = [" ".join(f"l{k}w{n}" for n in range(size)) for k, size in enumerate([1, 1, 2, 4, 5, 6, 9, 12, 49, 50, 51, 80])]
    rows = [(k, "\n".join(draw.choice([*known[:-1], known[-1], "", f"own {k}"] if draw.random() < 0.2 else [f"own {k} {n}"]) for n in range(8)),
             draw.choice(["a", "a", "a", "b", None])) for k in range(300)]
    found = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), most_pages=0.04, most_pages_short=0.08).collect()}
    holders = {line: {(k, site) for k, text, site in rows if line in text.split("\n")} for line in known}
    sizes = Counter(site for *_, site in rows)
    for k, text, site in rows:
        kept = []
        for line in text.split("\n"):
            n = len(line.split())
            everywhere = [page for page, _ in holders.get(line, ())]
            here = [page for page, of in holders.get(line, ()) if of == site]
            common = len(here) > max(1, sizes[site] * (0.08 if n < 5 else 0.04)) and k != min(here)
            if not common and not (n >= 50 and len(everywhere) > 1 and k != min(everywhere)):
                kept.append(line)
        assert found[k] == "\n".join(kept)
    assert sum(found[k] != text for k, text, _ in rows) > 50


def reachable(ids, linked):
    best = dict(zip(ids, ids, strict=True))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(best[a], best[b])
            changed |= (best[a], best[b]) != (low, low)
            best[a] = best[b] = low
    return best


def test_components(spark):
    links = [(k, k + 1) for k in range(40)] + [(k, 100) for k in range(101, 160)] + [(7, 7), (None, 3), (300, 200), (200, 300)]
    found = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [x for x in links if None not in x]
    assert found == {k: v for k, v in reachable([*{i for x in real for i in x}], real).items()}


@pytest.mark.parametrize("dense_cell", [512, 4])
def test_fingerprint_links_match_brute_force(spark, dense_cell):
    draw = np.random.default_rng(1)
    base = draw.integers(0, 1 << 62, 6)
    prints = {int(b) ^ sum(1 << int(k) for k in draw.choice(62, draw.integers(0, 4), replace=False)) for b in base for _ in range(60)}
    points = list(enumerate(sorted(prints)))
    links = simhash.near_links(spark.createDataFrame(points, "id long, print long"), dense_cell=dense_cell)
    found = {r.id: r.component_id for r in connected_components(links).collect()}
    near = [(i, j) for i, a in points for j, b in points if i < j and (a ^ b).bit_count() <= 3]
    expected = reachable([i for i, _ in points], near)
    assert {i: found.get(i, i) for i, _ in points} == expected


def test_equal_and_wordless_texts_group(odd):
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(odd).collect()}
    assert len(rows) == len(ODD)
    assert rows[1].print == 0 and {rows[k].component_id for k in (1, 2, 3)} == {1}
    assert rows[6].component_id == rows[5].component_id == 5


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(2)
    centers = draw.normal(size=(12, 16))
    vectors = [(centers[k % 12] + draw.normal(size=16) * 0.07).astype(np.float32).tolist() for k in range(300)]
    vectors += [vectors[0]] * 30 + [None, [0.0] * 16, [float("nan")] * 16, [None, 1.0], [], [1.0, 2.0]]
    rows = embedding_dedup.near_vector_groups(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>"), tile_rows=40).collect()
    unit = np.array(vectors[:330], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = np.einsum("id,jd->ij", unit, unit) >= 0.95
    np.fill_diagonal(near, False)
    best = reachable(range(330), [(int(i), int(j)) for i, j in zip(*np.nonzero(near), strict=True)])
    found = {r.vec_id: r for r in rows}
    assert len(found) == len(vectors)
    for i in range(len(vectors)):
        links, group = (int(near[i].sum()), best[i]) if i < 330 else (0, i)
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (links, group, group == i)


def test_many_close_vectors_fit_a_task():
    count = 6000
    vectors = np.ones((count, 4)) + np.random.default_rng(5).normal(size=(count, 4)) * 0.01
    same = pa.array(np.zeros(count, np.int64))
    table = pa.table({"first": pa.array(np.arange(count)[::-1] + 7), "copies": pa.array(np.ones(count, np.int64)), "tile": same, "row": same,
                      "column": same, "vector": pa.array(vectors.tolist(), pa.list_(pa.float64()))})
    tracemalloc.start()
    links = embedding_dedup.tile_links(0.95)(table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(links["links"].to_pylist()) == {count - 1} and set(links["smallest"].to_pylist()) == {7}
    assert peak < 400e6  # a list of all pairs takes 576 MB


def test_tokens_round_trip_and_fill_sequences(odd):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.token_pieces(odd, capacity=64).toPandas().sort_values(["doc_id", "piece"])
    for number, text, *_ in ODD:
        own = pieces[pieces.doc_id == number]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (own.length.iloc[1:] == 64).all() and own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    packed = packing.pack_documents(odd, capacity=64).toPandas()
    assert len(packed) == len(pieces)
    for _, rows in packed.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert rows.offset.tolist() == [0, *rows.length.cumsum()[:-1]] and rows.length.sum() <= 64


def test_very_long_blank_runs_are_encoded(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = f"before{' ' * 2_000_000}<|endoftext|> after"
    pieces = packing.token_pieces(spark.createDataFrame([(1, text)], "doc_id long, text string")).toPandas().sort_values("piece")
    assert np.frombuffer(b"".join(pieces.ids), "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


def test_packing_keeps_clashing_columns(spark):
    pieces = spark.createDataFrame([(k, 30, "own", "own", 9) for k in range(5)], "doc_id long, length long, part string, again string, offset long")
    rows = packing.pack_sequences(pieces, capacity=64).collect()
    assert sorted(r.offset for r in rows) == [0, 0, 0, 30, 30] and {(r.part, r.again) for r in rows} == {("own", "own")}


def test_exchange_between_partitions_nears_the_bound(spark):
    sizes = np.random.default_rng(3).integers(1, 101, 3000)
    pieces = spark.createDataFrame([(k, int(n)) for k, n in enumerate(sizes)], "doc_id long, length long")
    packed = packing.pack_sequences(pieces, capacity=100, partition_rows=200).toPandas()
    assert sorted(packed.doc_id) == list(range(3000))
    assert packed.groupby("sequence_id").length.sum().max() <= 100
    least = packing.fewest_bins(sizes, 100)
    assert least <= packed.sequence_id.nunique() <= 1.02 * least


def test_url_rules_and_templates(spark):
    urls = {
        "https://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/en/1#x": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://x.com": ("x.com", "", None, "allow"),
        "http://É.NET/fr/ä": ("É.net", "/fr/ä", "net/fr/", "block"),
        "no scheme": ("", "", None, "allow"),
        "a://b://c/d": ("b:", "//c/d", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(k, u) for k, u in enumerate(urls)]
    rows += [(100 + k, f"http://s.net/{'es' if k % 2 else 'fr'}/{k}") for k in range(40)] + [(200, "http://s.net/de/7"), (201, "http://s.net/de/8"), (202, "http://t.org/de/8")]
    found = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    for k, expected in enumerate(urls.values()):
        assert (found[k].host, found[k].path, found[k].rule, found[k].verdict) == expected
    assert found[200].rule is None and found[200].verdict == "allow" and found[202].verdict == "allow"


def test_unlabelled_url_template_needs_a_telling_segment(spark):
    rules = {"a.org/es/bets/": "block", "a.org/fr/bets/": "block", "a.org/es/news/": "allow", "b.org/es/": "block", "b.org/fr/": "block"}
    urls = [f"http://{host}/{lang}/{part}/{k}" for host in ("a.org", "b.org") for lang in ("es", "fr", "en") for part in ("bets", "news") for k in range(20)]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).where("rule is null and verdict = 'block'")
    assert {(r.host, r.template) for r in rows.collect()} == {("a.org", "/en/bets/*")}


def test_license_notices(spark, odd):
    texts = ["An introduction that goes on for a while.\nlicensed under THE apache license, version 2.0\nEnd", "All rights\nreserved.", "A license to drive.", "Released under the MIT License."]
    found = {(r.doc_id, r.line, r.license) for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {(0, 1, "Apache-2.0"), (1, -1, "reserved"), (3, 0, "MIT")}
    assert licenses.scan_licenses(odd).collect() == []


def test_license_notices_within_longer_text(spark):
    header = "Package sort orders things.\n\nUse of this source code is governed by a BSD-style\nlicense that can be found in the LICENSE file.\npackage sort"
    texts = [header, "Intro\nCopyright 2020 Foo. All rights reserved. Printed in Bar.", f"{PROSE} released under the MIT License. {PROSE}"]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line, r.license, r.dice) for r in rows) == [(0, -1, "BSD-3-Clause", 1.0), (1, 1, "reserved", 1.0), (2, 0, "MIT", 1.0)]


def test_raking_meets_both_margins(spark):
    cells = spark.createDataFrame([("a", "x", 100.0), ("a", "y", 300.0), ("b", "x", 500.0), ("b", None, 100.0)], "source string, lang string, tokens double")
    targets = {"source": spark.createDataFrame([("a", 0.5), ("b", 0.5)], "value string, target double"),
               "lang": spark.createDataFrame([("x", 0.6), ("y", 0.2), (None, 0.2)], "value string, target double")}
    rows = mixing.rake(cells, targets, rounds=60).toPandas()
    assert rows.groupby("source").share.sum().tolist() == pytest.approx([0.5, 0.5], abs=0.01)
    assert rows.groupby("lang", dropna=False).share.sum().tolist() == pytest.approx([0.6, 0.2, 0.2], abs=0.01)


def test_mixture_cuts_the_dominant_source(spark):
    rows = [(k, f"{PROSE} {k}", "en", "big" if k % 10 else "small", 1, None) for k in range(2000)]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, DOCS), budget=0.5).groupBy("source").count().toPandas().set_index("source")["count"]
    assert 850 < mixed.sum() < 1150 and mixed["small"] / mixed.sum() > 0.14


def test_mixture_repeats_documents_to_meet_its_targets(spark):
    rows = [(k, f"{PROSE} {k}", "en", "small" if k % 50 == 0 else "big", 1, None) for k in range(5000)]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, DOCS), budget=0.9).groupBy("source").count().toPandas().set_index("source")["count"]
    target = 0.02 ** 0.7 / (0.02 ** 0.7 + 0.98 ** 0.7)
    assert mixed.sum() == pytest.approx(4500, rel=0.03) and mixed["small"] / mixed.sum() == pytest.approx(target, rel=0.05)


def test_a_label_that_depends_on_a_pair_is_learned():
    draw = np.random.default_rng(8)
    docs, labels = [], []
    for _ in range(3000):
        first, second = draw.random(2) < 0.5
        docs.append(np.unique(np.concatenate([draw.integers(10, 500, 40), [1] * int(first), [2] * int(second)]).astype(np.int32)))
        labels.append(int(first == second))
    model = factorization.fit(docs[:2000], np.array(labels[:2000]))
    scores = model.score(docs[2000:])
    assert {1, 2} <= set(model.buckets) and ((scores >= 0.5) == np.array(labels[2000:])).mean() > 0.97
    known = {int(b): k for k, b in enumerate(model.buckets)}
    for doc, score in zip(docs[2000:2050], scores, strict=False):
        at = [known[int(b)] for b in doc if int(b) in known]
        margin = model.bias + sum(model.weights[i] for i in at) + sum(model.factors[i] @ model.factors[j] for i in at for j in at if i < j)
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_scores_on_held_out_documents(spark, odd):
    draw = np.random.default_rng(4)
    insults = ["dolt", "oaf", "lout"]  # stand-ins, made up for the test
    docs, labels = [], []
    for k in range(600):
        words = [f"w{n}" for n in draw.integers(0, 300, 60)]
        toxic, poor = int(k % 5 == 1), int(k % 3 == 1)
        words[7] = insults[k % 3] if toxic else words[7]
        docs.append((k + 100, (" ### " if poor else " ").join(words), "en", "a", 1, None))
        labels.append((k + 100, 1 - poor, toxic))
    docs, labels = spark.createDataFrame(docs, DOCS).union(odd), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for score, label in ((toxicity.score_toxicity, "toxic"), (quality_model.score_quality, "quality")):
        rows = score(docs, labels).toPandas()
        assert len(rows) == 600 + len(ODD) and rows.score.between(0, 1).all()
        held = rows[rows.held_out].merge(labels.toPandas(), on="doc_id")
        assert len(held) > 80 and (held.predicted == held[label]).mean() > 0.97
