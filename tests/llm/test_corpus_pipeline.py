"""The corpus pipeline and its operators on small invented documents, some of them odd."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bourse.llm import line_dedup, mixing, quality_rules, url_filter

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that the operators use for columns of their own.
CLASHING = ["row", "host", "site", "stats", "failed", "kept", "rejected", "boilerplate", "page", "of", "kept_lines", "n_dropped_lines",
            "topic", "rate", "tokens", "of_source", "print", "component_id", "path", "rule", "label", "bad", "with.dot"]


def prose(number: int) -> str:
    return " ".join(f"w{number * 7919 % (k + 11)}x{k}" for k in range(90))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, f"Home | About us\n{prose(k)}", "en" if k % 3 else "de", f"s{k % 2}", 1) for k in range(40)]
    rows += [(100 + k, f"Home | About us\n{prose(5)}", "en", "s0", 1) for k in range(6)]  # copies of document 5
    rows += [(200, None, None, None, None), (201, "", "en", "s1", 0), (202, "few words", "en", "s1", 9), (None, prose(77), "en", "s1", 1),
             (203, "again and again " * 5000, "en", "s1", 80000), (5, f"Home | About us\n{prose(5)}", "en", "s1", 1)]
    table = spark.createDataFrame(rows, DOCS)
    return table.select("*", *[F.lit("own").alias(name) for name in CLASHING])


def test_clashing_columns_pass_through_stages(spark, docs):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, "")
        assert result.columns == docs.columns
        rows = result.collect()
        assert rows and all(row[name] == "own" for row in rows for name in CLASHING)


def test_operators_replace_only_their_own_columns(spark, docs):
    for result, own in ((quality_rules.judge_documents(docs), {"stats", "failed", "kept"}), (line_dedup.drop_boilerplate(docs), {"n_dropped_lines"}),
                        (mixing.mix_documents(docs), {"topic", "rate"}),
                        (url_filter.judge_urls(docs.withColumn("url", F.lit("http://a.org/b"))), {"host", "path", "rule", "template", "verdict"})):
        row = result.first()
        assert len(set(result.columns)) == len(result.columns) and own <= set(result.columns)
        assert all((row[name] == "own") == (name not in own) for name in CLASHING)


def test_each_stage_decides_on_what_the_one_before_kept(spark, docs, tmp_path):
    good = {*range(40), *range(100, 106), None}
    kept = corpus_pipeline.quality_rules(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == good
    cleaned = corpus_pipeline.line_dedup(spark, kept, "").collect()
    assert sum("About us" in r.text for r in cleaned) == 2 and all(r.n_chars == len(r.text) for r in cleaned)
    single = corpus_pipeline.near_duplicates(spark, kept, "")
    assert {r.doc_id for r in single.collect()} == {*range(40), None}

    docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert 0 < packed.doc_id.nunique() <= 40 and packed.groupby("sequence_id").length.sum().max() <= 1024


def test_stages_on_an_empty_table(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").collect() == []
