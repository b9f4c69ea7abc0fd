"""The stages of the corpus pipeline, one after the other."""

from pyspark.sql import functions as F

import corpus_pipeline
from armada.llm import ngram_join
from armada.sources.tables import read_table
from armada.staging import staged


def test_stages_take_effect(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    counts, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, sf001), "test-stage")
        assert docs.columns == columns, name
        counts.append(docs.count())
        if name == "n-gram Jaccard join":
            assert ngram_join.near_duplicates(docs).where("doc_id <> component_id").count() == 0
            assert docs.select("doc_id").distinct().count() == counts[-1]
    assert counts[1] > 0.95 * counts[0] and counts[2] == counts[1] and 0.5 * counts[2] < counts[3] < counts[2]
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert encoded.where("lossless").count() == counts[4]


def test_columns_named_like_those_of_the_operators_stay(spark, sf0001):
    names = ["score", "lang_pred", "n_lines", "n_dropped", "repetitions", "whole", "cut_slice", "cut_draw", "target", "source_size"]
    docs = read_table(spark, sf0001, "documents").withColumns({name: F.lit(77) for name in names})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, sf0001), "test-stage")
        assert docs.select(*names).distinct().collect() == [(77,) * len(names)], name
    assert docs.where("lang is null").count() == 0


def test_documents_without_any_language_label_stay(spark):
    rows = [(1, "some words", None), (2, "ещё слова", None), (3, "12 !?", None), (4, None, None), (5, "", None), (6, "1\n漢", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2, 6}


def test_near_copies_go_by_row_not_by_id(spark):
    words = [f"w{i}" for i in range(60)]
    copied, other = " ".join(words), " ".join(reversed(words))
    rows = [(1, copied), (2, copied + " end"), (2, "a text of its own"), (3, other), (3, other + " end")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r.doc_id for r in kept) == [1, 2, 3]
    assert {r.text for r in kept} >= {copied, "a text of its own"}


def test_odd_and_empty_documents(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(1, "some words of a text", "en", "a", 20), (1, "some words of a text", "en", "a", 20), (None, "some words of a text", None, None, None), (3, None, "en", "a", 0), (4, "", None, "b", 0), (5, "etwas anderer Text", "de", "b", 18)]
    docs = spark.createDataFrame(rows, schema)
    for name, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, ""), "test-stage")
    assert {r.doc_id for r in docs.collect()} <= {1, 5, None}
    empty = spark.createDataFrame([], schema)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0, name


def test_languages_are_predicted_once(spark, sf0001):
    known = corpus_pipeline.keep_known_languages(spark, read_table(spark, sf0001, "documents"), "")
    assert known._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
