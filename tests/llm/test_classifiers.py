"""Held-out accuracy of both classifiers, and their odd inputs."""

import numpy as np
from pyspark.sql import functions as F

from armada.llm import language_id, quality
from armada.llm.sampling import sample_in_proportion
from armada.sources.tables import read_table


def test_language_of_held_out_documents(spark, sf001):
    truth = read_table(spark, sf001, "documents").select("doc_id", "lang")
    scored = language_id.language_report(spark, sf001)
    assert scored.count() == truth.count()
    tested = scored.join(truth, "doc_id").where("held_out and lang is not null and lang_pred <> 'und'")
    right, n, low, high = tested.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"), F.min("score"), F.max("score")).first()
    assert n > 100 and right / n > 0.97
    assert 0 <= low <= high <= 1


def test_language_of_odd_texts(spark, sf001):
    model = language_id.learn_languages(read_table(spark, sf001, "documents"), per_language=50)
    texts = [None, "", "123 !?", "\n", "a", "the " * 200_000]
    rows = spark.createDataFrame([(t, "x") for t in texts], "text string, score string")
    got = language_id.with_language(rows, model).collect()
    assert [r.lang_pred == "und" for r in got] == [True] * 4 + [False] * 2
    assert language_id.with_language(rows.limit(0), model).count() == 0
    assert language_id.learn_languages(read_table(spark, sf001, "documents").limit(0)) is None


def test_language_of_long_texts(spark, sf001):
    documents = read_table(spark, sf001, "documents")
    model = language_id.learn_languages(documents)
    whole = documents.where("lang is not null and text is not null").groupBy("lang").agg(F.array_join(F.collect_list("text"), "\n").alias("text"))
    texts = {r.lang: (r.text * (1 + 200_000 // len(r.text)))[:200_000] for r in whole.collect()}
    names, scores = model.score(texts.values())
    assert names == list(texts) and len(set(scores)) == len(scores) and min(scores) > 0.5
    letters = "".join(map(chr, np.random.default_rng(1).integers(0x4E00, 0x9FA5, 200_000)))
    assert model.score([letters])[1][0] < min(scores) / 2


def test_quality_of_held_out_documents(spark, sf001):
    scored = quality.quality_report(spark, sf001)
    assert scored.count() == read_table(spark, sf001, "documents").count()
    tested = scored.join(read_table(spark, sf001, "labels"), "doc_id").where("held_out").collect()
    right = sum(r.predicted == r.quality for r in tested)
    assert len(tested) > 50 and right / len(tested) > 0.93


def test_quality_keeps_the_share_of_labels_in_a_sample(spark):
    documents = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("the same words").alias("text"))
    labels = documents.select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))
    for at_most in (1500, 6000):
        trees = quality.learn_quality(documents, labels, at_most)
        assert abs(quality.with_quality(documents, trees).first().score - 0.8) < 0.04
    assert sample_in_proportion(labels.union(labels), "quality", 1500).distinct().count() == 1500


def test_quality_of_odd_texts(spark):
    texts = ["plain words in a line", "word " * 40, None, "", " ", "퟿🙂", "x" * 300_000]
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 9)], "doc_id long, text string")
    labels = documents.select("doc_id", (F.col("doc_id") % 7 != 1).cast("int").alias("quality"))
    trees = quality.learn_quality(documents, labels)
    got = {r.text: r.score for r in quality.with_quality(documents, trees).collect()}
    assert got["word " * 40] < got["plain words in a line"]
    assert got[None] == got[""] and all(0 <= s <= 1 for s in got.values())
    assert quality.with_quality(documents, quality.learn_quality(documents, labels.limit(0))).first().score == 0.5
