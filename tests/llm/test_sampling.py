"""Samples of labelled ids on small invented tables."""

from pyspark.sql import functions as F

from armada.llm.sampling import sample_of_ids, sampled_texts


def test_sample_takes_the_first_ids_by_hash_of_each_label(spark):
    frequent = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 5 == 0, "b").otherwise("a").alias("lang"))
    hot = spark.range(3000).select(F.lit(7).cast("long").alias("doc_id"), F.lit("a").alias("lang"))
    odd = spark.createDataFrame([(None, "a"), (9001, None), (9002, "rare")], "doc_id long, lang string")
    rows = frequent.unionByName(hot).unionByName(odd)
    got = {}
    for doc_id, lang in sample_of_ids(rows, "lang", 20, 1000).collect():
        got.setdefault(lang, set()).add(doc_id)
    hashed = frequent.select("lang", F.xxhash64(F.lit(29), "doc_id").alias("order"), "doc_id").collect()
    want = {lang: {r.doc_id for r in sorted((r for r in hashed if r.lang == lang), key=lambda r: r.order)[:20]} for lang in "ab"}
    assert got == want | {"rare": {9002}}
    assert sample_of_ids(rows, "lang", 20, 2).count() == 2
    assert sample_of_ids(rows.limit(0), "lang", 20, 2).count() == 0


def test_one_text_for_each_sampled_id(spark):
    documents = spark.createDataFrame([(1, "b"), (1, "a"), (1, None), (2, None), (3, "c")], "doc_id long, text string")
    sample = spark.createDataFrame([(1, "x"), (2, "y")], "doc_id long, lang string")
    assert sorted(map(tuple, sampled_texts(documents, sample).select("doc_id", "lang", "text").collect())) == [(1, "x", "a"), (2, "y", None)]
