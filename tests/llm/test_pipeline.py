"""The corpus pipeline over the documents tables."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, clean = docs.columns, " ".join(random.Random(1).choices("abcdefgh", k=40))
    docs = docs.unionByName(spark.createDataFrame([(10**9, clean, "en", "own", 79), (None, None, None, None, None)], docs.schema))
    for _, stage in corpus_pipeline.STAGES:
        assert docs.where(f"doc_id = {10**9}").count() == 1 and docs.columns == columns
        docs = spark.createDataFrame(stage(spark, docs, folder).toPandas()) if stage is corpus_pipeline.mix else stage(spark, docs, folder).checkpoint()
    assert docs.where(f"doc_id = {10**9}").count() >= 1


def test_texts_in_no_known_language_are_dropped(spark, make_docs):
    known = [" ".join(random.Random(k).choices("the of and thing with water".split(), k=30)) for k in range(20)]
    docs = make_docs([*known, "THE!!", "これは日本語の文章です", "123", None])
    docs = docs.withColumn("lang", F.when(F.col("doc_id") < 20, F.col("lang")))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == list(range(21))


def test_every_row_of_the_mixture_has_its_cleaned_text(spark, scratch):
    notice = "This notice stands at the top of very many pages"
    rows = [(k, f"{notice}\n{' '.join(f'w{k}x{j}' for j in range(30))}", "en", f"s{k % 3}", 1) for k in range(30)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in found} == set(range(30))
    assert all(r.text == (rows[r.doc_id][1] if r.doc_id == 29 else rows[r.doc_id][1].split("\n")[1]) for r in found)


def test_near_copies_from_a_similarity_of_four_fifths_on_are_dropped(spark, make_docs):
    rows = []
    for g in range(60):  # 5-word shingles: 181 of 221 in common
        words = [f"w{g}x{k}" for k in range(205)]
        rows += [" ".join(words), " ".join([*words[:185], *(f"new{k}" for k in range(20))])]
    kept = corpus_pipeline.keep_one_of_each_group(spark, make_docs(rows), "")
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == list(range(0, 120, 2))
