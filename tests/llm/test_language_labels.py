"""Given language labels are checked against the texts."""

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm.language_id import correct_languages, fit_languages, fit_svm, held_out, identify_languages, language_id_job


def test_wrong_labels_are_corrected_and_right_ones_stay(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("length(text) > 200")
    # Made up for the test: one label in 25 names another language of the table.
    langs = sorted(r["lang"] for r in docs.where("lang is not null").select("lang").distinct().collect())
    following = F.create_map(*(F.lit(x) for i, lang in enumerate(langs) for x in (lang, langs[(i + 1) % len(langs)])))
    spoilt = F.crc32(F.concat(F.lit("x"), F.col("doc_id"))) % 25 == 0
    given = docs.withColumn("lang", F.when(spoilt, following[F.col("lang")]).otherwise(F.col("lang")))
    both = correct_languages(given).select("doc_id", F.col("lang").alias("found")).join(docs, "doc_id")
    clean, wrong = both.where(~spoilt), both.where(spoilt)
    assert clean.where("found = lang").count() >= 0.995 * clean.count()
    assert wrong.where("found = lang").count() >= 0.8 * wrong.count() > 10


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("lang IS NOT NULL AND length(text) > 50").select("doc_id", "lang")
    judged = language_id_job(spark, folder).join(docs, "doc_id").where("held_out")
    assert judged.where("lang_pred = lang").count() >= 0.99 * judged.count() > 100


def test_neighbours_do_not_matter(spark, data_root):
    model = fit_languages(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where(~held_out(F.col("doc_id"))))
    texts = ["the end", "é", "", None, "12 %", "x", "ein Wort und noch eines", "ß"]
    find = lambda some: [(r.lang_pred, round(r.score, 9)) for r in identify_languages(spark.createDataFrame([(t,) for t in some], "text string").coalesce(1), model).collect()]
    together = find(texts)
    assert together == [find([t])[0] for t in texts]
    assert [lang == "und" for lang, _ in together] == [False, False, True, True, True, False, False, False]


def test_columns_named_like_new_ones_stay(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").withColumns({"score": F.col("doc_id") * 2, "lang_pred": F.lit("own")})
    found = correct_languages(docs)
    assert found.columns == docs.columns and found.count() > 0
    assert found.where("score != doc_id * 2 OR lang_pred != 'own'").isEmpty()


def test_fitting_keeps_one_table_of_features():
    rng = np.random.default_rng(1)
    side = np.repeat([1, -1], 200)
    x = np.hstack([rng.normal(size=(400, 2000)) + side[:, None], np.ones((400, 1))])
    tracemalloc.start()
    weights = fit_svm(x, side)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (np.sign(x @ weights) == side).all() and peak < x.nbytes / 2


def test_single_precision_features_give_the_same_machine():
    rng = np.random.default_rng(2)
    side = np.repeat([1, -1], 50)
    x = np.hstack([rng.random((100, 300)) + side[:, None] / 9, np.ones((100, 1))]).astype(np.float32)
    assert (fit_svm(x, side) == fit_svm(x.astype(np.float64), side)).all()
