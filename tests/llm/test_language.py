"""Language identification on held-out documents of the tables, and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from earnedflow.llm.language import document_languages, languages_of


def test_held_out_accuracy(spark, medium_dir):
    truth = spark.read.parquet(f"{medium_dir}/documents.parquet").filter(F.length("text") > 100).select("doc_id", "lang")
    got = document_languages(spark, medium_dir).filter("held_out").join(truth, "doc_id")
    right, n = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert n > 200 and right > 0.97


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en", 1), (2, "der hund und die katze", "de", 1), (3, None, "en", 1), (4, "12 — 3!", "de", 1),
            *[(i, "der hund und die katze", "de", 1) for i in (20, 21, 22)], (None, "the dog and the cat", None, 1), (6, "", None, 1), (7, "und die katze", None, 1)]
    schema = "doc_id long, text string, lang string, score int"
    got = {r.doc_id: (r.lang_pred, 0 <= r.score <= 1) for r in languages_of(spark.createDataFrame(rows, schema)).collect()}
    assert {i: got[i] for i in got if i not in (20, 21, 22)} == {
        1: ("en", True), 2: ("de", True), 3: ("und", True), 4: ("und", True), None: ("en", True), 6: ("und", True),
        7: ("de", True)}
    assert languages_of(spark.createDataFrame([], schema)).count() == 0
