"""Stages of the corpus pipeline on rows without ids, languages or with repeated ids."""

from __future__ import annotations

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string"


def test_texts_stay_when_no_language_is_named(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 ...", None), (3, None, None)], SCHEMA)
    assert [r.doc_id for r in pipeline.known_language(spark, docs, "").collect()] == [1]


def test_copies_are_dropped_by_row(spark):
    words = [f"word{i}" for i in range(100)]
    near = " ".join([*words[:-1], "end"])
    rows = [(None, "same text"), (None, "same  text"), (None, "alone"), (2, "twice"), (2, "twice"), (3, "first copy"),
            (4, "first copy"), (4, "only here"), (5, " ".join(words)), (None, near), (6, near + " more"), (6, "kept too")]
    docs = spark.createDataFrame([(*r, "en") for r in rows], SCHEMA)
    exact = pipeline.without_copies(spark, docs, "")
    got = sorted((r.doc_id or 0, r.text) for r in exact.collect())
    assert got == sorted((i or 0, t) for i, t in [rows[1], rows[2], rows[3], rows[5], *rows[7:]])
    got = sorted((r.doc_id or 0, r.text) for r in pipeline.without_near_copies(spark, exact, "").collect())
    assert got == sorted((i or 0, t) for i, t in [rows[1], rows[2], rows[3], rows[5], rows[7], rows[8], rows[11]])


def test_columns_named_like_added_ones_stay(spark):
    docs = spark.createDataFrame([(i, f"words of text {i} and {i * i}", "en", f"k{i}", 0.5 * i, "own") for i in range(6)],
                                 SCHEMA + ", row_key string, score double, lang_pred string")
    kept = docs
    for stage in (pipeline.known_language, pipeline.without_copies, pipeline.without_near_copies):
        kept = stage(spark, kept, "")
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.collect()))
