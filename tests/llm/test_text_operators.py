"""Web archives, language identification, benchmark copies and secrets."""

from __future__ import annotations

import hashlib
import os
import random

from pyspark.sql import functions as F

from starmart.llm.decontaminate import contaminated
from starmart.llm.language_id import fit_language_model, identify_language, labelled_sample
from starmart.llm.secrets import candidates, find_secrets
from starmart.llm.warc import read_index, read_records, write_archives


def test_archive_round_trip(spark, tmp_out):
    rows = [(1, "http://a/ b\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (4, "http://d", ""),
            (5, "http://e", "WARC/1.1\r\n\r\n" * 50_000), (6, "http://f", "<p>é</p>"), (7, "http://g", "alone")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, stored string")
    path = f"{tmp_out}/web"
    write_archives(pages.repartition(3), path)
    got = {r.id: r for r in read_records(read_index(spark, path), path).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 6), 2: ("revisit", 6), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None),
        6: ("response", None), 7: ("response", None)}
    for i, _, html in rows:
        assert got[i].payload_bytes == len((html or "").encode())
        assert got[i].payload is None or got[i].payload.decode() == (html or "")
    some = read_records(read_index(spark, path).where("url = 'http://g'"), path).collect()
    assert [r.payload.decode() for r in some] == ["alone"]
    write_archives(pages.where("false"), f"{tmp_out}/none")
    assert read_records(read_index(spark, f"{tmp_out}/none"), f"{tmp_out}/none").collect() == []


def test_language_identification(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    held_out = F.col("doc_id") % 3 == 0
    model = fit_language_model(docs.where(~held_out))
    found = identify_language(docs.where(held_out), model)
    assert found.where("lang_pred = lang").count() > 0.97 * found.count()
    odd = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, "12 ...", "a"), (4, "the word", "a")],
                                "doc_id long, text string, score string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(odd, model).collect()}
    assert all(got[i] == ("und", 0.0) for i in (1, 2, 3)) and got[4][0] in model.languages
    nothing = fit_language_model(docs.where("false"))
    assert {r.lang_pred for r in identify_language(odd, nothing).collect()} == {"und"}


def test_benchmark_copies(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(400)]

    def text(n):
        return " ".join(draw.choices(words, k=n))

    items = [(i, text(30)) for i in range(5)] + [(8, None), (9, "too short")]
    edited = items[1][1].split()
    edited[4], edited[12:13], edited[20] = "new", [], "other"
    docs = [(1, f"{text(300)} {items[0][1].upper()}! {text(50)}"), (2, f"{text(40)} {' '.join(edited)}"), (3, text(5000)),
            (4, None), (5, ""), (6, "too short"), (7, f"{items[2][1]} {text(100)} {items[3][1]}")]
    found = contaminated(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item int"),
                         spark.createDataFrame(items, "item_id long, text string"))
    rows = {(r.doc_id, r.item_id): r for r in found.collect()}
    assert set(rows) == {(1, 0), (2, 1), (7, 2), (7, 3)}
    assert rows[1, 0].score == 1 and (rows[1, 0].first_word, rows[1, 0].end_word) == (300, 330)
    none = spark.createDataFrame([], "item_id long, text string")
    assert contaminated(found.select("doc_id", F.lit("x").alias("text")), none).collect() == []


def test_copies_of_an_edited_item_are_found_however_many(spark):
    item = [f"word{i}" for i in range(40)]
    edited = [f"new{i}" if i in (5, 14, 23, 32) else word for i, word in enumerate(item)]
    part = [*item[:4], "other", "end"]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(item[:4] + list("abcd")))],
                                  "item_id long, text string")
    for copies in (20, 21, 1000):
        docs = spark.createDataFrame([(i, " ".join([f"start{i}", *edited])) for i in range(copies)]
                                     + [(copies + i, " ".join(part)) for i in range(copies)], "doc_id long, text string")
        found = {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()}
        assert found == {(i, k) for i in range(copies) for k in (1, 2)} | {(copies + i, 2) for i in range(copies)}


def test_item_names_need_no_python_worker(spark):
    texts = spark.range(3).select(F.col("id").alias("doc_id"), F.lit(" ".join("abcdefghijkl")).alias("text"))
    found = contaminated(texts, texts.withColumnRenamed("doc_id", "item_id"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, k) for i in range(3) for k in range(3)}
    assert "ExistingRDD" not in found._jdf.queryExecution().sparkPlan().toString()


def test_short_unspaced_and_regularly_edited_items_are_found(spark):
    long = [f"word{i}" for i in range(150)]
    replaced = [f"new{i}" if i % 3 == 2 else word for i, word in enumerate(long)]
    shortened = [word for i, word in enumerate(long) if i % 3 != 2]
    widened = [word for i, own in enumerate(long) for word in ([own, f"new{i}"] if i % 2 else [own])]
    short, sentence = "What is the capital city of France?", "東京は日本の首都であり、世界最大の都市の一つです。"
    items = [(1, " ".join(long)), (2, short), (3, sentence), (4, "What is the")]
    texts = [" ".join(replaced), " ".join(shortened), " ".join(widened), f"Tell me: {short.lower()} Paris",
             "What is the capital town of France?", f"昔々。{sentence}そして", "東京は大きい都市です。"]
    found = contaminated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                         spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 1), (1, 1), (2, 1), (3, 2), (5, 3)}


def test_secrets(spark):
    """All keys and labelled findings are made up for this test."""

    def code(i):
        return hashlib.sha1(str(i).encode()).hexdigest()

    labelled = spark.createDataFrame(
        [(code(i), "the token = \"", "src", True) for i in range(60)]
        + [(code(i), "as of commit ", "src", False) for i in range(60, 120)]
        + [(f"{i:016d}", "call ", None, False) for i in range(60)] + [(None, None, None, None)],
        "candidate string, before string, path string, is_secret boolean")
    docs = spark.createDataFrame(
        [(1, f"set token = \"{code(500)}\" here", "a"), (2, f"fixed in commit {code(501)}", "a"), (3, None, "a"),
         (4, "", None), (5, "x " * 60_000 + f"token = \"{code(502)}\"", None), (6, "internationalisations", "a")],
        "doc_id long, text string, source string")
    got = {(r.doc_id, r.start, r.secret_sha256) for r in find_secrets(docs, labelled).collect()}

    def sha(i):
        return hashlib.sha256(code(i).encode()).hexdigest()

    assert got == {(1, 14, sha(500)), (5, 120_010, sha(502))}


def test_secrets_at_every_place(spark):
    """All keys and labelled findings are made up for this test."""
    code, letters = hashlib.sha1(b"1").hexdigest(), "QWHZKXJVBNMPLRTD"
    text = f"é commit {code} then token = \"{code}\" and password = {letters}"
    docs = spark.createDataFrame([(1, text, None), (2, code, "a"), (3, "short", "a")],
                                 "doc_id long, text string, source string")
    got = {(r.id, r.candidate, r.start, r.before) for r in candidates(docs, "doc_id", "text", "source").collect()}
    places = [(code, text.index(code)), (code, text.rindex(code)), (letters, text.index(letters))]
    assert got == {(1, c, at + 1, text[max(at - 40, 0):at]) for c, at in places} | {(2, code, 1, "")}
    labelled = spark.createDataFrame(
        [(hashlib.sha1(str(i).encode()).hexdigest(), before, None, secret) for i in range(60)
         for before, secret in (("the token = \"", True), ("as of commit ", False))],
        "candidate string, before string, path string, is_secret boolean")
    assert (1, places[1][1] + 1) in {(r.doc_id, r.start) for r in find_secrets(docs, labelled).collect()}


def test_candidates_after_a_name_and_findings_of_one_kind(spark):
    """The keys are made up for this test."""
    value = hashlib.sha1(b"made up").hexdigest()
    docs = spark.createDataFrame([(1, f"API_TOKEN={value}", "a"), (2, f"A_RATHER_LONG_NAME={value}==", "a")],
                                 "doc_id long, text string, source string")
    found = {(r.id, r.candidate, r.before) for r in candidates(docs, "doc_id", "text", "source").collect()}
    assert {(1, value, "API_TOKEN="), (2, f"{value}==", "A_RATHER_LONG_NAME=")} <= found
    for labels in ([], [(value, "token ", "src", True)]):
        labelled = spark.createDataFrame(labels, "candidate string, before string, path string, is_secret boolean")
        assert {r.doc_id for r in find_secrets(docs, labelled).collect()} == {1, 2}
        assert find_secrets(docs.limit(0), labelled).collect() == []


def test_repeated_texts_count_once_in_training(spark):
    docs = spark.range(5000).selectExpr("'one text many times over' AS text", "'en' AS lang").union(
        spark.createDataFrame([("ein anderer Text", "de")], "text string, lang string"))
    assert labelled_sample(docs, "text", "lang", 100_000).count() == 2
