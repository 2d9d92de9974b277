"""Exact and near duplicates, repeated lines and components against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from starmart.llm.components import connected_components
from starmart.llm.exact_dedup import exact_duplicates
from starmart.llm.fuzzy_lines import drop_repeated_lines
from starmart.llm.near_dedup import joining_links, near_duplicates, shingle_set, sketch
from starmart.llm.shared import rows_with_keys, rows_without_keys, split_by_keys

SCHEMA = "doc_id long, text string, keep_id string, run int, component string"


def table(spark, texts):
    """Documents with further columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "x", i, None) for i, t in texts], SCHEMA)


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(words)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies in a chain and in a large group, odd ones."""
    base, rows = prose(1, 200), []
    for i in range(60):
        copy = list(base)
        for at in random.Random(i).sample(range(200), 3):
            copy[at] = f"changed{i}x{at}"
        rows.append(" ".join(copy))
    rows += [" ".join(prose(100 + i, 50)) for i in range(20)]
    rows += [rows[70].replace(" ", "\n\t"), rows[71] + " ", "A b  C", "a B c", "ab c", "", " \n", None, None,
             "one two three four", "one two three four five", "é" * 5000, " ".join(prose(7, 20_000))]
    return list(enumerate(rows, start=3))


def test_exact_duplicates(spark, texts):
    groups = {}
    for i, text in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    want = {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest())
            for k, g in groups.items() for _, i in g}
    got = [tuple(r) for r in exact_duplicates(table(spark, texts).repartition(20)).collect()]
    assert len(got) == len(texts) and set(got) == want


def test_near_duplicates(spark, texts):
    def shingles(text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if w]
        return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()

    sets, label = {i: shingles(t) for i, t in texts}, {i: i for i, _ in texts}
    for _ in range(len(texts)):
        before = dict(label)
        for a, sa in sets.items():
            for b, sb in sets.items():
                if sa and 100 * len(sa & sb) >= 75 * len(sa | sb):
                    label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(table(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), label[i], label[i] == i) for i, _ in texts}


def test_independently_edited_copies_join_their_original(spark):
    base, rows = prose(11, 1000), []
    for i in range(300):
        copy = list(base)
        for at in random.Random(i).sample(range(1000), 22):
            copy[at] = f"changed{i}x{at}"
        rows.append((i, " ".join(copy)))
    got = near_duplicates(table(spark, [*rows, (300, " ".join(base))])).collect()
    assert {r.component_id for r in got} == {0} and len(got) == 301


def test_links_that_join_groups_in_a_crowd_near_the_limit():
    """Made-up documents that share a passage, with as many words of their own as leave them near the limit."""
    draw, passage = random.Random(5), prose(21, 300)
    sets = [shingle_set(" ".join(passage + prose(500 + i, draw.randint(35, 80)))) for i in range(120)]
    before = np.array([i // 2 for i in range(120)])
    want, got = before.copy(), before.copy()
    for a in range(120):
        for b in range(a):
            shared = len(np.intersect1d(sets[a], sets[b]))
            if 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                want[want == want[a]] = want[b]
    links = joining_links(sets, before)
    for a, b in links:
        assert got[a] != got[b]
        got[got == got[a]] = got[b]
    assert len(set(want)) > 1 and len(links) == 60 - len(set(want))
    assert len(set(zip(want.tolist(), got.tolist()))) == len(set(want)) == len(set(got))


def test_an_id_repeated_with_an_empty_text(spark):
    text = prose(31, 100)
    rows = [(1, " ".join(text)), (1, None), (2, " ".join(text[:-4])), (2, ""), (3, " ".join(text[5:]))]
    got = near_duplicates(table(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in got if r.n_shingles} == {1: 1, 2: 1, 3: 1} and len(got) == 5


def test_sketch_estimates_similarity():
    words = prose(3, 3000)
    a, b = (shingle_set(" ".join(w)) for w in (words[:2600], words[400:]))
    true = len(set(a) & set(b)) / len(set(a) | set(b))
    assert abs((sketch(a) == sketch(b)).mean() - true) < 0.15


def test_rows_split_by_keys_before_any_shuffle(spark):
    rows = spark.range(3000).selectExpr("nullif(id, 5) as id", "repeat('wide', 20) as text")
    keys = spark.range(0, 4000, 9).union(spark.range(0, 90, 9))
    maybe, others = split_by_keys(rows, keys, "id")
    assert maybe.count() + others.count() == 3000 and others.count() > 2300
    assert "hashpartitioning(id" not in others._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.id for r in rows_with_keys(rows, keys, "id").collect()) == list(range(0, 3000, 9))
    left = [r.id for r in rows_without_keys(rows, keys, "id").collect()]
    assert left.count(None) == 1 and {i for i in left if i} == {i for i in range(3000) if i % 9 and i != 5}
    assert rows_without_keys(rows, keys.limit(0), "id").count() == 3000


def test_repeated_lines(spark):
    line = " ".join(prose(9, 30))
    near = line.rsplit(" ", 1)[0] + " end"
    rows = [(1, f"{line}\n\nfirst of its kind"), (2, f"something else here\r\n{near}\n"), (3, line), (4, None), (5, ""),
            (6, "something else here")]
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in drop_repeated_lines(table(spark, rows)).collect()}
    assert got == {1: (3, 0, rows[0][1]), 2: (3, 1, "something else here\r\n"), 3: (1, 1, ""), 4: (0, 0, None),
                   5: (1, 0, ""), 6: (1, 1, "")}


def test_lines_that_only_begin_alike_stay(spark):
    thai = "ภาษาไทยเขียนติดกัน"
    rows = [(1, "https://one.example/first/page"), (2, "https://two.example/other/text"), (3, "Andththwhes."),
            (4, "Andththwhwh."), (5, thai + "โดยไม่มีช่องว่างระหว่างคำ"), (6, thai + "และอ่านจากซ้ายไปขวาเสมอ"), (7, "short"),
            (8, "shore"), (9, "short")]
    got = {r.doc_id: r.text for r in drop_repeated_lines(table(spark, rows)).collect()}
    assert got == dict(rows) | {9: ""}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 95), (95, 91), (7, 7)], "a long, b long")
    got = {(r.node, r.component) for r in connected_components(links).collect()}
    assert got == {(i, 0) for i in range(1, 41)} | {(91, 90), (95, 90)}


def test_empty_tables(spark):
    empty = table(spark, [])
    for operator in (exact_duplicates, near_duplicates, drop_repeated_lines):
        assert operator(empty).collect() == []
