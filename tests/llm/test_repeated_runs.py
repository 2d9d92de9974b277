"""Repeated passages against a search over every period."""

from __future__ import annotations

import random

from starmart.llm.repeated_runs import collapse, find_runs, repeated_runs


def every_run(words):
    """All maximal stretches of each period, the smallest period first."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(12, 2 * period):
                found.setdefault((at, length), period)
            at = max(end, at + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(seed: int) -> list[bytes]:
    """Few or many different words, often with a passage that loops, sometimes broken by a change."""
    draw = random.Random(seed)
    words = [b"%d" % draw.randrange(draw.choice([1, 2, 3, 40])) for _ in range(draw.randint(0, 150))]
    if words and draw.random() < 0.7:
        at = draw.randrange(len(words))
        period = 1 + (len(words) - at) // draw.randint(2, 9)
        words = [words[i] if i < at else words[at + (i - at) % period] for i in range(len(words))]
        if draw.random() < 0.4:
            words[draw.randrange(len(words))] = b"changed"
    return words


def test_runs_equal_a_search_over_every_period():
    for seed in range(1500):
        words = made_up_words(seed)
        assert find_runs(words) == every_run(words), words


def test_long_repetitive_texts():
    assert find_runs([b"a"] * 50_000) == [(0, 50_000, 1)]
    assert find_runs([b"%d" % (i % 7000) for i in range(50_000)]) == [(0, 50_000, 7000)]


def test_texts_with_odd_rows(spark):
    song = "never gonna\tgive you up " * 4
    rows = [(1, "Oh " + song, "x", None), (1, "Oh " + song, "x", None), (2, None, None, None), (None, " \n", "y", None),
            (3, "a b " * 12, None, None), (4, "no repeats here", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, words string")
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in repeated_runs(docs).collect()), key=str)
    loop = (1, [(1, 20, 5)], "Oh never gonna give you up")
    assert got == sorted([loop, loop, (2, [], ""), (None, [], ""), (3, [(0, 12, 1)], "a b"), (4, [], "no repeats here")],
                         key=str)
    assert repeated_runs(docs.limit(0)).collect() == []


def test_collapse_keeps_words_before_and_after():
    words = b"x 1 2 3 1 2 3 1 2 3 1 2 3 y".split()
    assert b" ".join(collapse(words, find_runs(words))) == b"x 1 2 3 y"
