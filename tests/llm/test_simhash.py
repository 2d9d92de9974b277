"""SimHash groups against comparing every two fingerprints."""

from __future__ import annotations

import itertools
import random
import re

from xxhash import xxh64_intdigest

from starmart.llm import simhash
from starmart.llm.simhash import covering_masks, fingerprint, near_links, simhash_duplicates


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(len(words) - 3, 1))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(marks):
    """The smallest position that each fingerprint reaches over pairs within four bits."""
    label = list(range(len(marks)))
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(range(len(marks)), 2):
            if label[a] != label[b] and (marks[a] ^ marks[b]).bit_count() <= 4:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_fingerprints():
    for text in (None, "", " \n", "One", "one two THREE", "É a b\tc d  e f", "x " * 1000):
        assert fingerprint(None if text is None else text.encode()) == plain_fingerprint(text)


def test_every_pair_within_the_radius_shares_a_bucket():
    for base in (0, covering_masks(0)[5], covering_masks(covering_masks(0)[5])[9]):
        free = [place for place in range(64) if not base >> place & 1]
        masks = covering_masks(base)
        for places in itertools.islice(itertools.combinations(free, 4), 0, None, 11):
            differ = sum(1 << place for place in places)
            assert any(differ & mask == 0 for mask in masks)


def test_groups_equal_comparing_all_pairs(spark):
    draw, rows = random.Random(3), []
    base = [draw.choice("abcdefghij") * draw.randint(1, 5) for _ in range(600)]
    for i in range(120):
        copy = list(base[:draw.choice([300, 600])])
        for at in draw.sample(range(len(copy)), draw.randint(0, 6)):
            copy[at] = f"changed{i}x{at}"
        rows.append(" ".join(copy))
    rows += [rows[0], rows[1], None, "", "word", "WORD", " word "]
    label = groups([plain_fingerprint(t) for t in rows])
    docs = spark.createDataFrame([(i, t, "f", 1) for i, t in enumerate(rows)],
                                 "doc_id long, text string, fingerprint string, component int")
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash_duplicates(docs).collect()}
    assert got == {i: (plain_fingerprint(t), label[i]) for i, t in enumerate(rows)}
    assert len(set(label)) > 5
    assert simhash_duplicates(docs.limit(0)).collect() == []


def test_rows_without_an_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "same text"), (7, "same text"), (7, "same text"), (None, "alone here")],
                                 "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.component_id)) for r in simhash_duplicates(docs).collect())
    assert got == [("7", "7"), ("7", "7"), ("None", "7"), ("None", "None")]


def test_crowded_buckets_are_divided_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 256)
    hidden = [place for place in range(64) if not covering_masks(0)[0] >> place & 1]
    near = [sum(1 << place for place in places) for places in itertools.combinations(hidden, 2)]
    marks = near + [mark ^ sum(1 << place for place in hidden[:12]) for mark in near[:200]]
    marks = sorted(set(marks))
    assert len(marks) > 2 * 256
    links = [(r.a, r.b) for r in near_links(spark.createDataFrame([(m - (m >> 63 << 64),) for m in marks],
                                                                  "fingerprint long")).collect()]
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 4 for a, b in links)
    parent = {m - (m >> 63 << 64): m - (m >> 63 << 64) for m in marks}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in links:
        parent[root(a)] = root(b)
    near = itertools.combinations(parent, 2)
    assert all(root(a) == root(b) for a, b in near if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
