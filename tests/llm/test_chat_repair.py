"""Repaired conversations against trying every sequence of edits."""

from __future__ import annotations

import hashlib
import random
import re

from starmart.llm import chat_repair
from starmart.llm.chat_repair import repair_conversations, summarise_repairs

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, place string, edit int"


def cheapest(messages):
    """Cost, letters and ``role:text`` lines of the best of all edits, found by listing them."""
    ways, seen = {("", ""): (0, [])}, set()

    def insert(ways):
        more = {(letters + "I", roles + new): (cost + 3, left + [{"u": "user:", "a": "assistant:"}[new]])
                for (letters, roles), (cost, left) in ways.items() for new in "ua"}
        return {**more, **ways}

    for role, text in messages:
        gone = not text.strip() or (role, text) in seen
        cut = 3 * (text.rstrip()[-1:] not in (".", "!", "?"))
        seen.add((role, text))
        found = {}
        for (letters, roles), (cost, left) in insert(ways).items():
            found[letters + "D", roles] = cost + 4, left
            if not gone:
                found[letters + "K", roles + role[:1]] = cost + cut, left + [f"{role}:{text}"]
                for new in ("user", "assistant"):
                    found[letters + "R", roles + new[0]] = cost + 3 + cut, left + [f"{new}:{text}"]
        ways = {k: v for k, v in found.items() if any(SOUND.fullmatch(k[1] + end) for end in ("", "a", "ua"))}
    sound = [(cost, letters, left) for (letters, roles), (cost, left) in insert(insert(ways)).items()
             if SOUND.fullmatch(roles)]
    return min(sound)


def made_up_chats(count: int, longest: int):
    """Made-up conversations with blank, repeated, cut and misplaced messages."""
    draw = random.Random(8)
    return {conv: [(turn, draw.choice(["system", "user", "user", "assistant", "assistant", "tool"]),
                    draw.choice(["Yes.", "No!", "Why?", "because", " ", f"Number {turn}.", f"Then {turn}"]))
                   for turn in range(draw.randint(1, longest))] for conv in range(count)}


def check(spark, chats):
    rows = [(conv, turn, role, text, "x", 1) for conv, chat in chats.items() for turn, role, text in chat]
    got = {r.conv_id: r for r in summarise_repairs(repair_conversations(
        spark.createDataFrame(random.Random(1).sample(rows, len(rows)), SCHEMA))).collect()}
    assert set(got) == set(chats)
    for conv, chat in chats.items():
        cost, letters, left = cheapest([m[1:] for m in chat])
        assert (got[conv].cost, got[conv].audit) == (cost, letters), chat
        assert got[conv].repaired_sha256 == hashlib.sha256("\n".join(left).encode()).hexdigest()


def test_edits_equal_the_best_of_all(spark):
    check(spark, made_up_chats(150, 5))


def test_conversations_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(chat_repair, "BLOCK_ROWS_BITS", 1)
    check(spark, made_up_chats(60, 5))


def test_counts_nulls_and_repeated_rows(spark):
    rows = [(1, 0, "user", "Hi."), (1, 3, "user", "Hi."), (1, 3, "assistant", "Hello"), (None, None, None, None),
            (None, None, None, "Who?"), (2, None, "user", None), (3, 5, "user", "A."), (3, 5, "user", "A."), (3, 9, "user", "A.")]
    chats = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    got = {r.conv_id: tuple(r)[1:8] for r in summarise_repairs(repair_conversations(chats)).collect()}
    assert got[1] == (2, 0, 1, 1, 0, 7, "KKD")
    assert got[2] == (0, 1, 0, 0, 0, 4, "D")
    assert got[3] == (3, 0, 2, 0, 2, 11, "KDDI")
    assert got[None][:5] == (0, 1, 0, 0, 1)
    assert summarise_repairs(repair_conversations(chats.limit(0))).collect() == []
