"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system message followed by pairs
of a user and an assistant message.  Messages can be kept, given another role or
deleted, and empty ones inserted; blank and repeated messages must go.

Where a conversation stands is one of four states: nothing yet, or a system,
user or assistant message last.  The cheapest edits follow by Hirschberg's
method: costs of reaching each state from the front and of going on from each
state to the end meet in the middle, the best crossing is chosen, and both
halves are solved alike, so no table of all messages and states is kept.  The
front costs also rank their edits by letter, which settles ties.

Conversations are cut into blocks of at most ``BLOCK_ROWS`` messages.  A block
is to its conversation what a message is to its block: a step with a cost
between every two states.  So the same method finds where each block begins and
ends, and all blocks are then solved in parallel, however long a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.llm.exact_dedup import WHITE_SPACE
from starmart.llm.shared import materialise
from starmart.operators.skew import join_groups

BLOCK_ROWS_BITS = 12
BLOCK_ROWS = 1 << BLOCK_ROWS_BITS

EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a message of a role, by the state before it.
FOLLOWS = {EMPTY: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: The role that an inserted or changed message takes in each state.
NEXT_ROLE = {EMPTY: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Messages to insert at the end of a conversation, by its last state.
MISSING_AT_END = {EMPTY: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

#: Per state before, the states after with the cost and a key that orders equally cheap edits.
Step = dict[int, dict[int, tuple[int, object]]]


@lru_cache(maxsize=None)
def message_step(role: str, fault: str) -> Step:
    """The cheapest edits of one message, given its role's first letter and its fault's."""
    step: Step = {}
    for before in FOLLOWS:
        ways = [(before, DELETE, "D")]
        if fault not in ("b", "d"):
            extra, filled = TRUNCATED * (fault == "t"), FOLLOWS[before][NEXT_ROLE[before]]
            for at, cost, edits in ((before, extra, ""), (filled, extra + INSERT, "I")):
                if role in FOLLOWS[at]:
                    ways.append((FOLLOWS[at][role], cost, edits + "K"))
                ways.append((FOLLOWS[at][NEXT_ROLE[at]], cost + RENAME, edits + "R"))
        step[before] = {}
        for after, *way in ways:
            step[before][after] = min(tuple(way), step[before].get(after, tuple(way)))
    return step


def from_front(steps: Sequence[Step], low: int, high: int, start: int) -> dict[int, tuple[int, int]]:
    """Cost of each state after steps ``low`` to ``high`` and the rank of its edits among the states'."""
    reached = {start: (0, 0)}
    for at in range(low, high):
        best: dict[int, tuple] = {}
        for before, (cost, rank) in reached.items():
            for after, (more, key) in steps[at][before].items():
                way = (cost + more, rank, key)
                if after not in best or way < best[after]:
                    best[after] = way
        order = sorted(best, key=lambda state: best[state][1:])
        reached = {state: (best[state][0], rank) for rank, state in enumerate(order)}
    return reached


def to_end(steps: Sequence[Step], low: int, high: int, end: int) -> dict[int, int]:
    """Cost of getting from each state before step ``low`` to ``end`` after step ``high``."""
    costs = {end: 0}
    for at in range(high - 1, low - 1, -1):
        costs = {before: min(more + costs[after] for after, (more, _) in ways.items() if after in costs)
                 for before, ways in steps[at].items() if not costs.keys().isdisjoint(ways)}
    return costs


def crossings(steps: Sequence[Step], low: int, high: int, start: int, end: int) -> list[int]:
    """The state after each step on the cheapest way from ``start`` to ``end``, the first by letter of equal ones."""
    if high - low == 1:
        return [end]
    middle = (low + high) // 2
    front, rest = from_front(steps, low, middle, start), to_end(steps, middle, high, end)
    state = min(front.keys() & rest.keys(), key=lambda s: (front[s][0] + rest[s], front[s][1]))
    return crossings(steps, low, middle, start, state) + crossings(steps, middle, high, state, end)


def last_state(steps: Sequence[Step]) -> int:
    """The state in which the cheapest sound conversation leaves off before messages are added at its end."""
    ends = from_front(steps, 0, len(steps), EMPTY)
    return min(ends, key=lambda s: (ends[s][0] + INSERT * len(MISSING_AT_END[s]), ends[s][1]))


def as_steps(kinds: str) -> list[Step]:
    """Steps of messages given as two letters each: role and fault."""
    return [message_step(kinds[i], kinds[i + 1]) for i in range(0, len(kinds), 2)]


@lru_cache(maxsize=4096)
def block_costs(kinds: str) -> list[dict[str, int]]:
    """Cost and rank of a whole block between every two states."""
    steps = as_steps(kinds)
    return [{"start": start, "end": end, "cost": cost, "rank": rank} for start in FOLLOWS
            for end, (cost, rank) in from_front(steps, 0, len(steps), start).items()]


@lru_cache(maxsize=4096)
def block_edits(kinds: str, start: int, end: int, closing: str) -> list[dict[str, str]]:
    """Per message of a block its edits' letters and the first letters of the resulting roles."""
    steps, found, state = as_steps(kinds), [], start
    for at, after in enumerate(crossings(steps, 0, len(steps), start, end)):
        edits, roles = steps[at][state][after][1], ""
        if at == len(steps) - 1:
            edits += closing
        for edit in edits:
            role = "-" if edit == "D" else kinds[2 * at] if edit == "K" else NEXT_ROLE[state]
            state = state if edit == "D" else FOLLOWS[state][role]
            roles += role
        found.append({"edits": edits, "roles": roles})
    return found


def costs_of_blocks(kinds: pd.Series) -> pd.Series:
    """``block_costs`` of every block."""
    return kinds.map(block_costs)


def ends_of_blocks(blocks: pd.Series) -> pd.Series:
    """Where each block of a conversation starts and ends, given the blocks in order with their costs."""
    def solve(parts: Sequence[dict]) -> list[dict]:
        steps = []
        for part in parts:
            step: Step = {state: {} for state in FOLLOWS}
            for c in part["costs"]:
                step[c["start"]][c["end"]] = (c["cost"], c["rank"])
            steps.append(step)
        ends = crossings(steps, 0, len(steps), EMPTY, last_state(steps))
        return [{"block": part["block"], "start": start, "end": end,
                 "closing": MISSING_AT_END[end] if nth == len(ends) else ""}
                for nth, (part, start, end) in enumerate(zip(parts, [EMPTY, *ends], ends), 1)]
    return blocks.map(solve)


def edits_of_blocks(kinds: pd.Series, starts: pd.Series, ends: pd.Series, closing: pd.Series) -> pd.Series:
    """``block_edits`` of every block."""
    return pd.Series([block_edits(*block) for block in zip(kinds, starts, ends, closing)])


def find_faults(chats: DataFrame) -> DataFrame:
    """Messages in order with their ``place`` and first ``fault``: b(lank), d(uplicate), t(runcated) or ``-``.

    Texts are left out; ``digest`` identifies a conversation's role and text.
    """
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    sorted_by = ["conv_id", "turn", "role", "digest"]
    seen = chats.select("conv_id", "turn", "role", "digest", F.when(end == "", "b").when(
        end.isin(".", "!", "?"), "-").otherwise("t").alias("fault"))
    ordered = materialise(seen.repartitionByRange(*sorted_by).sortWithinPartitions(*sorted_by)
                          .withColumn("place", F.monotonically_increasing_id()), "messages")
    repeated = ordered.where("fault <> 'b'").groupBy("digest").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first")
    return join_groups(ordered, repeated, ["digest"]).withColumn(
        "fault", F.when(F.col("place") > F.col("first"), "d").otherwise(F.col("fault"))).drop("first")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Find the cheapest edits that make every conversation sound.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; messages
    follow each other by turn, NULL first, those of one turn by role and then by
    a digest.  Keeping a
    message costs nothing, another role 3, deleting 4, inserting 3, and each
    truncated message that stays (its text does not end with ``.``, ``!`` or
    ``?``) 3 more.  Of equally cheap edits those whose letters sort first win.

    Returns one row per edit: ``conv_id``, ``place`` and ``step`` (their order),
    ``edit`` (K, R, D or I), ``cost``, ``turn``, ``said_by`` (the role before),
    ``fault``, ``role`` and ``text`` after the edit (NULL if deleted).  Inserted
    messages have no ``turn``, ``said_by`` or ``fault``.  NULL texts are blank,
    NULL roles unknown ones; rows without ``conv_id`` are one conversation.
    Other columns are ignored; no rows give no rows.
    """
    between = F.pandas_udf(costs_of_blocks, "array<struct<start:int,end:int,cost:long,rank:int>>")
    meet = F.pandas_udf(ends_of_blocks, "array<struct<block:long,start:int,end:int,closing:string>>")
    solve = F.pandas_udf(edits_of_blocks, "array<struct<edits:string,roles:string>>")

    chats = conversations.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "digest", F.unhex(F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256)))
    initial = F.substring("role", 1, 1)
    kind = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), F.col("fault"))
    blocks = find_faults(chats).groupBy("conv_id", F.shiftright("place", BLOCK_ROWS_BITS).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "turn", F.col("role").alias("said_by"), "digest", "fault",
                                             kind.alias("kind")))).alias("rows"))
    blocks = materialise(blocks.select("conv_id", F.col("rows")[0]["place"].alias("block"), "rows",
                                       F.array_join("rows.kind", "").alias("kinds")), "message-blocks")
    costs = blocks.select("conv_id", F.struct("block", between("kinds").alias("costs")).alias("part"))
    ends = costs.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts")).select(
        F.explode(meet("parts")).alias("part")).select("part.*")
    solved = blocks.join(ends, "block").select(
        "conv_id", F.explode(F.arrays_zip("rows", solve("kinds", "start", "end", "closing").alias("made"))))
    edits = solved.select("conv_id", "col.rows.*", "col.made.roles", F.posexplode(
        F.split("col.made.edits", "")).alias("step", "edit"))

    after = F.substring("roles", F.col("step") + 1, F.lit(1))
    own = F.col("edit") != "I"
    role = (F.when(F.col("edit") == "K", F.col("said_by")).when(F.col("edit") == "D", None)
            .when(after == "u", "user").otherwise("assistant"))
    cost = (F.when(F.col("edit") == "K", 0).when(F.col("edit") == "R", RENAME).when(F.col("edit") == "D", DELETE)
            .otherwise(INSERT) + F.when(F.col("edit").isin("K", "R") & (F.col("fault") == "t"), TRUNCATED).otherwise(0))
    edits = materialise(edits.select(
        "conv_id", "place", "step", "edit", cost.cast("long").alias("cost"),
        *[F.when(own, F.col(c)).alias(c) for c in ("turn", "said_by", "fault")], role.alias("role"), "digest"), "edits")
    stays = F.col("edit").isin("K", "R")
    texts = chats.select("digest", "text").dropDuplicates(["digest"])
    kept = edits.where(stays).join(texts, "digest").drop("digest")
    return kept.unionByName(edits.where(~stays).drop("digest").withColumn(
        "text", F.when(F.col("edit") == "I", "")))


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: its faults, costs, edits and a hash of what is left.

    Returns ``conv_id``; ``gaps`` (turns missing between the first and the last);
    ``blank``, ``duplicate`` and ``truncated`` messages; ``illegal`` (neighbours
    whose roles can't follow each other); ``cost``; ``audit`` (the edits'
    letters); and ``repaired_sha256`` of the repaired ``role:text`` lines.  The
    edits pass by in order and are hashed one at a time, so a task holds no
    conversation's texts.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    names = {"b": "blank", "d": "duplicate", "t": "truncated"}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                yield from batch.slice(at, 256).to_pylist()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report, digest, turn, said_by = None, None, None, None
        done: list[dict] = []

        def close() -> None:
            if report is not None:
                report["audit"] = "".join(report["audit"])
                done.append(report | {"repaired_sha256": digest.hexdigest()})

        for row in rows(batches):
            if report is None or row["conv_id"] != report["conv_id"]:
                close()
                if len(done) >= 1024:
                    yield pa.RecordBatch.from_pylist(done, schema)
                    done.clear()
                report = {"conv_id": row["conv_id"], **dict.fromkeys(counts, 0), "audit": []}
                digest, turn, said_by, separator = hashlib.sha256(), None, None, b""
            if row["edit"] != "I":
                if row["turn"] is not None and row["turn"] != turn:
                    report["gaps"] += 0 if turn is None else row["turn"] - turn - 1
                    turn = row["turn"]
                initial = (row["said_by"] or "-")[:1]
                report["illegal"] += said_by is not None and said_by + initial not in ("su", "ua", "au")
                said_by = initial
                if row["fault"] in names:
                    report[names[row["fault"]]] += 1
            if row["edit"] != "D":
                digest.update(separator + f"{row['role']}:{row['text']}".encode())
                separator = b"\n"
            report["cost"] += row["cost"]
            report["audit"].append(row["edit"])
        close()
        yield pa.RecordBatch.from_pylist(done, schema)

    kind = edits.schema["conv_id"].dataType
    result = f"conv_id {kind.simpleString()}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"
    schema = to_arrow_schema(edits.sparkSession.createDataFrame([], result).schema)
    return edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").mapInArrow(summarise, result)
