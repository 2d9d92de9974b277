"""Packing documents into as few fixed-length token sequences as possible.

The problem is solved on the histogram of piece lengths, which has at most
``capacity`` entries for a corpus of any size.  The configuration linear
program asks how often to use each combination of lengths that fits into one
sequence; multiplicative weights raise the price of lengths that lag behind,
and a knapsack dynamic program finds the dearest combinations at those prices.
Counts are rounded down, and the few pieces left over go to the sequence they
fit best.  Pieces then look up their place by their rank among equal lengths.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.shared import by_text_size, materialise
from starmart.llm.tokens import encoder

#: Rounds of repricing, and the share of the possible uses that a round takes of each combination.
ROUNDS = 24
STEP = 0.5
_RANK_BITS = 48


def knapsack(prices: np.ndarray) -> np.ndarray:
    """For every room ``w``, one length of the dearest filling of ``w`` (0: leave the room empty)."""
    capacity = len(prices) - 1
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        worth = prices[1:room + 1] + best[room - 1::-1] if room > 1 else prices[1:2]
        at = int(worth.argmax())
        best[room] = worth[at]
        choice[room] = at + 1 if prices[at + 1] > 0 else 0
    return choice


def configurations(counts: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """Combinations of lengths covering ``counts[length]`` pieces: (sequences, {length: pieces in each})."""
    capacity = len(counts) - 1
    sizes, left, found = np.arange(capacity + 1), counts.astype(np.int64), []

    def use(combination: dict[int, int], share: float) -> bool:
        most = min(left[size] // n for size, n in combination.items())
        times = max(int(most * share), min(int(most), 1))
        if times:
            for size, n in combination.items():
                left[size] -= times * n
            found.append((times, combination))
        return times > 0

    for _ in range(ROUNDS):
        if not left.any():
            break
        behind = left / np.maximum(counts, 1)
        choice = knapsack(np.where(left > 0, sizes * np.exp(0.05 * behind), 0.0))
        used = False
        for size in np.flatnonzero(left)[::-1]:
            combination, room = {int(size): 1}, capacity - int(size)
            while room and choice[room]:
                piece = int(choice[room])
                combination[piece] = combination.get(piece, 0) + 1
                room -= piece
            if room * 200 <= capacity:
                used |= use(combination, STEP)
        if not used:
            break
    while left.any():  # best fit: the largest piece left, then always the largest that still fits
        combination, room, free = {}, capacity, left.copy()
        while (fits := np.flatnonzero(free[:room + 1])).size:
            piece = int(fits[-1])
            combination[piece] = combination.get(piece, 0) + 1
            free[piece] -= 1
            room -= piece
        use(combination, 1.0)
    return found


class Places:
    """Where the n-th piece of a length goes: its sequence and its offset there."""

    def __init__(self, counts: np.ndarray):
        rows, next_rank, first = [], np.zeros(len(counts), np.int64), 0
        for times, combination in configurations(counts):
            offset = 0
            for size, n in combination.items():
                rows.append(((size << _RANK_BITS) + next_rank[size], first, n, offset))
                next_rank[size] += times * n
                offset += size * n
            first += times
        self.keys, self.first, self.each, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 4).T

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (length.astype(np.int64) << _RANK_BITS) + rank
        at = np.searchsorted(self.keys, key, "right") - 1
        turn, place = np.divmod(key - self.keys[at], self.each[at])
        return self.first[at] + turn, self.offset[at] + place * length


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str = "doc_id",
                 text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Encode whole texts, close each with ``end_id`` and cut those longer than ``capacity``.

    Only a document's first piece may be shorter than ``capacity``.  NULL
    texts count as empty and give one piece holding the end id.
    """
    names = ["id", "piece", "start", "length", "ids_crc32", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, close = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        for batch in by_text_size(batches):
            owners, rows = [], []
            for owner, ids in enumerate(encode(batch.column("text"))):
                ids += close
                n = len(ids) // 4
                edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                    part = ids[4 * start:4 * end]
                    owners.append(owner)
                    rows.append((piece, start, end - start, zlib.crc32(part), part if with_ids else None))
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owners, pa.int32())),
                 *(pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds))], names=names)

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    pieces = texts.mapInArrow(cut, f"id {docs.schema[id_col].dataType.simpleString()}, piece int, start long, "
                                   "length long, ids_crc32 long, ids binary")
    return pieces if with_ids else pieces.drop("ids")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Every sequence is filled from offset 0 without gaps.  All rows and columns stay.
    Token ids (``ids``) wait in the stored table until their pieces have a place,
    as ranking and placing need no more than the lengths.
    """
    numbered = pieces.withColumn("_block", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    stored = materialise(numbered, "pieces")
    histogram = stored.groupBy("length").count().collect()  # at most one row per length
    counts = np.zeros(capacity + 1, np.int64)
    for row in histogram:
        counts[row["length"]] = row["count"]
    places = Places(counts)

    # Rank among equal lengths: those in earlier blocks, then those before it in its own block.
    blocks = stored.groupBy("length", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("length", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    own = Window.partitionBy("length", "_block").orderBy("id", "piece", "ids_crc32")
    narrow = stored.drop("ids", "_block")
    ranked = (stored.drop("ids").withColumn("_own", F.row_number().over(own)).join(blocks, ["length", "_block"])
              .withColumn("_rank", F.col("_own") + F.col("_before") - 1)
              .select(*narrow.columns, "_rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            sequence, offset = places.find(length, rank)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in narrow.schema.fields)
    placed = ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")
    if "ids" in pieces.columns:
        placed = placed.join(stored.select("_row", "ids").hint("merge"), "_row")
    return placed.select(*pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str = "doc_id",
                   text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Cut whole texts into pieces and pack these into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the id, ``piece``, ``start`` (ids of its document
    before it), ``length``, ``ids_crc32``, ``ids`` if asked for (little-endian
    unsigned 32-bit), ``sequence_id`` and ``offset``.  An empty table gives no rows.
    """
    packed = pack_pieces(token_pieces(docs, tokenizer, end_id, capacity, id_col, text_col, with_ids), capacity)
    return packed.withColumnRenamed("id", id_col)
