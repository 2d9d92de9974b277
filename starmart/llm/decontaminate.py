"""Finding copies of benchmark items in training documents, edited ones included.

Seeds of three words, in a row or with the third one skipped, are looked up in
every document, so that an edit in every third place hides no long copy.  Each short
passage where an item's seeds line up and that shares enough words with the
item to reach the limit is aligned with it word by word (Smith-Waterman), so
replaced, added and missing words lower the score without hiding the copy.
What is found in a document does not depend on the other documents.

In scripts without spaces each character is a word, which tells half as much.
A few changed words turn a short item into a common phrase, so it counts only
when copied whole.

Items are taken in blocks of bounded size, each of which is sent to all tasks.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.shared import few_rows

SEED_WORDS = 3
#: Items with fewer words match only whole and unchanged.
LEAST_WORDS = 8
#: Items with fewer words cannot be told from chance and match nothing.
LEAST_WHOLE_WORDS = 5
#: Words that must align: this share of the item, or as many as ENOUGH_WORDS of a long one.
SHARE, ENOUGH_WORDS = 0.5, 40
#: Bytes of item text in one block.
BLOCK_BYTES = 8 << 20

_SIGNS = b".,;:!?\"'()[]|*_-"
#: Characters of scripts that put no spaces between words: Thai to Tibetan, Burmese, Khmer, kana and ideographs.
_UNSPACED = re.compile("([\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
                       "\U00020000-\U0003ffff])|[\u3000-\u303f\uff01-\uff0f\uff1a-\uff20]")
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the text's words, without punctuation and with A-Z lower-cased."""
    from xxhash import xxh3_64_intdigest

    text = text or ""
    found = (text if text.isascii() else _UNSPACED.sub(r" \1 ", text)).encode("utf-8", "replace").lower().translate(None, _SIGNS).split()
    return np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of three words each, and the place of the first: all in a row, then those that skip the third."""
    found = []
    for last in (SEED_WORDS - 1, SEED_WORDS):
        n = max(len(words) - last, 0)
        joined = words[:n] * _ODD[0] + words[1:n + 1] * _ODD[1] + words[last:last + n] * _ODD[2]
        found.append((joined ^ (joined >> np.uint64(29))) * _ODD[0])
    return np.concatenate(found), np.concatenate([np.arange(len(f)) for f in found])


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment of two word sequences: its score and the passage position where it ends.

    A matching word counts 1; a replaced, added or missing one -1.
    """
    steps = np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        moved = np.zeros_like(row)
        moved[1:] = np.maximum(row[:-1] + np.where(passage == word, 1, -1), row[1:] - 1)
        row = np.maximum(np.maximum.accumulate(np.maximum(moved, 0) + steps) - steps, 0)
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax())
    return best, end


def least_score(text: str, words: int) -> float | None:
    """The alignment score from which a passage is a copy of an item of so many words; None: nothing is."""
    weight = words - sum(map(bool, _UNSPACED.findall(text))) / 2
    if weight < LEAST_WHOLE_WORDS:
        return None
    return words if weight < LEAST_WORDS else min(SHARE * words, ENOUGH_WORDS)


class ItemBlock:
    """Benchmark items (words, and the score a copy needs) with their seeds sorted for look-up."""

    def __init__(self, items: list[tuple[np.ndarray, float]]):
        self.items, self.least = [words for words, _ in items], [least for _, least in items]
        rows = [(s, i, at) for i, words in enumerate(self.items) for s, at in zip(*seeds(words))]
        self.seeds = np.array([r[0] for r in rows], np.uint64)
        order = np.argsort(self.seeds, kind="stable")
        self.seeds = self.seeds[order]
        self.item, self.place = (np.array([r[k] for r in rows], np.int64)[order] for k in (1, 2))
        self.marked = np.zeros(1 << 20, bool)
        self.marked[self.seeds >> np.uint64(44)] = True

    def passages(self, words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Stretches of ``words`` where an item's seeds line up: item, start, words."""
        own, places = seeds(words)
        at = np.flatnonzero(self.marked[own >> np.uint64(44)])
        first, last = (np.searchsorted(self.seeds, own[at], side) for side in ("left", "right"))
        lines = defaultdict(list)
        for place, lo, hi in zip(places[at[last > first]], first[last > first], last[last > first]):
            for seed in range(lo, hi):
                lines[int(self.item[seed])].append(int(place) - int(self.place[seed]))
        for item, found in lines.items():
            found.sort()
            length = len(self.items[item])
            cuts = [0, *(i for i in range(1, len(found)) if found[i] - found[i - 1] > length // 2), len(found)]
            for lo, hi in zip(cuts, cuts[1:]):
                start = max(0, found[lo] - length // 4)
                end = found[hi - 1] + length + length // 4
                yield item, start, words[start:end]

    def copies(self, words: np.ndarray) -> Iterator[tuple[int, float, int, int]]:
        """Copies of items in ``words``: item, score, first and end word."""
        for item, start, passage in self.passages(words):
            own, least = self.items[item], self.least[item]
            # Every matching word of the item occurs in the passage, so fewer cannot reach the limit.
            if np.isin(own, passage).sum() >= least:
                best, end = align(own, passage)
                if best >= least:
                    yield item, best / len(own), start + max(0, end - len(own)), start + end


def _find_in_block(docs: DataFrame, keys: list, block: ItemBlock) -> DataFrame:
    """Copies of the block's items: id, position of the item, score, and first and last word."""
    id_type = docs.schema["id"].dataType.simpleString()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            rows = [(owner, *copy) for owner, text in enumerate(batch.column("text").to_pylist())
                    for copy in block.copies(word_hashes(text))]
            kinds = (pa.int32(), pa.int32(), pa.float64(), pa.int64(), pa.int64())
            owner, *found = (pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(owner), *found],
                                             names=["id", "item", "score", "first_word", "end_word"])

    found = docs.mapInArrow(look_up, f"id {id_type}, item int, score double, first_word long, end_word long")
    best = F.max_by(F.struct("score", "first_word", "end_word"), F.struct("score", -F.col("first_word")))
    # As an Arrow table the names need no Python worker on the executors.
    names = docs.sparkSession.createDataFrame(pa.table(
        {"item": pa.array(range(len(keys)), pa.int32()), "item_id": pa.array(keys, _key_type(keys))}))
    return (found.groupBy("id", "item").agg(best.alias("best")).join(names, "item")
            .select("id", "item_id", "best.*"))


def _key_type(keys: list) -> pa.DataType:
    return pa.string() if any(isinstance(k, str) for k in keys) else pa.int64()


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a copy of a benchmark item.

    Returns one row per document and item: the id, ``item_id``, ``score`` (1
    for an exact copy), ``first_word`` and ``end_word`` of the best copy.
    NULL and empty texts on either side match nothing, nor do items of fewer
    than ``LEAST_WHOLE_WORDS`` words; those of fewer than ``LEAST_WORDS`` must
    occur unchanged.  Items are long or string ids; repeated rows on
    either side are reported once.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("key"), F.col(item_text_col).alias("text")).where(
        "text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, result = size // BLOCK_BYTES + 1, None
    for part in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("key", "text"), F.lit(blocks)) == part).collect()
        known = [(r["key"], (words, least)) for r in rows for words in [word_hashes(r["text"])]
                 if (least := least_score(r["text"], len(words))) is not None]
        if known or part == blocks - 1 and result is None:
            found = _find_in_block(texts, [k for k, _ in known], ItemBlock([w for _, w in known]))
            result = found if result is None else result.union(found)
    return result.withColumnRenamed("id", id_col)
