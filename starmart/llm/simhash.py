"""Near-duplicate documents by SimHash fingerprints, without missing a pair.

A text's fingerprint has one bit for each bit of its shingles' hashes: 1 where
more than half of the hashes have a 1.  Fingerprints that differ in at most
``RADIUS`` bits are linked.

Such pairs are found by covering locality-sensitive hashing.  Every bit place
gets a number of ``RADIUS + 1`` bits, the highest set, and every other vector of
as many bits gives a mask: the places whose number shares an odd count of ones
with it.  ``RADIUS`` places can't span all vectors, so some mask leaves out all
the places in which a pair differs, and both fall into one bucket of that mask.
Each mask leaves out half of the places.

A bucket with more than ``BUCKET_ROWS`` fingerprints is divided by the same rule
over the places that its mask left out.  The fingerprints of a bucket are
distinct and agree on all places of the mask, so after the third division, with
8 places left, none holds more than 256.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.shared import few_rows, materialise
from starmart.operators.skew import join_groups

SHINGLE_WORDS = 4
SEED = 42
#: Fingerprints are linked when they differ in at most this many bits.
RADIUS = 4
#: Fingerprints of one bucket that a task compares with each other; at least 256.
BUCKET_ROWS = 4096


def fingerprint(text: bytes | None) -> int:
    """The text's 64-bit SimHash over its word shingles, repeats included; 0 without words."""
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + SHINGLE_WORDS]) for i in range(max(len(words) - SHINGLE_WORDS, 0) + 1)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(shingles), 1 << 16):
        hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles[at:at + (1 << 16)]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``fingerprint`` (as a signed long) of every row."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            marks = np.array([fingerprint(t) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(marks.view(np.int64))],
                                             names=["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        sign, f"id {kind}, fingerprint long")


@lru_cache(maxsize=None)
def covering_masks(mask: int) -> tuple[int, ...]:
    """Masks that extend ``mask``: for any ``RADIUS`` places outside it, one of them leaves all out."""
    top = 1 << RADIUS
    free = [place for place in range(64) if not mask >> place & 1]
    return tuple(mask | sum(1 << place for nth, place in enumerate(free) if (v & (top | nth % top)).bit_count() % 2)
                 for v in range(1, 2 * top) if v != top)


def divide(rows: DataFrame) -> DataFrame:
    """Deal each ``fingerprint`` of a bucket (``mask``, ``part``) into the buckets of all covering masks."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches, 4096):
            marks, masks = (batch.column(c).to_numpy() for c in ("fingerprint", "mask"))
            for mask in np.unique(masks):
                held = marks[masks == mask]
                finer = np.array(covering_masks(int(mask) & (1 << 64) - 1), np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.tile(held, len(finer))), pa.array(np.repeat(finer, len(held))),
                     pa.array((held[None, :] & finer[:, None]).ravel())], names=["fingerprint", "mask", "part"])

    return rows.select("fingerprint", "mask").mapInArrow(deal, "fingerprint long, mask long, part long")


def links_within(marks: np.ndarray) -> list[dict[str, int]]:
    """Links that join the fingerprints of one bucket as all links between near ones would."""
    left, links = marks.view(np.uint64), []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            near = np.bitwise_count(left ^ reached[-1]) <= RADIUS
            here = int(reached.pop().view(np.int64))
            links += [{"a": here, "b": other} for other in left[near].view(np.int64).tolist()]
            reached += list(left[near])
            left = left[~near]
    return links


def near_links(marks: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within the radius of each other."""
    @F.pandas_udf("array<struct<a:long,b:long>>")
    def connect(buckets: pd.Series) -> pd.Series:
        return buckets.map(lambda bucket: links_within(np.array(bucket, np.int64)))

    rows, links = marks.withColumn("mask", F.lit(0).cast("long")), None
    while True:
        dealt = materialise(divide(rows), "simhash-buckets")
        sizes = dealt.groupBy("mask", "part").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        shared = materialise(join_groups(dealt, sizes, ["mask", "part"], "inner"), "shared-buckets")
        members = shared.where(F.col("n") <= BUCKET_ROWS).groupBy("mask", "part").agg(
            F.collect_list("fingerprint").alias("bucket"))
        found = members.select(F.explode(connect("bucket")).alias("link")).select("link.*")
        links = found if links is None else links.union(found)
        rows = shared.where(F.col("n") > BUCKET_ROWS).select("fingerprint", "mask").distinct()
        if rows.isEmpty():
            return links


def simhash_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are near each other, directly or through others.

    Words are separated by ASCII white space, A-Z count as lower case.  Returns
    one row per input row: the id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id`` (the smallest id reachable, its own included).  NULL texts
    and texts without words have fingerprint zero and are linked like any other.
    A row without an id gets the smallest id of its group, NULL if there is
    none.  Other columns are ignored; no rows give no rows.
    """
    signed = materialise(fingerprints(docs, id_col, text_col), "fingerprints")
    marks = materialise(signed.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    components = connected_components(near_links(marks.select("fingerprint")))
    grouped = marks.join(components.toDF("fingerprint", "component"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = join_groups(grouped, smallest, ["component"]).select("fingerprint", "component_id")
    return join_groups(signed, named, ["fingerprint"]).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
