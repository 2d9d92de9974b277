"""Steps that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import scratch_path

#: Bits of a key filter per key, and at most in all (8 MB).
KEY_BITS, MOST_BITS = 16, 1 << 26


def release_memory() -> None:
    """Give memory that Arrow holds but no longer uses back to the system.

    Python workers outlive their tasks, so what one keeps is missing in the steps that follow.
    """
    pa.default_memory_pool().release_unused()


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Spark's batches into small ones, so that a task holds few texts as Python objects at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
    release_memory()


def by_text_size(batches: Iterator[pa.RecordBatch], size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Spark's batches into parts that hold about ``size`` bytes in the column ``text``."""
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64) // size
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)
                release_memory()


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and return the written table.

    Cuts the lineage: an executor lost later costs no recomputation, and every
    later use reads the stored columns it needs.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _bit(key: str, bits: int) -> Column:
    """The key's place in a filter of so many bits, counted from 1."""
    return F.pmod(F.xxhash64(key), F.lit(bits)) + 1


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` may be among ``keys``, and those whose key certainly is not.

    The first part holds every row with such a key and few others, so wide rows
    need no shuffle to find out that they match nothing.  ``keys`` is read twice.
    """
    bits = min(MOST_BITS, KEY_BITS * max(keys.count(), 1))
    filters = keys.groupBy(F.bitmap_bucket_number(_bit(key, bits)).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(_bit(key, bits))).alias("_bits"))
    at = F.bitmap_bit_position(_bit(key, bits))
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("_bucket", F.bitmap_bucket_number(_bit(key, bits))).join(
        F.broadcast(filters), "_bucket", "left")
    found = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return marked.where(found).select(rows.columns), marked.where(~found).select(rows.columns)


def rows_with_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is among ``keys``."""
    return split_by_keys(rows, keys, key)[0].join(keys, key, "left_semi")


def rows_without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not among ``keys``."""
    maybe, others = split_by_keys(rows, keys, key)
    return others.union(maybe.join(keys, key, "left_anti").select(others.columns))
