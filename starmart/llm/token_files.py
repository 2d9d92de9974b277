"""Token-id files: byte planes of fixed-size id blocks, compressed, with a chunk index.

Each task writes one file for a range of document ids: a stream of token ids
cut into blocks of ``BLOCK`` ids.  A block is transposed into four byte planes
(all lowest bytes, then all second bytes, ...), each compressed with zstandard:
the high bytes of neighbouring ids are alike and shrink to almost nothing.
The file ends with its chunk index: the compressed size of each block's planes,
then the number of blocks (unsigned 64-bit).

A token set is a folder holding ``ids/`` with these files and ``documents/``
(Parquet) with the place of each document's ids.  Only files named there count,
so what a lost or repeated task left behind is ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.files import in_reading_order, open_store
from starmart.llm.shared import by_text_size
from starmart.llm.tokens import encoder

#: Token ids in one block.
BLOCK = 1 << 16
PLANES = 4
#: Token ids of one file that one task reads back.
READ_SPAN = 1 << 24
#: Bytes of ids that a task hands back to Spark at once.
BATCH_BYTES = 16 << 20


def pack_block(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of one block of ids."""
    import zstandard

    pack = zstandard.ZstdCompressor(level=1).compress
    return [pack(plane.tobytes()) for plane in ids.astype("<u4").view(np.uint8).reshape(-1, PLANES).T]


def unpack_block(planes: list[bytes]) -> np.ndarray:
    """The ids of one block from its compressed byte planes."""
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    return np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes], 1).view("<u4").ravel()


class IdFileWriter:
    """Appends ids (little-endian unsigned 32-bit) to one file."""

    def __init__(self, stream):
        self.stream, self.waiting, self.sizes = stream, bytearray(), []

    def append(self, ids: bytes) -> None:
        self.waiting += ids
        while len(self.waiting) >= 4 * BLOCK:
            self._write_block()

    def _write_block(self) -> None:
        planes = pack_block(np.frombuffer(bytes(self.waiting[:4 * BLOCK]), "<u4"))
        del self.waiting[:4 * BLOCK]
        self.stream.write(b"".join(planes))
        self.sizes.append([len(p) for p in planes])

    def close(self) -> None:
        if self.waiting:
            self._write_block()
        self.stream.write(np.array(self.sizes, "<u8").tobytes() + np.array([len(self.sizes)], "<u8").tobytes())
        self.stream.close()


class IdFileReader:
    """Reads any stretch of ids from one file, keeping the last block it unpacked."""

    def __init__(self, file):
        self.file = file
        end = file.size()
        blocks = int(np.frombuffer(file.read_at(8, end - 8), "<u8")[0])
        index = file.read_at(8 * PLANES * blocks, end - 8 - 8 * PLANES * blocks)
        self.sizes = np.frombuffer(index, "<u8").reshape(-1, PLANES).astype(np.int64)
        self.places = np.concatenate([[0], np.cumsum(self.sizes.sum(1))])
        self.block, self.ids = -1, np.zeros(0, "<u4")

    def read(self, start: int, n: int) -> bytes:
        parts = []
        while n:
            if start // BLOCK != self.block:
                self.block = start // BLOCK
                sizes = self.sizes[self.block]
                data, cuts = self.file.read_at(int(sizes.sum()), int(self.places[self.block])), np.cumsum(sizes)
                self.ids = unpack_block([data[c - s:c] for s, c in zip(sizes, cuts)])
            part = self.ids[start % BLOCK:start % BLOCK + n]
            parts.append(part.tobytes())
            start, n = start + len(part), n - len(part)
        return b"".join(parts)


def write_token_set(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                    id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts and write their ids, each closed by ``end_id``, in ascending id order.

    NULL texts count as empty and hold the end id only.  Rows repeating an id
    are all written, in the order of their texts; rows without an id come
    first.  An empty table gives a token set without documents.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, close = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        store, root = open_store(path)
        name, part, out, start = f"{uuid.uuid4().hex}.ids", TaskContext.get().partitionId(), None, 0
        for batch in by_text_size(batches):
            out = out or IdFileWriter(store.open_output_stream(f"{root}/ids/{name}", compression=None))
            lengths = []
            for ids in encode(batch.column("text")):
                out.append(ids + close)
                lengths.append(len(ids) // 4 + 1)
            starts = start + np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
            start = int(starts[-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(lengths), pa.int32()), pa.array([name] * len(lengths)), batch.column("id"),
                 pa.array(starts[:-1]), pa.array(lengths, pa.int64())],
                names=["part", "file", "id", "start", "n_tokens"])
        if out:
            out.close()

    store, root = open_store(path)
    store.create_dir(f"{root}/ids")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    (texts.repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(write, f"part int, file string, id {id_type}, start long, n_tokens long")
     .write.parquet(f"{path}/documents"))


def read_token_set(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the token set at ``path``, read from its files.

    ``id``, ``start`` (ids of all documents before it), ``n_tokens`` (with the
    end id) and ``ids`` (binary, little-endian unsigned 32-bit).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(path)
        name, file = None, None
        for batch in batches:
            names, starts, lengths = (batch.column(c).to_pylist() for c in ("file", "at", "n_tokens"))
            first, ids, size = 0, [], 0
            for i in range(batch.num_rows):
                if names[i] != name:
                    name = names[i]
                    file = IdFileReader(store.open_input_file(f"{root}/ids/{name}"))
                ids.append(file.read(starts[i], lengths[i]))
                size += len(ids[-1])
                if size > BATCH_BYTES or i == batch.num_rows - 1:
                    some = batch.select(["id", "start", "n_tokens"]).slice(first, len(ids))
                    yield pa.RecordBatch.from_arrays([*some.columns, pa.array(ids, pa.binary())],
                                                     names=[*some.schema.names, "ids"])
                    first, ids, size = i + 1, [], 0

    places = spark.read.parquet(f"{path}/documents")
    files = places.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # one row per file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    index = places.join(files, "part").select(
        "file", F.col("start").alias("at"), "id", (F.col("start") + F.col("before")).alias("start"), "n_tokens")
    id_type = places.schema["id"].dataType.simpleString()
    return in_reading_order(index, "file", "at", READ_SPAN).mapInArrow(
        read, f"id {id_type}, start long, n_tokens long, ids binary")
