"""Web archives (WARC 1.1) with an index of byte ranges.

Each task writes one archive of separately compressed records and reports
where every record lies.  The index (file, offset, length, URL, digest) is a
Parquet table beside the archives; records are found in it first and then read
as few, ascending byte ranges.  Only archives named in the index count, so what
a lost or repeated task left behind is ignored.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.files import in_reading_order, open_store
from starmart.llm.shared import few_rows, materialise
from starmart.operators.skew import join_groups

#: Records less than this many bytes apart are read together, up to ``READ_BYTES`` at once.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_NAME = re.compile(r"<urn:page:(.*)>")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """One uncompressed record; with ``refers_to`` a revisit, which leaves the payload out.

    The HTTP header keeps the payload's full length either way.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]\'')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict[str, object]:
    """The fields of one uncompressed record; a response's payload is held against its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    refers_to = _RECORD_NAME.match(fields.get("WARC-Refers-To", ""))
    return {"page": _RECORD_NAME.match(fields["WARC-Record-ID"])[1] or None, "record_type": fields["WARC-Type"],
            "payload_bytes": size, "payload_digest": digest, "refers_to": refers_to and refers_to[1],
            "payload": None if revisit else payload}


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_revisit_bytes: int = 0) -> None:
    """Write one record per page under ``path``: ``archives/`` and their ``index/``.

    Of pages with the same payload of at least ``min_revisit_bytes`` bytes, the
    one with the largest id is stored; the others become revisits of it.  NULL
    html counts as an empty payload and a NULL URL is left out.  Pages without
    an id are never revisited.  If the largest id itself repeats, each of its
    rows is stored.  An empty table gives an empty index.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("key"))
    equal = (rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("key")
             .agg(F.max("id").alias("stored"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    # Written first, so that Spark knows its size and moves no payloads if it is small.
    equal = materialise(equal.select("key", "stored"), "equal-payloads")
    other = F.when(~F.col("stored").eqNullSafe(F.col("id"))
                   & (F.octet_length("payload") >= min_revisit_bytes), F.col("stored"))
    typed = join_groups(rows, equal, ["key"]).select("id", "url", "payload", other.alias("refers_to"))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(path)
        name, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in few_rows(batches):
            out = out or store.open_output_stream(f"{root}/archives/{name}", compression=None)
            offsets, lengths, digests = [], [], []
            for page, url, body, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                data = gzip.compress(record(page, url, body, refers_to, date), 6, mtime=0)
                out.write(data)
                offsets.append(offset)
                lengths.append(len(data))
                digests.append(payload_digest(body))
                offset += len(data)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(offsets), pa.string()), pa.array(offsets, pa.int64()),
                 pa.array(lengths, pa.int64()), batch.column("id"), batch.column("url"),
                 pa.array(digests, pa.string())],
                names=["file", "offset", "length", "id", "url", "payload_digest"])
        if out:
            out.close()

    store, root = open_store(path)
    store.create_dir(f"{root}/archives")
    id_type = pages.schema[id_col].dataType.simpleString()
    (typed.mapInArrow(write, f"file string, offset long, length long, id {id_type}, url string, "
                             "payload_digest string")
     .write.parquet(f"{path}/index"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The index of the archives at ``path``; select from it the records to read."""
    return spark.read.parquet(f"{path}/index")


def joined_ranges(ranges: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[int]]]:
    """Join ascending (offset, length) ranges into larger reads: start, end and the ranges' positions."""
    start = end = 0
    members: list[int] = []
    for i, (offset, length) in enumerate(ranges):
        if members and (offset - end > GAP_BYTES or offset + length - start > READ_BYTES):
            yield start, end, members
            members = []
        if not members:
            start = offset
        end = max(end, offset + length) if members else offset + length
        members.append(i)
    if members:
        yield start, end, members


def read_records(selected: DataFrame, path: str, with_payload: bool = True) -> DataFrame:
    """Read the index rows ``selected`` from the archives at ``path``.

    Returns ``id``, ``payload_bytes``, ``payload_digest``, ``record_type``
    (response or revisit), ``refers_to`` and, if asked for, ``payload`` (NULL
    for revisits).  Damaged records raise an error.
    """
    id_type = selected.schema["id"].dataType.simpleString()
    names = ["page", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(path)
        for batch in batches:
            files, places = batch.column("file").to_pylist(), list(zip(
                batch.column("offset").to_pylist(), batch.column("length").to_pylist()))
            cuts = [i for i in range(len(files)) if i == 0 or files[i] != files[i - 1]] + [len(files)]
            for first, last in zip(cuts, cuts[1:]):
                with store.open_input_file(f"{root}/archives/{files[first]}") as file:
                    for start, end, members in joined_ranges(places[first:last]):
                        data = file.read_at(end - start, start)
                        found = []
                        for offset, length in (places[first + i] for i in members):
                            found.append(parse_record(gzip.decompress(data[offset - start:offset - start + length])))
                            if not with_payload:
                                found[-1]["payload"] = None
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([r[n] for r in found], t) for n, t in zip(names, types)], names=names)

    records = in_reading_order(selected.select("file", "offset", "length"), "file", "offset").mapInArrow(
        read, "page string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to string, payload binary")
    found = records.select(F.col("page").cast(id_type).alias("id"), "payload_bytes", "payload_digest",
                           "record_type", F.col("refers_to").cast(id_type).alias("refers_to"), "payload")
    return found if with_payload else found.drop("payload")
