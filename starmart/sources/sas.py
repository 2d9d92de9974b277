"""Binary SAS data files (SAS7BDAT or XPORT) to a DataFrame, one task per file.

Spark has no built-in SAS reader.  Missing numbers come back NULL, and so
does blank text, since SAS pads text with blanks and has no NULL text.  The files are listed by Spark (without
reading their bytes), spread one per partition, and each task decodes its
own file in chunks with pandas, so memory stays bounded by the chunk size
and the work grows with the number of files, not with the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _sas_format(path: str) -> str:
    return "xport" if path.lower().endswith((".xpt", ".xport")) else "sas7bdat"


# pandas' transport decoder reads the IBM float zero (all zero bytes) as 16**-65,
# the smallest normalised IBM magnitude; no real value is that small.
_XPORT_ZERO_AS_READ = 16.0 ** -65


def _sas_text(value) -> str | None:
    """SAS text is blank-padded and has no NULL: blank text is a missing value."""
    if value is None or (isinstance(value, float) and value != value):
        return None
    if isinstance(value, bytes):
        value = value.decode("latin-1")
    text = str(value).rstrip()
    return text or None


def _decode_files(schema: T.StructType, chunk_rows: int, encoding: str):
    names = [f.name for f in schema.fields]
    text_cols = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    float_cols = [f.name for f in schema.fields
                  if isinstance(f.dataType, (T.DoubleType, T.FloatType))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        for batch in batches:
            for uri in batch["path"]:
                filesystem, local = pafs.FileSystem.from_uri(uri)
                with filesystem.open_input_file(local) as stream:
                    reader = pd.read_sas(stream, format=_sas_format(uri), chunksize=chunk_rows,
                                         encoding=encoding)
                    with reader:
                        for chunk in reader:
                            chunk.columns = [c.lower() for c in chunk.columns]
                            for c in names:
                                if c not in chunk.columns:
                                    chunk[c] = None
                            out = chunk[names].copy()
                            for c in text_cols:
                                out[c] = out[c].map(_sas_text)
                            if _sas_format(uri) == "xport":
                                for c in float_cols:
                                    out[c] = out[c].mask(out[c].abs() == _XPORT_ZERO_AS_READ, 0.0)
                            yield out
    return run


def read_sas_files(spark: SparkSession, path: str, schema: T.StructType,
                   chunk_rows: int = 20_000, encoding: str = "latin-1") -> DataFrame:
    """Rows of every SAS file under ``path``, columns matched by lower-cased name.

    ``schema`` declares the output; columns a file lacks come back NULL.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select("path"))
    n = max(1, files.count())
    one_per_task = files.repartitionByRange(n, F.col("path"))
    return one_per_task.mapInPandas(_decode_files(schema, chunk_rows, encoding), schema)
