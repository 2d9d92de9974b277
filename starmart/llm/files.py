"""Reading and writing parts of files from tasks, in any store that pyarrow reaches."""

from __future__ import annotations

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of one file that one task reads.
TASK_SPAN = 64 << 20


def open_store(path: str) -> tuple[FileSystem, str]:
    """The file system that holds ``path`` (an absolute path or a URI) and the path within it."""
    return FileSystem.from_uri(path)


def in_reading_order(index: DataFrame, file: str, place: str, span: int = TASK_SPAN) -> DataFrame:
    """Deal index rows over tasks by stretches of ``span`` per file, each in ascending order."""
    stretch = (F.col(place) / F.lit(span)).cast("long")
    return index.repartition(F.col(file), stretch).sortWithinPartitions(file, place)
