"""Passages in which a text repeats itself back to back.

A run is a stretch of words with period ``q``: words ``q`` apart are equal, at
least ``LEAST_WORDS`` words and two whole periods long, and no neighbouring word
goes on with it.  Runs are found by seed and extend.  A run of period ``q``
matches itself ``q`` words on over at least ``max(LEAST_WORDS - q, q)`` words,
so one of a few evenly spaced word k-grams must occur again at that lag; k grows
with the lag.  An index of the k-grams yields these pairs of places, at most a
few per word however repetitive the text.  Each pair is extended both ways, and
a table of how far each lag is covered skips pairs inside a known stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.shared import few_rows

LEAST_WORDS = 12
#: Every stretch that a run matches itself over holds a 4-gram starting at a multiple of this.
SHORT_STEP = 3


def gram_names(words: list[bytes]) -> list[np.ndarray]:
    """For 1, 2, 4, ... words, a number for the gram at every place; equal grams share it.

    The last length is the longest of which any gram repeats.
    """
    numbers: dict[bytes, int] = {}
    names = [np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))]
    half = 1
    while 2 * half <= len(words):
        pairs = names[-1][:-half] * len(words) + names[-1][half:]
        distinct, named = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(pairs):
            break
        names.append(named)
        half *= 2
    return names


def repeated_places(names: np.ndarray, step: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Every ``step``-th place and each lag in [low, high) at which its gram occurs again."""
    size = len(names) + 1
    index = np.sort(names * size + np.arange(len(names)))
    seeds = np.arange(0, len(names), step)
    first = np.searchsorted(index, names[seeds] * size + np.minimum(seeds + low, size - 1))
    found = np.searchsorted(index, names[seeds] * size + np.minimum(seeds + high, size - 1)) - first
    places = np.repeat(seeds, found)
    nth = np.arange(len(places)) - np.repeat(np.cumsum(found) - found, found)
    return places, index[np.repeat(first, found) + nth] % size - places


def extend(names: list[np.ndarray], at: int, lag: int) -> tuple[int, int]:
    """The longest stretch of places around ``at`` whose words equal those ``lag`` further on."""
    start = end = at
    for level in range(len(names) - 1, -1, -1):
        width, named = 1 << level, names[level]
        if end + lag < len(named) and named[end] == named[end + lag]:
            end += width
        if start >= width and named[start - width] == named[start - width + lag]:
            start -= width
    return start, end


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start, then period."""
    names = gram_names(words)
    periods: dict[tuple[int, int], int] = {}
    for level in range(2, len(names)):
        width = 1 << level
        step, low = (SHORT_STEP, 1) if level == 2 else (width, 2 * width)
        covered: dict[int, int] = {}
        places, lags = repeated_places(names[level], step, low, 4 * width)
        for at, lag in zip(places.tolist(), lags.tolist()):
            if covered.get(lag, 0) > at:
                continue
            start, end = extend(names, at, lag)
            covered[lag] = end
            if end - start >= max(LEAST_WORDS - lag, lag):
                run = start, end - start + lag
                periods[run] = min(lag, periods.get(run, lag))
    return sorted((start, length, period) for (start, length), period in periods.items())


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without every run's repeats: those after its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find every run in every text and the text that is left without the repeats.

    Words are separated by ASCII white space.  Returns one row per input row:
    the id, ``runs`` (an array of ``start``, ``length`` and ``period`` in words,
    by start, then period) and ``collapsed`` (the remaining words, joined by one
    space).  NULL and blank texts have no runs and an empty ``collapsed``.
    Repeated rows each give a row, other columns are ignored, no rows give no rows.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            runs, texts = [], []
            for text in batch.column("text").to_pylist():
                words = (text or b"").split()
                found = find_runs(words)
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                texts.append(b" ".join(collapse(words, found) if found else words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(runs, pa.list_(run)), pa.array(texts, pa.binary())],
                names=["id", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        search, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed binary")
    return found.select(F.col("id").alias(id_col), "runs", F.col("collapsed").cast("string").alias("collapsed"))
