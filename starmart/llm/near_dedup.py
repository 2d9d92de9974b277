"""Near-duplicate documents by HyperMinHash.

Every text becomes a set of hashed word shingles, and the set a sketch of
``BUCKETS`` registers: the smallest hash in each bucket, kept as its number of
leading zeros and a few bits of what follows.  Sets that agree on all registers
of one band are candidates; the sketches' estimate of their similarity,
corrected for registers that agree by chance, discards most false ones, and the
full sets confirm the rest.  Linked documents form components, of which the one
with the smallest id stays.

With 40 bands of four registers a pair at similarity 0.75 shares no band with a
probability of about 3 in 10 million.

Documents of one band are compared by their sketches where they meet, so pairs
that are not alike never become rows.  First, those that seem similar enough are
linked by trees, which the full sets confirm; this joins most groups with few
pairs.  Documents that may still be similar to one of another group then meet
again with their full sets, and only links that join two groups become rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.shared import few_rows, materialise, rows_with_keys
from starmart.operators.skew import join_groups

SHINGLE_WORDS = 5
#: Links need shared / all shingles of at least SIMILAR / 100.
SIMILAR = 75
BANDS, ROWS = 40, 4
BUCKETS = BANDS * ROWS
MANTISSA_BITS = 10
#: Standard errors by which an estimate may fall short of the limit before a pair is discarded.
SLACK = 6
#: Documents of one band that a task holds at once; a larger band is compared block by block.
BLOCK_ROWS = 8192
#: Shingles of one band's full sets that a task holds at once.
BLOCK_SHINGLES = 2_000_000

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                 0x85EBCA77C2B2AE63, 0xD6E8FEB86659FD93], np.uint64)
_EDGES = np.array([(i << 64) // BUCKETS for i in range(BUCKETS)], np.uint64)
_SEEDS = (np.arange(1, BUCKETS + 1, dtype=np.uint64) * _ODD[0])[:, None]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the text's words (split at ASCII white space, A-Z lower-cased)."""
    from xxhash import xxh3_64_intdigest

    found = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's ``size``-word shingles; fewer words are one shingle."""
    found = word_hashes(text)
    if not len(found):
        return found
    size = min(size, len(found))
    joined = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        joined += found[i:i + len(joined)] * _ODD[i]
    return np.unique(mix(joined))


def _register(values: np.ndarray) -> np.ndarray:
    """Leading zeros and mantissa bits of unsigned 64-bit values, in 16 bits."""
    part, exponent = np.frexp(np.maximum(values, np.uint64(1)).astype(np.float64))
    zeros = np.clip(64 - exponent, 0, 63).astype(np.uint16)
    return (zeros << MANTISSA_BITS) | ((part - 0.5) * (2 << MANTISSA_BITS)).astype(np.uint16).clip(0, 1023)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a non-empty sorted shingle set.

    A bucket that no shingle falls into takes the smallest hash of the whole
    set under a hash function of its own, so small sets fill every register.
    """
    first = np.searchsorted(shingles, _EDGES)
    smallest = shingles[np.minimum(first, len(shingles) - 1)]
    ends = np.append(first[1:], len(shingles))
    registers = _register((smallest - _EDGES) * np.uint64(BUCKETS))
    empty = first == ends
    if empty.any():
        registers[empty] = _register(mix(shingles[None, :] ^ _SEEDS[empty]).min(1))
    return registers


def zeros_chances(n: np.ndarray) -> np.ndarray:
    """Per set of ``n`` shingles, the probability of each number of leading zeros in a register."""
    above = (1 - 0.5 ** np.arange(0, 34)) ** np.maximum(n / BUCKETS, 1)[:, None]
    return above[:, 1:] - above[:, :-1]


def similarity(one: np.ndarray, others: np.ndarray, one_zeros: np.ndarray, other_zeros: np.ndarray) -> np.ndarray:
    """Estimated similarity of sketches, without the registers that unrelated sets share by chance."""
    chance = (one_zeros * other_zeros).sum(-1) / (1 << MANTISSA_BITS)
    return ((one == others).mean(-1) - chance) / (1 - chance)


#: Standard error of an estimate at the limit.
ERROR = float(np.sqrt(SIMILAR / 100 * (1 - SIMILAR / 100) / BUCKETS))


def tree_pairs(sketches: np.ndarray, sizes: np.ndarray, groups: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that join all documents of a band which seem similar enough, directly or through others."""
    zeros, left, found = zeros_chances(sizes), np.arange(len(sizes)), []
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            here = reached.pop()
            alike = similarity(sketches[here], sketches[left], zeros[here], zeros[left]) >= SIMILAR / 100
            found += [(here, int(other)) for other in left[alike]]
            reached += left[alike].tolist()
            left = left[~alike]
    return found


def unsettled_places(sketches: np.ndarray, sizes: np.ndarray, groups: np.ndarray) -> list[int]:
    """Places of a band's documents that may be similar to one of another group."""
    if (groups == groups[0]).all():
        return []
    zeros, places, found = zeros_chances(sizes), np.arange(len(sizes)), np.zeros(len(sizes), bool)
    for here in places:
        rest = places[here + 1:][groups[here + 1:] != groups[here]]
        fit = 100 * np.minimum(sizes[here], sizes[rest]) >= SIMILAR * np.maximum(sizes[here], sizes[rest])
        rest = rest[fit & ~(found[here] & found[rest])]
        alike = similarity(sketches[here], sketches[rest], zeros[here], zeros[rest]) >= SIMILAR / 100 - SLACK * ERROR
        found[rest[alike]] = True
        found[here] |= alike.any()
    return np.flatnonzero(found).tolist()


def joining_links(sets: list[np.ndarray], groups: np.ndarray) -> list[tuple[int, int]]:
    """Links between similar sets that join all groups which any such link connects, without needless ones."""
    sizes, groups, found = np.array([len(s) for s in sets]), groups.copy(), []
    starts = np.concatenate([[0], np.cumsum(sizes)])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.zeros(len(values), bool)
    for here in range(len(sets) - 1):
        if (groups == groups[0]).all():
            break
        mine = codes[starts[here]:starts[here + 1]]
        own[mine] = True
        shared = np.add.reduceat(own[codes[starts[here + 1]:]], starts[here + 1:-1] - starts[here + 1], dtype=np.int64)
        own[mine] = False
        alike = 100 * shared >= SIMILAR * (sizes[here] + sizes[here + 1:] - shared)
        for other in here + 1 + np.flatnonzero(alike & (groups[here + 1:] != groups[here])):
            if groups[other] != groups[here]:
                found.append((here, int(other)))
                groups[groups == groups[other]] = groups[here]
    return found


def signatures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document: id, ``n_shingles``, a digest of its whole set and its registers."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in few_rows(batches):
            sets = [shingle_set(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                 pa.array([sketch(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                names=["id", "n_shingles", "same", "registers"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(sign, f"id {docs.schema[id_col].dataType.simpleString()}, n_shingles long, "
                                  "same binary, registers binary")


def sketch_bands(sketches: DataFrame) -> DataFrame:
    """``id`` and ``key`` of every band; sketches that agree on all registers of a band share its key."""
    width = 2 * ROWS
    bands = sketches.select("id", F.posexplode(F.array(*[
        F.substring("registers", width * band + 1, width) for band in range(BANDS)])).alias("band", "part"))
    return bands.select("id", F.xxhash64("band", "part").alias("key"))


def crowds(bands: DataFrame) -> DataFrame:
    """One ``key`` per set of documents that share a band, with its number of documents ``n``."""
    mark = F.xxhash64("id")
    return (bands.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(mark).alias("all"),
                                     F.min(mark).alias("low"), F.max(mark).alias("high")).where("n > 1")
            .groupBy("n", "all", "low", "high").agg(F.min("key").alias("key")).select("key", "n"))


def in_blocks(members: DataFrame, blocks: Column) -> DataFrame:
    """Add ``pair``: each band is cut into ``blocks``, and every two blocks meet under a ``pair`` of their own."""
    own, other = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.col("other")
    dealt = members.withColumn("blocks", blocks.cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.withColumn("pair", F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))


def bands_met(members: DataFrame) -> DataFrame:
    """The documents (``docs``) of each band or pair of its blocks.

    ``members`` has ``key``, ``n``, ``id``, ``group``, ``n_shingles`` and ``registers``.
    """
    blocks = F.when(F.col("n") <= BLOCK_ROWS, 1).otherwise(F.ceil(2 * F.col("n") / BLOCK_ROWS))
    return in_blocks(members, blocks).groupBy("key", "pair").agg(F.collect_list(F.struct(
        "id", "registers", "n_shingles", F.xxhash64("group").alias("group"))).alias("docs")).where(F.size("docs") > 1)


def chosen(met: DataFrame, choose: Callable[..., list], kind: str) -> Column:
    """What ``choose`` finds among the sketches, sizes and groups of each row's documents."""
    @F.pandas_udf(f"array<{kind}>")
    def compare(registers: pd.Series, sizes: pd.Series, groups: pd.Series) -> pd.Series:
        return pd.Series([choose(np.frombuffer(b"".join(r), np.uint16).reshape(-1, BUCKETS), np.asarray(n, float),
                                 np.asarray(g)) for r, n, g in zip(registers, sizes, groups)], dtype=object)

    return compare(met["docs.registers"], met["docs.n_shingles"], met["docs.group"])


def likely_pairs(members: DataFrame) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` that join the documents of each band which seem similar enough."""
    met = bands_met(members)
    pairs = met.select("docs.id", F.explode(chosen(met, tree_pairs, "array<int>")).alias("pair"))
    ids = F.col("id")[F.col("pair")[0]], F.col("id")[F.col("pair")[1]]
    return pairs.select(F.least(*ids).alias("a"), F.greatest(*ids).alias("b")).distinct()


def full_sets(wanted: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The whole shingle set of each ``id`` in ``wanted``."""
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            sets = [shingle_set(t).view(np.int64) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))],
                                             names=["id", "shingles"])

    texts = rows_with_keys(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), wanted, "id")
    kind = docs.schema[id_col].dataType.simpleString()
    sets = texts.mapInArrow(shingle, f"id {kind}, shingles array<long>").where("size(shingles) > 0")
    return materialise(sets.dropDuplicates(["id"]), "shingle-sets")


def confirmed_links(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    wanted = materialise(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "paired-ids")
    sets = full_sets(wanted, docs, id_col, text_col)
    both = pairs.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
    shared = F.size(F.array_intersect("sa", "sb"))
    return both.where(100 * shared >= SIMILAR * (F.size("sa") + F.size("sb") - shared)).select("a", "b")


def in_mixed_bands(members: DataFrame) -> DataFrame:
    """The ``members`` of bands that hold documents of several groups."""
    mixed = members.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    return join_groups(members, mixed.select("key"), ["key"], "inner")


def links_between_groups(members: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Links ``a``, ``b`` that join the groups of ``members`` between which any similar documents share a band."""
    met, fields = bands_met(members), ["id", "n_shingles", "group"]
    places = met.select("key", *[f"docs.{f}" for f in fields],
                        F.explode(chosen(met, unsettled_places, "int")).alias("at"))
    found = places.select("key", *[F.col(f)[F.col("at")].alias(f) for f in fields]).distinct()
    unsettled = materialise(found, "unsettled")
    sets = full_sets(materialise(unsettled.select("id").distinct(), "unsettled-ids"), docs, id_col, text_col)
    loads = unsettled.groupBy("key").agg(F.sum("n_shingles").alias("load"))
    blocks = F.when(F.col("load") <= BLOCK_SHINGLES, 1).otherwise(F.ceil(2 * F.col("load") / BLOCK_SHINGLES))
    dealt = in_blocks(join_groups(unsettled, loads, ["key"], "inner"), blocks)

    def link(table: pa.Table) -> pa.Table:
        found = joining_links([s.values.to_numpy() for s in table.column("shingles")], table.column("group").to_numpy())
        ids, (a, b) = table.column("id"), np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids.take(pa.array(a)), "b": ids.take(pa.array(b))})

    kind = docs.schema[id_col].dataType.simpleString()
    return (dealt.select("key", "pair", "id", "group").join(sets, "id").groupBy("key", "pair")
            .applyInArrow(link, f"a {kind}, b {kind}").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets are alike, directly or through others.

    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (the smallest id reachable, its own included) and ``kept`` (whether that is
    its own).  NULL texts and texts without words have no shingles and stay
    alone.  Rows repeating an id with different texts count as one document
    with any of these texts.  Other columns are ignored; no rows give no rows.
    """
    signed = materialise(signatures(docs, id_col, text_col), "sketches")
    groups = signed.where("n_shingles > 0").groupBy("same").agg(F.min("id").alias("first"))
    members = join_groups(signed.select("id", "n_shingles", "same"), groups, ["same"])
    members = materialise(members.select("id", "n_shingles", F.coalesce("first", "id").alias("first")), "members")

    firsts = members.where("id = first and n_shingles > 0").select("id").distinct()
    sketches = signed.where("n_shingles > 0").join(firsts, "id", "left_semi").dropDuplicates(["id"])

    bands = sketch_bands(sketches)
    shared = materialise(join_groups(bands, crowds(bands), ["key"], "inner"), "shared-bands")
    sketches = sketches.select("id", "n_shingles", "registers")
    pairs = materialise(likely_pairs(shared.withColumn("group", F.col("id")).join(sketches, "id")), "tree-pairs")
    groups = connected_components(materialise(confirmed_links(pairs, docs, id_col, text_col), "links"))
    grouped = shared.join(groups.toDF("id", "group"), "id", "left").withColumn("group", F.coalesce("group", "id"))
    mixed = materialise(in_mixed_bands(grouped), "mixed-bands").join(sketches, "id")
    links = materialise(links_between_groups(mixed, docs, id_col, text_col), "other-links")
    components = groups if links.isEmpty() else connected_components(groups.union(links))

    labelled = join_groups(members, components.toDF("first", "component"), ["first"])
    component = F.coalesce("component", "first")
    return labelled.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                           F.col("id").eqNullSafe(component).alias("kept"))
