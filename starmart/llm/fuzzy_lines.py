"""Removing lines that nearly repeat another line of the corpus.

A line is described by its character shingles: the eight characters from every
place on; a shorter line is one shingle.  Its MinHash signature
is the smallest of their hashes in ascending order, and each two neighbours in
it form a band; lines that share a band are candidates.  The exact similarity
of the shingle sets confirms each pair, and of every group of linked lines only
the first in the corpus stays.  DataFrame expressions only.

With 16 bands a pair at similarity 0.75 shares none with a probability of about
2 in 10,000.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.buckets import groups_in_buckets
from starmart.llm.shared import materialise, rows_with_keys
from starmart.operators.skew import join_groups

#: Links need shared / all shingles of at least SIMILAR / 100.
SIMILAR = 75
BANDS = 16
SHINGLE_CHARACTERS = 8


def line_shingles(line: Column) -> Column:
    """Distinct hashes of the line's character shingles in ascending order."""
    def hashes(wide: Column) -> Column:
        last = F.greatest(F.octet_length(wide) / 4 - SHINGLE_CHARACTERS, F.lit(0)).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
            F.substring(wide, 4 * i + 1, F.lit(4 * SHINGLE_CHARACTERS))))

    # Four bytes for every character, so that each shingle is found by its place.  As the only element
    # of an array the line is encoded once, not again for every shingle.
    return F.sort_array(F.array_distinct(F.get(F.transform(F.array(F.encode(line, "UTF-32")), hashes), F.lit(0))))


def line_bands(shingles: Column) -> Column:
    """Keys of the signature's bands; a single shingle is a band of its own."""
    last = F.least(F.size(shingles) - 1, F.lit(BANDS))
    return F.when(F.size(shingles) < 2, shingles).otherwise(F.transform(
        F.sequence(F.lit(0), last - 1), lambda i: F.xxhash64(F.get(shingles, i), F.get(shingles, i + 1))))


def corpus_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line that is not blank: document, its text's hash, line number, the line and its hash."""
    text = F.col(text_col)
    lines = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"),
                        F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(" \t\r"))).where("line <> ''")
    return lines.withColumn("line_hash", F.xxhash64("line"))


def similar_lines(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The pairs of line hashes whose shingle sets are similar enough."""
    wanted = materialise(pairs.select(F.explode(F.array("a", "b")).alias("line_hash")).distinct(), "paired-lines")
    needed = rows_with_keys(lines, wanted, "line_hash").groupBy("line_hash").agg(F.first("line").alias("line"))
    sets = needed.select("line_hash", line_shingles(F.col("line")).alias("shingles"))
    sets = materialise(sets.select("line_hash", F.size("shingles").alias("n"), "shingles"), "line-shingles")
    sizes = sets.select("line_hash", "n")
    # Sets of too different sizes cannot be similar, so they need not meet.
    sized = pairs.join(sizes.toDF("a", "na"), "a").join(sizes.toDF("b", "nb"), "b").where(
        100 * F.least("na", "nb") >= SIMILAR * F.greatest("na", "nb"))
    both = sized.join(sets.select("line_hash", "shingles").toDF("a", "sa"), "a").join(
        sets.select("line_hash", "shingles").toDF("b", "sb"), "b")
    shared = F.size(F.array_intersect("sa", "sb"))
    return both.where(100 * shared >= SIMILAR * (F.col("na") + F.col("nb") - shared)).select("a", "b")


def line_groups(lines: DataFrame) -> DataFrame:
    """Hashes of lines linked by similarity (``node``) with the smallest of their group (``component``)."""
    different = lines.select(F.col("line_hash").alias("id"), "line").distinct()
    shingled = different.select("id", line_shingles(F.col("line")).alias("shingles"))
    bands = shingled.select("id", F.explode(line_bands(F.col("shingles"))).alias("key"))
    return groups_in_buckets(bands, lambda pairs: similar_lines(pairs, lines))


def repeated_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The numbers of the lines to drop (``dropped``) per document that has any."""
    lines = corpus_lines(docs, id_col, text_col)
    places = materialise(lines.select("id", "text_hash", "line_no", "line_hash"), "line-places")
    groups = line_groups(lines).toDF("line_hash", "group")
    member = F.coalesce("group", "line_hash").alias("group")
    grouped = join_groups(places, groups, ["line_hash"]).select("id", "text_hash", "line_no", member)
    place = F.struct("id", "text_hash", "line_no")
    first = (grouped.groupBy("group").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("group", "first"))
    repeats = join_groups(grouped, materialise(first, "first-lines"), ["group"], "inner")
    return (repeats.where(place != F.col("first")).groupBy("id", "text_hash")
            .agg(F.collect_set("line_no").alias("dropped")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove from every text the lines that (nearly) repeat an earlier line.

    Earlier means a smaller id, then an earlier line.  Returns one row per
    input row: the id, ``n_lines``, ``n_dropped`` and the remaining text.
    Blank lines always stay; NULL texts stay NULL with no lines.  Rows
    repeating both id and text keep the same lines.  Other columns are ignored.
    """
    dropped = materialise(repeated_lines(docs, id_col, text_col), "dropped-lines")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                       F.col(text_col).alias("text"))
    joined = rows.join(dropped, rows["id"].eqNullSafe(dropped["id"]) & (rows["text_hash"] == dropped["text_hash"]),
                       "left").select(rows["id"], "text", "dropped")
    lines = F.split("text", "\n")
    rest = F.filter(lines, lambda line, at: ~F.array_contains("dropped", at))
    return joined.select(
        F.col("id").alias(id_col), F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")).alias("text"))
