"""Structured Streaming over the listening log as daily files arrive.

Log files land in ``log_data/{year}/{month}/{day}/`` folders; the folder names
the log date.  Each job is a streaming query with a checkpoint folder, so a
stopped job restarts exactly where it left off:

* ``stream_songplays``: plays matched to the catalog (a stream-static join)
  and appended to the fact per micro-batch, exactly once.
* ``stream_plays_per_hour``: plays counted per event-time hour, however late
  they arrive.
* ``stream_dedup_events``: repeated rows from replayed files dropped by
  comparing them with the clean log of the same days.
* ``stream_users_latest``: each batch merged into the users_current table.

Every run uses the available-now trigger: it processes the files present
when it starts, in micro-batches, and stops; running it again later picks up
only the new files.  No file is too old to be read and no row too late to count; a
record that is not valid JSON stops the stream.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starmart.operators import star
from starmart.operators.loaders import Warehouse
from starmart.operators.users_current import merge_users_current, users_current
from starmart.operators.staging import stage_events
from starmart.plans.star_load import STREAM_SLICE
from starmart.sources.paths import DAY_FOLDERS, day_of_file
from starmart.specs import SONGPLAYS

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def read_log_stream(spark: SparkSession, landing: str, schema: T.StructType,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The log as a stream of JSON-lines files, with ``log_date`` from the folder."""
    # By default files over a week older than the newest one are skipped.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d").option("mode", "FAILFAST")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.json(f"{landing.rstrip('/')}/{DAY_FOLDERS}")
    return df.withColumn("log_date", day_of_file())


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def event_time(ts_ms: Column) -> Column:
    """Epoch ms truncated to seconds as TIMESTAMP, the type watermarks need."""
    return F.timestamp_seconds(((ts_ms - ts_ms % 1000) / 1000).cast("bigint"))


def to_zone_free(ts: Column) -> Column:
    """A TIMESTAMP instant as the zone-free UTC wall time (TIMESTAMP_NTZ)."""
    return F.timestamp_add("SECOND", F.unix_seconds(ts), F.expr(_EPOCH_NTZ))


def _written(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Rows written under ``folder/batch_id=N``; empty when no batch has run."""
    try:
        return spark.read.parquet(folder)
    except AnalysisException:
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))


def stream_songplays(spark: SparkSession, landing: str, schema: T.StructType,
                     staged_songs: DataFrame, wh: Warehouse, checkpoint: str) -> DataFrame:
    """Append each arriving play, matched to the catalog, to the songplays table.

    A micro-batch is published as a slice named after the stream and the
    batch, so one replayed after a restart replaces its own rows.  Files of log
    days that the table already covers add nothing.
    """
    wh.create(SONGPLAYS)
    log = read_log_stream(spark, landing, schema)
    loaded = sorted(wh.days(SONGPLAYS))
    events = stage_events(log.where(~F.col("log_date").isin(loaded)) if loaded else log)
    fact = star.songplays(events, staged_songs).select(SONGPLAYS.names)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        wh.append(SONGPLAYS, batch, validate=False, slice_name=f"{STREAM_SLICE}{batch_id} of {checkpoint}")

    _run(fact.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    return wh.table(SONGPLAYS)


def stream_plays_per_hour(spark: SparkSession, landing: str, schema: T.StructType,
                          sink: str, checkpoint: str) -> DataFrame:
    """Plays per event-time hour, whenever they arrive.

    Each micro-batch writes its own counts under its id (a replayed batch
    overwrites its own output); reading sums them.
    """
    plays = read_log_stream(spark, landing, schema).where(F.col("page") == F.lit(star.PLAY_PAGE))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        hour = F.window(event_time(F.col("ts")), "1 hour")
        (batch.groupBy(hour.alias("w")).agg(F.count(F.lit(1)).alias("plays"))
         .select(to_zone_free(F.col("w.start")).alias("window_start"),
                 to_zone_free(F.col("w.end")).alias("window_end"), "plays")
         .write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}"))

    _run(plays.writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return hourly_totals(spark, sink)


def hourly_totals(spark: SparkSession, sink: str) -> DataFrame:
    """Each hour's plays over all batches."""
    schema = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                           T.StructField("window_end", T.TimestampNTZType()), T.StructField("plays", T.LongType())])
    return (_written(spark, sink, schema).groupBy("window_start", "window_end")
            .agg(F.sum("plays").alias("plays")))


def distinct_new_rows(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Each distinct row of ``rows`` that ``known``, with the same columns, does not hold; NULLs are equal.

    Both are grouped together, so that each row is shuffled once.
    """
    both = rows.select("*", F.lit(False).alias("_known")).union(known.select("*", F.lit(True).alias("_known")))
    return both.groupBy(rows.columns).agg(F.bool_or("_known").alias("_known")).where("not _known").drop("_known")


def stream_dedup_events(spark: SparkSession, landing: str, schema: T.StructType,
                        sink: str, checkpoint: str) -> DataFrame:
    """Write each distinct log row once, dropping repeats from replayed files.

    A repeat carries the same log date as its original, so each batch is
    compared with those days of the clean log that it brings rows for; the
    batch's own earlier output is left out, so a replayed batch rewrites it.
    """
    rows = read_log_stream(spark, landing, schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        days = [r[0] for r in batch.select("log_date").distinct().collect()]
        clean = _written(spark, sink, batch.schema).where(
            (F.col("batch_id") != batch_id) & F.col("log_date").isin(days))
        (distinct_new_rows(batch.select(rows.columns), clean.select(rows.columns))
         .write.mode("overwrite").partitionBy("log_date").parquet(f"{sink}/batch_id={batch_id}"))

    _run(rows.writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _written(spark, sink, rows.schema).select(rows.columns)


def stream_users_latest(spark: SparkSession, landing: str, schema: T.StructType,
                        wh: Warehouse, checkpoint: str) -> DataFrame:
    """Merge each batch's per-user latest play into users_current.

    The merge is idempotent, so a batch replayed after a restart changes
    nothing, and a late row never overwrites a later play.
    """
    events = stage_events(read_log_stream(spark, landing, schema))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_users_current(wh, batch)

    _run(events.writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    wh.remove_superseded_versions()
    return users_current(wh)
