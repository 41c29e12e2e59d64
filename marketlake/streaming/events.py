"""The app event stream: exactly-once ingest and live sessions.

Two chained streaming queries, each restartable from its own checkpoint:

1. ``ingest_events`` reads landed event files, drops re-sent copies of an
   ``event_id`` (state kept for as long as an event may still arrive: four days
   of event time), and appends the events to a Parquet table. The file sink's commit log makes each micro-batch land once,
   even when a run is stopped and restarted.
2. ``stream_sessions`` reads that table as a stream and builds per-user sessions
   with an event-time session window. Late events (up to four days) merge into
   the sessions they bridge while those sessions are still open; a session is
   written once the watermark has passed its end.

``sessions_table`` adds the sessions that were still open when the stream last
stopped, computed from the ingested events, so that it states the sessions of
the whole stream so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators.sessions import sessionize
from marketlake.sources.files import path_exists

# The app event record as landed.
APP_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_timestamp", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("platform", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("properties", T.StringType()),
])
EVENT_COLUMNS = [f.name for f in APP_EVENT_SCHEMA.fields]
# The ingested table adds the partition column event_date.
INGESTED_SCHEMA = T.StructType(APP_EVENT_SCHEMA.fields + [T.StructField("event_date", T.DateType())])
SESSION_SCHEMA = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, events bigint, checkouts bigint"

LATENESS = "4 days"
SESSION_GAP_MINUTES = 30
CHECKOUT_EVENT = "checkout_completed"


def _event_time() -> F.Column:
    # Watermarks need a zoned timestamp; the session time zone is UTC, so this is the same instant.
    return F.col("event_timestamp").cast("timestamp")


def ingest_events(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                  lateness: str = LATENESS, files_per_batch: int | None = None, file_glob: str | None = None):
    """Append each distinct ``event_id`` of the landed event files once to ``table_path``.

    ``source`` is the landing folder; ``file_glob`` limits it to matching file names.

    Runs until the files present now are processed (``availableNow``) and returns
    the finished streaming query. Restarting with the same ``checkpoint`` resumes
    where the last run stopped.
    """
    reader = spark.readStream.schema(APP_EVENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    events = (reader.parquet(source)
              .withColumn("_event_time", _event_time())
              .withWatermark("_event_time", lateness)
              .dropDuplicatesWithinWatermark(["event_id"])
              .select(*EVENT_COLUMNS, F.to_date("event_timestamp").alias("event_date")))
    query = (events.writeStream.format("parquet").outputMode("append")
             .option("path", table_path).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested event table with the landed columns."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(table_path).select(*EVENT_COLUMNS)


def stream_sessions(spark: SparkSession, table_path: str, sessions_path: str, checkpoint: str,
                    gap_minutes: int = SESSION_GAP_MINUTES, lateness: str = LATENESS,
                    checkout_event: str = CHECKOUT_EVENT):
    """Closed sessions of the ingested events, appended to ``sessions_path`` as they close.

    A gap of exactly ``gap_minutes`` continues a session: the window gap is one
    microsecond longer, the resolution of the timestamps.
    """
    # Each task merges the events it has read into sessions before they are dealt by user,
    # so that a user who sends very many arrives as a few sessions.
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    gap = f"{gap_minutes} minutes 1 microsecond"
    events = (spark.readStream.schema(INGESTED_SCHEMA).parquet(table_path)
              .withColumn("_event_time", _event_time())
              .withWatermark("_event_time", lateness))
    sessions = (events.groupBy("user_id", F.session_window("_event_time", gap).alias("_w"))
                .agg(F.min("event_timestamp").alias("session_start"), F.max("event_timestamp").alias("session_end"),
                     F.count(F.lit(1)).alias("events"),
                     F.count_if(F.col("event_name") == checkout_event).alias("checkouts"))
                .select("user_id", "session_start", "session_end", "events", "checkouts"))
    query = (sessions.writeStream.format("parquet").outputMode("append")
             .option("path", sessions_path).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def session_rows(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES,
                 checkout_event: str = CHECKOUT_EVENT) -> DataFrame:
    """Batch sessions of distinct events: (user_id, session_start, session_end, events, checkouts)."""
    tagged = sessionize(events, gap_minutes=gap_minutes)
    e = events.select("event_id", "event_name", "event_timestamp").dropDuplicates(["event_id"])
    return (tagged.join(e, "event_id")
            .groupBy("user_id", "session_start")
            .agg(F.max("event_timestamp").alias("session_end"), F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("event_name") == checkout_event).alias("checkouts")))


def sessions_table(spark: SparkSession, table_path: str, sessions_path: str,
                   gap_minutes: int = SESSION_GAP_MINUTES, checkout_event: str = CHECKOUT_EVENT) -> DataFrame:
    """Every session of the events ingested so far: the closed sessions written by the
    stream, plus the still-open sessions built from each user's events after their
    last closed session (closed sessions are final, so later events start anew)."""
    events = spark.read.schema(INGESTED_SCHEMA).parquet(table_path).select(*EVENT_COLUMNS)
    if path_exists(spark, sessions_path):
        closed = spark.read.schema(SESSION_SCHEMA).parquet(sessions_path)
    else:
        closed = spark.createDataFrame([], SESSION_SCHEMA)
    last_closed = closed.groupBy("user_id").agg(F.max("session_end").alias("_closed_until"))
    pending = (events.join(last_closed, "user_id", "left")
               .filter(F.col("_closed_until").isNull() | (F.col("event_timestamp") > F.col("_closed_until")))
               .select(*EVENT_COLUMNS))
    return closed.unionByName(session_rows(pending, gap_minutes, checkout_event))
