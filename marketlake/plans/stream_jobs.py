"""Streaming jobs over the landed event and order feeds.

Each run takes the files present at its start (an ``availableNow`` trigger),
keeps its tables and progress in one folder per job and landing folder below the
shared checkpoint folder, and returns the resulting table. The next run of the job on
the same landing folder reads only the files that have come since; one run of a job at a
time may do so.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import shared_folder
from marketlake.sources.tables import landing
from marketlake.streaming import events as event_stream
from marketlake.streaming import orders as order_feed


def _work_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where a job keeps what it has taken from a landing folder, the same in every run."""
    return f"{shared_folder(spark)}/streams/{job}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def event_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The app event stream ingested once per event id."""
    work = _work_folder(spark, "event_stream_ingest", data_dir)
    folder, glob = landing(data_dir, "app_events")
    event_stream.ingest_events(spark, folder, f"{work}/events", f"{work}/_ingest", file_glob=glob)
    return event_stream.read_ingested(spark, f"{work}/events")


def session_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live per-user sessions of the app event stream, late events merged in."""
    work = _work_folder(spark, "session_stream", data_dir)
    folder, glob = landing(data_dir, "app_events")
    event_stream.ingest_events(spark, folder, f"{work}/events", f"{work}/_ingest", file_glob=glob)
    event_stream.stream_sessions(spark, f"{work}/events", f"{work}/sessions", f"{work}/_sessions")
    return event_stream.sessions_table(spark, f"{work}/events", f"{work}/sessions")


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order record feed merged into one current row per order."""
    work = _work_folder(spark, "current_orders", data_dir)
    folder, glob = landing(data_dir, "food_orders")
    order_feed.merge_order_feed(spark, folder, f"{work}/orders", f"{work}/_progress", file_glob=glob)
    return order_feed.read_orders(spark, f"{work}/orders")
