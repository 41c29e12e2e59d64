"""Streaming ingest, live sessions and the order merge: restarts, splits and late events."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from marketlake.plans import stream_jobs
from marketlake.streaming import events as ev
from marketlake.streaming import orders as of


def _land(df, folder, name):
    """Land ``df`` as one Parquet file ``folder/name.parquet``, as a feed drops its files."""
    staging = os.path.join(os.path.dirname(folder), "_staging", name)
    df.coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    (part,) = glob.glob(os.path.join(staging, "part-*.parquet"))
    os.rename(part, os.path.join(folder, f"{name}.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_and_sessions_survive_restart(spark, odd_dir, tmp_path):
    events = spark.read.parquet(os.path.join(odd_dir, "app_events.parquet"))
    bounds = [None, dt.datetime(2024, 7, 1), dt.datetime(2025, 1, 1), dt.datetime(2025, 7, 1), None]
    landing, table, sessions = str(tmp_path / "landing"), str(tmp_path / "events"), str(tmp_path / "sessions")
    parts = []
    for i in range(4):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col("received_at") >= F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            cond = cond & (F.col("received_at") < F.lit(bounds[i + 1]))
        parts.append(events.filter(cond))
    # First run sees half of the feed, the restarted run the rest.
    for i in (0, 1):
        _land(parts[i], landing, f"part{i}")
    ev.ingest_events(spark, landing, table, str(tmp_path / "_ingest"), files_per_batch=1)
    ev.stream_sessions(spark, table, sessions, str(tmp_path / "_sessions"))
    for i in (2, 3):
        _land(parts[i], landing, f"part{i}")
    ev.ingest_events(spark, landing, table, str(tmp_path / "_ingest"), files_per_batch=1)
    ev.stream_sessions(spark, table, sessions, str(tmp_path / "_sessions"))

    ingested = ev.read_ingested(spark, table)
    assert _rows(ingested) == _rows(events.dropDuplicates(["event_id"]))
    got = ev.sessions_table(spark, table, sessions)
    assert _rows(got) == _rows(ev.session_rows(events))


def test_late_event_bridges_sessions(spark, tmp_path):
    t0 = dt.datetime(2024, 3, 1, 12, 0, 0)
    schema = ev.APP_EVENT_SCHEMA

    def row(i, minutes, name="search", late_days=0):
        t = t0 + dt.timedelta(minutes=minutes)
        return (i, 1, None, name, t, t + dt.timedelta(days=late_days), "ios", "home", None)

    landing, table, sessions = str(tmp_path / "landing"), str(tmp_path / "events"), str(tmp_path / "sessions")
    # Made-up events: two sessions 50 minutes apart, the next exactly 30 minutes later,
    # and later traffic that moves the watermark on.
    _land(spark.createDataFrame([row(1, 0), row(2, 50), row(3, 80, "checkout_completed"), row(4, 60 * 24 * 3)],
                                schema), landing, "a")
    ev.ingest_events(spark, landing, table, str(tmp_path / "_i"))
    ev.stream_sessions(spark, table, sessions, str(tmp_path / "_s"))
    # The event that closes the gap arrives three days late, with a repeat of event 2.
    _land(spark.createDataFrame([row(5, 25, late_days=3), row(2, 50)], schema), landing, "b")
    ev.ingest_events(spark, landing, table, str(tmp_path / "_i"))
    ev.stream_sessions(spark, table, sessions, str(tmp_path / "_s"))
    got = _rows(ev.sessions_table(spark, table, sessions))
    assert got == [
        (1, t0, t0 + dt.timedelta(minutes=80), 4, 1),
        (1, t0 + dt.timedelta(days=3), t0 + dt.timedelta(days=3), 1, 0),
    ]


def test_order_merge_is_split_and_replay_invariant(spark, odd_dir, tmp_path):
    feed = spark.read.parquet(os.path.join(odd_dir, "food_orders.parquet")).select(*of.ORDER_COLUMNS)
    expected = _rows(of.merge_batch(None, feed))
    halves = feed.randomSplit([0.5, 0.5], seed=7)
    # Newer half first, then the older half twice.
    landing = str(tmp_path / "landing")
    _land(halves[1], landing, "b1")
    of.merge_order_feed(spark, landing, str(tmp_path / "orders"), str(tmp_path / "_progress"))
    _land(halves[0], landing, "b2")
    _land(halves[0], landing, "b3")
    of.merge_order_feed(spark, landing, str(tmp_path / "orders"), str(tmp_path / "_progress"))
    got = of.read_orders(spark, str(tmp_path / "orders"))
    assert _rows(got) == expected
    # Upserting batch by batch gives the same table.
    step = of.merge_batch(of.merge_batch(None, halves[0]), halves[1])
    assert _rows(of.merge_batch(step, halves[1])) == expected


def test_a_small_batch_writes_only_its_days(spark, odd_dir, tmp_path):
    feed = spark.read.parquet(os.path.join(odd_dir, "food_orders.parquet")).select(*of.ORDER_COLUMNS).filter("created_at IS NOT NULL")
    landing, table = str(tmp_path / "landing"), tmp_path / "orders"
    assert of.read_orders(spark, str(table)).count() == 0
    _land(feed, landing, "b1")
    of.merge_order_feed(spark, landing, str(table), str(tmp_path / "_progress"))
    days = {p.name for p in table.iterdir() if p.is_dir()}
    day = feed.groupBy(F.to_date("created_at").alias("day")).count().orderBy(F.desc("count")).first().day
    later = feed.filter(F.to_date("created_at") == day).withColumn("status", F.lit("refunded")).withColumn("updated_at", F.lit(dt.datetime(2026, 1, 1)))
    _land(later, landing, "b2")
    of.merge_order_feed(spark, landing, str(table), str(tmp_path / "_progress"))
    assert [d for d in days if len(list((table / d).glob("batch=*"))) > 1] == [f"order_day={day}"]
    assert _rows(of.read_orders(spark, str(table))) == _rows(of.merge_batch(None, feed.unionByName(later)))


def test_jobs_read_only_new_files(spark, odd_dir, tmp_path):
    landing = str(tmp_path / "landing")
    jobs = {"app_events": (stream_jobs.session_stream, "received_at"), "food_orders": (stream_jobs.current_orders, "updated_at")}
    tables = {name: spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet")) for name in jobs}
    for name, (job, arrival) in jobs.items():
        _land(tables[name].filter(F.col(arrival) < dt.datetime(2025, 1, 1)), landing, name)
        job(spark, landing)
        # Had a run read the first file again, it would now miss its rows.
        (tmp_path / "landing" / f"{name}.parquet").write_bytes(b"")
        _land(tables[name].filter(F.col(arrival) >= dt.datetime(2025, 1, 1)), landing, f"{name}-2")
    got = _rows(stream_jobs.session_stream(spark, landing))
    assert got == _rows(ev.session_rows(tables["app_events"].filter("received_at IS NOT NULL")))
    orders = tables["food_orders"].filter("updated_at IS NOT NULL")
    assert _keys(stream_jobs.current_orders(spark, landing)) == _keys(of.merge_batch(None, orders))


def _keys(orders):
    return _rows(orders.select("order_id", "updated_at"))
