"""Settlements, suggestions, the anonymized release, port traffic and the data dictionary on
small made-up rows, and the dictionary against plain counts of the sample tables."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from marketlake.operators import passes, release, settlements
from marketlake.sources import feeds

TS, D = dt.datetime, dt.date


def test_settlements_carry_debts(spark):
    """A refund in a later week is taken back, what exceeds the week's earnings from the next payouts."""
    rows = [(1, 7, "completed", 100, TS(2024, 1, 3)), (1, 7, "completed", 100, TS(2024, 1, 3)),
            (1, 7, "refunded", 100, TS(2024, 1, 15)),                                              # exactly Monday 00:00
            (2, 7, "completed", 50, TS(2024, 1, 30)),
            (3, 7, "completed", 900, TS(2024, 1, 9)), (3, 7, "refunded", 900, TS(2024, 1, 10)),    # within one week: nothing
            (4, 7, "completed", 10, TS(2024, 2, 6)), (4, 8, "completed", 20, TS(2024, 2, 14))]     # moves to another restaurant
    orders = (spark.createDataFrame(rows, "order_id long, restaurant_id long, status string, subtotal int, updated_at timestamp_ntz")
              .withColumn("subtotal", F.col("subtotal").cast("decimal(18,2)")))
    got = [tuple(r) for r in settlements.restaurant_settlements(orders).orderBy("restaurant_id", "week_start").collect()]
    amounts = [(7, D(2024, 1, 1), 80, 0, 0, 80, 0), (7, D(2024, 1, 8), 0, 0, 0, 0, 0), (7, D(2024, 1, 15), 0, 80, 0, 0, 80),
               (7, D(2024, 1, 22), 0, 0, 80, 0, 80), (7, D(2024, 1, 29), 40, 0, 80, 0, 40), (7, D(2024, 2, 5), 8, 0, 40, 0, 32),
               (7, D(2024, 2, 12), 0, 8, 32, 0, 40), (8, D(2024, 2, 12), 16, 0, 0, 16, 0)]
    assert got == [(r, w, *map(Decimal, a)) for r, w, *a in amounts]
    assert settlements.restaurant_settlements(orders.filter("false")).count() == 0


def test_pass_profit_counts_each_side_once(spark):
    """Two passes of one plan and three orders in a month: neither side multiplies the other."""
    subs = spark.createDataFrame([(1, 5, "plus", TS(2025, 3, 2), None, "active"), (2, 6, "plus", TS(2025, 3, 1), TS(2025, 3, 20), "expired"),
                                  (3, 5, "gone", TS(2025, 3, 3), None, "active")],
                                 "subscription_id long, user_id long, plan_id string, started_at timestamp_ntz, ended_at timestamp_ntz, status string")
    plans = spark.sql("SELECT 'plus' AS plan_id, 10.00BD AS monthly_price, 20.00BD AS free_delivery_threshold, 5 AS discount_percent")
    orders = spark.createDataFrame([(1, 5, TS(2025, 3, 4), "completed", "20.00"), (2, 5, TS(2025, 3, 5), "completed", "19.90"), (3, 5, TS(2025, 3, 5), "refunded", "90.00"),
                                    (4, 6, TS(2025, 3, 5), "completed", "90.00"), (5, 5, TS(2025, 3, 1), "completed", "90.00")],
                                   "order_id long, user_id long, created_at timestamp_ntz, status string, subtotal string")
    orders = orders.withColumn("subtotal", F.col("subtotal").cast("decimal(18,2)")).withColumn("delivery_fee", F.lit("3.00").cast("decimal(18,2)"))
    got = {r["month"]: tuple(r)[2:] for r in passes.pass_profit(orders, subs, plans, "2025-03-01", "2025-04-01").collect()}
    # The discount on 19.90 is 0.995, half to even 1.00.
    assert got == {D(2025, 3, 1): (2, Decimal("20.00"), 2, Decimal("3.00"), Decimal("2.00"), Decimal("15.00")),
                   D(2025, 4, 1): (1, Decimal("10.00"), 0, Decimal("0.00"), Decimal("0.00"), Decimal("10.00"))}


def test_release_hides_small_groups(spark, tmp_path):
    """Five of a zone are released with it, five spread over a city without it, the others not at all."""
    # Made-up diners: (zone, how many).
    spread = [(1, 5), (2, 3), (3, 2), (4, 4), (99, 4)]
    people = [(100 * z + i, z, TS(2024, 5, 1 + i), "office") for z, n in spread for i in range(n)] + [(900, 1, TS(2024, 5, 1), "student")]
    diners = spark.createDataFrame(people, "user_id long, zone_id long, created_at timestamp_ntz, segment string")
    zones = spark.createDataFrame([(1, "A"), (2, "A"), (3, "A"), (4, "B")], "zone_id long, city string")
    orders = spark.createDataFrame([(u, TS(2025, 1, 9), "completed", 12.4) for u in (100, 100, 200, 400, 900)] + [(100, TS(2025, 1, 9), "refunded", 3.0)],
                                   "user_id long, created_at timestamp_ntz, status string, total double")
    got = release.anonymized_release(diners, zones, orders, "a secret made up for this test", str(tmp_path))
    rows = got.collect()
    assert sorted((r["level"], r["city"], r["zone_id"], r["orders"]) for r in rows if r["zone_id"]) == [("zone", "A", 1, 0)] * 4 + [("zone", "A", 1, 2)]
    assert sorted((r["level"], r["city"], r["orders"]) for r in rows if r["zone_id"] is None) == [("city", "A", 0)] * 4 + [("city", "A", 1)]
    assert {r["signup_quarter"] for r in rows} == {D(2024, 4, 1)} and len({r["pseudonym"] for r in rows}) == 10

    published = spark.read.parquet(str(tmp_path / "orders"))
    counts = {r["pseudonym"]: r["count"] for r in published.filter("status = 'completed'").groupBy("pseudonym").count().collect()}
    assert counts == {r["pseudonym"]: r["orders"] for r in rows if r["orders"]}
    assert published.count() == 4 and published.columns == ["pseudonym", "month", "status", "total"]


def test_port_traffic_keeps_the_newest_usable_fetch(spark):
    def page(*attributes):
        return json.dumps({"features": [{"attributes": a} for a in attributes]})

    # Made-up fetches of two pages.
    port = {"portname": "A", "year": 2024}
    docs = [(1, 1, TS(2025, 1, 1), page({**port, "vessel_count_tug": 99})),
            (2, 1, TS(2025, 1, 2), page({**port, "vessel_count_tug": 1, "capacity_tug_dwt": 2.5}, {**port, "vessel_count_tug": None, "capacity_tug_dwt": 50, "vessel_count_ferry": 3})),
            (3, 1, TS(2025, 1, 3), '{"features": []}'), (4, 1, TS(2025, 1, 4), '{"features": [{"attr'), (5, 1, TS(2025, 1, 5), "[1]"),
            (6, 2, TS(2025, 1, 1), page({"vessel_count_tug": 0}, {"vessel_count_tug": 0}, {}))]
    docs = spark.createDataFrame([(i, "port_transits", p, t, b) for i, p, t, b in docs], "doc_id long, source string, page int, fetched_at timestamp_ntz, body string")
    got = {tuple(r) for r in feeds.port_traffic(docs).collect()}
    assert got == {("A", 2024, "tug", 1, 1, 2.5, 0.25), ("A", 2024, "ferry", 1, 3, None, 0.75), (None, None, "tug", 2, 0, None, None)}
