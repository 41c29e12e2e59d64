"""Finance identities, fleet interval merging, rule scores and the refund-burst detector."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlake.operators import detectors, finance, marketing, sampling, sessions
from marketlake.operators.versions import current_orders

T0 = dt.datetime(2024, 5, 6, 12, 0, 0)


def _orders(spark, folder):
    return current_orders(spark.read.parquet(os.path.join(folder, "food_orders.parquet")))


def test_mrr_bridge_balances(spark, sf_dir):
    subs = spark.read.parquet(os.path.join(sf_dir, "user_subscriptions.parquet"))
    plans = spark.read.parquet(os.path.join(sf_dir, "subscription_plans.parquet"))
    rows = finance.mrr_bridge(subs, plans).orderBy("month").collect()
    assert rows
    prev_closing = None
    for r in rows:
        assert r["opening"] + r["new"] + r["expansion"] - r["contraction"] - r["churn"] == r["closing"]
        if prev_closing is not None:
            assert r["opening"] == prev_closing
        prev_closing = r["closing"]


def test_cash_flow_running_balance(spark, sf_dir):
    t = {n: spark.read.parquet(os.path.join(sf_dir, f"{n}.parquet"))
         for n in ("catering_orders", "user_subscriptions", "subscription_plans")}
    rows = finance.cash_flow(_orders(spark, sf_dir), t["catering_orders"], t["user_subscriptions"],
                             t["subscription_plans"], opening_balance="100.00").orderBy("month").collect()
    balance = Decimal("100.00")
    for r in rows:
        assert r["net"] == r["inflow"] - r["outflow"]
        assert r["tax"] == (max(r["net"], Decimal(0)) * Decimal("0.21")).quantize(Decimal("0.01"))
        balance += r["net"] - r["tax"]
        assert r["balance"] == balance


def _delivery(oid, driver, start_min, minutes, zone=1):
    return (oid, 1, 1, driver, zone, T0 + dt.timedelta(minutes=start_min), "completed",
            Decimal("10.00"), Decimal("2.00"), Decimal("0.00"), Decimal("1.00"), Decimal("13.00"), None, False,
            "ios", "card", minutes, minutes, T0)


def _order_frame(spark, rows):
    from marketlake.streaming.orders import ORDER_SCHEMA
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def _diners_and_orders(spark, burst: bool):
    diners, orders = [], []
    oid = 0
    # A flat background: one signup a day in zone 1 for 60 days, one order each, every tenth refunded.
    for i in range(60):
        uid = 1000 + i
        diners.append((uid, 1, T0 + dt.timedelta(days=i)))
        oid += 1
        orders.append((oid, uid, "refunded" if i % 10 == 0 else "completed"))
    if burst:
        # A made-up burst: eight signups within a day in zone 1, most of whose orders are refunded.
        for j in range(8):
            uid = 5000 + j
            diners.append((uid, 1, T0 + dt.timedelta(days=30, hours=2 * j)))
            for k in range(2):
                oid += 1
                orders.append((oid, uid, "refunded" if (j + k) % 4 else "completed"))
    d = spark.createDataFrame(diners, "user_id long, zone_id long, created_at timestamp_ntz")
    o = spark.createDataFrame(orders, "order_id long, user_id long, status string")
    return d, o


def test_refund_clusters_find_planted_burst(spark):
    d, o = _diners_and_orders(spark, burst=True)
    found = detectors.refund_clusters(d, o).collect()
    assert len(found) == 1
    c = found[0]
    assert c["zone_id"] == 1 and c["peak_signups"] >= 8
    assert T0 + dt.timedelta(days=29) <= c["cluster_start"] <= T0 + dt.timedelta(days=30)
    assert c["cluster_end"] <= T0 + dt.timedelta(days=31)


def test_refund_clusters_quiet_on_flat_control(spark):
    d, o = _diners_and_orders(spark, burst=False)
    assert detectors.refund_clusters(d, o).count() == 0


def test_invoices_follow_their_payments(spark):
    co = spark.createDataFrame([
        (1, 10, dt.date(2025, 12, 5), Decimal("100.00"), "delivered"), (2, 10, dt.date(2025, 11, 5), Decimal("50.00"), "delivered"),
        (3, 11, dt.date(2025, 8, 5), Decimal("70.00"), "delivered"), (4, 11, dt.date(2025, 8, 6), Decimal("70.00"), "cancelled"),
        (5, 12, dt.date(2025, 9, 1), Decimal("80.00"), "delivered"), (6, 13, dt.date(2025, 9, 1), Decimal("80.00"), "delivered"),
        (7, 14, dt.date(2025, 10, 31), Decimal("80.00"), "delivered"), (8, 15, dt.date(2025, 10, 1), Decimal("80.00"), "delivered"),
    ], "catering_order_id long, account_id long, order_date date, total decimal(18,2), status string")
    # In full and late; in two parts, the second on two days; in part only; after the report day.
    payments = spark.createDataFrame([
        (12, dt.date(2025, 9, 1), dt.date(2025, 12, 24), Decimal("80.00")),
        (13, dt.date(2025, 9, 1), dt.date(2025, 10, 4), Decimal("50.00")), (13, dt.date(2025, 9, 1), dt.date(2025, 10, 9), Decimal("10.00")),
        (13, dt.date(2025, 9, 1), dt.date(2025, 10, 9), Decimal("20.00")), (13, dt.date(2025, 9, 1), dt.date(2025, 10, 20), Decimal("5.00")),
        (14, dt.date(2025, 10, 1), dt.date(2025, 11, 2), Decimal("79.99")), (15, dt.date(2025, 10, 1), dt.date(2026, 1, 2), Decimal("80.00")),
        (99, dt.date(2025, 10, 1), dt.date(2025, 11, 2), Decimal("1.00")),
    ], "account_id long, month date, date date, amount decimal(18,2)")
    inv = finance.invoice_status(co, payments, "2026-01-01")
    got = {(r["account_id"], r["month"].month): (r["issued_date"], r["paid_date"], r["status"]) for r in inv.collect()}
    first = {m: dt.date(2025, m + 1, 1) for m in range(8, 12)} | {12: dt.date(2026, 1, 1)}
    assert got == {(10, 12): (first[12], None, "pending"), (10, 11): (first[11], None, "overdue"),
                   (11, 8): (first[8], None, "overdue"), (12, 9): (first[9], dt.date(2025, 12, 24), "paid"), (13, 9): (first[9], dt.date(2025, 10, 9), "paid"),
                   (14, 10): (first[10], None, "overdue"), (15, 10): (first[10], None, "overdue")}
    aging = {r["band"]: (r["invoices"], r["amount"]) for r in finance.invoice_aging(inv, "2026-01-01").collect()}
    assert aging == {"0-29": (1, Decimal("100.00")), "30-59": (1, Decimal("50.00")), "60-89": (2, Decimal("160.00")), "90+": (1, Decimal("70.00"))}


def _payment_orders(spark, outage: bool):
    rows = []
    oid = 0
    for day in range(60):
        cards = 1 if outage and 40 <= day <= 42 else 5
        for j in range(10):
            oid += 1
            method = "card" if j < cards else "cash"
            rows.append((oid, T0 + dt.timedelta(days=day, minutes=j), method))
    return spark.createDataFrame(rows, "order_id long, created_at timestamp_ntz, payment_method string")


def test_share_drop_finds_planted_outage(spark):
    # Made-up orders: card payments fail for three days (an outage), cash takes over.
    runs = detectors.share_drop(_payment_orders(spark, outage=True)).collect()
    assert [(r["payment_method"], r["start_day"], r["end_day"], r["days"]) for r in runs] == [
        ("card", (T0 + dt.timedelta(days=40)).date(), (T0 + dt.timedelta(days=42)).date(), 3)]


def test_share_drop_quiet_on_flat_control(spark):
    assert detectors.share_drop(_payment_orders(spark, outage=False)).count() == 0


def test_cash_and_recurring_revenue_have_no_last_month(spark):
    """An order of 2026 and a pass that is still open count in every month; a refunded order adds nothing to the net."""
    ts, money = dt.datetime, Decimal
    orders = spark.createDataFrame(
        [(1, ts(2026, 2, 3), "refunded", money(45), money(5), money(0), money(0), money(50)), (2, ts(2026, 1, 3), "cancelled", money(9), money(0), money(0), money(0), money(9))],
        "order_id long, created_at timestamp_ntz, status string, subtotal decimal(18,2), delivery_fee decimal(18,2), "
        "discount_amount decimal(18,2), tip_amount decimal(18,2), total decimal(18,2)")
    catering = spark.createDataFrame([], "order_date date, status string, total decimal(18,2)")
    passes = spark.createDataFrame([(1, 1, "basic", ts(2025, 12, 5), None), (2, 2, "basic", ts(2026, 1, 5), ts(2026, 2, 2))],
                                   "subscription_id long, user_id long, plan_id string, started_at timestamp_ntz, ended_at timestamp_ntz")
    plans = spark.createDataFrame([("basic", money(10))], "plan_id string, monthly_price decimal(18,2)")
    cash = {str(r.month): (r.inflow, r.outflow, r.net) for r in finance.cash_flow(orders, catering, passes, plans).collect()}
    assert cash == {"2025-12-01": (10, 0, 10), "2026-01-01": (20, 0, 20), "2026-02-01": (70, 50, 20)}
    bridge = {str(r.month): (r.opening, r.closing) for r in finance.mrr_bridge(passes, plans).collect()}
    assert bridge == {"2025-12-01": (0, 10), "2026-01-01": (10, 20), "2026-02-01": (20, 20)}


def test_event_payloads_that_are_not_json(spark):
    texts = [None, "{}", '{"query": "x"} ', "{'query': 'x'}", '{"query": "x"} junk', '{"query": "x']
    events = spark.createDataFrame([(i, "search", t) for i, t in enumerate(texts)], "event_id long, event_name string, properties string")
    assert [r.parsable for r in sorted(sessions.event_properties(events).collect(), key=lambda r: r.event_id)] == [True, True, True, False, False, False]


def test_payloads_are_parsable_only_as_one_whole_object(spark):
    # Made-up payloads: white space around an object is fine, anything else after it is not.
    texts = {' {"query":"x"}\n': True, '\t{"query":"x"}\r\n ': True, '{"query":"x"} junk}': False, '{"query":"x"},{"query":"y"}': False, '{"query":"x"}}': False,
             '{"query":"x"': False, '"x"': False, "[]": False, "": False, "{}": True, '{"query":"a}b]"}': True}
    rows = [(i, "search", text) for i, text in enumerate([*texts, None])]
    got = {r.event_id: (r.parsable, r.query) for r in sessions.event_properties(spark.createDataFrame(rows, "event_id long, event_name string, properties string")).collect()}
    assert [got[i][0] for i in range(len(rows))] == [*texts.values(), True]
    assert [got[i][1] for i in range(len(rows))] == ["x", "x"] + [None] * 8 + ["a}b]", None]


def test_jittered_homes_are_near_and_unbiased(spark):
    homes = spark.range(20_000).select(F.col("id").alias("user_id"), F.lit(37.5).alias("lat"), F.lit(-122.25).alias("lng"))
    moved = sampling.jitter_locations(homes, "user_id", sigma=0.005)
    found = moved.agg(F.avg("lat") - 37.5, F.stddev("lat"), F.avg("lng") + 122.25, F.stddev("lng"), F.max(F.abs(F.col("lat") - 37.5)), F.corr("lat", "lng")).first()
    assert abs(found[0]) < 2e-4 and abs(found[2]) < 2e-4 and found[4] <= 0.03 and abs(found[5]) < 0.03
    assert found[1] == pytest.approx(0.005, rel=0.03) and found[3] == pytest.approx(0.005, rel=0.03)


def test_activity_weights_of_made_up_diners(spark):
    # Two students, the second from a channel of lower value; one diner signs up at the cutoff itself.
    signup, cutoff = dt.datetime(2024, 1, 10), "2024-03-06 00:00:00"
    diners = spark.createDataFrame([(1, "student", "google", signup), (2, "student", "meta", signup), (3, "student", "google", dt.datetime(2024, 3, 6))],
                                   "user_id long, segment string, acquisition_channel string, created_at timestamp_ntz")
    orders = spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 17, 12)), (2, 2, dt.datetime(2024, 2, 7, 12)), (3, 1, dt.datetime(2024, 3, 6))], "order_id long, user_id long, created_at timestamp_ntz")
    got = {r.user_id: (r.raw_weight, r.weight) for r in marketing.activity_weights(diners, orders, cutoff).collect()}
    # Active in 2 of 4 member months, one order each, all on Wednesdays; 56 days of tenure.
    raw = 0.5 * 1 * (1 + 56 / 180) * 7
    assert set(got) == {1, 2} and got[1][0] == pytest.approx(raw) and got[2][0] == pytest.approx(raw * 0.75 ** 0.5)
    assert got[1][1] == pytest.approx(1 / (1 + 0.75 ** 0.5))


def test_samples_take_the_smallest_draws(spark):
    rows = spark.range(5_000).select(F.col("id").alias("user_id"), (F.col("id") % 7).alias("n"))
    ranked = sorted((int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:16], 16), i) for i in range(5_000))
    assert {r.user_id for r in sampling.sample_exact(rows, 0.1, "user_id").collect()} == {i for _, i in ranked[:500]}
    labels = {r.user_id: r.label for r in sampling.quota_assign(rows, {"a": 0.1, "b": 0.25, "none": 0.0}, "rest", "user_id").collect()}
    assert labels == {i: "a" if k < 500 else "b" if k < 1750 else "rest" for k, (_, i) in enumerate(ranked)}
    assert sampling.sample_exact(rows.limit(0), 0.5, "user_id").count() == 0


def test_cutoffs_of_a_sample_take_one_row_per_period(spark, monkeypatch):
    """What is sent to all tasks does not grow with the members."""
    kept = []
    monkeypatch.setattr(sampling, "stored", lambda df, name: kept.append(df) or df)
    members = spark.range(3000).select(F.col("id").alias("user_id"), F.expr("timestamp_ntz'2024-01-01 12:00:00' + make_interval(0, 0, 0, id % 20)").alias("joined"))
    got = {(str(r.period_start), r.user_id) for r in sampling.sample_per_period(members, "user_id", "joined", "2024-01-01", "2024-01-29").collect()}
    want = set()
    for day, signed_up in (("2024-01-08", 7), ("2024-01-15", 14), ("2024-01-22", 20), ("2024-01-29", 20)):
        there = [i for i in range(3000) if i % 20 < signed_up]
        there.sort(key=lambda i: (hashlib.md5(f"42:{day}:{i}".encode()).hexdigest()[:16], i))
        want |= {(day, i) for i in there[:max(10, len(there) // 20)]}
    assert got == want
    assert [df.count() for df in kept] == [4]
