"""Approximate answers stay within their stated error of the exact ones."""

from __future__ import annotations

import bisect
from collections import defaultdict

from tests.compare import duck
from marketlake.plans import operations_jobs


def test_delivery_quantiles_rank_error(spark, sf_dir):
    con = duck(sf_dir)
    rows = con.execute("""
        WITH cur AS (SELECT * FROM food_orders
                     QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
        SELECT zone_id, actual_delivery_mins FROM cur
        WHERE status = 'completed' AND actual_delivery_mins IS NOT NULL""").fetchall()
    values = defaultdict(list)
    for zone, minutes in rows:
        values[zone].append(minutes)
    got = {r["zone_id"]: r for r in operations_jobs.approx_delivery_quantiles(spark, sf_dir).collect()}
    assert set(got) == set(values)
    for zone, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[zone]["n"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[zone][col]
            lo, hi = bisect.bisect_left(vs, v), bisect.bisect_right(vs, v)
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (zone, col, v, lo, hi, target)


def test_daily_users_within_five_percent(spark, sf_dir):
    con = duck(sf_dir)
    exact = dict(con.execute("""SELECT CAST(event_timestamp AS DATE), count(DISTINCT user_id)
                                FROM app_events GROUP BY 1""").fetchall())
    events = dict(con.execute("""SELECT CAST(event_timestamp AS DATE), count(DISTINCT event_id)
                                 FROM app_events GROUP BY 1""").fetchall())
    got = {r["day"]: (r["events"], r["users"]) for r in operations_jobs.approx_daily_users(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for day, (n_events, users) in got.items():
        assert n_events == events[day]
        assert abs(users - exact[day]) <= 0.05 * exact[day], (day, users, exact[day])
