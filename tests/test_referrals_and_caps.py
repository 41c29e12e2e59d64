"""Referral chains with cycles, and codes whose global and per-user caps run out."""

from __future__ import annotations

import datetime as dt

from marketlake.operators import consumers


def test_referrals_with_a_cycle_and_a_long_chain(spark):
    # 1 and 2 name each other, with 3 below 1 and 4 below 3; 5 names itself; 6 has an unknown referrer; 100 to 139 are a chain.
    rows = [(1, 2), (2, 1), (3, 1), (4, 3), (5, 5), (6, 99), (7, 6), (100, None)] + [(i, i - 1) for i in range(101, 140)]
    diners = spark.createDataFrame(rows, "user_id long, referred_by_user_id long")
    got = {r[0]: tuple(r)[1:] for r in consumers.referral_network(diners).collect()}
    assert got == {1: (None, None, 2, 3), 2: (None, None, 1, 3), 3: (None, None, 1, 1), 4: (None, None, 0, 0), 5: (None, None, 1, 0),
                   6: (6, 0, 1, 1), 7: (6, 1, 0, 0)} | {i: (100, i - 100, int(i < 139), 139 - i) for i in range(100, 140)}
    assert consumers.referral_network(diners.limit(0)).count() == 0
