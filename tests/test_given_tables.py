"""Operators over tables a caller brings (reviews, notifications, deals, contracts,
budgets, staff, tickets, offers, weather, ad campaigns), on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketlake.operators import business, engagement, finance, marketing
from marketlake.sources.tables import union_batches

D = dt.date
TS = dt.datetime


def test_review_sentiment_adjusts_and_labels(spark):
    # Made-up reviews, orders and diners.
    reviews = spark.createDataFrame([(1, 10, 100, 4, "great", TS(2024, 1, 5)), (2, 11, 101, 3, "ok", TS(2024, 1, 6)),
                                     (3, 12, 100, 3, "late", TS(2024, 1, 7)), (4, 13, 102, 1, "bad", TS(2024, 1, 8))],
                                    "review_id long, order_id long, user_id long, rating int, text string, created_at timestamp_ntz")
    orders = spark.createDataFrame([(10, 30, 30), (11, 30, 45), (12, 30, 41), (13, 30, 20)],
                                   "order_id long, estimated_delivery_mins int, actual_delivery_mins int")
    diners = spark.createDataFrame([(100, "organic"), (101, "google"), (102, None)], "user_id long, acquisition_channel string")
    got = {r["review_id"]: (r["score"], r["sentiment"])
           for r in engagement.review_sentiment(reviews, orders, diners).collect()}
    # 4 + 0.3 -> 4; 3 - 0.5 = 2.5 -> 2 (half to even); 3 + 0.3 - 0.5 = 2.8 -> 3; 1 stays 1.
    assert got == {1: (4, "positive"), 2: (2, "negative"), 3: (3, "neutral"), 4: (1, "negative")}


def test_review_terms_top_words(spark):
    scored = spark.createDataFrame([("Cold fries, cold burger", "negative", TS(2024, 2, 1)),
                                    ("cold soup and the fries", "negative", TS(2024, 2, 9)),
                                    ("Tasty tasty", "positive", TS(2024, 2, 3))],
                                   "text string, sentiment string, created_at timestamp_ntz")
    got = [(r["sentiment"], r["rank"], r["word"], r["uses"]) for r in
           engagement.review_terms(scored, k=2).orderBy("sentiment", "rank").collect()]
    assert got == [("negative", 1, "cold", 3), ("negative", 2, "fries", 2), ("positive", 1, "tasty", 2)]


def test_notification_funnel_and_frequency_cap(spark):
    rows = [(i, 1, "push", "promo", TS(2024, 3, 4) + dt.timedelta(hours=i), TS(2024, 3, 5) if i < 2 else None,
             TS(2024, 3, 6) if i == 0 else None) for i in range(5)]
    rows.append((9, 1, "email", "receipt", TS(2024, 3, 11, 9), None, None))
    n = spark.createDataFrame(rows, "notification_id long, user_id long, channel string, type string, "
                                    "sent_at timestamp_ntz, opened_at timestamp_ntz, converted_at timestamp_ntz")
    f = {(r["channel"], r["type"]): (r["sent"], r["opened"], r["converted"])
         for r in engagement.notification_funnel(n).collect()}
    assert f == {("push", "promo"): (5, 2, 1), ("email", "receipt"): (1, 0, 0)}
    capped = {r["notification_id"]: (r["week_seq"], r["over_cap"]) for r in engagement.frequency_cap(n, 3).collect()}
    assert capped[2] == (3, False) and capped[3] == (4, True) and capped[9] == (1, False)


def _deals(spark):
    return spark.createDataFrame([
        (1, 7, "won", Decimal("1200.00"), TS(2025, 1, 1), 30, True),
        (2, 8, "won", Decimal("2400.00"), TS(2025, 11, 20), 90, False),
        (3, 9, "won", Decimal("600.00"), TS(2025, 1, 1), 30, False),
        (4, 9, "proposal", Decimal("500.00"), TS(2025, 6, 1), 30, False),
        (5, 9, "lost", Decimal("700.00"), TS(2025, 6, 1), 30, False),
        (6, 9, "lead", Decimal("100.00"), TS(2025, 6, 1), 30, False),
    ], "deal_id long, account_id long, stage string, value decimal(18,2), closed_at timestamp_ntz, "
       "term_days int, auto_renew boolean")


def test_pipeline_funnel_counts_at_or_beyond(spark):
    got = {r["stage"]: (r["deals"], r["value"]) for r in business.pipeline_funnel(_deals(spark)).collect()}
    assert got["lead"] == (6, Decimal("5500.00"))
    assert got["proposal"] == (4, Decimal("4700.00"))
    assert got["won"] == (3, Decimal("4200.00"))


def test_contracts_renew_once_and_risk(spark):
    c = business.contracts_from_deals(_deals(spark), "2025-12-01")
    got = {r["contract_id"]: (r["end_date"], r["renewed"], r["status"], r["monthly_value"]) for r in c.collect()}
    assert got == {1: (D(2025, 3, 2), True, "active", Decimal("100.00")),
                   2: (D(2026, 2, 18), False, "active", Decimal("200.00")),
                   3: (D(2025, 1, 31), False, "expired", Decimal("50.00"))}
    risk = {r["contract_id"]: r["risk"] for r in business.renewal_risk(c, "2025-12-01").collect()}
    assert risk == {1: "auto_renewing", 2: "expiring", 3: "ended"}


def test_budget_variance_and_department_costs(spark):
    budgets = spark.createDataFrame([("ops", D(2024, 1, 1), Decimal("100.00")), ("ops", D(2024, 2, 1), Decimal("50.00"))],
                                    "department string, month date, planned decimal(18,2)")
    expenses = spark.createDataFrame([("ops", D(2024, 1, 9), Decimal("60.00")), ("ops", D(2024, 1, 20), Decimal("60.00")),
                                      ("it", D(2024, 2, 2), Decimal("10.00"))],
                                     "department string, date date, amount decimal(18,2)")
    got = {(r["department"], r["month"]): (r["planned"], r["actual"], r["ratio"])
           for r in finance.budget_variance(budgets, expenses).collect()}
    assert got == {("ops", D(2024, 1, 1)): (Decimal("100.00"), Decimal("120.00"), 1.2),
                   ("ops", D(2024, 2, 1)): (Decimal("50.00"), Decimal("0.00"), None),
                   ("it", D(2024, 2, 1)): (Decimal("0.00"), Decimal("10.00"), None)}
    staff = spark.createDataFrame([(1, "ops", Decimal("120000"), D(2024, 1, 15), None),
                                   (2, "ops", Decimal("60000"), D(2023, 5, 1), D(2024, 2, 29)),
                                   (3, "ops", Decimal("60000"), D(2024, 2, 1), D(2024, 3, 10))],
                                  "employee_id long, department string, salary decimal(18,2), hire_date date, "
                                  "termination_date date")
    costs = {r["month_end"]: (r["headcount"], r["payroll"])
             for r in finance.department_costs(staff, "2024-01-01", "2024-03-01").collect()}
    assert costs == {D(2024, 1, 31): (2, Decimal("15000.00")), D(2024, 2, 29): (2, Decimal("15000.00")),
                     D(2024, 3, 31): (1, Decimal("10000.00"))}


def test_campaign_attribution_covers_signup(spark):
    diners = spark.createDataFrame([(1, "meta", TS(2024, 3, 5, 10)), (2, "meta", TS(2024, 3, 10, 9)),
                                    (3, "organic", TS(2024, 3, 5)), (4, None, TS(2024, 3, 5))],
                                   "user_id long, acquisition_channel string, created_at timestamp_ntz")
    campaigns = spark.createDataFrame([(7, "meta", D(2024, 3, 1), D(2024, 3, 10)), (8, "meta", D(2024, 3, 4), D(2024, 3, 6))],
                                      "campaign_id long, channel string, start_date date, end_date date")
    got = {r["user_id"]: r["campaign_id"] for r in marketing.campaign_attribution(diners, campaigns).collect()}
    assert set(got) == {1, 2, 3} and got[1] in (7, 8) and got[2] is None and got[3] is None
    late = {r["user_id"]: r["campaign_id"]
            for r in marketing.campaign_attribution(diners, campaigns, include_end_day=True).collect()}
    assert late[2] == 7
    again = {r["user_id"]: r["campaign_id"] for r in marketing.campaign_attribution(diners, campaigns).collect()}
    assert again == got


def test_union_batches_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "id long, name string")
    b = spark.createDataFrame([("y", 2, 3.5)], "name string, id long, extra double")
    assert sorted(tuple(r) for r in union_batches([a, b, a]).collect()) == [(1, "x", None), (1, "x", None), (2, "y", 3.5)]
