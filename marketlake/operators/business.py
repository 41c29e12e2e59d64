"""Business-account (catering) analyses: segments, leaderboards, cuisine mix, repeat rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.calendar import month_start
from marketlake.functions.money import MONEY

# Cuisines that get their own column in the account x cuisine pivot, in column order.
PIVOT_CUISINES = ("mexican", "italian", "japanese", "chinese", "indian", "american", "thai",
                  "mediterranean", "korean", "vegan")


def _delivered(catering_orders: DataFrame) -> DataFrame:
    return catering_orders.filter(F.col("status") == "delivered")


def account_segments(catering_orders: DataFrame) -> DataFrame:
    """Per account with a delivered order: orders, active months, orders per month,
    average order value, revenue and mean headcount."""
    d = _delivered(catering_orders)
    return (d.groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_distinct(month_start(F.col("order_date"))).alias("active_months"),
                 F.avg("total").cast("decimal(18,6)").alias("aov"),
                 F.sum("total").cast(MONEY).alias("revenue"),
                 F.avg("headcount").alias("mean_headcount"))
            .select("account_id", "orders", "active_months",
                    (F.col("orders") / F.col("active_months")).alias("orders_per_month"),
                    "aov", "revenue", "mean_headcount"))


def revenue_leaderboard(catering_orders: DataFrame, k: int = 20) -> DataFrame:
    """Top k accounts by delivered catering revenue (ties by lower id) with their monthly series.

    The top k is a global ordered limit (a per-partition top k, then a merge of
    k rows per partition). Only the k winners' monthly rows are collected into arrays.
    """
    d = _delivered(catering_orders)
    totals = d.groupBy("account_id").agg(F.sum("total").cast(MONEY).alias("revenue"))
    top = totals.orderBy(F.col("revenue").desc(), F.col("account_id")).limit(k)
    monthly = (d.join(F.broadcast(top.select("account_id")), "account_id")
               .groupBy("account_id", month_start(F.col("order_date")).alias("month"))
               .agg(F.sum("total").cast(MONEY).alias("amount"))
               .groupBy("account_id")
               .agg(F.sort_array(F.collect_list(F.struct("month", "amount"))).alias("monthly")))
    ranked = top.join(monthly, "account_id").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("account_id"))).cast("int"))
    return ranked.select("rank", "account_id", "revenue", "monthly")


def cuisine_pivot(catering_orders: DataFrame, cuisines=PIVOT_CUISINES) -> DataFrame:
    """Catering order counts per account and cuisine, one column per listed cuisine,
    plus ``other_or_unknown``; the pivot values are explicit, so no extra pass finds them."""
    c = catering_orders.select("account_id", F.when(F.col("cuisine_type").isin(list(cuisines)), F.col("cuisine_type"))
                               .otherwise("other_or_unknown").alias("_c"))
    cols = list(cuisines) + ["other_or_unknown"]
    p = c.groupBy("account_id").pivot("_c", cols).agg(F.count(F.lit(1)))
    return p.select("account_id", *[F.coalesce(F.col(x), F.lit(0)).cast("long").alias(x) for x in cols])


def repeat_rate(catering_orders: DataFrame, min_orders: int = 2) -> DataFrame:
    """Accounts with a delivered order, those with at least two, and their ratio."""
    per = _delivered(catering_orders).groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
    return (per.agg(F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("n") >= min_orders).alias("repeat_accounts"))
            .select("accounts", "repeat_accounts",
                    F.try_divide(F.col("repeat_accounts").cast("double"), F.col("accounts").cast("double")).alias("rate")))


# Sales stages in order; a deal's stored stage is the furthest it reached, except
# ``lost``, which records no stage reached.
DEAL_STAGES = ("lead", "qualified", "proposal", "negotiation", "won")


def pipeline_funnel(deals: DataFrame, stages=DEAL_STAGES, lost: str = "lost") -> DataFrame:
    """Deals and value at or beyond each sales stage, and the open value at each stage.

    ``deals`` (deal_id, stage, value). Only the current stage is stored, so a lost
    deal counts as a lead only. At-or-beyond counts are a reverse running sum over
    the per-stage table, which has one row per stage.
    """
    rank = F.array_position(F.array(*[F.lit(s) for s in stages]), F.col("stage"))
    staged = deals.select(F.when(F.col("stage") == lost, F.lit(1)).otherwise(rank).cast("int").alias("stage_no"),
                          (F.col("stage") != lost).alias("_open_or_won"), "value")
    per = staged.filter(F.col("stage_no") > 0).groupBy("stage_no").agg(
        F.count(F.lit(1)).alias("_deals"), F.sum("value").alias("_value"),
        F.sum(F.when(F.col("_open_or_won"), F.col("value"))).alias("_open"))
    grid = deals.sparkSession.range(1, len(stages) + 1).select(F.col("id").cast("int").alias("stage_no"))
    full = grid.join(per, "stage_no", "left")
    beyond = Window.orderBy(F.col("stage_no").desc()).rowsBetween(Window.unboundedPreceding, 0)
    name = F.element_at(F.array(*[F.lit(s) for s in stages]), F.col("stage_no"))
    won = len(stages)
    return full.select(name.alias("stage"), "stage_no",
                       F.sum(F.coalesce("_deals", F.lit(0))).over(beyond).cast("long").alias("deals"),
                       F.coalesce(F.sum("_value").over(beyond), F.lit(0)).alias("value"),
                       F.when(F.col("stage_no") == won, F.lit(0)).otherwise(F.coalesce("_open", F.lit(0)))
                       .alias("open_value"))


def contracts_from_deals(deals: DataFrame, as_of: str, won: str = "won") -> DataFrame:
    """Won deals as contracts: term ``term_days`` (30, 90 or 360) from the close date,
    worth value / 12 a month. A contract that ended before ``as_of`` is renewed once for
    another term, capped at ``as_of``, when ``auto_renew`` is set, and stays active;
    otherwise it has expired.

    ``deals`` (deal_id, account_id, stage, value, closed_at, term_days, auto_renew).
    """
    asof = F.lit(as_of).cast("date")
    d = deals.filter(F.col("stage") == won).withColumn("start_date", F.to_date("closed_at"))
    first_end = F.date_add("start_date", F.col("term_days"))
    renewed = F.coalesce(F.col("auto_renew"), F.lit(False)) & (first_end < asof)
    end = F.when(renewed, F.least(F.date_add(first_end, F.col("term_days")), asof)).otherwise(first_end)
    status = F.when(renewed | (first_end >= asof), "active").otherwise("expired")
    return d.select(F.col("deal_id").alias("contract_id"), "account_id", "start_date", end.alias("end_date"),
                    "term_days", F.coalesce(F.col("auto_renew"), F.lit(False)).alias("auto_renew"),
                    renewed.alias("renewed"), (F.col("value") / 12).cast("decimal(18,2)").alias("monthly_value"),
                    status.alias("status"))


def renewal_risk(contracts: DataFrame, as_of: str, at_risk_days: int = 30, expiring_days: int = 90) -> DataFrame:
    """Contracts by end date: ``auto_renewing``; else ``at_risk`` if ending within 30 days
    of ``as_of``, ``expiring`` within 90, ``later`` beyond and ``ended`` before it.
    Returns the contracts with ``days_left`` and ``risk``."""
    days = F.datediff(F.col("end_date"), F.lit(as_of).cast("date"))
    risk = (F.when(F.col("auto_renew"), "auto_renewing").when(days < 0, "ended")
            .when(days <= at_risk_days, "at_risk").when(days <= expiring_days, "expiring").otherwise("later"))
    return contracts.withColumn("days_left", days).withColumn("risk", risk)
