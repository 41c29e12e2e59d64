"""Platform revenue: consumer orders, catering, delivery passes, invoices, the ledger.

Every job aggregates first (partial aggregation on the map side, one shuffle on a
low-cardinality key such as the week) and rounds money once, after summing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.calendar import month_start, week_start
from marketlake.functions.money import MONEY, cents, dec
from marketlake.operators.ordering import dense_ids
from marketlake.session import stored

# Platform take rates: commission on the food subtotal, the share of the delivery
# fee kept by the platform, and the commission on catering totals.
COMMISSION_RATE = "0.20"
DELIVERY_FEE_SHARE = "0.60"
CATERING_COMMISSION_RATE = "0.20"
# Monthly price counted for a subscription whose plan is not in the plan table.
UNKNOWN_PLAN_PRICE = "9.99"

CONSUMER_SOURCES = ("b2c_commission", "delivery_fees", "tips")


def weekly_revenue(orders: DataFrame, commission_rate: str = COMMISSION_RATE,
                   fee_share: str = DELIVERY_FEE_SHARE) -> DataFrame:
    """Consumer revenue by Monday week and source, from current orders.

    Sources: ``b2c_commission`` (rate x subtotal), ``delivery_fees`` (share x fee)
    and ``tips``. Only completed orders count. Returns (week_start, source, amount).
    """
    weekly = (orders.filter(F.col("status") == "completed")
              .groupBy(week_start(F.col("created_at")).alias("week_start"))
              .agg(F.sum("subtotal").alias("s"), F.sum("delivery_fee").alias("f"),
                   F.sum("tip_amount").alias("t")))
    return weekly.select(
        "week_start",
        F.explode(F.array(
            F.struct(F.lit("b2c_commission").alias("source"), cents(F.col("s") * dec(commission_rate)).alias("amount")),
            F.struct(F.lit("delivery_fees").alias("source"), cents(F.col("f") * dec(fee_share)).alias("amount")),
            F.struct(F.lit("tips").alias("source"), cents(F.col("t")).alias("amount")),
        )).alias("line"),
    ).select("week_start", "line.source", "line.amount")


def catering_revenue(catering_orders: DataFrame, rate: str = CATERING_COMMISSION_RATE) -> DataFrame:
    """Commission on delivered catering orders by Monday week: (week_start, source, amount)."""
    return (catering_orders.filter(F.col("status") == "delivered")
            .groupBy(week_start(F.col("order_date")).alias("week_start"))
            .agg(cents(F.sum("total") * dec(rate)).alias("amount"))
            .select("week_start", F.lit("b2b_catering").alias("source"), "amount"))


def plan_prices(user_subscriptions: DataFrame, subscription_plans: DataFrame,
                unknown_price: str = UNKNOWN_PLAN_PRICE) -> DataFrame:
    """Subscriptions with their plan's monthly price; unknown plans get a default price.

    The plan table is a small dimension; Spark broadcasts it when its measured
    size is under the broadcast threshold and falls back to a shuffle join otherwise.
    """
    plans = subscription_plans.select("plan_id", F.col("monthly_price").alias("_plan_price"))
    return (user_subscriptions.join(plans, "plan_id", "left")
            .withColumn("monthly_price", F.coalesce(F.col("_plan_price"), dec(unknown_price).cast(MONEY)))
            .drop("_plan_price"))


def subscription_months(user_subscriptions: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """One row per subscription and month it overlaps, within [first_month, last_month].

    A subscription overlaps month m when it starts no later than the first instant
    of the next month (that instant included) and has not ended before m starts.
    Each subscription expands to at most the number of months in the range, so the
    work stays proportional to the input and needs no join.
    """
    lo, hi = F.lit(first_month).cast("date"), F.lit(last_month).cast("date")
    start_m = F.trunc(F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("started_at"))), "month")
    end_m = F.coalesce(F.trunc(F.to_date(F.col("ended_at")), "month"), hi)
    a, b = F.greatest(start_m, lo), F.least(end_m, hi)
    months = F.when(a <= b, F.sequence(a, b, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array())
    return user_subscriptions.withColumn("month", F.explode(months))


def month_range(*dates: tuple[DataFrame, str]) -> tuple[str, str]:
    """The first and last month that the given (table, date column) pairs hold, as dates of their first days."""
    spans = [t.agg(F.min(F.to_date(c)), F.max(F.to_date(c))).first() for t, c in dates]
    days = [d for span in spans for d in span if d is not None]
    return (str(min(days).replace(day=1)), str(max(days).replace(day=1))) if days else ("1970-01-01", "1970-01-01")


def subscription_revenue(user_subscriptions: DataFrame, subscription_plans: DataFrame,
                         first_month: str = "2024-01-01", last_month: str = "2025-12-01",
                         unknown_price: str = UNKNOWN_PLAN_PRICE) -> DataFrame:
    """Monthly pass revenue: the full monthly price of every overlapping subscription.

    No proration; every status counts. Returns (month, source, amount, subscriptions)
    for months with at least one subscription.
    """
    priced = plan_prices(user_subscriptions.select("subscription_id", "plan_id", "started_at", "ended_at"),
                         subscription_plans, unknown_price)
    return (subscription_months(priced, first_month, last_month)
            .groupBy("month")
            .agg(F.sum("monthly_price").cast(MONEY).alias("amount"), F.count(F.lit(1)).alias("subscriptions"))
            .select("month", F.lit("subscriptions").alias("source"), "amount", "subscriptions"))


def monthly_invoices(catering_orders: DataFrame) -> DataFrame:
    """One invoice per account and calendar month of delivered catering orders."""
    return (catering_orders.filter(F.col("status") == "delivered")
            .groupBy("account_id", month_start(F.col("order_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").cast(MONEY).alias("amount")))


def revenue_ledger(orders: DataFrame | None = None, catering_orders: DataFrame | None = None,
                   user_subscriptions: DataFrame | None = None, subscription_plans: DataFrame | None = None,
                   first_month: str = "2024-01-01", last_month: str = "2025-12-01") -> DataFrame:
    """One gaplessly numbered ledger of consumer, catering and pass revenue.

    ``orders`` are current orders. A missing input skips its part. Rows are numbered
    consumer first, then catering, then subscriptions; within a part by date, then
    source in the order b2c_commission, delivery_fees, tips.
    """
    parts = []
    if orders is not None:
        parts.append(weekly_revenue(orders).select(F.lit(0).alias("_part"), F.col("week_start").alias("date"),
                                                   "source", "amount"))
    if catering_orders is not None:
        parts.append(catering_revenue(catering_orders).select(F.lit(1).alias("_part"), F.col("week_start").alias("date"),
                                                             "source", "amount"))
    if user_subscriptions is not None and subscription_plans is not None:
        parts.append(subscription_revenue(user_subscriptions, subscription_plans, first_month, last_month)
                     .select(F.lit(2).alias("_part"), F.col("month").alias("date"), "source", "amount"))
    if not parts:
        raise ValueError("revenue_ledger needs at least one input table")
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p)
    src_rank = F.coalesce(F.array_position(F.array(*[F.lit(s) for s in CONSUMER_SOURCES]), F.col("source")), F.lit(0))
    lines = lines.withColumn("_src", src_rank)
    numbered = dense_ids(lines, ["_part", "date", "_src", "source"], id_col="revenue_line_id")
    return numbered.select("revenue_line_id", "date", "source", "amount")


def revenue_growth(orders: DataFrame, catering_orders: DataFrame,
                   commission_rate: str = COMMISSION_RATE, fee_share: str = DELIVERY_FEE_SHARE,
                   catering_rate: str = CATERING_COMMISSION_RATE) -> DataFrame:
    """Monthly consumer and business revenue with growth over the previous month.

    Every month from the first to the last month with revenue in either segment is
    present, with 0.00 where a segment had none. Growth is null for the first month
    and after a zero month.
    """
    consumer = (orders.filter(F.col("status") == "completed")
                .groupBy(month_start(F.col("created_at")).alias("month"))
                .agg(cents(F.sum("subtotal") * dec(commission_rate) + F.sum("delivery_fee") * dec(fee_share))
                     .alias("revenue"))
                .withColumn("segment", F.lit("consumer")))
    business = (catering_orders.filter(F.col("status") == "delivered")
                .groupBy(month_start(F.col("order_date")).alias("month"))
                .agg(cents(F.sum("total") * dec(catering_rate)).alias("revenue"))
                .withColumn("segment", F.lit("business")))
    # A few rows, read three times below.
    both = stored(consumer.unionByName(business), "monthly_revenue")
    bounds = both.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    grid = (bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
            .select(F.explode(F.array(F.lit("consumer"), F.lit("business"))).alias("segment"), "month"))
    filled = (grid.join(both, ["segment", "month"], "left")
              .withColumn("revenue", F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY))))
    prev = F.lag("revenue").over(Window.partitionBy("segment").orderBy("month"))
    growth = F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double")).otherwise(
        (F.col("revenue") / prev).cast("double") - 1.0)
    return filled.select("segment", "month", "revenue", growth.alias("growth"))

