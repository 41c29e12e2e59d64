"""Whether delivery passes pay off."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.calendar import month_start
from marketlake.functions.money import MONEY, cents, zero_money
from marketlake.operators.pricing import match_passes
from marketlake.operators.revenue import subscription_months


def pass_profit(orders: DataFrame, user_subscriptions: DataFrame, subscription_plans: DataFrame,
                first_month: str = "2024-01-01", last_month: str = "2025-12-01") -> DataFrame:
    """Income of passes against the fees waived and discounts given, by plan and month.

    ``orders`` are current orders; completed ones count. A pass earns its full monthly
    price in every month it overlaps. An order above its plan's threshold costs the
    delivery fee, and every order with a pass costs the plan's discount. Both sides are
    stacked and summed by plan and month, so passes and orders are never joined to each
    other's sums.
    """
    plans = subscription_plans.select("plan_id", "monthly_price")
    earning = (subscription_months(user_subscriptions.select("plan_id", "started_at", "ended_at"), first_month, last_month)
               .join(plans, "plan_id").select("plan_id", "month", F.lit(1).alias("subscriptions"), F.col("monthly_price").alias("income")))

    month = month_start(F.col("created_at"))
    done = (orders.filter((F.col("status") == "completed") & month.between(F.lit(first_month).cast("date"), F.lit(last_month).cast("date")))
            .select("order_id", "user_id", "created_at", "subtotal", "delivery_fee"))
    open_until = F.timestamp_add("MONTH", F.lit(1), F.lit(last_month).cast("timestamp_ntz"))
    served = match_passes(done, user_subscriptions, subscription_plans, open_until).filter(F.col("_s_id").isNotNull())
    costs = served.select(
        F.col("_s_plan").alias("plan_id"), month.alias("month"), F.lit(1).alias("orders"),
        F.when(F.col("subtotal") >= F.col("_s_threshold"), F.col("delivery_fee")).alias("fees_waived"),
        cents(F.col("subtotal") * F.col("_s_pct") / F.lit(100)).alias("discounts"))

    def count(name: str):
        return F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)

    def money(name: str):
        return F.coalesce(F.sum(name), zero_money()).cast(MONEY).alias(name)

    return (earning.unionByName(costs, allowMissingColumns=True).groupBy("plan_id", "month")
            .agg(count("subscriptions"), money("income"), count("orders"), money("fees_waived"), money("discounts"))
            .withColumn("profit", (F.col("income") - F.col("fees_waived") - F.col("discounts")).cast(MONEY)))
