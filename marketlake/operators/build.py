"""The whole order derivation, in the order the pricing pipeline applies it.

current orders -> road distance and price from the lines -> reorder flag ->
delivery-pass benefits -> capped promotions -> built orders. The revenue ledger
is then taken from the built orders. Order matters: revenue uses the fees left
after pass waivers, and promotions see the discounts passes already gave.

Every step is a join or window on ``order_id`` or ``user_id`` over the same
order set, so Spark keeps the order table hash-partitioned between steps
instead of re-shuffling it for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.money import cents
from marketlake.operators import ordering, pricing, promotions, revenue
from marketlake.session import stored

BUILT_COLUMNS = ["order_id", "user_id", "restaurant_id", "zone_id", "created_at", "status", "platform",
                 "payment_method", "road_km", "subtotal", "delivery_fee", "discount_amount", "tip_amount", "total",
                 "is_reorder", "subscribed", "promo_code_id", "discount_applied"]


def build_orders(orders: DataFrame, order_lines: DataFrame, restaurants: DataFrame, diners: DataFrame,
                 user_subscriptions: DataFrame, subscription_plans: DataFrame, promo_codes: DataFrame,
                 as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Built orders: recomputed subtotal, fee and total, reorder flag, pass benefits and
    redeemed promotion (``promo_code_id`` and ``discount_applied`` null when none)."""
    priced = pricing.with_prices(orders, order_lines, restaurants, diners)
    with_pass = pricing.with_pass_benefits(ordering.reorder_flag(priced), user_subscriptions, subscription_plans,
                                           as_of=as_of)
    # Redemption and discounts both read the orders as they stand after pass benefits;
    # storing them once keeps the plan from recomputing the whole chain per branch.
    with_pass = stored(with_pass, "built_orders")
    usage = promotions.redeeming_orders(with_pass, promo_codes)
    applied = promotions.apply_promotions(with_pass, usage, promo_codes)
    built = (with_pass.drop("promo_code_id")
             .join(applied.select("order_id", "promo_code_id", "discount_applied",
                                  F.col("discount_amount").alias("_promo_discount")), "order_id", "left")
             .withColumn("discount_amount", F.coalesce(F.col("_promo_discount"), F.col("discount_amount"))))
    total = cents(F.col("subtotal") + F.col("delivery_fee") - F.col("discount_amount") + F.col("tip_amount"))
    return built.withColumn("total", total).select(*BUILT_COLUMNS)


def build_ledger(built_orders: DataFrame, catering_orders: DataFrame | None = None,
                 user_subscriptions: DataFrame | None = None, subscription_plans: DataFrame | None = None) -> DataFrame:
    """The numbered revenue ledger taken from built orders, catering and passes."""
    dated = [(built_orders, "created_at"), (catering_orders, "order_date"), (user_subscriptions, "started_at")]
    months = revenue.month_range(*[(t, c) for t, c in dated if t is not None])
    return revenue.revenue_ledger(built_orders, catering_orders, user_subscriptions, subscription_plans, *months)
