"""Sampling and assignment jobs over diners, orders, menus and catering spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.money import MONEY
from marketlake.operators import sampling
from marketlake.plans.common import orders_now, table

SEED = 42
# Label weights by acquisition channel for simulated assignment.
CHANNEL_WEIGHTS = {"organic": 35, "referral": 15, "google": 25, "meta": 17, "tiktok": 8}


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly 10% of diners, repeatably."""
    d = table(spark, data_dir, "diners").select("user_id", "zone_id")
    return sampling.sample_exact(d, 0.1, "user_id", SEED).select("user_id", "zone_id", "u")


def sample_by_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunded orders kept with probability 0.8, others with 0.05."""
    o = orders_now(spark, data_dir).select("order_id", "status")
    p = F.when(F.col("status") == "refunded", 0.8).otherwise(0.05)
    return sampling.sample_by_probability(o, p, "order_id", SEED).select("order_id", "status", "p")


def sample_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week of 2024-2025, a repeatable 5% (at least ten) of the diners signed up before it."""
    out = sampling.sample_per_period(table(spark, data_dir, "diners"), "user_id", "created_at",
                                     "2024-01-01", "2025-12-29", rate=0.05, minimum=10, seed=SEED)
    return out.select(F.col("period_start").alias("week_start"), "user_id")


def weighted_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """One channel label per diner drawn from the channel weights."""
    d = table(spark, data_dir, "diners").select("user_id")
    return sampling.weighted_assign(d, CHANNEL_WEIGHTS, "user_id", SEED).select("user_id", "label")


def sample_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three menu products per restaurant, available ones first."""
    p = table(spark, data_dir, "menu_products").select("restaurant_id", "product_id", "is_available")
    return (sampling.sample_per_group(p, "restaurant_id", "product_id", k=3, seed=SEED)
            .select("restaurant_id", "product_id", F.col("pick").cast("int").alias("pick")))


def quota_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diners split into two 10% treatment groups and a control group."""
    d = table(spark, data_dir, "diners").select("user_id")
    return (sampling.quota_assign(d, {"treatment_a": 0.1, "treatment_b": 0.1}, "control", "user_id", SEED)
            .select("user_id", "label"))


def apportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's delivered catering spend split over its restaurants by order count."""
    c = table(spark, data_dir, "catering_orders").filter(F.col("status") == "delivered")
    per = c.groupBy("account_id", "restaurant_id").agg(F.count(F.lit(1)).alias("weight"))
    totals = c.groupBy("account_id").agg(F.sum("total").cast(MONEY).alias("_total"))
    out = sampling.apportion(per.join(totals, "account_id"), "account_id", "restaurant_id", "weight", "_total")
    return out.select("account_id", "restaurant_id", "weight", "amount")


def jitter_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diners' home coordinates blurred with repeatable Gaussian noise."""
    d = table(spark, data_dir, "diners").select("user_id", "lat", "lng")
    return sampling.jitter_locations(d, "user_id", 0.005, SEED)
