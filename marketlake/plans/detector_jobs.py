"""Pattern detectors over order history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import detectors
from marketlake.plans.common import orders_now, table


def share_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days with a payment method's share below half its 28-day baseline."""
    return detectors.share_drop(orders_now(spark, data_dir), "payment_method", 28, 0.5)


def calendar_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday and weekend order volume against their baselines."""
    return detectors.calendar_lift(orders_now(spark, data_dir))


def intervention_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference in differences for the chain of restaurants 3 and 4, March-May 2025."""
    return detectors.intervention_effect(orders_now(spark, data_dir), [3, 4], "2025-03-01", "2025-05-31")


def declining_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants whose monthly volume peaked and then fell by half or more."""
    return detectors.declining_entities(orders_now(spark, data_dir))


def refund_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signup bursts within 48 hours in one zone with a refund rate at least 3x the overall."""
    return detectors.refund_clusters(table(spark, data_dir, "diners"), orders_now(spark, data_dir))
