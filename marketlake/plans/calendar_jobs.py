"""Calendar, interval and grid jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import timeline
from marketlake.plans.common import orders_now, table


def calendar_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of each current order."""
    o = orders_now(spark, data_dir).select("order_id", "created_at")
    return timeline.calendar_enrich(o, "created_at").select(
        "order_id", "month_no", "week_start", "quarter", "weekend", "season", "holiday", "day")


def launched_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each diner signup paired with the zones launched by that month."""
    d = table(spark, data_dir, "diners").select("user_id", "created_at")
    return (timeline.launched_zones(d, "created_at", table(spark, data_dir, "zones"))
            .select("user_id", F.col("_zone_id").alias("zone_id"), "month_no"))


def subscription_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions expanded to covered calendar days with a daily price."""
    return timeline.subscription_days(table(spark, data_dir, "user_subscriptions"),
                                      table(spark, data_dir, "subscription_plans"))


def zone_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense zone x hour order counts from each zone's launch, empty hours flagged."""
    return timeline.zone_hour_grid(table(spark, data_dir, "zones"), orders_now(spark, data_dir))
