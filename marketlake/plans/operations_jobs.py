"""Operations jobs: delivery maps, service levels, heatmaps, distributions, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import operations
from marketlake.plans.common import orders_now, table


def delivery_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders and mean delivery minutes per 0.01-degree cell of the diner's home."""
    return operations.delivery_heatmap(orders_now(spark, data_dir), table(spark, data_dir, "diners"))


def sla_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily on-time delivery with a 7-day trend."""
    return operations.sla_compliance(orders_now(spark, data_dir))


def order_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders by weekday and hour."""
    return operations.order_heatmap(orders_now(spark, data_dir))


def duration_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery-minute box plot figures per zone."""
    o = orders_now(spark, data_dir).filter(F.col("status") == "completed")
    return operations.duration_boxplot(o, "zone_id", "actual_delivery_mins")


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate delivery-minute percentiles per zone."""
    o = orders_now(spark, data_dir).filter(F.col("status") == "completed")
    return operations.approx_quantiles(o, "zone_id", "actual_delivery_mins")


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events and active app users per day (users counted exactly; a sketch is optional)."""
    return operations.approx_daily_users(table(spark, data_dir, "app_events"))


def peak_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly orders against the band expected from the previous eight weeks."""
    return operations.peak_hour_forecast(orders_now(spark, data_dir))


