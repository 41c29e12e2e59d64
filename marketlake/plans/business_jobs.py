"""Business-account (catering) jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import business
from marketlake.plans.common import table


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account catering order frequency, value and revenue."""
    return business.account_segments(table(spark, data_dir, "catering_orders"))


def revenue_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 accounts with the most delivered catering revenue, with monthly series."""
    return business.revenue_leaderboard(table(spark, data_dir, "catering_orders"), 20)


def cuisine_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catering order counts per account and cuisine."""
    return business.cuisine_pivot(table(spark, data_dir, "catering_orders"))


def repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of ordering accounts with two or more delivered orders."""
    return business.repeat_rate(table(spark, data_dir, "catering_orders"))
