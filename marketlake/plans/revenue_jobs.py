"""Revenue jobs: consumer, catering and pass revenue, invoices and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import revenue as rev
from marketlake.plans.common import orders_now, table


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the platform earned from consumer orders each week, by source."""
    return rev.weekly_revenue(orders_now(spark, data_dir))


def catering_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly commission on delivered catering orders."""
    return rev.catering_revenue(table(spark, data_dir, "catering_orders"))


def subscription_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly delivery-pass revenue for 2024-2025."""
    return rev.subscription_revenue(table(spark, data_dir, "user_subscriptions"),
                                    table(spark, data_dir, "subscription_plans"))


def monthly_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One invoice per business account and month of delivered catering orders."""
    return rev.monthly_invoices(table(spark, data_dir, "catering_orders"))


def revenue_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbered revenue ledger of consumer, catering and pass revenue."""
    return rev.revenue_ledger(orders_now(spark, data_dir), table(spark, data_dir, "catering_orders"),
                              table(spark, data_dir, "user_subscriptions"),
                              table(spark, data_dir, "subscription_plans"))


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly consumer and business revenue with month-over-month growth."""
    return rev.revenue_growth(orders_now(spark, data_dir), table(spark, data_dir, "catering_orders"))
