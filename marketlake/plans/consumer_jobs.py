"""Consumer and marketing analysis jobs."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import consumers, profiles, release
from marketlake.plans.common import orders_now, table
from marketlake.session import job_folder


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly signup cohorts and the share ordering in each of the next 12 weeks."""
    return consumers.cohort_retention(table(spark, data_dir, "diners"), orders_now(spark, data_dir))


def ltv_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diners by 50.00-wide band of lifetime spend."""
    return consumers.ltv_histogram(table(spark, data_dir, "diners"), orders_now(spark, data_dir))


def channel_first_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diners per acquisition channel and first-order platform."""
    return consumers.channel_first_order_flow(table(spark, data_dir, "diners"), orders_now(spark, data_dir))


def segment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order figures by promotion use, by platform and overall."""
    return consumers.segment_comparison(orders_now(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend quintiles and segments as of 2026-01-01."""
    return consumers.rfm_segments(orders_now(spark, data_dir))


def churn_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-diner churn signals as of 2026-01-01."""
    return consumers.churn_signals(table(spark, data_dir, "diners"), orders_now(spark, data_dir))


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly completed-order amount and share by payment method and by cuisine."""
    return consumers.category_mix(orders_now(spark, data_dir), table(spark, data_dir, "restaurants"))


def geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signups and revenue by zone, city and overall."""
    return consumers.geo_rollup(table(spark, data_dir, "diners"), orders_now(spark, data_dir),
                                table(spark, data_dir, "zones"))


def subscription_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan upgrades, downgrades, renewals, churn and open passes."""
    return consumers.subscription_flows(table(spark, data_dir, "user_subscriptions"),
                                        table(spark, data_dir, "subscription_plans"))


def subscription_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery-pass survival per 30-day period as of 2026-01-01."""
    return consumers.subscription_survival(table(spark, data_dir, "user_subscriptions"))


def referral_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referral root, depth, direct referrals and descendants per diner."""
    return consumers.referral_network(table(spark, data_dir, "diners"))


def diner_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per diner from orders, passes, app use, messages, reviews and support."""
    return profiles.diner_profile(table(spark, data_dir, "diners"), orders_now(spark, data_dir), table(spark, data_dir, "user_subscriptions"),
                                  table(spark, data_dir, "app_events"), table(spark, data_dir, "customer_contacts"), as_of="2026-01-01")


def anonymized_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diners and their orders published under pseudonyms, in groups of at least five; a new secret per run."""
    return release.anonymized_release(table(spark, data_dir, "diners"), table(spark, data_dir, "zones"), orders_now(spark, data_dir),
                                      secrets.token_hex(32), job_folder(spark, "anonymized_release"))
