"""Marketing jobs: acquisition funnels, channel value, promotion return and activity weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import marketing
from marketlake.plans.common import orders_now, table
from marketlake.plans.finance_jobs import built_orders

AS_OF = "2025-12-31 00:00:00"


def _ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "ad_reports").withColumnRenamed("date", "month")


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks, installs, signups, first and repeat orders per channel and month."""
    return marketing.channel_funnel(table(spark, data_dir, "diners"), orders_now(spark, data_dir), _ads(spark, data_dir))


def cac_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """New diners, ad spend per new diner and lifetime platform revenue over that cost, by acquisition channel."""
    return marketing.cac_by_channel(table(spark, data_dir, "diners"), orders_now(spark, data_dir), _ads(spark, data_dir))


def promotion_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redemptions, spend, attributed revenue and return per promotion code."""
    return marketing.promotion_roi(built_orders(spark, data_dir), table(spark, data_dir, "promo_codes"))


def activity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized ordering weights of the diners for the last day of the data."""
    return marketing.activity_weights(table(spark, data_dir, "diners"), orders_now(spark, data_dir), AS_OF)


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign that brought each diner of a paid channel; a campaign's terms are those of its first report."""
    campaigns = (table(spark, data_dir, "ad_reports").groupBy("campaign_id")
                 .agg(F.min_by(F.struct("channel", "start_date", "end_date"), "report_id").alias("c")).select("campaign_id", "c.*"))
    paid = table(spark, data_dir, "diners").filter(F.col("acquisition_channel").isin(*marketing.PAID_CHANNELS))
    return marketing.campaign_attribution(paid, campaigns)


def acquisition_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks, installs, signups, first and repeat orders per ad campaign."""
    return marketing.acquisition_funnel(table(spark, data_dir, "ad_reports"), campaign_attribution(spark, data_dir), orders_now(spark, data_dir))


def campaign_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, diners brought, their orders, revenue and return per ad campaign."""
    return marketing.campaign_roi(table(spark, data_dir, "ad_reports"), campaign_attribution(spark, data_dir), orders_now(spark, data_dir))
