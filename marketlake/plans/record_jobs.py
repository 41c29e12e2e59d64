"""Jobs over the back office's records, messages to diners, support tickets and zone logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import business, engagement, finance, fleet
from marketlake.plans.common import of_kind, orders_now, table
from marketlake.plans.finance_jobs import AS_OF


def budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned against actual spend by department and month."""
    budgets = of_kind(spark, data_dir, "company_records", "budget").select("department", F.col("date").alias("month"), F.col("amount").alias("planned"))
    return finance.budget_variance(budgets, of_kind(spark, data_dir, "company_records", "expense").select("department", "date", "amount"))


def notification_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notifications sent, opened and converted by channel and type."""
    return engagement.notification_funnel(of_kind(spark, data_dir, "customer_contacts", "notification"))


def frequency_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each diner's notifications numbered within the week, those over the limit flagged."""
    sent = of_kind(spark, data_dir, "customer_contacts", "notification").select(
        F.col("contact_id").alias("notification_id"), "user_id", "channel", "type", F.col("created_at").alias("sent_at"))
    return engagement.frequency_cap(sent)


def resolution_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support resolution hours, breach rate and refunds by priority, as of the report day."""
    return fleet.resolution_sla(of_kind(spark, data_dir, "customer_contacts", "ticket"), f"{AS_OF} 00:00:00")


def offer_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, rejected and timed-out shares of the offers to each driver."""
    return fleet.offer_acceptance(of_kind(spark, data_dir, "zone_log", "offer"))


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and delivery time by weather condition and their correlation with temperature."""
    weather = of_kind(spark, data_dir, "zone_log", "weather").select(
        F.col("log_id").alias("reading_id"), "zone_id", F.col("started_at").alias("hour"), "condition", "temperature")
    return fleet.weather_impact(orders_now(spark, data_dir), weather)


def _deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return of_kind(spark, data_dir, "company_records", "deal").select(
        F.col("record_id").alias("deal_id"), "account_id", F.col("category").alias("stage"), F.col("amount").alias("value"),
        F.col("contract_start").alias("closed_at"), "term_days", "auto_renew")


def deal_stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals and value at or beyond each sales stage, and the value still open at each."""
    stages = ("lead", "qualified", "proposal", "negotiation", "closed_won")
    return business.pipeline_funnel(_deals(spark, data_dir), stages, lost="closed_lost")


def contracts_from_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contracts of won deals, with their terms, monthly value and one renewal, as of the report day."""
    return business.contracts_from_deals(_deals(spark, data_dir), AS_OF, won="closed_won")


def renewal_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running and ended contracts by how soon they end, as of the report day."""
    return business.renewal_risk(contracts_from_deals(spark, data_dir), AS_OF)


def _scored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = of_kind(spark, data_dir, "customer_contacts", "review").select(
        F.col("contact_id").alias("review_id"), "order_id", "user_id", F.col("score").alias("rating"), "text", "created_at")
    return engagement.review_sentiment(reviews, orders_now(spark, data_dir), table(spark, data_dir, "diners"))


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review's rating, adjusted for channel and lateness, and its sentiment."""
    return _scored_reviews(spark, data_dir).select("review_id", F.col("score").alias("rating"), "sentiment")


def review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent words of reviews by month and sentiment."""
    return engagement.review_terms(_scored_reviews(spark, data_dir).filter("sentiment IS NOT NULL"))
