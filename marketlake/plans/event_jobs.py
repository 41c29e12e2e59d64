"""App-event jobs: sessions, funnels, depth, payloads and the merged activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import sessions
from marketlake.plans.common import events, orders_now, table


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each app event with its session (30-minute inactivity gap) and position in it."""
    return sessions.sessionize(table(spark, data_dir, "app_events"), gap_minutes=30)


def event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions reaching app open, restaurant view, checkout start and checkout completion in order."""
    return sessions.event_funnel(table(spark, data_dir, "app_events"))


def session_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions by number of distinct screens, with mean duration in minutes."""
    return sessions.session_depth(table(spark, data_dir, "app_events"))


def event_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed payload columns of each distinct app event."""
    return sessions.event_properties(events(spark, data_dir))


def merge_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """App events, orders and subscription starts as one numbered activity log."""
    return sessions.merge_event_logs(events(spark, data_dir), orders_now(spark, data_dir),
                                     table(spark, data_dir, "user_subscriptions"))


def search_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most searched queries of each month, with their zero-result share."""
    return sessions.search_demand(table(spark, data_dir, "app_events"), k=20)
