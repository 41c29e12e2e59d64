"""Table access shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.versions import current_orders, distinct_events
from marketlake.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def of_kind(spark: SparkSession, data_dir: str, name: str, kind: str) -> DataFrame:
    """The rows of one kind from a table that holds several."""
    return read_table(spark, data_dir, name).filter(F.col("kind") == kind)


def orders_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders: the latest version of each order record."""
    return current_orders(read_table(spark, data_dir, "food_orders"))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """App events, each event id once."""
    return distinct_events(read_table(spark, data_dir, "app_events"))
