"""Feed jobs: landed JSON documents flattened into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans.common import table
from marketlake.sources import feeds


def model_catalog_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per provider and model of the landed model-catalog documents."""
    return feeds.flatten_model_catalog(table(spark, data_dir, "feed_docs"))


def port_feed_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feature of the landed port-transit pages, attribute columns found in the data."""
    return feeds.flatten_feature_pages(table(spark, data_dir, "feed_docs"))


def model_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prices of every model of the landed catalog documents, one row per period in which they stayed the same."""
    return feeds.model_price_history(table(spark, data_dir, "feed_docs"))


def port_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ships and cargo capacity per port, year and vessel type, from the newest usable fetch of each page."""
    return feeds.port_traffic(table(spark, data_dir, "feed_docs"))
