"""Load and publish jobs: CSV export, Parquet export and reuse of stored derived tables.

Outputs go below the session's shared checkpoint folder, in a new folder per run
(stored derived tables: a stable folder per input data set, so later runs reuse them).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans.common import orders_now, table
from marketlake.session import job_folder, shared_folder
from marketlake.sources import files

# Tables published by the Parquet export.
EXPORTED_TABLES = ("zones", "diners", "restaurants", "menu_products", "food_orders", "order_lines",
                   "app_events", "user_subscriptions", "catering_orders")


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diners written as quoted CSV with a header, and the table read back from it."""
    return files.csv_round_trip(table(spark, data_dir, "diners"), job_folder(spark, "csv_export"))


def parquet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw tables published as ZSTD Parquet, one folder each, with rows and bytes written."""
    tables = {name: table(spark, data_dir, name) for name in EXPORTED_TABLES}
    return files.export_parquet(spark, tables, job_folder(spark, "parquet_export"))


def daily_completed_orders(orders: DataFrame) -> DataFrame:
    """Completed current orders per calendar day of creation."""
    return (orders.filter(F.col("status") == "completed")
            .groupBy(F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("orders")))


def materialize_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily completed-order counts, computed once per data set and reused afterwards."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    path = f"{shared_folder(spark)}/stored/daily_completed_orders/{tag}"
    return files.materialize_once(spark, path, lambda: daily_completed_orders(orders_now(spark, data_dir)))
