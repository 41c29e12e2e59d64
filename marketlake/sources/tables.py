"""The marketplace's raw tables, one Parquet dataset each, under one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The raw tables of the data set and what each holds.
TABLES = {
    "zones": "Delivery zones with centre, launch month and surge multiplier",
    "subscription_plans": "Delivery-pass plans with price, free-delivery threshold and discount",
    "promo_codes": "Promotion codes with type, value, minimum order, caps and validity",
    "diners": "Consumer accounts with signup time, zone, channel, referrer and home location",
    "restaurants": "Restaurants with zone, cuisine, price tier, rating and location",
    "menu_products": "Menu products per restaurant with price and availability",
    "food_orders": "Order records as emitted by the order service, versions included",
    "order_lines": "Order lines with product, quantity and prices",
    "app_events": "The app's event stream in arrival order",
    "user_subscriptions": "Delivery-pass subscriptions per diner",
    "catering_orders": "Catering orders placed by business accounts",
    "feed_docs": "Landed responses of external JSON feeds",
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Whether the table's Parquet data is present (works for any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def landing(data_dir: str, name: str) -> tuple[str, str]:
    """A table's data as a streaming source: the folder to watch and the file-name glob in it.

    The data folder keeps one Parquet dataset per table side by side; the stream
    watches the folder and takes the files whose names begin with the table's, so that
    a feed can add ``orders-2.parquet`` beside ``orders.parquet``.
    """
    return data_dir, f"{name}*.parquet"


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Append batches of one table, matching columns by name; a column missing from a
    batch is null there. Repeated rows are kept."""
    if not batches:
        raise ValueError("union_batches needs at least one batch")
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out
