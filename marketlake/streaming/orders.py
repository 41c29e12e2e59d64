"""The order record feed merged into one current row per order.

The order service re-emits an order each time its state changes, and transport
may deliver a record twice. The merge keeps, per ``order_id``, the version with
the latest ``updated_at``. That rule is commutative and idempotent, so the table
is the same whatever the batch split, the batch order, or a batch applied twice.

The table is kept by day of creation. A streaming query with a checkpoint takes the
landed records batch by batch, merges each with the days it touches, and writes those days
anew under the batch's number; other days stay as they are. Readers take each day's latest
copy, so a run that stops midway, or repeats a batch, leaves a whole table at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators.versions import latest_version
from marketlake.session import stored
from marketlake.sources.files import path_exists

# The order record as the order service emits it.
ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("restaurant_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("zone_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("subtotal", T.DecimalType(18, 2)),
    T.StructField("delivery_fee", T.DecimalType(18, 2)),
    T.StructField("discount_amount", T.DecimalType(18, 2)),
    T.StructField("tip_amount", T.DecimalType(18, 2)),
    T.StructField("total", T.DecimalType(18, 2)),
    T.StructField("promo_code_id", T.LongType()),
    T.StructField("is_subscription_order", T.BooleanType()),
    T.StructField("platform", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("estimated_delivery_mins", T.IntegerType()),
    T.StructField("actual_delivery_mins", T.IntegerType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
ORDER_COLUMNS = [f.name for f in ORDER_SCHEMA.fields]


def _day() -> F.Column:
    return F.coalesce(F.date_format("created_at", "yyyy-MM-dd"), F.lit("none")).alias("order_day")


def merge_batch(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of order records into a current-order table (latest ``updated_at`` wins)."""
    both = batch.select(*ORDER_COLUMNS) if current is None else current.select(*ORDER_COLUMNS).unionByName(
        batch.select(*ORDER_COLUMNS))
    return latest_version(both, "order_id", "updated_at")


def merge_order_feed(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                     files_per_batch: int | None = None, file_glob: str | None = None):
    """Merge the landed order records not yet taken into the table; stops when caught up.

    ``source`` is the landing folder; ``file_glob`` limits it to matching file names.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = stored(batch, "order_batch")
        days = batch.select(_day()).distinct()
        current = _latest_days(spark, table_path, before=batch_id)
        if current is not None:
            current = current.join(days, "order_day", "left_semi")
        (merge_batch(current, batch).withColumn("order_day", _day()).withColumn("batch", F.lit(batch_id))
         .repartition("order_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_day", "batch").parquet(table_path))

    reader = spark.readStream.schema(ORDER_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    query = (reader.parquet(source).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def _latest_days(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame | None:
    """Each day's rows as its last batch left them, or as those before ``before`` did; None without a table."""
    if not path_exists(spark, table_path):
        return None
    table = spark.read.schema(T.StructType([*ORDER_SCHEMA, T.StructField("order_day", T.StringType()), T.StructField("batch", T.LongType())])).parquet(table_path)
    if before is not None:
        table = table.filter(F.col("batch") < before)
    # One row per calendar day.
    latest = table.groupBy("order_day").agg(F.max("batch").alias("batch"))
    return table.join(F.broadcast(latest), ["order_day", "batch"])


def read_orders(spark: SparkSession, table_path: str) -> DataFrame:
    """The current row of every order."""
    table = _latest_days(spark, table_path)
    return spark.createDataFrame([], ORDER_SCHEMA) if table is None else table.select(*ORDER_COLUMNS)
