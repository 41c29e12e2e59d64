"""Global numbering, first-per-group flags and ordered collections.

A window without ``partitionBy`` runs in a single task, so a gapless global
numbering is built from range partitions instead: rows are range-partitioned and
sorted by the full order, each partition is counted, the running offsets of that
small per-partition table are broadcast back, and each row's position is its
partition offset plus its position inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import stored


def _cols(order) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def dense_ids(df: DataFrame, order, id_col: str = "id", start: int = 1,
              num_partitions: int | None = None) -> DataFrame:
    """Number all rows ``start, start + 1, ...`` without gaps in the given total order.

    ``order`` lists columns (names or Columns, ascending unless a Column says
    otherwise). Rows equal in every ordering column are interchangeable. The range
    shuffle is planned once and reused by both the counting and numbering branches.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _cols(order)
    ranged = (df.repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_dense_pid", F.spark_partition_id())
              .withColumn("_dense_pos", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_dense_pos", F.col("_dense_pos") - F.shiftleft(F.col("_dense_pid").cast("long"), 33))
    # Range bounds come from a sample of the input and positions from the sorted
    # arrival order, and neither is guaranteed to repeat when a branch recomputes
    # the shuffle. The tagged rows are therefore written once to a table in the
    # shared checkpoint folder (one pass over the input, which also cuts the
    # lineage), and both the counting and the numbering read that copy.
    ranged = stored(ranged, "dense_ids")
    counts = ranged.groupBy("_dense_pid").agg(F.count(F.lit(1)).alias("_dense_n"))
    offsets = counts.select(
        "_dense_pid",
        (F.sum("_dense_n").over(Window.orderBy("_dense_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_dense_off"))
    # One row per partition: the broadcast is bounded by the partition count.
    numbered = ranged.join(F.broadcast(offsets), "_dense_pid")
    return (numbered.withColumn(id_col, (F.coalesce(F.col("_dense_off"), F.lit(0)) + F.col("_dense_pos") + F.lit(start)).cast("long"))
            .drop("_dense_pid", "_dense_pos", "_dense_off"))


def reorder_flag(orders: DataFrame) -> DataFrame:
    """``is_reorder``: true for every order after a user's first at that restaurant.

    All statuses count; orders rank by created_at, then order_id.

    The first order of each (user, restaurant) is a grouped minimum (partial on the
    map side), joined back on the pair: a diner who orders very often from one
    restaurant becomes one skewed join partition, which adaptive execution splits,
    rather than one window task that sorts all of that diner's orders.
    """
    key = F.struct(F.col("created_at").alias("t"), F.col("order_id").alias("i"))
    firsts = orders.groupBy("user_id", "restaurant_id").agg(F.min(key).alias("_first"))
    return (orders.join(firsts, ["user_id", "restaurant_id"], "left")
            .withColumn("is_reorder", F.coalesce(key != F.col("_first"), F.lit(False)))
            .select(*orders.columns, "is_reorder"))


def first_per_group(df: DataFrame, group: list[str], order: list) -> DataFrame:
    """The first row of each group in the given order (a ranking window limited to one row)."""
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def collect_index(df: DataFrame, key: str, value: str, order: str,
                  values_col: str = "values", count_col: str = "n") -> DataFrame:
    """The list of ``value`` per ``key`` in ``order``, duplicates kept."""
    ordered = F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    return (df.groupBy(key).agg(ordered.alias("_items"))
            .select(key, F.col("_items.v").alias(values_col), F.size("_items").cast("int").alias(count_col)))
