"""One wide row per diner from everything the platform knows of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.money import MONEY, zero_money


def diner_profile(diners: DataFrame, orders: DataFrame, user_subscriptions: DataFrame, app_events: DataFrame,
                  contacts: DataFrame, as_of: str) -> DataFrame:
    """Orders, spend, passes, app use, messages, reviews and tickets of every diner.

    Each table is first summed up by itself, to a few rows per diner; those partial
    results are stacked and grouped once. So no table's rows multiply another's, the
    tables need no joins, and a diner with very many rows arrives as a few. ``orders``
    are current orders; a pass counts if it covers ``as_of``. Users who are not in
    ``diners`` are left out.
    """
    done, refunded = F.col("status") == "completed", F.col("status") == "refunded"
    by_restaurant = orders.groupBy("user_id", "restaurant_id").agg(
        F.count_if(done).alias("orders"), F.sum(F.when(done, F.col("total"))).alias("spend"),
        F.max(F.when(done, F.col("created_at"))).alias("last_order_at"), F.count_if(refunded).alias("refunds"))
    # The greatest of these is the restaurant with the most orders, of several the smallest id.
    by_restaurant = by_restaurant.withColumn("top", F.when((F.col("orders") > 0) & F.col("restaurant_id").isNotNull(), F.struct("orders", (-F.col("restaurant_id")).alias("id"))))

    now = F.lit(as_of).cast("timestamp_ntz")
    passes = (user_subscriptions.filter((F.col("started_at") < now) & (F.col("ended_at").isNull() | (F.col("ended_at") >= now)))
              .select("user_id", F.lit(True).alias("has_pass")).distinct())
    days = (app_events.select("user_id", F.to_date("event_timestamp").alias("day")).distinct()
            .groupBy("user_id").agg(F.count("day").alias("active_days")))
    kind = F.col("kind")
    contacted = contacts.groupBy("user_id").agg(
        F.count_if(kind == "notification").alias("messages"), F.count_if((kind == "notification") & F.col("opened_at").isNotNull()).alias("opened"),
        F.count_if(kind == "review").alias("reviews"), F.sum(F.when(kind == "review", F.col("score"))).alias("scores"),
        F.count(F.when(kind == "review", F.col("score"))).alias("scored"), F.count_if(kind == "ticket").alias("tickets"))

    parts = [diners.select("user_id", F.lit(True).alias("known")), by_restaurant.drop("restaurant_id"), passes, days, contacted]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def total(name: str):
        return F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)

    return (rows.groupBy("user_id")
            .agg(F.max("known").alias("known"), total("orders"), F.coalesce(F.sum("spend"), zero_money()).cast(MONEY).alias("spend"),
                 F.max("last_order_at").alias("last_order_at"), (-F.max("top")["id"]).alias("top_restaurant_id"), total("refunds"),
                 F.coalesce(F.max("has_pass"), F.lit(False)).alias("has_pass"), total("active_days"), total("messages"), total("opened"), total("reviews"),
                 F.try_divide(F.sum("scores").cast("double"), F.sum("scored").cast("double")).alias("mean_score"), total("tickets"))
            .filter("known").drop("known"))
