"""Restaurant analyses: ranking by the marketplace's choice weight, menu performance and scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.money import cents, dec
from marketlake.operators.revenue import COMMISSION_RATE

# Rating assumed for a restaurant without one, the boost of a promoted listing and
# the floor that keeps every active restaurant selectable.
DEFAULT_RATING = 3.0
PROMOTED_BOOST = 1.5
MIN_WEIGHT = 0.001


def choice_weight(rating: str = "rating", promoted: str = "is_promoted", default_rating: float = DEFAULT_RATING,
                  boost: float = PROMOTED_BOOST, floor: float = MIN_WEIGHT):
    """max(floor, rating^2 x boost if promoted), a missing rating counting as ``default_rating``."""
    r = F.coalesce(F.col(rating).cast("double"), F.lit(default_rating))
    return F.greatest(F.lit(floor), r * r * F.when(F.col(promoted), F.lit(boost)).otherwise(F.lit(1.0)))


def rank_merchants(restaurants: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` active restaurants per zone by choice weight, ties to the lower id.

    A ranking window limited to ``k``: Spark keeps only each partition's top ``k``
    per zone before the shuffle, so a zone with many restaurants moves at most
    ``k`` rows per map task.
    """
    w = Window.partitionBy("zone_id").orderBy(F.col("weight").desc(), F.col("restaurant_id"))
    return (restaurants.filter(F.col("is_active"))
            .select("zone_id", "restaurant_id", choice_weight().alias("weight"))
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("zone_id", F.col("rank").cast("int"), "restaurant_id", "weight"))


def menu_performance(orders: DataFrame, order_lines: DataFrame, menu_products: DataFrame) -> DataFrame:
    """Per restaurant and menu category: products sold, units and line revenue of completed
    orders, and the category's share of the restaurant's line revenue.

    Lines count once per ``order_item_id`` and belong to their order's restaurant;
    the category is the product's (a product missing from the menus is
    ``unknown``). Lines are aggregated per (restaurant, category, product) before
    the share window, which then sees one row per category.
    """
    done = orders.filter(F.col("status") == "completed").select("order_id", "restaurant_id")
    lines = order_lines.dropDuplicates(["order_item_id"]).select("order_id", "product_id", "quantity", "total_price")
    cats = menu_products.select("product_id", "category")
    j = (lines.join(done, "order_id").join(cats, "product_id", "left")
         .withColumn("category", F.coalesce("category", F.lit("unknown"))))
    per = j.groupBy("restaurant_id", "category").agg(
        F.count_distinct("product_id").alias("products_sold"), F.sum("quantity").cast("long").alias("units"),
        F.sum("total_price").cast("decimal(18,2)").alias("revenue"))
    share = F.try_divide(F.col("revenue").cast("double"),
                         F.sum("revenue").over(Window.partitionBy("restaurant_id")).cast("double"))
    return per.select("restaurant_id", "category", "products_sold", "units", "revenue", share.alias("revenue_share"))


def restaurant_scorecard(orders: DataFrame, restaurants: DataFrame,
                         commission_rate: str = COMMISSION_RATE) -> DataFrame:
    """Per restaurant: orders, cancelled and refunded shares, completed subtotal and the
    platform's commission on it, mean delivery minutes and late share of completed
    orders, with the restaurant's zone, cuisine and rating.

    Orders are aggregated per restaurant first (partial on the map side, so a chain
    with a large share of orders is combined per task), then joined to the
    restaurant table; restaurants without orders appear with zeros.
    """
    done = F.col("status") == "completed"
    timed = done & F.col("actual_delivery_mins").isNotNull()
    per = orders.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("status") == "cancelled").alias("_cancelled"),
        F.count_if(F.col("status") == "refunded").alias("_refunded"),
        F.count_if(done).alias("completed"),
        F.sum(F.when(done, F.col("subtotal"))).alias("_sub"),
        F.avg(F.when(done, F.col("actual_delivery_mins"))).alias("mean_delivery_mins"),
        F.count_if(timed & (F.col("actual_delivery_mins") > F.col("estimated_delivery_mins"))).alias("_late"),
        F.count_if(timed).alias("_timed"))
    r = restaurants.select("restaurant_id", "zone_id", "cuisine_type", "rating", "is_active")
    j = r.join(per, "restaurant_id", "left")
    n = F.coalesce(F.col("orders"), F.lit(0))
    sub = F.coalesce(F.col("_sub"), F.lit(0)).cast("decimal(18,2)")
    return j.select(
        "restaurant_id", "zone_id", "cuisine_type", "rating", "is_active", n.alias("orders"),
        F.coalesce(F.col("completed"), F.lit(0)).alias("completed"),
        F.try_divide(F.col("_cancelled").cast("double"), n.cast("double")).alias("cancelled_share"),
        F.try_divide(F.col("_refunded").cast("double"), n.cast("double")).alias("refunded_share"),
        sub.alias("completed_subtotal"),
        cents(sub * dec(commission_rate)).alias("commission"),
        "mean_delivery_mins",
        F.try_divide(F.col("_late").cast("double"), F.col("_timed").cast("double")).alias("late_share"))
