"""Order-level jobs: distance, pricing, delivery times, benefits, lookups and flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import baskets, merchants, ordering, pricing, quality, suggestions
from marketlake.operators import promotions as promo
from marketlake.plans.common import orders_now, table


def delivery_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road distance of each current order, to home or, for office diners on weekdays, to work."""
    out = pricing.delivery_distance(orders_now(spark, data_dir).select("order_id", "user_id", "restaurant_id", "created_at"),
                                    table(spark, data_dir, "restaurants"), table(spark, data_dir, "diners"),
                                    table(spark, data_dir, "zones"))
    return out.select("order_id", "to_work", "road_km")


def price_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current order's subtotal from its lines, distance-based fee and total."""
    return pricing.price_orders(orders_now(spark, data_dir), table(spark, data_dir, "order_lines"),
                                table(spark, data_dir, "restaurants"), table(spark, data_dir, "diners"))


def delivery_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignment, pickup and delivery times of completed orders."""
    return pricing.delivery_timeline(orders_now(spark, data_dir))


def lateness_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time class and severe-lateness flag of completed orders."""
    return pricing.lateness_class(orders_now(spark, data_dir))


def subscription_benefits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery-pass benefits applied to every current order."""
    return pricing.subscription_benefits(orders_now(spark, data_dir), table(spark, data_dir, "user_subscriptions"),
                                         table(spark, data_dir, "subscription_plans"))


def order_restaurant_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders with restaurant name, cuisine, price tier and rating."""
    dim = table(spark, data_dir, "restaurants").withColumnRenamed("name", "restaurant_name")
    out = pricing.lookup_enrich(orders_now(spark, data_dir).select("order_id", "restaurant_id"), dim, "restaurant_id",
                                {"restaurant_name": "unknown", "cuisine_type": "unknown", "price_tier": 0,
                                 "rating": None}, latest_by="created_at")
    return out.select("order_id", "restaurant_id", "restaurant_name", "cuisine_type",
                      F.col("price_tier").cast("int").alias("price_tier"), "rating")


def filter_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunded or cancelled iOS orders in zones 1-3."""
    return pricing.filter_project(orders_now(spark, data_dir),
                                  {"status": ["refunded", "cancelled"], "platform": "ios", "zone_id": [1, 2, 3]},
                                  ["order_id", "user_id", "status", "total"])


def eligible_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants able to take orders at the end of 2025-06-30."""
    return (pricing.eligible_as_of(table(spark, data_dir, "restaurants"), "2025-06-30 23:59:59.999999")
            .select("restaurant_id", "zone_id", "created_at"))


def first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each diner's first completed order."""
    return promo.first_orders(orders_now(spark, data_dir)).select("user_id", "order_id", "created_at", "restaurant_id")


def reorder_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each order follows an earlier one of the same diner at the same restaurant."""
    return ordering.reorder_flag(orders_now(spark, data_dir)).select("order_id", "user_id", "restaurant_id", "is_reorder")


def order_count_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per diner and the frequency-tier multiplier."""
    return pricing.order_count_tiers(table(spark, data_dir, "diners"), orders_now(spark, data_dir))


def order_line_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's products in line order, repeated lines kept."""
    return ordering.collect_index(table(spark, data_dir, "order_lines"), "order_id", "product_id", "order_item_id",
                                  values_col="product_ids", count_col="lines")


def dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line numbered 1, 2, ... in a total order."""
    lines = table(spark, data_dir, "order_lines")
    out = ordering.dense_ids(lines, ["order_id", "order_item_id", "product_id", "quantity", "unit_price", "total_price"],
                             id_col="line_no")
    return out.select("line_no", "order_item_id", "order_id", "product_id", "quantity", "unit_price", "total_price")


def completion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of current orders that completed."""
    return quality.completion_rate(orders_now(spark, data_dir))


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders per month, with first, last and month count."""
    return quality.monthly_volume(orders_now(spark, data_dir))


def top_rated_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active rated restaurants flagged at or above the 90th percentile rating."""
    pop = table(spark, data_dir, "restaurants").filter(F.col("is_active") & F.col("rating").isNotNull())
    return quality.percentile_flag(pop, "rating", 0.9).select("restaurant_id", "rating", "threshold", "top")


def rank_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-weighted active restaurants of every zone."""
    return merchants.rank_merchants(table(spark, data_dir, "restaurants"), k=10)


def menu_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue and revenue share per restaurant and menu category."""
    return merchants.menu_performance(orders_now(spark, data_dir), table(spark, data_dir, "order_lines"),
                                      table(spark, data_dir, "menu_products"))


def restaurant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, cancellations, refunds, sales, commission and delivery punctuality per restaurant."""
    return merchants.restaurant_scorecard(orders_now(spark, data_dir), table(spark, data_dir, "restaurants"))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on the same completed orders, with support, confidence and lift."""
    return baskets.product_pairs(orders_now(spark, data_dir), table(spark, data_dir, "order_lines"))


def restaurant_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten restaurants for every diner that they have not tried and that diners of the same taste order from."""
    return suggestions.restaurant_suggestions(orders_now(spark, data_dir), table(spark, data_dir, "restaurants"))
