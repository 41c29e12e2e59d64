"""Products that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.versions import distinct_lines
from marketlake.session import stored


def product_pairs(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Every pair of products that share a basket, with support, confidence both ways and lift.

    A basket is the set of products with a positive quantity on a completed order of
    ``orders`` (current orders). The pairs are made inside each basket's set, so the
    lines are never joined to themselves and a product that is on very many orders
    only adds to counts, which are combined before the shuffle.
    """
    done = orders.filter(F.col("status") == "completed").select("order_id")
    lines = distinct_lines(order_lines.select("order_item_id", "order_id", "product_id", "quantity"))
    baskets = (lines.filter((F.col("quantity") > 0) & F.col("product_id").isNotNull()).join(done, "order_id", "left_semi")
               .groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products")))
    # Counted three ways: as a whole, by product and by pair.
    baskets = stored(baskets.select("products"), "baskets")
    total = F.lit(baskets.count()).cast("double")

    single = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    pairs = (baskets.filter(F.size("products") > 1)
             .select("products", F.posexplode("products").alias("at", "product_a"))
             .select("product_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together")))
    both = (pairs.join(single.select(F.col("product").alias("product_a"), F.col("n").alias("a")), "product_a")
            .join(single.select(F.col("product").alias("product_b"), F.col("n").alias("b")), "product_b"))
    together = F.col("together").cast("double")
    return both.select("product_a", "product_b", "together", (together / total).alias("support"),
                       (together / F.col("a")).alias("confidence_ab"), (together / F.col("b")).alias("confidence_ba"),
                       (together * total / (F.col("a").cast("double") * F.col("b"))).alias("lift"))
