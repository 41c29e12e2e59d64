"""What each restaurant is paid per week, with later refunds taken back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.calendar import week_start
from marketlake.functions.money import MONEY, cents, dec, zero_money
from marketlake.operators.revenue import COMMISSION_RATE


def worth_changes(food_orders: DataFrame, commission_rate: str = COMMISSION_RATE) -> DataFrame:
    """(restaurant_id, week_start, change): how much more or less an order is worth at a week's end than a week earlier.

    Takes all versions of the orders. Only weeks with a new version can bring a change, so
    the last version of each such week is compared with the one before it. An order that
    moved to another restaurant takes its worth from the first and gives it to the second.
    """
    worth = F.when(F.col("status") == "completed", cents(F.col("subtotal") * (dec(1) - dec(commission_rate)))).otherwise(zero_money())
    versions = food_orders.select("order_id", "updated_at", "restaurant_id", worth.alias("worth"), week_start(F.col("updated_at")).alias("week_start"))
    by_time = Window.partitionBy("order_id").orderBy("updated_at")
    closing = (versions.withColumn("next_week", F.lead("week_start").over(by_time))
               .filter(F.col("next_week").isNull() | (F.col("next_week") > F.col("week_start"))))
    compared = closing.select("restaurant_id", "week_start", "worth", F.lag("restaurant_id").over(by_time).alias("old_restaurant"),
                              F.coalesce(F.lag("worth").over(by_time), zero_money()).alias("old_worth"))

    def entry(restaurant: str, change: Column) -> Column:
        return F.struct(F.col(restaurant).alias("restaurant_id"), change.cast(MONEY).alias("change"))

    moved = F.col("old_restaurant") != F.col("restaurant_id")
    entries = F.when(moved, F.array(entry("restaurant_id", F.col("worth")), entry("old_restaurant", -F.col("old_worth")))).otherwise(
        F.array(entry("restaurant_id", F.col("worth") - F.col("old_worth"))))
    return compared.select("week_start", F.explode(entries).alias("e")).select("e.restaurant_id", "week_start", "e.change").filter("change != 0")


def restaurant_settlements(food_orders: DataFrame, commission_rate: str = COMMISSION_RATE) -> DataFrame:
    """One statement per restaurant and week: earned, reversed, the debt carried in, the payout and the debt carried out.

    Statements run from a restaurant's first week with a change to the last week of
    ``food_orders``, quiet weeks included. A debt is what reversals exceed earnings by; it
    is kept back from later payouts. With S the running sum of reversed less earned, the
    debt at a week's end is S less the lowest S so far (at most 0), so it comes from
    running windows over a restaurant's weeks instead of a loop over weeks.
    """
    change = F.col("change")
    weekly = (worth_changes(food_orders, commission_rate).groupBy("restaurant_id", "week_start")
              .agg(F.coalesce(F.sum(F.when(change > 0, change)), zero_money()).cast(MONEY).alias("earned"),
                   F.coalesce(-F.sum(F.when(change < 0, change)), zero_money()).cast(MONEY).alias("reversed")))
    last_week = food_orders.agg(week_start(F.max("updated_at"))).scalar()
    weeks = Window.partitionBy("restaurant_id").orderBy("week_start")

    # Each week with changes is followed by the quiet weeks up to the next one.
    until = F.coalesce(F.date_sub(F.lead("week_start").over(weeks), 7), last_week)
    dense = (weekly.withColumn("until", until)
             .select("restaurant_id", "earned", "reversed", F.posexplode(F.expr("sequence(week_start, until, INTERVAL 7 DAYS)")).alias("quiet", "week_start"))
             .select("restaurant_id", "week_start", *[F.when(F.col("quiet") == 0, F.col(c)).otherwise(zero_money()).alias(c) for c in ("earned", "reversed")]))

    owed = dense.withColumn("owed", F.sum(F.col("reversed") - F.col("earned")).over(weeks))
    debt = owed.withColumn("carried_out", (F.col("owed") - F.least(F.min("owed").over(weeks), F.lit(0))).cast(MONEY))
    carried_in = F.coalesce(F.lag("carried_out").over(weeks), zero_money())
    return (debt.withColumn("carried_in", carried_in)
            .select("restaurant_id", "week_start", "earned", "reversed", "carried_in",
                    F.greatest(F.col("earned") - F.col("reversed") - F.col("carried_in"), zero_money()).cast(MONEY).alias("payout"), "carried_out"))
