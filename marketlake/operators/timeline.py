"""Calendar attributes, interval expansion, launch pairing and dense time grids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.calendar import hour_start, is_weekend, month_number, season, ts, week_start
from marketlake.functions.money import MONEY, cents, dec
from marketlake.operators.revenue import UNKNOWN_PLAN_PRICE

# Public holidays observed by the marketplace's calendar (US federal dates used
# for demand planning): New Year, Independence Day, Thanksgiving, Christmas.
DEFAULT_HOLIDAYS = ("2024-01-01", "2024-07-04", "2024-11-28", "2024-12-25",
                    "2025-01-01", "2025-07-04", "2025-11-27", "2025-12-25")


def calendar_enrich(df: DataFrame, ts_col: str, origin: str = "2024-01-01",
                    holidays=DEFAULT_HOLIDAYS) -> DataFrame:
    """Month number from the origin, Monday week, quarter, weekend, season, holiday and day text.

    The weekend is Friday to Sunday. Holidays are a short literal list compared
    by value, so no join is needed.
    """
    t = F.col(ts_col)
    d = F.to_date(t)
    return df.select(
        "*",
        month_number(t, origin).alias("month_no"),
        week_start(t).alias("week_start"),
        F.quarter(t).cast("int").alias("quarter"),
        is_weekend(t).alias("weekend"),
        season(t).alias("season"),
        d.isin([F.lit(h).cast("date") for h in holidays]).alias("holiday"),
        F.date_format(d, "yyyy-MM-dd").alias("day"),
    )


def expand_days(df: DataFrame, start_col: str, end_col: str, day_col: str = "day") -> DataFrame:
    """One row per calendar day from the start's date to the end's date, both included.

    Intervals that end before they start give no rows.
    """
    a, b = F.to_date(F.col(start_col)), F.to_date(F.col(end_col))
    days = F.when(a <= b, F.sequence(a, b)).otherwise(F.array())
    return df.withColumn(day_col, F.explode(days))


def subscription_days(user_subscriptions: DataFrame, subscription_plans: DataFrame,
                      open_end: str = "2025-12-31", unknown_price: str = UNKNOWN_PLAN_PRICE,
                      days_per_month: int = 30) -> DataFrame:
    """Subscriptions expanded to covered days with a daily price of monthly price / 30."""
    plans = subscription_plans.select("plan_id", "monthly_price")
    s = (user_subscriptions.select("subscription_id", "user_id", "plan_id", "started_at", "ended_at")
         .join(plans, "plan_id", "left")
         .withColumn("_end", F.coalesce(F.col("ended_at"), ts(f"{open_end} 00:00:00")))
         .withColumn("daily_price", cents(F.coalesce(F.col("monthly_price"), dec(unknown_price).cast(MONEY))
                                          / F.lit(days_per_month))))
    return expand_days(s, "started_at", "_end").select("subscription_id", "user_id", "day", "daily_price")


def launched_zones(df: DataFrame, ts_col: str, zones: DataFrame, origin: str = "2024-01-01") -> DataFrame:
    """Pairs each dated row with the zones whose launch month is at or before the row's month.

    Each row is expanded to its month numbers 1..month_no and meets the zones by
    equality on the launch month: a hash join instead of an inequality nested loop.
    """
    m = month_number(F.col(ts_col), origin)
    expanded = df.withColumn("month_no", m).withColumn("_launch", F.explode(F.sequence(F.lit(1), F.col("month_no"))))
    z = zones.select(F.col("zone_id").alias("_zone_id"), F.col("launch_month").alias("_launch"))
    return expanded.join(z, "_launch").drop("_launch")


def zone_hour_grid(zones: DataFrame, orders: DataFrame, last_hour: str = "2025-12-31 23:00:00",
                   origin: str = "2024-01-01") -> DataFrame:
    """Every zone x hour from the zone's launch month to ``last_hour``, with order counts.

    The grid is generated per zone with ``sequence`` and left-joined to the per
    (zone, hour) counts; orders outside the grid (before launch, unknown zone) drop out.
    """
    start = F.make_timestamp_ntz(
        F.lit(int(origin[:4])) + F.floor((F.col("launch_month") - 1 + F.lit(int(origin[5:7]) - 1)) / 12).cast("int"),
        ((F.col("launch_month") - 1 + F.lit(int(origin[5:7]) - 1)) % 12 + 1).cast("int"),
        F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    grid = zones.select("zone_id", F.explode(F.sequence(start, ts(last_hour), F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    counts = (orders.groupBy("zone_id", hour_start(F.col("created_at")).alias("hour"))
              .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("status") == "completed").alias("completed")))
    return (grid.join(counts, ["zone_id", "hour"], "left")
            .select("zone_id", "hour", F.coalesce("orders", F.lit(0)).alias("orders"),
                    F.coalesce("completed", F.lit(0)).alias("completed"),
                    (F.coalesce("orders", F.lit(0)) == 0).alias("empty")))
