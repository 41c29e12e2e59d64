"""Operations analyses: delivery maps, service levels, demand heatmaps, delivery-time
distributions and hourly demand forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.calendar import hour_start, iso_weekday
from marketlake.session import stored


def _completed(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("status") == "completed")


def delivery_heatmap(orders: DataFrame, diners: DataFrame, cell: float = 0.01) -> DataFrame:
    """Completed orders and mean delivery minutes per grid cell of the diner's home."""
    d = diners.select("user_id", F.floor(F.col("lat") / cell).alias("cell_lat"),
                      F.floor(F.col("lng") / cell).alias("cell_lng"))
    return (_completed(orders).select("user_id", "actual_delivery_mins").join(d, "user_id")
            .groupBy("cell_lat", "cell_lng")
            .agg(F.count(F.lit(1)).alias("orders"), F.avg("actual_delivery_mins").alias("mean_minutes")))


def sla_compliance(orders: DataFrame, trend_days: int = 7) -> DataFrame:
    """Daily completed orders, active drivers and on-time share, with a trailing trend.

    Every day between the first and last order day is present. The per-day table
    is small (one row per day), so its trailing sums use an ordered window.
    """
    o = orders.select(F.to_date("created_at").alias("day"), "status", "driver_id",
                      "actual_delivery_mins", "estimated_delivery_mins")
    done = F.col("status") == "completed"
    per_day = stored(o.groupBy("day").agg(
        F.count_if(done).alias("orders"),
        F.count_distinct(F.when(done, F.col("driver_id"))).alias("drivers"),
        F.count_if(done & (F.col("actual_delivery_mins") <= F.col("estimated_delivery_mins"))).alias("on_time")),
        "sla_daily")
    lo, hi = per_day.agg(F.min("day")).scalar(), per_day.agg(F.max("day")).scalar()
    days = o.sparkSession.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))
    full = days.join(per_day, "day", "left").select(
        "day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("orders", "drivers", "on_time")])
    w = Window.orderBy("day").rowsBetween(-(trend_days - 1), 0)
    return full.select("day", "orders", "drivers", "on_time",
                       F.try_divide(F.col("on_time").cast("double"), F.col("orders").cast("double")).alias("on_time_rate"),
                       F.try_divide(F.sum("on_time").over(w).cast("double"),
                                    F.sum("orders").over(w).cast("double")).alias("trend_7d"))


def order_heatmap(orders: DataFrame) -> DataFrame:
    """Orders and completed orders by weekday (1 = Monday) and hour, all 168 cells present."""
    counts = orders.groupBy(iso_weekday(F.col("created_at")).alias("weekday"), F.hour("created_at").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("status") == "completed").alias("completed"))
    grid = (orders.sparkSession.range(1)
            .select(F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday"))
            .select("weekday", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))
    return grid.join(counts, ["weekday", "hour"], "left").select(
        F.col("weekday").cast("int"), F.col("hour").cast("int"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("completed", F.lit(0)).cast("long").alias("completed"))


def duration_boxplot(df: DataFrame, by: str, value: str) -> DataFrame:
    """Per group: n, exact quartiles (linear interpolation), whiskers at 1.5 IQR and outliers.

    Spark's exact percentile keeps a count per distinct value, so its state is
    bounded by the distinct minutes, not the rows; the fences are joined back to
    the values for the whisker and outlier pass.
    """
    v = df.filter(F.col(value).isNotNull()).select(by, F.col(value).alias("_v"))
    q = v.groupBy(by).agg(F.count(F.lit(1)).alias("n"),
                          F.percentile("_v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    q = q.select(by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
         .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    w = v.join(q.select(by, "_lo", "_hi"), by).groupBy(by).agg(
        F.min(F.when(inside, F.col("_v"))).cast("int").alias("lower_whisker"),
        F.max(F.when(inside, F.col("_v"))).cast("int").alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"))
    return q.join(w, by).select(by, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def approx_quantiles(df: DataFrame, by: str, value: str, probs=(0.5, 0.9, 0.99), accuracy: int = 10000,
                     names=("p50", "p90", "p99")) -> DataFrame:
    """Approximate quantiles per group with a mergeable sketch (rank error about 1/accuracy)."""
    v = df.filter(F.col(value).isNotNull())
    agg = v.groupBy(by).agg(F.count(F.lit(1)).alias("n"),
                            F.percentile_approx(value, list(probs), accuracy).alias("_q"))
    return agg.select(by, "n", *[F.col("_q")[i].cast("int").alias(nm) for i, nm in enumerate(names)])


def approx_daily_users(events: DataFrame, rsd: float | None = None) -> DataFrame:
    """Per day: distinct events and distinct active users.

    Re-sent copies of an event are identical, so one distinct pass over (day,
    event, user) removes them and gives the exact event count. Users come from a
    second, much smaller aggregation of those rows to (day, user) pairs, which is
    exact: a HyperLogLog++ sketch cannot keep every day within a few percent when a
    day has only a handful of users (one register collision among six users is
    already 17%). Pass ``rsd`` to count users with the sketch instead
    (``approx_count_distinct``), for dashboards over very many large days.
    """
    triples = events.select(F.to_date("event_timestamp").alias("day"), "event_id", "user_id").distinct()
    per_day_events = triples.groupBy("day").agg(F.count(F.lit(1)).alias("events"))
    if rsd is not None:
        users = triples.groupBy("day").agg(F.approx_count_distinct("user_id", rsd).alias("users"))
    else:
        users = (triples.select("day", "user_id").distinct()
                 .groupBy("day").agg(F.count("user_id").alias("users")))
    return per_day_events.join(users, "day").select("day", "events", "users")


def peak_hour_forecast(orders: DataFrame, weeks: int = 8, z: float = 1.96) -> DataFrame:
    """Expected orders per hour from the same weekday-hour in earlier weeks, with a band.

    On the dense hourly grid, the same weekday-hour one week earlier lies exactly
    168 rows back. Partitioning by (hour index mod 168) gives 168 independent
    ordered series, and a frame of the previous ``weeks`` rows holds the history.
    """
    counts = stored(orders.groupBy(hour_start(F.col("created_at")).alias("hour")).agg(F.count(F.lit(1)).alias("actual")),
                   "hourly_orders")
    lo, hi = counts.agg(F.min("hour")).scalar(), counts.agg(F.max("hour")).scalar()
    grid = orders.sparkSession.range(1).select(F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    full = grid.join(counts, "hour", "left").withColumn("actual", F.coalesce("actual", F.lit(0)).cast("long"))
    idx = F.timestamp_diff("HOUR", lo, F.col("hour"))
    full = full.withColumn("_slot", idx % 168).withColumn("_idx", idx)
    w = Window.partitionBy("_slot").orderBy("_idx").rowsBetween(-weeks, -1)
    out = full.select("hour", "actual", F.count("actual").over(w).cast("int").alias("n"),
                      F.avg("actual").over(w).alias("mean"), F.stddev_samp("actual").over(w).alias("sd"))
    out = out.withColumn("sd", F.when(F.col("n") >= 2, F.col("sd")))
    lower, upper = F.col("mean") - z * F.col("sd"), F.col("mean") + z * F.col("sd")
    return out.select("hour", "actual", "n", "mean", "sd", lower.alias("lower"), upper.alias("upper"),
                      F.coalesce((F.col("actual") < lower) | (F.col("actual") > upper), F.lit(False)).alias("anomaly"))
