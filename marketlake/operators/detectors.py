"""Detectors of patterns in order data: share drops (outages), holiday and weekend lift,
intervention effects, declining entities and refund-heavy signup bursts.

Most work on small per-day or per-month aggregates of the order table, so the
only full pass over the facts is one aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.calendar import micros, month_start
from marketlake.session import stored
from marketlake.operators.timeline import DEFAULT_HOLIDAYS


def daily_counts(orders: DataFrame) -> DataFrame:
    """Orders per calendar day, every day from the first to the last order day (zeros kept)."""
    per = stored(orders.groupBy(F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("orders")),
                "daily_counts")
    lo, hi = per.agg(F.min("day")).scalar(), per.agg(F.max("day")).scalar()
    days = orders.sparkSession.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))
    return days.join(per, "day", "left").select("day", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"))


def share_drop(orders: DataFrame, by: str = "payment_method", baseline_days: int = 28,
               threshold: float = 0.5) -> DataFrame:
    """Runs of consecutive days on which a category's share of the day's orders falls
    below ``threshold`` x its mean share over the preceding ``baseline_days`` days.

    Each category gets the full day range (so missing days count as share 0), the
    baseline needs a full trailing window, and runs are found as gaps and islands.
    """
    # One pass over the orders: per (day, category) counts, stored; everything else
    # reads that small table.
    per_all = stored(orders.groupBy(F.to_date("created_at").alias("day"), F.col(by).alias("_cat"))
                    .agg(F.count(F.lit(1)).alias("_n")), "share_drop_daily")
    per = per_all.filter(F.col("_cat").isNotNull())
    totals = per.groupBy("day").agg(F.sum("_n").alias("_total"))
    lo, hi = per_all.agg(F.min("day")).scalar(), per_all.agg(F.max("day")).scalar()
    grid = per.select("_cat").distinct().select("_cat", F.explode(F.sequence(lo, hi)).alias("day"))
    full = (grid.join(per, ["day", "_cat"], "left").join(totals, "day", "left")
            .withColumn("share", F.coalesce(F.try_divide(F.col("_n").cast("double"), F.col("_total").cast("double")),
                                            F.lit(0.0))))
    w = Window.partitionBy("_cat").orderBy("day").rowsBetween(-baseline_days, -1)
    full = full.withColumn("baseline", F.when(F.count("share").over(w) >= baseline_days, F.avg("share").over(w)))
    drops = full.filter(F.col("share") < threshold * F.col("baseline"))
    # Consecutive days share the same (day - row number) value.
    island = F.date_sub(F.col("day"), F.row_number().over(Window.partitionBy("_cat").orderBy("day")).cast("int"))
    return (drops.withColumn("_island", island).groupBy("_cat", "_island")
            .agg(F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.count(F.lit(1)).cast("int").alias("days"),
                 F.avg("share").alias("mean_share"), F.avg("baseline").alias("mean_baseline"))
            .select(F.col("_cat").alias(by), "start_day", "end_day", "days", "mean_share", "mean_baseline"))


def calendar_lift(orders: DataFrame, holidays=DEFAULT_HOLIDAYS, weeks_around: int = 3,
                  weekend_days=(6, 7, 1)) -> DataFrame:
    """Holiday volume against the same weekday 1..3 weeks before and after, and weekend
    (Friday-Sunday) against weekday mean daily volume."""
    daily = daily_counts(orders)
    spark = orders.sparkSession
    hol = spark.createDataFrame([(h,) for h in holidays], "h string").select(F.col("h").cast("date").alias("day"))
    offsets = [7 * k for k in range(1, weeks_around + 1)]
    near = hol.select(F.col("day").alias("_hday"),
                      F.explode(F.array(*[F.date_add(F.col("day"), s * o) for o in offsets for s in (-1, 1)])).alias("day"))
    base = near.join(daily, "day").groupBy("_hday").agg(F.avg("orders").alias("baseline"))
    per_h = (hol.join(daily, "day").select(F.col("day").alias("_hday"), F.col("orders").cast("double").alias("holiday_orders"))
             .join(base, "_hday", "left"))
    holiday_rows = per_h.select(F.lit("holiday").alias("kind"), F.col("_hday").alias("day"), "holiday_orders", "baseline",
                                F.when(F.col("baseline") != 0, F.col("holiday_orders") / F.col("baseline")).alias("lift"))
    wk = F.dayofweek("day").isin(list(weekend_days))
    weekend = daily.agg(F.avg(F.when(wk, F.col("orders"))).alias("holiday_orders"),
                        F.avg(F.when(~wk, F.col("orders"))).alias("baseline"))
    weekend_row = weekend.select(F.lit("weekend").alias("kind"), F.lit(None).cast("date").alias("day"),
                                 "holiday_orders", "baseline",
                                 F.when(F.col("baseline") != 0, F.col("holiday_orders") / F.col("baseline")).alias("lift"))
    return holiday_rows.unionByName(weekend_row)


def intervention_effect(orders: DataFrame, treated_ids, start: str, end: str, entity: str = "restaurant_id") -> DataFrame:
    """Difference in differences of completed-order counts for treated entities: the
    window [start, end] against the same number of days just before it."""
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    n_days = F.datediff(e, s) + 1
    before_start = F.date_sub(s, n_days)
    d = F.to_date("created_at")
    treated = F.col(entity).isin(list(treated_ids))
    during = d.between(s, e)
    before = (d >= before_start) & (d < s)
    c = orders.filter(F.col("status") == "completed").agg(
        F.count_if(treated & before).alias("treated_before"), F.count_if(treated & during).alias("treated_during"),
        F.count_if(~treated & before).alias("control_before"), F.count_if(~treated & during).alias("control_during"))
    effect = F.when(F.col("control_before") != 0,
                    (F.col("treated_during") - F.col("treated_before"))
                    - (F.col("control_during") - F.col("control_before")) * F.col("treated_before").cast("double")
                    / F.col("control_before"))
    return c.select("treated_before", "treated_during", "control_before", "control_during", effect.alias("effect"))


def declining_entities(orders: DataFrame, entity: str = "restaurant_id", min_months_after: int = 3,
                       min_drop: float = 0.5) -> DataFrame:
    """Entities whose monthly completed-order count peaked and then fell.

    Months run from each entity's first to last order month, empty months 0.
    Reports the peak month (earliest on ties), peak and last counts, the fall
    1 - last / peak and the least-squares slope from the peak on.
    """
    per = (orders.filter(F.col("status") == "completed")
           .groupBy(entity, month_start(F.col("created_at")).alias("month")).agg(F.count(F.lit(1)).alias("n")))
    span = per.groupBy(entity).agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    grid = span.select(entity, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    full = grid.join(per, [entity, "month"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    full = full.withColumn("_idx", F.months_between("month", F.min("month").over(Window.partitionBy(entity))).cast("int"))
    peaks = full.groupBy(entity).agg(
        F.max_by(F.struct("month", "_idx"), F.struct(F.col("n"), -F.col("_idx"))).alias("_pk"),
        F.max("n").alias("peak_orders"),
        F.max_by("n", "_idx").alias("last_orders"), F.max("_idx").alias("_last_idx"))
    after = full.join(peaks.select(entity, F.col("_pk._idx").alias("_pidx")), entity).filter(F.col("_idx") >= F.col("_pidx"))
    slopes = after.groupBy(entity).agg(F.regr_slope(F.col("n").cast("double"), F.col("_idx").cast("double")).alias("slope"),
                                       F.count(F.lit(1)).alias("_m"))
    out = peaks.join(slopes, entity).select(
        entity, F.col("_pk.month").alias("peak_month"), "peak_orders", "last_orders",
        (F.lit(1.0) - F.col("last_orders") / F.col("peak_orders")).alias("drop"),
        F.when(F.col("_m") >= 2, F.col("slope")).alias("slope"),
        (F.col("_last_idx") - F.col("_pk._idx")).alias("_after"))
    return out.filter((F.col("_after") >= min_months_after) & (F.col("drop") >= min_drop)).drop("_after")


def refund_clusters(diners: DataFrame, orders: DataFrame, hours: int = 48, min_signups: int = 5,
                    lift: float = 3.0) -> DataFrame:
    """Bursts of signups in one zone whose diners' refund rate far exceeds the overall rate.

    For each diner's signup, the window is the zone's signups in the ``hours`` up to
    it; a window is flagged when it holds at least ``min_signups`` signups and the
    refund rate of those diners' orders is at least ``lift`` times the overall rate.
    Flagged windows less than ``hours`` apart join one cluster, reported with its
    first and last signup, the largest window and its peak refund rate.

    Signups are bucketed by (zone, day), each diner also copied as context into
    the buckets of the following days its windows can reach, so that no zone,
    however busy, is sorted in a single task.
    """
    span = int(math.ceil(hours / 24))
    stats = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"),
                                          F.count_if(F.col("status") == "refunded").alias("_r"))
    d = stored(diners.select("user_id", "zone_id", F.col("created_at").alias("signup_at"))
              .join(stats, "user_id", "left")
              .select("user_id", "zone_id", "signup_at", F.coalesce("_n", F.lit(0)).alias("_n"),
                      F.coalesce("_r", F.lit(0)).alias("_r")), "refund_clusters_diners")
    overall = d.agg(F.try_divide(F.sum("_r").cast("double"), F.sum("_n").cast("double"))).scalar()
    copies = d.select("*", F.explode(F.sequence(F.lit(0), F.lit(span))).alias("_k"))
    copies = copies.withColumn("_bucket", F.date_add(F.to_date("signup_at"), F.col("_k")))
    w = (Window.partitionBy("zone_id", "_bucket").orderBy(micros(F.col("signup_at")))
         .rangeBetween(-hours * 3_600_000_000, 0))
    windows = (copies.select("*", F.count(F.lit(1)).over(w).alias("signups"), F.sum("_n").over(w).alias("orders"),
                             F.sum("_r").over(w).alias("refunds"), F.min("signup_at").over(w).alias("window_start"))
               .filter(F.col("_k") == 0))
    rate = F.try_divide(F.col("refunds").cast("double"), F.col("orders").cast("double"))
    flagged = (windows.withColumn("refund_rate", rate).withColumn("overall_rate", overall)
               .filter((F.col("signups") >= min_signups) & (F.col("refunds") > 0)
                       & (F.col("refund_rate") >= F.lit(lift) * F.col("overall_rate"))))
    zw = Window.partitionBy("zone_id").orderBy("signup_at", "user_id")
    gap = F.timestamp_diff("HOUR", F.lag("signup_at").over(zw), F.col("signup_at"))
    flagged = flagged.withColumn("_new", gap.isNull() | (gap >= hours))
    flagged = flagged.withColumn("_cluster", F.sum(F.col("_new").cast("int")).over(
        zw.rowsBetween(Window.unboundedPreceding, 0)))
    return (flagged.groupBy("zone_id", "_cluster")
            .agg(F.min("window_start").alias("cluster_start"), F.max("signup_at").alias("cluster_end"),
                 F.max("signups").alias("peak_signups"), F.max("refund_rate").alias("peak_refund_rate"),
                 F.first("overall_rate").alias("overall_rate"))
            .select("zone_id", "cluster_start", "cluster_end", "peak_signups", "peak_refund_rate", "overall_rate",
                    (F.col("peak_refund_rate") / F.col("overall_rate")).alias("lift")))
