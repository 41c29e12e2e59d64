"""Consumer and marketing analyses: cohorts, lifetime value, acquisition paths, RFM,
churn signals, category and geographic mixes, referral trees and pass lifecycles.

Fact tables are aggregated to the grain of the answer before any join, so a join
never multiplies sums. Whole-population rankings use the distributed numbering of
``ordering.dense_ids`` rather than an unpartitioned window.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.calendar import month_start, ts, week_start, whole_days_between
from marketlake.functions.money import MONEY, zero_money
from marketlake.operators.ordering import dense_ids
from marketlake.session import stored
from marketlake.operators.promotions import first_orders
from marketlake.operators.revenue import UNKNOWN_PLAN_PRICE


def _completed(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("status") == "completed")


def cohort_retention(diners: DataFrame, orders: DataFrame, weeks: int = 12) -> DataFrame:
    """Share of each signup week's diners with a completed order n weeks later, n = 0..weeks.

    The cohort size counts every diner, including those who never order. Orders
    placed before signup are ignored.
    """
    d = diners.select("user_id", F.col("created_at").alias("_signup"), week_start(F.col("created_at")).alias("cohort_week"))
    sizes = d.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    o = _completed(orders).select("user_id", "created_at")
    week_no = (F.datediff(week_start(F.col("created_at")), F.col("cohort_week")) / 7).cast("int")
    active = (o.join(d, "user_id").filter(F.col("created_at") >= F.col("_signup"))
              .withColumn("week_no", week_no).filter(F.col("week_no").between(0, weeks))
              .groupBy("cohort_week", "week_no").agg(F.count_distinct("user_id").alias("active")))
    grid = sizes.withColumn("week_no", F.explode(F.sequence(F.lit(0), F.lit(weeks))))
    out = grid.join(active, ["cohort_week", "week_no"], "left").withColumn("active", F.coalesce("active", F.lit(0)).cast("long"))
    return out.select("cohort_week", "week_no", "cohort_size", "active",
                      (F.col("active") / F.col("cohort_size")).alias("rate"))


def diner_spend(diners: DataFrame, orders: DataFrame) -> DataFrame:
    """Per diner: the sum of totals of completed orders, 0.00 if none."""
    spend = _completed(orders).groupBy("user_id").agg(F.sum("total").alias("_s"))
    return (diners.select("user_id").join(spend, "user_id", "left")
            .select("user_id", F.coalesce(F.col("_s"), zero_money()).cast(MONEY).alias("spend")))


def ltv_histogram(diners: DataFrame, orders: DataFrame, width: str = "50.00") -> DataFrame:
    """Diners by band of lifetime spend, the zero band included."""
    w = F.lit(Decimal(width))
    s = diner_spend(diners, orders).withColumn("_band", F.floor(F.col("spend") / w))
    return (s.groupBy("_band").agg(F.count(F.lit(1)).alias("diners"), F.sum("spend").cast(MONEY).alias("spend"))
            .select((F.col("_band") * w).cast(MONEY).alias("band_low"), "diners", "spend"))


def channel_first_order_flow(diners: DataFrame, orders: DataFrame) -> DataFrame:
    """Diners per acquisition channel and first-order outcome (its platform, or 'none')."""
    firsts = first_orders(orders).select("user_id", F.col("platform").alias("_fp"), F.col("total").alias("_ft"))
    j = diners.select("user_id", "acquisition_channel").join(firsts, "user_id", "left")
    return (j.groupBy(F.coalesce("acquisition_channel", F.lit("unknown")).alias("channel"),
                      F.coalesce("_fp", F.lit("none")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("diners"), F.coalesce(F.sum("_ft"), zero_money()).cast(MONEY).alias("spend")))


def segment_comparison(orders: DataFrame) -> DataFrame:
    """Orders, diners, average completed order value and completion rate by promotion use,
    by platform, and overall, in one pass with grouping sets."""
    o = orders.select("user_id", "status", "total", "platform",
                      F.when(F.col("promo_code_id").isNotNull(), "yes").otherwise("no").alias("promo"))
    done = F.col("status") == "completed"
    agg = (o.groupingSets([["promo"], ["platform"], []], "promo", "platform")
           .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("diners"),
                F.avg(F.when(done, F.col("total"))).cast("decimal(18,6)").alias("aov"),
                F.count_if(done).alias("_completed"),
                F.grouping_id().alias("_gid")))
    # grouping_id bits: promo is the high bit, platform the low bit (1 = aggregated away).
    dimension = F.when(F.col("_gid") == 1, "promo").when(F.col("_gid") == 2, "platform").otherwise("all")
    value = F.when(F.col("_gid") == 1, F.col("promo")).when(F.col("_gid") == 2, F.col("platform")).otherwise("all")
    return agg.select(dimension.alias("dimension"), value.alias("value"), "orders", "diners", "aov",
                      (F.col("_completed") / F.col("orders")).alias("completion_rate"))


def _ntile_group(pos, n, n_groups: int):
    """ntile's group of 1-based position ``pos`` among ``n`` rows: sizes differ by at
    most one, larger groups first."""
    q = F.floor(n / n_groups)
    r = n - q * n_groups
    big = r * (q + 1)
    return F.when(pos <= big, F.floor((pos - 1) / (q + 1)) + 1).otherwise(r + F.floor((pos - big - 1) / q) + 1)


def ntiles(df: DataFrame, key: str, rankings: list[tuple[str, Column]], n_groups: int) -> DataFrame:
    """Several ntile rankings of one table with a single distributed numbering.

    ``rankings`` lists (output column, measure); rows are ranked by ascending
    measure, ties by ``key``. Each row is stacked once per ranking as (ranking
    number, measure as an exact decimal, key); one range-partitioned gapless
    numbering of the stack orders every ranking at once, a row's position within
    its ranking is its stacked position minus the rows of the earlier rankings,
    and one grouping by ``key`` puts the groups back side by side. No
    single-partition window is involved.
    """
    n = df.agg(F.count(F.lit(1))).scalar()
    stacked = df.select(key, F.explode(F.array(*[
        F.struct(F.lit(i).alias("_kind"), measure.cast("decimal(38,6)").alias("_value"))
        for i, (_, measure) in enumerate(rankings)])).alias("_s")).select(key, "_s._kind", "_s._value")
    numbered = dense_ids(stacked, ["_kind", "_value", key], id_col="_pos")
    pos = F.col("_pos") - F.col("_kind") * n
    grouped = numbered.select(key, "_kind", _ntile_group(pos, n, n_groups).cast("int").alias("_group"))
    wide = grouped.groupBy(key).agg(*[F.max(F.when(F.col("_kind") == i, F.col("_group"))).alias(out)
                                      for i, (out, _) in enumerate(rankings)])
    return df.join(wide, key)


def rfm_segments(orders: DataFrame, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Recency, frequency and spend quintiles (5 best) and a named segment per ordering diner."""
    per = (_completed(orders).groupBy("user_id")
           .agg(F.max("created_at").alias("_last"), F.count(F.lit(1)).alias("frequency"),
                F.sum("total").cast(MONEY).alias("monetary"))
           .withColumn("recency_days", whole_days_between(F.col("_last"), ts(as_of)))
           .drop("_last"))
    # The rankings read the per-diner table more than once: it is stored, so the
    # order history is scanned and windowed once.
    per = stored(per, "rfm_per_diner")
    # Most recent is best: rank by negated recency.
    per = ntiles(per, "user_id", [("r", -F.col("recency_days")), ("f", F.col("frequency")),
                                  ("m", F.col("monetary"))], 5)
    r, f = F.col("r"), F.col("f")
    segment = (F.when((r >= 4) & (f >= 4), "champion").when(f >= 4, "loyal").when((r == 5) & (f <= 2), "new")
               .when((r <= 2) & (f >= 3), "at_risk").when(r == 1, "lost").otherwise("regular"))
    return per.select("user_id", "recency_days", "frequency", "monetary", "r", "f", "m", segment.alias("segment"))


def churn_signals(diners: DataFrame, orders: DataFrame, as_of: str = "2026-01-01 00:00:00",
                  window_days: int = 90) -> DataFrame:
    """Per diner: days since the last completed order, completed orders in the last
    window against the window before, refunds, and whether activity is declining."""
    now = ts(as_of)
    t = F.col("created_at")
    recent_from = F.timestamp_add("DAY", F.lit(-window_days), now)
    prior_from = F.timestamp_add("DAY", F.lit(-2 * window_days), now)
    done = F.col("status") == "completed"
    per = orders.groupBy("user_id").agg(
        F.max(F.when(done, t)).alias("_last"),
        F.count_if(done & (t >= recent_from) & (t < now)).alias("_recent"),
        F.count_if(done & (t >= prior_from) & (t < recent_from)).alias("_prior"),
        F.count_if(F.col("status") == "refunded").alias("_refunds"))
    j = diners.select("user_id").join(per, "user_id", "left")
    recent, prior = F.coalesce("_recent", F.lit(0)).cast("long"), F.coalesce("_prior", F.lit(0)).cast("long")
    return j.select("user_id", whole_days_between(F.col("_last"), now).alias("days_since_last"),
                    recent.alias("recent"), prior.alias("prior"),
                    F.coalesce("_refunds", F.lit(0)).cast("long").alias("refunds"), (recent < prior).alias("declining"))


def category_mix(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Completed order amount and share by month and payment method, and by month and cuisine.

    Each order is counted once per dimension; the month total comes from a window
    over the already aggregated (dimension, month, category) rows.
    """
    cuisine = restaurants.select("restaurant_id", F.col("cuisine_type").alias("_cuisine")).dropDuplicates(["restaurant_id"])
    o = (_completed(orders).select("restaurant_id", "payment_method", "total", month_start(F.col("created_at")).alias("month"))
         .join(cuisine, "restaurant_id", "left"))
    both = o.select("month", "total", F.explode(F.array(
        F.struct(F.lit("payment_method").alias("dimension"), F.coalesce("payment_method", F.lit("unknown")).alias("category")),
        F.struct(F.lit("cuisine").alias("dimension"), F.coalesce("_cuisine", F.lit("unknown")).alias("category")),
    )).alias("d")).select("d.dimension", "month", "d.category", "total")
    agg = both.groupBy("dimension", "month", "category").agg(F.count(F.lit(1)).alias("orders"),
                                                            F.sum("total").cast(MONEY).alias("amount"))
    month_total = F.sum("amount").over(Window.partitionBy("dimension", "month"))
    return agg.select("dimension", "month", "category", "orders", "amount",
                      (F.col("amount") / month_total).cast("double").alias("share"))


def geo_rollup(diners: DataFrame, orders: DataFrame, zones: DataFrame) -> DataFrame:
    """Signups and completed-order revenue by zone, city and overall, with zone centres."""
    signups = diners.groupBy("zone_id").agg(F.count(F.lit(1)).alias("signups"))
    revenue = _completed(orders).groupBy("zone_id").agg(F.sum("total").alias("revenue"))
    per_zone = (signups.join(revenue, "zone_id", "full")
                .select("zone_id", F.coalesce("signups", F.lit(0)).alias("signups"),
                        F.coalesce("revenue", zero_money()).cast(MONEY).alias("revenue")))
    z = zones.select("zone_id", "city", F.col("lat_center").alias("lat"), F.col("lng_center").alias("lng"))
    known = z.join(per_zone, "zone_id", "left").select(
        "city", "zone_id", "lat", "lng", F.coalesce("signups", F.lit(0)).cast("long").alias("signups"),
        F.coalesce("revenue", zero_money()).cast(MONEY).alias("revenue"))
    cities = known.groupBy("city").agg(F.sum("signups").alias("signups"), F.sum("revenue").cast(MONEY).alias("revenue"))
    overall = per_zone.agg(F.sum("signups").alias("signups"), F.sum("revenue").cast(MONEY).alias("revenue"))
    nl = F.lit(None)
    return (known
            .unionByName(cities.select("city", nl.cast("long").alias("zone_id"), nl.cast("double").alias("lat"),
                                       nl.cast("double").alias("lng"), F.col("signups").cast("long"), "revenue"))
            .unionByName(overall.select(nl.cast("string").alias("city"), nl.cast("long").alias("zone_id"),
                                        nl.cast("double").alias("lat"), nl.cast("double").alias("lng"),
                                        F.coalesce(F.col("signups"), F.lit(0)).cast("long").alias("signups"),
                                        F.coalesce("revenue", zero_money()).cast(MONEY).alias("revenue"))))


def subscription_flows(user_subscriptions: DataFrame, subscription_plans: DataFrame,
                       unknown_price: str = UNKNOWN_PLAN_PRICE) -> DataFrame:
    """Counts of upgrades, downgrades, renewals, churn and open passes between consecutive subscriptions."""
    prices = subscription_plans.select("plan_id", F.col("monthly_price").alias("_price"))
    s = (user_subscriptions.select("subscription_id", "user_id", "plan_id", "started_at", "ended_at")
         .join(prices, "plan_id", "left")
         .withColumn("_price", F.coalesce("_price", F.lit(Decimal(unknown_price)).cast(MONEY))))
    w = Window.partitionBy("user_id").orderBy("started_at", "subscription_id")
    s = s.withColumn("to_plan", F.lead("plan_id").over(w)).withColumn("_next_price", F.lead("_price").over(w)) \
        .withColumn("_has_next", F.lead("subscription_id").over(w).isNotNull())
    flow = (F.when(~F.col("_has_next"), F.when(F.col("ended_at").isNotNull(), "churn").otherwise("open"))
            .when(F.col("_next_price") > F.col("_price"), "upgrade")
            .when(F.col("_next_price") < F.col("_price"), "downgrade").otherwise("renewal"))
    return (s.select(F.col("plan_id").alias("from_plan"), "to_plan", flow.alias("flow"))
            .groupBy("from_plan", "to_plan", "flow").agg(F.count(F.lit(1)).alias("subscriptions")))


def subscription_survival(user_subscriptions: DataFrame, as_of: str = "2026-01-01 00:00:00",
                          period_days: int = 30) -> DataFrame:
    """Per 30-day period since start: at risk, churned, censored, hazard and survival.

    Open subscriptions are censored at their current period. The per-period table
    is tiny (bounded by the time span), so its running sums use plain windows.
    """
    end = F.coalesce(F.col("ended_at"), ts(as_of))
    period = F.floor(F.timestamp_diff("SECOND", F.col("started_at"), end) / (period_days * 86400)).cast("int")
    s = user_subscriptions.select(period.alias("period"), F.col("ended_at").isNotNull().alias("_ended"))
    per = s.groupBy("period").agg(F.count_if("_ended").alias("churned"), F.count_if(~F.col("_ended")).alias("censored"))
    top = s.agg(F.max("period")).scalar()
    grid = s.sparkSession.range(1).select(F.explode(F.sequence(F.lit(0), top)).alias("period"))
    full = grid.join(per, "period", "left").select(
        "period", F.coalesce("churned", F.lit(0)).cast("long").alias("churned"),
        F.coalesce("censored", F.lit(0)).cast("long").alias("censored"))
    later = Window.orderBy(F.col("period").desc()).rowsBetween(Window.unboundedPreceding, 0)
    full = full.withColumn("at_risk", F.sum(F.col("churned") + F.col("censored")).over(later).cast("long"))
    full = full.withColumn("hazard", F.try_divide(F.col("churned").cast("double"), F.col("at_risk").cast("double")))
    upto = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    full = full.withColumn("survival", F.product(F.lit(1.0) - F.coalesce("hazard", F.lit(0.0))).over(upto))
    return full.select("period", "at_risk", "churned", "censored", "hazard", "survival")


def referral_network(diners: DataFrame) -> DataFrame:
    """Root, depth, direct referrals and all descendants per diner of the referral forest.

    A referrer that is not a diner ends the chain; of rows that repeat a diner the least
    referrer counts. Diners in a cycle, and those below one, reach no root and get null root
    and depth. The descendants of a diner in a cycle are the cycle's other members and all
    diners below it.
    """
    nodes = diners.filter("user_id IS NOT NULL").groupBy("user_id").agg(F.min("referred_by_user_id").alias("named"))
    known = nodes.select(F.col("user_id").alias("parent"))
    edges = stored(nodes.join(known, F.col("named") == F.col("parent"), "left").select("user_id", "parent"), "referral_edges")
    tree = _climbed(edges)
    looping = tree.filter("ahead IS NOT NULL")
    if not looping.isEmpty():
        # Jumps along a cycle reach each of its members and no one else.
        ring = looping.select(F.col("ahead").alias("user_id")).distinct().join(tree.select("user_id", "least"), "user_id")
        opened = edges.join(ring, "user_id", "left").select("user_id", F.when(F.col("least").isNull(), F.col("parent")).alias("parent"))
        sizes = _climbed(opened).select("user_id", "size")
        rings = ring.join(sizes, "user_id").groupBy("least").agg(F.sum("size").alias("ring_size"))
        tree = (tree.drop("size").join(sizes, "user_id").join(ring.join(rings, "least").select("user_id", "ring_size"), "user_id", "left")
                .withColumn("size", F.coalesce("ring_size", "size")))
    direct = edges.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("user_id")).agg(F.count(F.lit(1)).alias("direct"))
    rooted = F.col("ahead").isNull()
    return (tree.join(direct, "user_id", "left")
            .select("user_id", F.when(rooted, F.col("top")).alias("root_user_id"), F.when(rooted, F.col("depth")).cast("int").alias("depth"),
                    F.coalesce("direct", F.lit(0)).cast("long").alias("direct"), (F.col("size") - 1).alias("descendants")))


def _climbed(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (user_id, parent) with its root as ``top``, its depth, and the size of its subtree.

    The distance looked at doubles every round: a node's ancestor ``ahead`` jumps to that
    one's own, and a node adds the subtrees of the nodes that have it ahead. So a chain takes
    as many rounds as the logarithm of its length. ``ahead`` stays set only where the path runs
    into a cycle; ``least`` is the smallest id on the path.
    """
    state = edges.select("user_id", F.col("parent").alias("ahead"), F.coalesce("parent", "user_id").alias("top"),
                         F.col("parent").isNotNull().cast("long").alias("depth"), F.col("user_id").alias("least"), F.lit(1).cast("long").alias("size"))
    nodes, distance = edges.count(), 1
    while distance < 2 * nodes and not state.filter("ahead IS NOT NULL").isEmpty():
        gained = state.filter("ahead IS NOT NULL").groupBy(F.col("ahead").alias("user_id")).agg(F.sum("size").alias("gained"))
        above = state.select(F.col("user_id").alias("ahead"), F.col("ahead").alias("next"), F.col("top").alias("next_top"),
                             F.col("depth").alias("next_depth"), F.col("least").alias("next_least"))
        state = stored(state.join(above, "ahead", "left").join(gained, "user_id", "left").select(
            "user_id", F.col("next").alias("ahead"), F.coalesce("next_top", "top").alias("top"), (F.col("depth") + F.coalesce("next_depth", F.lit(0))).alias("depth"),
            F.least("least", "next_least").alias("least"), (F.col("size") + F.coalesce("gained", F.lit(0))).alias("size")), "referral_paths")
        distance *= 2
    return state
