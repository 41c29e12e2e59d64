"""Acquisition and promotion analyses: funnels by acquisition cohort, channel value,
promotion return and the diner activity weights used for targeting.

Ad impressions, clicks, installs and spend come from the ad networks' reports, several per
campaign and day. A diner belongs to the campaign of their channel that ran when they signed up.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.calendar import month_start, ts, whole_days_between
from marketlake.functions.money import MONEY, cents, dec, zero_money
from marketlake.session import stored
from marketlake.operators.revenue import COMMISSION_RATE, DELIVERY_FEE_SHARE

# Lifetime-value multiplier of each acquisition channel; order frequency scales
# with its square root.
CHANNEL_LTV_MULTIPLIER = {"organic": 1.3, "google": 1.0, "meta": 0.75, "tiktok": 0.70, "referral": 1.1}
UNKNOWN_CHANNEL = "unknown"
# Channels whose signups come from campaigns.
PAID_CHANNELS = ("google", "meta", "tiktok")


def _platform_revenue() -> F.Column:
    return F.col("subtotal") * dec(COMMISSION_RATE) + F.col("delivery_fee") * dec(DELIVERY_FEE_SHARE)


def diner_order_stats(orders: DataFrame) -> DataFrame:
    """Per diner: orders of any status, completed orders, first completed order time and
    platform revenue from completed orders."""
    done = F.col("status") == "completed"
    return orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.count_if(done).alias("_completed"),
        F.min(F.when(done, F.col("created_at"))).alias("_first_completed"),
        F.sum(F.when(done, _platform_revenue())).alias("_revenue"))


def _channel() -> F.Column:
    return F.coalesce(F.col("acquisition_channel"), F.lit(UNKNOWN_CHANNEL))


def channel_funnel(diners: DataFrame, orders: DataFrame, ad_spend: DataFrame | None = None) -> DataFrame:
    """Per channel and signup month: (impressions, clicks, installs when given,) signups,
    diners who ordered, made a first completed order and a repeat completed order, with
    each step's rate over the step before."""
    stats = diner_order_stats(orders)
    d = diners.select("user_id", _channel().alias("channel"), month_start(F.col("created_at")).alias("month"))
    j = d.join(stats, "user_id", "left")
    f = j.groupBy("channel", "month").agg(
        F.count(F.lit(1)).alias("signups"), F.count_if(F.col("_orders") > 0).alias("ordered"),
        F.count_if(F.col("_completed") > 0).alias("first_orders"),
        F.count_if(F.col("_completed") > 1).alias("repeat_orders"))
    if ad_spend is not None:
        ads = ad_spend.groupBy("channel", month_start(F.col("month")).alias("month")).agg(
            F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
            F.sum("installs").alias("installs"))
        f = f.join(ads, ["channel", "month"], "full").fillna(0, ["signups", "ordered", "first_orders", "repeat_orders"])
    else:
        f = f.select("*", *[F.lit(None).cast("long").alias(c) for c in ("impressions", "clicks", "installs")])

    def rate(a, b):
        return F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))

    return f.select("channel", "month", "impressions", "clicks", "installs", "signups", "ordered", "first_orders",
                    "repeat_orders", rate("clicks", "impressions").alias("click_rate"),
                    rate("installs", "clicks").alias("install_rate"), rate("signups", "installs").alias("signup_rate"),
                    rate("first_orders", "signups").alias("first_order_rate"),
                    rate("repeat_orders", "first_orders").alias("repeat_rate"))


def cac_by_channel(diners: DataFrame, orders: DataFrame, ad_spend: DataFrame | None = None) -> DataFrame:
    """Per acquisition channel: new diners, ordering diners, lifetime platform revenue per
    diner, spend per acquired diner (when ``ad_spend`` is given) and lifetime value over
    that cost."""
    stats = diner_order_stats(orders)
    d = diners.select("user_id", _channel().alias("channel")).join(stats, "user_id", "left")
    per = d.groupBy("channel").agg(
        F.count(F.lit(1)).alias("new_diners"), F.count_if(F.col("_completed") > 0).alias("ordering_diners"),
        cents(F.coalesce(F.sum("_revenue"), zero_money())).alias("lifetime_revenue"))
    if ad_spend is not None:
        per = per.join(ad_spend.groupBy("channel").agg(F.sum("spend").cast(MONEY).alias("spend")), "channel", "left")
    else:
        per = per.withColumn("spend", F.lit(None).cast(MONEY))
    ltv = F.try_divide(F.col("lifetime_revenue").cast("double"), F.col("new_diners").cast("double"))
    cac = F.try_divide(F.col("spend").cast("double"), F.col("new_diners").cast("double"))
    return per.select("channel", "new_diners", "ordering_diners", "lifetime_revenue", "spend",
                      ltv.alias("ltv_per_diner"), cac.alias("cac"), F.try_divide(ltv, cac).alias("ltv_to_cac"))


def promotion_roi(built_orders: DataFrame, promo_codes: DataFrame) -> DataFrame:
    """Per promotion code: redemptions, spend (discounts the code gave), attributed
    platform revenue and gross subtotal of the redeeming orders, and return on spend
    ((revenue - spend) / spend). ``built_orders`` carry the redeemed ``promo_code_id``
    and its ``discount_applied``."""
    used = built_orders.filter(F.col("promo_code_id").isNotNull() & (F.col("status") == "completed"))
    per = used.groupBy("promo_code_id").agg(
        F.count(F.lit(1)).alias("orders"), cents(F.sum("discount_applied")).alias("spend"),
        cents(F.sum(_platform_revenue())).alias("attributed_revenue"), cents(F.sum("subtotal")).alias("gross_subtotal"))
    roi = F.try_divide((F.col("attributed_revenue") - F.col("spend")).cast("double"), F.col("spend").cast("double"))
    return (promo_codes.select("promo_code_id", "code", "discount_type").join(per, "promo_code_id", "left")
            .select("promo_code_id", "code", "discount_type", F.coalesce("orders", F.lit(0)).alias("orders"),
                    F.coalesce("spend", zero_money()).alias("spend"),
                    F.coalesce("attributed_revenue", zero_money()).alias("attributed_revenue"),
                    F.coalesce("gross_subtotal", zero_money()).alias("gross_subtotal"), roi.alias("roi")))


def activity_weights(diners: DataFrame, orders: DataFrame, as_of: str,
                     channel_ltv: dict[str, float] = CHANNEL_LTV_MULTIPLIER) -> DataFrame:
    """Normalized ordering weight of each diner signed up by ``as_of``, for the weekday of
    ``as_of``: monthly active rate x orders per active month of the diner's segment
    (measured from the orders) x sqrt(channel LTV multiplier) x min(2, 1 + tenure
    days / 180) x the segment's share of orders on that weekday / (1/7). Weights
    sum to 1 over the diners with a positive weight.
    """
    cutoff = ts(as_of)
    seg = diners.select("user_id", "segment")
    # One pass over the orders: counts per (segment, diner, month, weekday), stored;
    # the activity rates and weekday shares are read from that smaller table.
    o = stored(orders.filter(F.col("created_at") < cutoff).join(seg, "user_id")
              .groupBy("segment", "user_id", month_start(F.col("created_at")).alias("m"),
                       F.dayofweek("created_at").alias("_dow"))
              .agg(F.count(F.lit(1)).alias("_n")), "activity_counts")
    per_user_month = o.groupBy("segment", "user_id", "m").agg(F.sum("_n").alias("_n"))
    members = (diners.filter(F.col("created_at") < cutoff)
               .select("segment", "user_id", month_start(F.col("created_at")).alias("_signup")))
    exposure = members.select("segment", F.greatest(
        F.months_between(F.trunc(F.lit(as_of).cast("date"), "month"), "_signup"), F.lit(1.0)).alias("_months"))
    exp = exposure.groupBy("segment").agg(F.sum("_months").alias("_member_months"))
    act = per_user_month.groupBy("segment").agg(F.count(F.lit(1)).alias("_active_months"),
                                                F.avg("_n").alias("orders_per_active_month"))
    dow = F.dayofweek(F.lit(as_of).cast("date"))
    wk = o.groupBy("segment").agg(F.try_divide(F.sum(F.when(F.col("_dow") == dow, F.col("_n"))).cast("double"),
                                               F.sum("_n").cast("double")).alias("weekday_share"))
    segs = (exp.join(act, "segment", "left").join(wk, "segment", "left")
            .select("segment", F.coalesce(F.col("_active_months") / F.col("_member_months"), F.lit(0.0))
                    .alias("active_rate"), F.coalesce("orders_per_active_month", F.lit(0.0)).alias("orders_per_month"),
                    F.coalesce("weekday_share", F.lit(1 / 7)).alias("weekday_share")))
    ltv = F.create_map(*[x for k, v in channel_ltv.items() for x in (F.lit(k), F.lit(math.sqrt(v)))])
    freq = F.coalesce(ltv[F.col("acquisition_channel")], F.lit(1.0))
    tenure = F.least(F.lit(2.0), 1.0 + whole_days_between(F.col("created_at"), cutoff) / 180.0)
    raw = (diners.filter(F.col("created_at") < cutoff)
           .join(segs, "segment", "left")
           .select("user_id", "segment", F.col("acquisition_channel"),
                   (F.coalesce("active_rate", F.lit(0.0)) * F.coalesce("orders_per_month", F.lit(0.0)) * freq
                    * tenure * F.coalesce("weekday_share", F.lit(1 / 7)) * 7.0).alias("raw_weight")))
    total = raw.agg(F.sum("raw_weight")).scalar()
    return (raw.filter(F.col("raw_weight") > 0)
            .select("user_id", "segment", "acquisition_channel", "raw_weight",
                    (F.col("raw_weight") / total).alias("weight")))


def campaign_attribution(diners: DataFrame, campaigns: DataFrame, include_end_day: bool = False) -> DataFrame:
    """One row per diner with a known channel: the campaign of that channel running at
    signup, or null (organic and referral signups, or no campaign running).

    ``campaigns`` (campaign_id, channel, start_date, end_date). A campaign covers signups
    from the start of its first day to the start of its end day (the end day's later signups
    fall outside unless ``include_end_day``); of several, the one that started last wins, then
    the one with the least id. The campaign table is small and joins on channel plus the time
    range; Spark broadcasts it when its measured size allows.
    Returns (user_id, channel, campaign_id, attributed_at), the last being the signup.
    """
    end = F.col("end_date").cast("timestamp_ntz")
    if include_end_day:
        end = end + F.expr("INTERVAL '0 23:59:59.999999' DAY TO SECOND")
    c = campaigns.select("campaign_id", F.col("channel").alias("_channel"), F.col("start_date").cast("timestamp_ntz").alias("_from"), end.alias("_to"))
    d = diners.filter(F.col("acquisition_channel").isNotNull()).select(
        "user_id", F.col("acquisition_channel").alias("channel"), F.col("created_at").alias("attributed_at"))
    running = (d.channel == c._channel) & (c._from <= d.attributed_at) & (d.attributed_at <= c._to)
    return (d.join(c, running, "left").groupBy("user_id", "channel", "attributed_at")
            .agg(F.max_by("campaign_id", F.struct("_from", -F.col("campaign_id"))).alias("campaign_id"))
            .select("user_id", "channel", "campaign_id", "attributed_at"))


def _by_campaign(reports: DataFrame, attributed: DataFrame, orders: DataFrame) -> DataFrame:
    """Per campaign what its ads cost and brought, and what its diners have ordered since."""
    campaigns = reports.groupBy("campaign_id").agg(
        F.min_by("channel", "report_id").alias("channel"), F.sum("spend").cast(MONEY).alias("spend"), F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"), F.sum("installs").alias("installs"))
    brought = (attributed.filter(F.col("campaign_id").isNotNull()).select("campaign_id", "user_id").join(diner_order_stats(orders), "user_id", "left")
               .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("signups"), F.count_if(F.col("_completed") > 0).alias("first_orders"),
                                           F.count_if(F.col("_completed") > 1).alias("repeat_orders"), F.sum("_completed").alias("orders"),
                                           cents(F.sum("_revenue")).alias("revenue")))
    return campaigns.join(brought, "campaign_id", "left").fillna(0, ["signups", "first_orders", "repeat_orders", "orders"])


def acquisition_funnel(reports: DataFrame, attributed: DataFrame, orders: DataFrame) -> DataFrame:
    """Per campaign: impressions, clicks, installs, signups, diners with a first and with a repeat
    completed order, and each step's rate over the step before.

    ``reports`` are those of the ad networks, ``attributed`` comes from ``campaign_attribution``.
    """
    steps = ["impressions", "clicks", "installs", "signups", "first_orders", "repeat_orders"]
    rates = [F.try_divide(F.col(b).cast("double"), F.col(a).cast("double")).alias(name)
             for a, b, name in zip(steps, steps[1:], ["click_rate", "install_rate", "signup_rate", "first_order_rate", "repeat_rate"])]
    return _by_campaign(reports, attributed, orders).select("campaign_id", "channel", *steps, *rates)


def campaign_roi(reports: DataFrame, attributed: DataFrame, orders: DataFrame) -> DataFrame:
    """Per campaign: spend, diners brought, their completed orders, the platform's revenue from
    those, and the return on the spend ((revenue - spend) / spend)."""
    per = _by_campaign(reports, attributed, orders).withColumn("revenue", F.coalesce("revenue", zero_money()))
    roi = F.try_divide((F.col("revenue") - F.col("spend")).cast("double"), F.col("spend").cast("double"))
    return per.select("campaign_id", "channel", "spend", "signups", "orders", "revenue", roi.alias("roi"))
