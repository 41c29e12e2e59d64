"""Engagement analyses over reviews and notifications: sentiment labels, review terms,
notification funnels and weekly frequency caps.

Reviews have review_id, order_id, user_id, rating, text and created_at; notifications
notification_id, user_id, channel, type, sent_at, opened_at and converted_at.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.calendar import month_start, week_start

# Score adjustments: organic diners rate a little higher, severely late orders lower.
ORGANIC_BONUS = Decimal("0.3")
SEVERE_LATE_PENALTY = Decimal("0.5")
SEVERE_LATE_MINS = 10
# Words too common to say anything about a review.
STOP_WORDS = ("the", "and", "was", "for", "but", "with", "this", "that", "very", "our", "had", "are", "were", "not",
              "you", "they", "its", "too", "from", "have", "all", "just", "food", "order")


def review_sentiment(reviews: DataFrame, orders: DataFrame, diners: DataFrame) -> DataFrame:
    """Adjusted review score and sentiment label.

    score = clamp(rating + 0.3 if the diner came organically - 0.5 if the order was
    severely late (over 10 minutes past the estimate), 1, 5), rounded half to even;
    positive at 4 or more, negative at 2 or less, else neutral. Without a rating both are null.
    """
    late = orders.select("order_id", ((F.col("actual_delivery_mins") - F.col("estimated_delivery_mins"))
                                      > SEVERE_LATE_MINS).alias("_severe"))
    organic = diners.select("user_id", (F.col("acquisition_channel") == "organic").alias("_organic"))
    j = reviews.join(late, "order_id", "left").join(organic, "user_id", "left")
    raw = (F.col("rating").cast("decimal(6,2)")
           + F.when(F.coalesce("_organic", F.lit(False)), F.lit(ORGANIC_BONUS)).otherwise(F.lit(Decimal(0)))
           - F.when(F.coalesce("_severe", F.lit(False)), F.lit(SEVERE_LATE_PENALTY)).otherwise(F.lit(Decimal(0))))
    score = F.when(raw.isNotNull(), F.bround(F.least(F.greatest(raw, F.lit(Decimal(1))), F.lit(Decimal(5))), 0)).cast("int")
    label = F.when(score >= 4, "positive").when(score <= 2, "negative").when(score == 3, "neutral")
    return j.select("review_id", "order_id", "user_id", "rating", score.alias("score"), label.alias("sentiment"),
                    *[c for c in ("text", "created_at") if c in reviews.columns])


def review_terms(scored_reviews: DataFrame, k: int = 10, min_length: int = 3, stop_words=STOP_WORDS) -> DataFrame:
    """Top ``k`` words per month and sentiment of scored reviews, ties by word.

    Words are lower-cased letter runs of at least ``min_length`` letters, stop words
    left out. Word counts are a grouped aggregation (partial on the map side); the
    top k is a ranking window limited to k.
    """
    words = (scored_reviews.select(month_start(F.col("created_at")).alias("month"), "sentiment",
                                   F.explode(F.split(F.lower(F.col("text")), r"[^\p{L}]+")).alias("word"))
             .filter((F.length("word") >= min_length) & ~F.col("word").isin(list(stop_words))))
    counts = words.groupBy("month", "sentiment", "word").agg(F.count(F.lit(1)).alias("uses"))
    w = Window.partitionBy("month", "sentiment").orderBy(F.col("uses").desc(), F.col("word"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("month", "sentiment", F.col("rank").cast("int"), "word", "uses"))


def notification_funnel(notifications: DataFrame) -> DataFrame:
    """Per channel and type: sent, opened and converted notifications, with open and
    conversion rates (conversion over sent)."""
    per = notifications.groupBy("channel", "type").agg(
        F.count(F.lit(1)).alias("sent"), F.count("opened_at").alias("opened"),
        F.count("converted_at").alias("converted"))
    return per.select("channel", "type", "sent", "opened", "converted",
                      F.try_divide(F.col("opened").cast("double"), F.col("sent").cast("double")).alias("open_rate"),
                      F.try_divide(F.col("converted").cast("double"), F.col("sent").cast("double"))
                      .alias("conversion_rate"))


def frequency_cap(notifications: DataFrame, limit: int = 3) -> DataFrame:
    """Number each user's notifications within their Monday week by send time (then id)
    and flag those beyond ``limit``."""
    w = Window.partitionBy("user_id", "_week").orderBy("sent_at", "notification_id")
    return (notifications.withColumn("_week", week_start(F.col("sent_at")))
            .withColumn("week_seq", F.row_number().over(w).cast("int"))
            .withColumn("over_cap", F.col("week_seq") > limit)
            .withColumnRenamed("_week", "week_start"))
