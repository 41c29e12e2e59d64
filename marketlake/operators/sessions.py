"""App-event analyses: sessionization, funnels, session depth, payload unpacking and the
merged activity log.

One automated account can fire a large share of all events, so nothing here puts a
whole user (or a whole session) into one task:

- ``sessionize`` cuts each user's events into day buckets, sessionizes every
  (user, day) bucket locally, and stitches sessions across midnight with a small
  per-(user, day) summary table.
- ``event_funnel`` finds each session's step times with grouped minimums and
  joins (partial aggregation plus adaptive skew-join splitting), not by sorting
  a session's events in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


FUNNEL_STEPS = ("app_open", "restaurant_view", "checkout_started", "checkout_completed")

# Payload keys of app events and their types.
PROPERTY_SCHEMA = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("results_count", T.LongType()),
    T.StructField("restaurant_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("code", T.StringType()),
])


def sessionize(events: DataFrame, gap_minutes: int = 30, user: str = "user_id", ts: str = "event_timestamp",
               key: str = "event_id") -> DataFrame:
    """Split each user's events into sessions on inactivity gaps longer than ``gap_minutes``.

    Events are ordered by timestamp, then event id; a gap of exactly ``gap_minutes``
    continues the session. Repeated copies of an event (same id) count once.
    Returns (event_id, user_id, session_start, session_key, seq), where
    session_key is the first 16 hex digits of md5('<user>_<session_start>').

    Plan: one shuffle of the events by (user, day). Within a bucket, windows give
    local sessions; a per-(user, day) summary (first and last times, session
    counts) is stitched in order of days per user, so a session crossing
    midnight continues, and the stitched starts and offsets are joined back.
    """
    gap = gap_minutes * 60 * 1_000_000
    ev = events.select(F.col(key).alias("_id"), F.col(user).alias("_user"), F.col(ts).alias("_ts"),
                       F.to_date(F.col(ts)).alias("_day"))
    w = Window.partitionBy("_user", "_day").orderBy("_ts", "_id")
    ev = (ev.withColumn("_prev_id", F.lag("_id").over(w))
          .filter(F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col("_id"))).drop("_prev_id"))
    prev_ts = F.lag("_ts").over(w)
    ev = ev.withColumn("_new", prev_ts.isNull() | (F.timestamp_diff("MICROSECOND", prev_ts, F.col("_ts")) > gap))
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    ev = (ev.withColumn("_rn", F.row_number().over(w))
          .withColumn("_local", F.sum(F.col("_new").cast("int")).over(running))
          .withColumn("_local_start", F.max(F.when(F.col("_new"), F.col("_ts"))).over(running))
          .withColumn("_local_rn0", F.max(F.when(F.col("_new"), F.col("_rn"))).over(running))
          .withColumn("_pos", F.col("_rn") - F.col("_local_rn0") + 1))
    summary = ev.groupBy("_user", "_day").agg(
        F.min("_ts").alias("_first"), F.max("_ts").alias("_last"), F.max("_local").alias("_nsess"),
        F.count_if(F.col("_local") == 1).alias("_n_first"),
        F.max_by("_local_start", "_rn").alias("_last_start"),
        F.max_by("_pos", "_rn").alias("_n_last"))
    days = Window.partitionBy("_user").orderBy("_day")
    upto = days.rowsBetween(Window.unboundedPreceding, 0)
    prev_last = F.lag("_last").over(days)
    s = summary.withColumn("_cont", prev_last.isNotNull()
                           & (F.timestamp_diff("MICROSECOND", prev_last, F.col("_first")) <= gap))
    s = s.withColumn("_reset", (F.col("_nsess") > 1) | ~F.col("_cont"))
    own = F.when(F.col("_nsess") > 1, F.col("_last_start")).otherwise(F.col("_first"))
    s = s.withColumn("_g", F.last(F.when(F.col("_reset"), own), ignorenulls=True).over(upto))
    s = s.withColumn("_grp", F.sum(F.col("_reset").cast("int")).over(upto))
    contribution = F.when(F.col("_reset"), F.col("_n_last")).otherwise(F.col("_n_first"))
    s = s.withColumn("_c", F.sum(contribution).over(Window.partitionBy("_user", "_grp").orderBy("_day")
                                                    .rowsBetween(Window.unboundedPreceding, 0)))
    s = s.select("_user", "_day",
                 F.when(F.col("_cont"), F.lag("_g").over(days)).otherwise(F.col("_first")).alias("_first_start"),
                 F.when(F.col("_cont"), F.lag("_c").over(days)).otherwise(F.lit(0)).alias("_offset"))
    j = ev.join(s, ["_user", "_day"])
    first = F.col("_local") == 1
    start = F.when(first, F.col("_first_start")).otherwise(F.col("_local_start"))
    seq = F.when(first, F.col("_offset") + F.col("_pos")).otherwise(F.col("_pos"))
    out = j.select(F.col("_id").alias(key), F.col("_user").alias(user), start.alias("session_start"),
                   seq.cast("int").alias("seq"))
    skey = F.substring(F.md5(F.concat(F.col(user).cast("string"), F.lit("_"),
                                      F.date_format("session_start", "yyyy-MM-dd HH:mm:ss.SSSSSS"))), 1, 16)
    return out.select(key, user, "session_start", skey.alias("session_key"), "seq")


def event_funnel(events: DataFrame, steps=FUNNEL_STEPS, session: str = "session_id") -> DataFrame:
    """Sessions reaching each funnel step in order (other events may come between).

    The events are read once. Those of a session and hour, in (timestamp, event id) order,
    are folded into one list: the step a session is at after them, for each step it may have
    been at before. A session then follows the lists of its hours, so that no task holds all
    events of a session that never ends. A repeated copy of an event changes nothing.
    """
    step = F.array_position(F.array(*[F.lit(s) for s in steps]), F.col("event_name")).cast("int")
    at = F.struct(F.col("event_timestamp").alias("t"), F.col("event_id").alias("i"), step.alias("step"))
    hours = (events.filter(F.col(session).isNotNull() & F.col("event_name").isin(list(steps)))
             .groupBy(F.col(session).alias("session"), F.date_trunc("hour", "event_timestamp").alias("hour"))
             .agg(F.array_sort(F.collect_list(at)).alias("events"))
             .withColumn("after", F.expr(f"aggregate(events, sequence(0, {len(steps)}), (after, e) -> transform(after, k -> IF(k + 1 = e.step, e.step, k)))")))
    reached = (hours.groupBy("session").agg(F.array_sort(F.collect_list(F.struct("hour", "after"))).alias("hours"))
               .select(F.expr("aggregate(hours, 0, (k, h) -> h.after[k])").alias("last")))
    counts = reached.agg(*[F.count_if(F.col("last") >= n).alias(f"_{n}") for n in range(1, len(steps) + 1)])
    rows = F.array(*[F.struct(F.lit(s).alias("step"), F.lit(n).alias("step_no"), F.col(f"_{n}").alias("sessions")) for n, s in enumerate(steps, 1)])
    return counts.select("_1", F.explode(rows).alias("r")).select(
        "r.step", "r.step_no", "r.sessions", F.try_divide(F.col("r.sessions").cast("double"), F.col("_1").cast("double")).alias("rate"))


def session_depth(events: DataFrame, session: str = "session_id") -> DataFrame:
    """Distribution of distinct screens and whole minutes of duration per session."""
    per = (events.filter(F.col(session).isNotNull())
           .groupBy(session).agg(F.count_distinct("screen_name").alias("screens"),
                                 F.min("event_timestamp").alias("_a"), F.max("event_timestamp").alias("_b")))
    minutes = F.floor(F.timestamp_diff("SECOND", F.col("_a"), F.col("_b")) / 60)
    return (per.groupBy("screens").agg(F.count(F.lit(1)).alias("sessions"), F.avg(minutes).alias("mean_minutes")))


def event_properties(events: DataFrame, schema: T.StructType = PROPERTY_SCHEMA) -> DataFrame:
    """Typed columns unpacked from the JSON payload; ``parsable`` is false only for
    non-null text that is not a JSON object."""
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    # The parser stops at an object's end; as the one element of a list, nothing can follow it.
    alone = F.from_json(F.concat(F.lit("["), F.col("properties"), F.lit("]")), T.ArrayType(T.MapType(T.StringType(), T.StringType())), strict)
    is_object = F.coalesce((F.size(alone) == 1) & F.get(alone, F.lit(0)).isNotNull(), F.lit(False))
    return (events.withColumn("_ok", is_object).withColumn("_p", F.when(F.col("_ok"), F.from_json(F.col("properties"), schema, strict)))
            .select("event_id", "event_name", (F.col("properties").isNull() | F.col("_ok")).alias("parsable"), *[F.col(f"_p.{f.name}").alias(f.name) for f in schema]))


def merge_event_logs(events: DataFrame, orders: DataFrame, user_subscriptions: DataFrame) -> DataFrame:
    """App events, order placements and subscription starts as one gaplessly numbered log,
    ordered by time, then kind (app, order, subscription), then reference id."""
    from marketlake.operators.ordering import dense_ids
    app = events.select("user_id", F.lit("app").alias("kind"), F.col("event_id").alias("ref_id"),
                        F.col("event_timestamp").alias("at"), F.col("event_name").alias("name"), F.lit(0).alias("_k"))
    o = orders.select("user_id", F.lit("order").alias("kind"), F.col("order_id").alias("ref_id"),
                      F.col("created_at").alias("at"), F.concat(F.lit("order_"), F.col("status")).alias("name"),
                      F.lit(1).alias("_k"))
    s = user_subscriptions.select("user_id", F.lit("subscription").alias("kind"), F.col("subscription_id").alias("ref_id"),
                                  F.col("started_at").alias("at"), F.lit("subscription_started").alias("name"),
                                  F.lit(2).alias("_k"))
    log = app.unionByName(o).unionByName(s)
    return dense_ids(log, ["at", "_k", "ref_id"], id_col="log_id").select("log_id", "user_id", "kind", "ref_id", "at", "name")


def search_demand(events: DataFrame, k: int = 20, search_event: str = "search") -> DataFrame:
    """Top ``k`` search queries per month, with how often they found nothing.

    Queries come from the payload of distinct search events, compared in lower case
    with surrounding spaces trimmed and inner runs of spaces collapsed; the whole
    query text is kept. Per month and query: searches, searches with zero results
    and their share. Ranked by searches, ties by query text. Counting is a grouped
    aggregation (partial on the map side), the top k a ranking window limited to k.
    """
    is_object = F.from_json(F.col("properties"), T.MapType(T.StringType(), T.StringType())).isNotNull()
    payload = F.when(is_object, F.from_json(F.col("properties"), "struct<query: string, results_count: bigint>"))
    s = (events.filter(F.col("event_name") == search_event)
         .select("event_id", F.to_date("event_timestamp").alias("_day"), payload.alias("_p"))
         .dropDuplicates(["event_id"])
         .select(F.trunc("_day", "month").alias("month"),
                 F.lower(F.trim(F.regexp_replace(F.col("_p.query"), r"\s+", " "))).alias("query"),
                 F.col("_p.results_count").alias("_results"))
         .filter(F.col("query").isNotNull() & (F.col("query") != "")))
    counts = s.groupBy("month", "query").agg(F.count(F.lit(1)).alias("searches"),
                                             F.count_if(F.col("_results") == 0).alias("zero_result_searches"))
    w = Window.partitionBy("month").orderBy(F.col("searches").desc(), F.col("query"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int"), "query", "searches", "zero_result_searches",
                    (F.col("zero_result_searches") / F.col("searches")).alias("zero_result_share")))
