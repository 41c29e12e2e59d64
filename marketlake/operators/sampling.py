"""Repeatable sampling, assignment and apportioning.

Every draw is a hash of the row's key (``functions.draws``), so results do not
depend on partitioning, executor count or retries. Exact-size samples count the rows by
the leading digits of their draw; only the rows that share those with a cutoff are ranked.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.draws import TWO_POW_64, gaussian_draw, hash_draw
from marketlake.functions.money import MONEY
from marketlake.session import stored

# Draws are 64 bits; rows are counted by this many leading ones.
BUCKET_BITS = 12


def _key_col(key) -> Column:
    return F.col(key) if isinstance(key, str) else key


def _shared_out(drawn: DataFrame, draw: str, key: str, cuts: Callable[[Column], list[Column]], group: list[str]) -> DataFrame:
    """Each row with the number of cutoffs it lies behind, in column ``_share``, by its group's order of (draw, key).

    ``cuts`` gives the places after which a row is treated otherwise, ascending, from the
    number of rows in the group. Rows are summed up by leading digits of the draw, to 4,096
    counts a group; of these only the buckets that a cutoff falls in are kept, one row a
    group. Rows of other buckets lie before or behind a cutoff as a whole; only those in a
    bucket that a cutoff divides are ranked.
    """
    # Rows without a draw come first: they take places, but are never drawn.
    drawn = drawn.withColumn("_bucket", F.coalesce(F.expr(f"`{draw}` DIV {1 << (64 - BUCKET_BITS)}"), F.lit(-1)))
    ordered = Window.partitionBy(*group).orderBy("_bucket")
    total = F.sum("_n").over(Window.partitionBy(*group))
    counts = (drawn.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.sum("_n").over(ordered) - F.col("_n"))
              .withColumn("_cuts", F.array(*[F.least(c.cast("long"), total) for c in cuts(total)])))
    # A cutoff's bucket holds the last row before it; ``inside`` of the bucket's rows lie before it.
    divided = [F.max(F.when((F.col("_before") < F.col("_cuts")[i]) & (F.col("_cuts")[i] <= F.col("_before") + F.col("_n")),
                            F.struct(F.col("_bucket").alias("bucket"), (F.col("_cuts")[i] - F.col("_before")).alias("inside"),
                                     (F.col("_cuts")[i] < F.col("_before") + F.col("_n")).alias("ranked"))))
               for i in range(len(cuts(F.lit(0))))]
    found = stored(counts.groupBy(*group).agg(F.array(*divided).alias("_at")), "draw_cutoffs")
    placed = (drawn.join(found, group) if group else drawn.withColumn("_at", found.select("_at").scalar())).filter("_bucket >= 0")
    at = [F.col("_at")[i] for i in range(len(divided))]
    ranked = (F.coalesce(c["ranked"] & (c["bucket"] == F.col("_bucket")), F.lit(False)) for c in at)
    placed = placed.withColumn("_ranked", reduce(or_, ranked, F.lit(False)))
    place = F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(draw, key))
    rows = placed.filter(~F.col("_ranked")).withColumn("_place", F.lit(0)).unionByName(placed.filter("_ranked").withColumn("_place", place))
    behind = [c.isNull() | (F.col("_bucket") > c["bucket"]) | (F.col("_bucket") == c["bucket"]) & (F.col("_place") > c["inside"]) for c in at]
    return rows.withColumn("_share", sum((b.cast("int") for b in behind), F.lit(0))).drop("_bucket", "_at", "_ranked", "_place")


def sample_exact(df: DataFrame, fraction: float, key: str, seed: int = 42, draw_col: str = "u") -> DataFrame:
    """Exactly floor(n x fraction) rows without replacement: those with the smallest draw.

    Ties on the draw go to the lower key.
    """
    drawn = df.withColumn(draw_col, hash_draw(_key_col(key), seed))
    shared = _shared_out(drawn, draw_col, key, lambda n: [F.floor(n * F.lit(fraction))], [])
    return shared.filter("_share = 0").select(*drawn.columns)


def sample_by_probability(df: DataFrame, p: Column, key: str, seed: int = 42, p_col: str = "p") -> DataFrame:
    """Keep each row with its own probability ``p``: kept when u(key) / 2^64 < p."""
    u = hash_draw(_key_col(key), seed)
    return (df.withColumn(p_col, p.cast("double"))
            .filter(u < F.col(p_col).cast("decimal(38,18)") * F.lit(TWO_POW_64)))


def sample_per_period(members: DataFrame, key: str, joined_col: str, first_period: str, last_period: str,
                      rate: float = 0.05, minimum: int = 10, seed: int = 42, step_days: int = 7) -> DataFrame:
    """Per period, min(n, max(minimum, floor(n x rate))) of the n members joined before its start.

    Periods start every ``step_days`` from ``first_period`` to ``last_period``.
    The draw for a member in a period is u('<period start>:<key>'). Each member is
    expanded to the periods after it joined, and the first k of each period by draw are
    kept. Returns (period_start, key).
    """
    lo, hi = F.lit(first_period).cast("date"), F.lit(last_period).cast("date")
    first_after = F.date_add(lo, (F.ceil(
        F.greatest(F.datediff(F.to_date(F.col(joined_col)), lo) + F.lit(1), F.lit(0)) / step_days) * step_days).cast("int"))
    # A member joined at 00:00 exactly on a period start belongs to the next period only.
    periods = F.when(first_after <= hi, F.sequence(first_after, hi, F.expr(f"INTERVAL {step_days} DAYS"))).otherwise(F.array())
    expanded = (members.select(key, joined_col)
                .withColumn("period_start", F.explode(periods))
                .filter(F.col(joined_col) < F.col("period_start").cast("timestamp_ntz")))
    expanded = expanded.withColumn("_u", hash_draw(F.concat(F.date_format("period_start", "yyyy-MM-dd"), F.lit(":"),
                                                            F.col(key).cast("string")), seed))
    shared = _shared_out(expanded, "_u", key, lambda n: [F.least(n, F.greatest(F.lit(minimum), F.floor(n * F.lit(rate))))], ["period_start"])
    return shared.filter("_share = 0").select("period_start", key)


def weighted_assign(df: DataFrame, choices: dict, key: str, seed: int = 42, label_col: str = "label") -> DataFrame:
    """One label per row, drawn with replacement from a weight table.

    Labels are laid out in the given order over [0, 1) by cumulative normalized
    weight; a row gets the label whose interval holds u(key) / 2^64. All-zero
    weights mean equal weights. The comparison is exact: u x W < C x 2^64 in
    decimals, with W the total and C the cumulative weight.
    """
    if not choices:
        raise ValueError("weighted_assign needs at least one choice")
    weights = [Decimal(str(w)) for w in choices.values()]
    if any(w < 0 for w in weights):
        raise ValueError("weights must not be negative")
    if sum(weights) == 0:
        weights = [Decimal(1)] * len(weights)
    total = sum(weights)
    u_scaled = hash_draw(_key_col(key), seed).cast("decimal(38,0)") * F.lit(total)
    expr = None
    cum = Decimal(0)
    labels = list(choices.keys())
    for label, w in zip(labels[:-1], weights[:-1]):
        cum += w
        bound = F.lit(cum * TWO_POW_64)
        expr = (F.when(u_scaled < bound, F.lit(label)) if expr is None
                else expr.when(u_scaled < bound, F.lit(label)))
    last = F.lit(labels[-1])
    return df.withColumn(label_col, last if expr is None else expr.otherwise(last))


def sample_per_group(df: DataFrame, group: str, key: str, k: int = 3, available_col: str = "is_available",
                     seed: int = 42, pick_col: str = "pick") -> DataFrame:
    """Up to k rows per group: available rows with the smallest draw, else the lowest keys.

    A group with no available row falls back to its k lowest keys. Ties by key.
    """
    w_all = Window.partitionBy(group)
    has_avail = F.max(F.col(available_col).cast("int")).over(w_all) == 1
    pool = (df.withColumn("_has_avail", has_avail)
            .filter(~F.col("_has_avail") | F.col(available_col))
            .withColumn("_u", F.when(F.col("_has_avail"), hash_draw(F.col(key), seed)).otherwise(F.lit(0).cast("decimal(20,0)"))))
    w = Window.partitionBy(group).orderBy("_u", key)
    return (pool.withColumn(pick_col, F.row_number().over(w)).filter(F.col(pick_col) <= k)
            .drop("_has_avail", "_u"))


def quota_assign(df: DataFrame, shares: dict, fallback: str, key: str, seed: int = 42,
                 label_col: str = "label") -> DataFrame:
    """A random split with exactly floor(n x share) rows per label, the rest ``fallback``.

    Rows are ordered by (u(key), key); the first quota takes the first label, the
    next quota the second, and so on.
    """
    drawn = df.withColumn("_u", hash_draw(F.col(key), seed))

    def upto(n: Column) -> list[Column]:
        return list(accumulate(F.floor(n * F.lit(float(share))) for share in shares.values()))

    shared = _shared_out(drawn, "_u", key, upto, [])
    label = F.lit(fallback)
    for i, name in enumerate(shares):
        label = F.when(F.col("_share") == i, F.lit(name)).otherwise(label)
    return shared.withColumn(label_col, label).select(*df.columns, label_col)


def apportion(parts: DataFrame, by: str, item: str, weight: str, amount: str) -> DataFrame:
    """Split each group's amount over its items by weight so that the parts sum exactly.

    ``parts`` holds one row per (by, item) with its weight and the group's amount
    (equal on every row of the group). Amounts are split in cents: each item gets
    floor(total x weight / sum of weights); the leftover cents go one each to the
    items last in ascending ``item`` order. Groups are already aggregated, so a
    group holds one row per item, never the raw rows.
    """
    cents_total = (F.col(amount) * 100).cast("decimal(38,0)")
    w_group = Window.partitionBy(by)
    share = F.floor(cents_total * F.col(weight) / F.sum(weight).over(w_group))
    with_share = parts.withColumn("_share", share.cast("decimal(38,0)")).withColumn("_total", cents_total)
    leftover = F.col("_total") - F.sum("_share").over(w_group)
    from_end = F.row_number().over(Window.partitionBy(by).orderBy(F.col(item).desc()))
    extra = F.when(from_end <= leftover, 1).otherwise(0)
    return (with_share.withColumn("_cents", F.col("_share") + extra)
            .withColumn("amount", (F.col("_cents") / 100).cast(MONEY))
            .drop("_share", "_total", "_cents"))


def jitter_locations(df: DataFrame, key: str, sigma: float = 0.005, seed: int = 42,
                     lat: str = "lat", lng: str = "lng") -> DataFrame:
    """Blur coordinates with repeatable zero-mean Gaussian noise of deviation ``sigma``, to 6 places.

    No shift exceeds 6 deviations. Whoever knows the keys and the seed can take the noise off
    again: pass a secret ``seed`` for data that leaves the company.
    """
    def shift(axis: str) -> Column:
        return sigma * F.greatest(F.lit(-5.99), F.least(F.lit(5.99), gaussian_draw(F.col(key), seed, axis)))
    return df.withColumn(lat, F.round(F.col(lat) + shift("lat"), 6)).withColumn(lng, F.round(F.col(lng) + shift("lng"), 6))
