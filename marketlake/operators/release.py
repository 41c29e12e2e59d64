"""Diners and their orders as open data in which nobody can be recognised."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.calendar import month_start
from marketlake.session import discard, stored


def _in_groups(people: DataFrame, keys: list[str], least: int) -> tuple[DataFrame, DataFrame]:
    """The people who share all ``keys`` with enough others, and the rest.

    Group sizes are counted before they are joined back, so a large group is never one task.
    """
    sizes = people.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    same = [people[k].eqNullSafe(sizes[k]) for k in keys]
    sized = people.join(sizes, same).select(people["*"], "_size")
    return sized.filter(F.col("_size") >= least).drop("_size"), sized.filter(F.col("_size") < least).drop("_size")


def release_levels(diners: DataFrame, zones: DataFrame, least: int = 5) -> DataFrame:
    """The diners who can be released, at level 'zone' or 'city', with their traits and ``user_id``.

    At least ``least`` diners share the zone, segment and quarter of signup of each one at
    level 'zone'; of the others, as many share city, segment and quarter of each one at
    level 'city', whose zone is left out. Everybody else is withheld.
    """
    place = zones.select("zone_id", "city").dropDuplicates(["zone_id"])
    people = (diners.select("user_id", "zone_id", F.to_date(F.date_trunc("quarter", "created_at")).alias("signup_quarter"), "segment")
              .join(place, "zone_id", "left"))
    by_zone, rest = _in_groups(people, ["zone_id", "segment", "signup_quarter"], least)
    by_city, _ = _in_groups(rest.filter(F.col("city").isNotNull()), ["city", "segment", "signup_quarter"], least)
    return (by_zone.withColumn("level", F.lit("zone"))
            .unionByName(by_city.withColumn("level", F.lit("city")).withColumn("zone_id", F.lit(None).cast("long"))))


def pseudonym(key: Column, secret: Column) -> Column:
    """A keyed hash: the same key gives the same text, which cannot be worked out without the secret."""
    return F.sha2(F.concat(secret, F.sha2(F.concat(secret, key.cast("string")), 256)), 256)


def _publish(rows: DataFrame, path: str) -> None:
    """Write rows in the order of their pseudonyms, so that their place in the files tells nothing either."""
    rows.repartition("pseudonym").sortWithinPartitions("pseudonym").write.mode("overwrite").parquet(path)


def anonymized_release(diners: DataFrame, zones: DataFrame, orders: DataFrame, secret: str, path: str, least: int = 5) -> DataFrame:
    """Write the released diners to ``path``/diners and their orders to ``path``/orders; returns the diners.

    ``orders`` are current orders. Those published hold the month, the status and the
    total in whole units only: no ids, places, exact times or exact amounts, by which
    somebody who knows of one order could find its diner. Orders of withheld diners are
    left out. Use a new ``secret`` for each release unless releases are to be linked, and
    tell it to nobody who gets the data.
    """
    # The secret is a row rather than a literal: literals show up in plans and event logs.
    key = diners.sparkSession.createDataFrame([(secret,)], "secret string").scalar()
    people = stored(release_levels(diners, zones, least).withColumn("pseudonym", pseudonym(F.col("user_id"), key)), "released_diners")
    mine = orders.join(people.select("user_id", "pseudonym"), "user_id")
    _publish(mine.select("pseudonym", month_start(F.col("created_at")).alias("month"), "status", F.round("total").cast("long").alias("total")), f"{path}/orders")

    completed = orders.filter(F.col("status") == "completed").groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"))
    _publish(people.join(completed, "user_id", "left")
             .select("pseudonym", "level", "city", "zone_id", "signup_quarter", "segment", F.coalesce("orders", F.lit(0)).cast("long").alias("orders")), f"{path}/diners")
    discard(people)
    return diners.sparkSession.read.parquet(f"{path}/diners")
