"""Current state from feeds that repeat or re-version their records.

The order service re-emits an order when its state changes (a completed order
later refunded) and the transport sometimes delivers a record twice. The current
state of an order is its version with the latest ``updated_at``; identical copies
count once. App events may also arrive twice with the same ``event_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str, version: str, tiebreak: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    A ranking window with a limit of one: Spark plans it with a partial
    per-partition group limit before the shuffle, so repeated versions are thinned
    on the map side. Keys are near unique, so no key is hot.
    """
    order = [F.col(version).desc()] + [F.col(c).desc() for c in (tiebreak or [])]
    w = Window.partitionBy(key).orderBy(*order)
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .filter(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def current_orders(food_orders: DataFrame) -> DataFrame:
    """The current version of each order: latest ``updated_at`` per ``order_id``."""
    return latest_version(food_orders, "order_id", "updated_at")


def distinct_events(app_events: DataFrame) -> DataFrame:
    """App events with re-sent copies removed (copies share ``event_id``)."""
    return app_events.dropDuplicates(["event_id"])


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines with repeated copies removed (copies share ``order_item_id``)."""
    return order_lines.dropDuplicates(["order_item_id"])
