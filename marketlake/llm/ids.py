"""Selecting documents by a table of their ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to this many ids (16 MB) are sent to every task; beyond, documents and ids are joined by shuffling.
MAX_SENT_IDS = 2_000_000


def sent_if_few(ids: DataFrame) -> DataFrame:
    """``ids``, a stored table of one or two ids a row, with a broadcast hint if it is small enough."""
    return F.broadcast(ids) if ids.count() <= MAX_SENT_IDS else ids
