"""Cutting ordered rows off at a budget without sorting them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import stored

_LEVEL_BITS, _LEVELS = 12, 4
#: Rows are told apart by this many leading bits of their place.
PLACE_BITS = _LEVEL_BITS * _LEVELS


def place(column) -> F.Column:
    """A 64-bit value, read as unsigned, as the place that ``cutoffs`` orders by."""
    return F.shiftrightunsigned(column, 64 - PLACE_BITS)


def cutoffs(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each key the place up to which rows fit its budget: key, cutoff; take rows with place < cutoff.

    ``rows`` has key, place and size; ``budgets`` has key and budget; keys are not null.
    Sizes are summed by key and leading bits of the place, 4,096 sums per key. The sum in
    which the budget runs out is split by the next bits, and so on, so each pass adds up
    only the rows of one such bucket per key. Rows of one place are taken or left together,
    whichever comes nearer to the budget.
    """
    state = budgets.select("key", F.lit(0).cast("long").alias("bucket"), F.col("budget").cast("double").alias("rest"))
    for level in range(1, _LEVELS + 1):
        shift = PLACE_BITS - level * _LEVEL_BITS
        within = rows.join(state.select("key", F.col("bucket").alias("above"), "rest"), "key").filter(F.shiftrightunsigned("place", shift + _LEVEL_BITS) == F.col("above"))
        sums = (within.groupBy("key", "rest", F.shiftrightunsigned("place", shift).alias("bucket")).agg(F.sum("size").alias("size")))
        upto = F.sum("size").over(Window.partitionBy("key").orderBy("bucket"))
        state = stored(sums.withColumn("upto", upto).filter("upto > rest").groupBy("key")
                       .agg(F.min(F.struct("bucket", (F.col("rest") - F.col("upto") + F.col("size")).alias("rest"), "size")).alias("s"))
                       .select("key", "s.*"), "budget_cutoffs")
    found = state.select("key", (F.col("bucket") + (2 * F.col("rest") >= F.col("size")).cast("long")).alias("cutoff"))
    # A budget that no bucket exceeds takes every row.
    return budgets.select("key").join(found, "key", "left").select("key", F.coalesce("cutoff", F.lit(1 << PLACE_BITS)).alias("cutoff"))
