"""Repeatable pseudo-random draws derived from a hash of a row's key.

``rand(seed)`` depends on how rows are partitioned, so a sample drawn with it
changes when the cluster or the input layout changes. A draw computed from the
row's own key does not: the same key and seed always give the same value, on any
number of executors and after any retry.

``u(key)`` is the first 16 hex digits of ``md5('<seed>:<key>')`` read as an
unsigned 64-bit integer, so ``u / 2^64`` is uniform on [0, 1).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_64 = Decimal(2) ** 64


def hash_draw(key: Column, seed: int | str = 42) -> Column:
    """u(key) as decimal(20,0): the unsigned 64-bit integer from md5('<seed>:<key>')."""
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    hex16 = F.substring(F.md5(text), 1, 16)
    return F.conv(hex16, 16, 10).cast("decimal(20,0)")


def unit_draw(key: Column, seed: int | str = 42) -> Column:
    """u(key) / 2^64 as a double in [0, 1)."""
    return hash_draw(key, seed).cast("double") / float(TWO_POW_64)


def gaussian_draw(key: Column, seed: int | str = 42, stream: str = "") -> Column:
    """A standard normal draw per key, by Box-Muller on two independent hash draws."""
    u1 = (hash_draw(F.concat(key.cast("string"), F.lit(f"|{stream}|a")), seed).cast("double") + 0.5) / float(TWO_POW_64)
    u2 = (hash_draw(F.concat(key.cast("string"), F.lit(f"|{stream}|b")), seed).cast("double") + 0.5) / float(TWO_POW_64)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * 3.141592653589793 * u2)
