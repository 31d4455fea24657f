"""Numeric expressions: NaN handling, deterministic hashing, exact means and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Multiplier of Knuth's multiplicative hash; products with ids below 2^31 fit a signed long.
HASH_MULTIPLIER = 2654435761


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN as null, so that filters and aggregates treat it as missing."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def key_hash(key: Column | str, salt: int = 0) -> Column:
    """``((key + salt) mod 2^31) * 2654435761 mod 2^32``: a stable pseudo-random number per key in [0, 2^32).

    It depends only on the key, never on partitioning or row order.
    """
    k = F.pmod(_col(key) + F.lit(salt), F.lit(1 << 31))
    return F.pmod(k * F.lit(HASH_MULTIPLIER), F.lit(1 << 32))


def exact_mean(c: Column | str, scale: int = 9) -> Column:
    """Mean of a double column summed as decimals, so the result does not depend on the order of the rows."""
    d = _col(c).cast(f"decimal({18 + scale},{scale})")
    return F.avg(d).cast("double")


def round_half_even(c: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, ties to even."""
    return F.bround(_col(c), places)
