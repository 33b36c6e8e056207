"""Arithmetic on ratings, weights and factor vectors."""

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(col_name: str) -> Column:
    """Return true unless the column is null, NaN or infinite. Spark sorts NaN above infinity."""
    return F.expr(f"{col_name} IS NOT NULL AND abs({col_name}) < double('Infinity')")


def to_fixed_point(col_name: str) -> Column:
    """Convert a value to a fixed-point integer scaled by 1e9, rounding half away from zero.

    Integer sums are order-independent, so ties and exact cancellations do not depend on
    partitioning.
    """
    return F.expr(
        f"CAST(signum({col_name}) AS BIGINT) * floor(abs({col_name}) * 1e9 + 0.5D)"
    )


def dot(left: str, right: str) -> Column:
    """Compute the dot product of two arrays of doubles."""
    return F.expr(
        f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (s, xy) -> s + xy)"
    )


def jaccard(intersection_size: str, size_a: str, size_b: str) -> Column:
    """Compute Jaccard similarity from the intersection and set sizes; 0 for two empty sets."""
    return F.expr(
        f"{intersection_size} / greatest({size_a} + {size_b} - {intersection_size}, 1)"
    )


def hash_bucket(buckets: int | str, *keys: str) -> Column:
    """Hash the keys to a uniformly distributed bucket id in [0, `buckets`).

    Unlike a random salt, the result is deterministic across task retries.
    """
    return F.expr(f"CAST(pmod(xxhash64({', '.join(keys)}), {buckets}) AS INT)")


def hash_fraction(*keys: str) -> Column:
    """Hash the keys to a deterministic, uniformly distributed value in [0, 1)."""
    return F.expr(
        f"shiftrightunsigned(xxhash64('sample', {', '.join(keys)}), 11) / pow(2, 53)"
    )


def ceil_fraction(count: int, fraction: float) -> int:
    """Compute `ceil(fraction * count)` exactly: 7% of 100 is 7, whereas floats would give 8."""
    return math.ceil(Fraction(str(fraction)) * count)
