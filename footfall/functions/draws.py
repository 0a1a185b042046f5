"""Deterministic random values derived from a seed and a row key.

``rand(seed)`` depends on the partitioning, so a retried task could assign a row a different value. Hashing
the key avoids this.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 53


class KeyedRandom:
    """Random generator for rows identified by ``keys``. Different salts produce independent samples."""

    def __init__(self, seed: int, *keys: Column | str):
        self._seed = seed
        self._keys = keys

    def uniform(self, salt: str) -> Column:
        """Sample uniformly from [0, 1)."""
        key_hash = F.xxhash64(F.lit(f"{self._seed}:{salt}"), *self._keys)
        return F.shiftrightunsigned(key_hash, 64 - _FRACTION_BITS) / float(
            2**_FRACTION_BITS
        )

    def chance(self, salt: str, probability: Column | float) -> Column:
        return self.uniform(salt) < probability

    def integer(self, salt: str, low: Column | int, high: Column | int) -> Column:
        """Sample an integer between ``low`` and ``high``, inclusive."""
        return F.floor(self.uniform(salt) * (high - low + 1)) + low

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        return F.get(
            F.lit(list(options)), self.integer(salt, 0, len(options) - 1).cast("int")
        )

    def normal(self, salt: str) -> Column:
        """Sample a standard normal value using the Box-Muller transform."""
        radius = F.sqrt(-2 * F.log1p(-self.uniform(f"{salt} radius")))
        return radius * F.cos(2 * math.pi * self.uniform(f"{salt} angle"))


def poisson_from_normal(mean: Column, z: Column) -> Column:
    """Convert a standard normal value ``z`` to a Poisson count. ``mean`` must be a positive integer.

    Uses the asymptotic expansion of the inverse CDF from Giles, "Algorithm 955" (ACM TOMS, 2016).
    The approximation is too coarse for a mean of 1, so that case uses the exact CDF thresholds instead.
    """
    cdf = accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
    exact = sum(
        (z > NormalDist().inv_cdf(probability)).cast("int") for probability in cdf
    )
    stddev, skew = F.sqrt(mean), (2 + z * z) / 6
    approximation = mean + stddev * z + skew - z * skew / (12 * stddev)
    return F.when(mean == 1, exact).otherwise(
        F.greatest(F.floor(approximation), F.lit(0))
    )
