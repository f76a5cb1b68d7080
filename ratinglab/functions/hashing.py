"""Seeded pseudo-random values that depend only on a row's content.

Unlike ``rand``, they are deterministic across repartitioning and task retries.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cumulative probabilities of drawing a row 0, 1, 2, ... times in a bootstrap resample (Poisson with mean 1).
_POISSON_CDF = tuple(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
)


def seeded_hash(seed: int, *columns: str) -> Column:
    """Return the MD5 hex digest of ``seed:value:value...``, a pseudo-random sort key that other systems can reproduce."""
    return F.md5(F.concat_ws(":", F.lit(seed), *columns))


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a number in [0, 1), uniformly distributed across distinct value combinations."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def bootstrap_count(uniform_column: str) -> Column:
    """Return how many times a row appears in a bootstrap resample, given a column of ``uniform`` values."""
    cases = " ".join(
        f"WHEN `{uniform_column}` < {threshold!r}D THEN {count}"
        for count, threshold in enumerate(_POISSON_CDF)
    )
    return F.expr(f"CASE {cases} ELSE {len(_POISSON_CDF)} END")
