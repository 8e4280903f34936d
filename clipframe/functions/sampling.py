"""Seeded, partition-independent ordering for sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_rank_key(seed: int | str, key: str | Column) -> Column:
    """Sort key that depends only on the seed and the row's key.

    Ordering rows by ``md5(seed || ':' || key)`` and then by the key itself is a
    uniformly random permutation that is the same under any partitioning or
    rerun, unlike ``rand()`` or ``sampleBy``.
    """
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
