"""Seeded pseudo-random draws that do not depend on partitioning.

``rand(seed)`` gives different values when the input is split differently, so a
re-run on another cluster (or after losing an executor) could draw another
sample. These draws hash the seed together with stable key columns instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, *keys) -> Column:
    """A uniform value in [0, 1) determined by ``seed`` and the key columns."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)


def split_flag(seed: int, key, test_share: float) -> Column:
    """'test' for about ``test_share`` of the keys, else 'train'."""
    return F.when(uniform(seed, key) < test_share, F.lit("test")).otherwise(F.lit("train"))
