"""Seeded, partition-independent hashing for splits and folds.

``rand()`` and ``randomSplit`` depend on partitioning, so repeatable splits hash a seed
and a row identity instead.  The first 8 hex digits of ``md5('<seed>:<id>')`` read as an
unsigned 32-bit integer give the same value in any engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296


def md5_u32(key: Column, seed: int | str = 42) -> Column:
    """Unsigned 32-bit integer from the first 8 hex digits of md5('<seed>:' || key)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def in_share(key: Column, share: float = 0.7, seed: int | str = 42) -> Column:
    """True for rows whose hash falls below ``share`` of the 32-bit range."""
    return md5_u32(key, seed) < F.lit(share * TWO_32)


def row_key(cols: list[str]) -> Column:
    """All values of a row joined by ',' as Spark renders them, the identity of a row."""
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])
