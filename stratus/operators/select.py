"""Pick one row per key without a per-key window.

A window partitioned by the key sends every row of a hot key to one task.  These
helpers use ``min``/``max`` of a struct instead: the aggregate runs partially on
the map side, so a key holding a third of the rows is reduced to one row per input
partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PICK = "_pick"


def first_per_key(df: DataFrame, keys: list[str], order: list[str],
                  last: bool = False) -> DataFrame:
    """One row per key: the row with the smallest (``last``: largest) ``order`` tuple.

    Ties on the whole order tuple pick any of the tied rows, so ``order`` should
    end with a unique column, or tied rows should be equal copies.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    value = F.struct(*[F.col(c) for c in order + rest])
    pick = (F.max(value) if last else F.min(value)).alias(_PICK)
    return df.groupBy(*keys).agg(pick).select(
        *keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in df.columns if c not in keys])


def last_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple."""
    return first_per_key(df, keys, order, last=True)
