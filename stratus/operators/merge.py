"""Write rules without MERGE: insert-if-absent and partial-column upsert.

Parquet has no MERGE; both rules are joins.  Insert-if-absent is a ``left_anti``
join against the target's keys (the first write of a key wins).  The upsert is a
full outer join of the target with a one-row-per-key batch summary, choosing
each column's side by presence flags rather than ``coalesce``, so a frozen NULL
stays NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def new_rows(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key does not occur in ``target``.

    Adaptive execution broadcasts the target keys only when their measured size is
    under the broadcast threshold; otherwise both sides shuffle on the key.
    """
    return batch.join(target.select(*keys), on=keys, how="left_anti")


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """The target after inserting the batch rows whose key it lacks."""
    return target.unionByName(new_rows(target, batch, keys))


def upsert(target: DataFrame, batch: DataFrame, key: str,
           frozen: list[str], updated: list[str]) -> DataFrame:
    """Merge a one-row-per-key batch into a one-row-per-key table.

    Keys new to the target take every column from the batch.  Keys already in the
    target keep their ``frozen`` columns, NULLs included, and take the ``updated``
    columns from the batch.  Keys without a batch row keep their whole row.
    """
    t = target.select(key, *[F.col(c).alias(f"_t_{c}") for c in frozen + updated],
                      F.lit(True).alias("_in_target"))
    b = batch.select(key, *[F.col(c).alias(f"_b_{c}") for c in frozen + updated],
                     F.lit(True).alias("_in_batch"))
    joined = t.join(b, on=key, how="full_outer")
    in_target = F.coalesce(F.col("_in_target"), F.lit(False))
    in_batch = F.coalesce(F.col("_in_batch"), F.lit(False))
    cols = [F.col(key)]
    cols += [F.when(in_target, F.col(f"_t_{c}")).otherwise(F.col(f"_b_{c}")).alias(c)
             for c in frozen]
    cols += [F.when(in_batch, F.col(f"_b_{c}")).otherwise(F.col(f"_t_{c}")).alias(c)
             for c in updated]
    return joined.select(*cols)
