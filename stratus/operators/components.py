"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import new_work_dir


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_parquet(frame: DataFrame, path: str, mode: str = "error", **options: str) -> None:
    """Write a table, then let its shuffle files go: the table stands in for them."""
    conf = frame.sparkSession.conf
    before = conf.get(CLEANUP, "false")
    conf.set(CLEANUP, "true")
    try:
        frame.write.mode(mode).options(**options).parquet(path)
    finally:
        conf.set(CLEANUP, before)


def stored(frame: DataFrame, name: str, **options: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage."""
    path = new_work_dir(frame.sparkSession, name)
    write_parquet(frame, path, **options)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of `edges` (a, b) that isn't its component's smallest to that node.

    Returns (node, root). Alternates two star operations, in which each node hands its
    neighbours to its smallest neighbour, until nothing changes; the number of passes grows
    with the logarithm of the longest path. Loops and repeated edges do no harm.
    """
    stars = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node > root")
    stars, before = stored(stars.distinct(), "edges"), None
    while (now := _checksum(stars)) != before:
        before = now
        stars = stored(_small_star(_large_star(stars)), "edges")
    return stars


def _checksum(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest of its neighbours and itself."""
    both = stars.select("node", F.col("root").alias("other")).unionByName(
        stars.select(F.col("root").alias("node"), F.col("node").alias("other"))
    )
    lowest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low"))
    larger = stars.select(F.col("root").alias("node"), F.col("node").alias("other"))
    return larger.join(lowest, "node").select(F.col("other").alias("node"), F.col("low").alias("root")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them."""
    lowest = stars.groupBy("node").agg(F.min("root").alias("low"))
    smaller = stars.join(lowest, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return smaller.unionByName(lowest.select("node", F.col("low").alias("root"))).distinct()
