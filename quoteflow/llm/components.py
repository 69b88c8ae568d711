"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir

# Drops a job's shuffle files when it ends, instead of when the driver next collects garbage.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def merge_join(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join tables that grow with the input by sorting both.

    In loops and long jobs this keeps small inputs from becoming many broadcasts, each of which
    would stay in the driver's memory until the job ends.
    """
    return left.join(right.hint("merge"), on, how)


def stored(df: DataFrame) -> DataFrame:
    """The same rows, read back from a Parquet table in the folder that the cluster shares.

    Unlike a checkpoint this also forgets the estimated size.  In a loop of joins the estimate
    would be squared each round, until the number itself no longer fits in the driver's memory.
    What was shuffled to build the table is dropped at once, so that a job of many steps needs disk
    for its largest step and not for the sum of them.
    """
    path = new_work_dir(df.sparkSession, "part")
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP, "false")
    conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _nearer(edges: DataFrame) -> DataFrame:
    """``edges(a, b)`` with the smallest node next to ``a``, or ``a`` itself, as ``least``."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return merge_join(edges, least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every end of ``edges(a, b)``; a component is its smallest id.

    Each round ties the larger neighbours of every node, and then the node with its smaller
    ones, to the smallest of them.  A group around one node is done after a round, and a path of n nodes
    after about log n.  Only the number of edges and a checksum go to the driver, which stops when
    they stay the same.  Loops and repeated edges do no harm; an empty graph gives an empty result.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = lambda: edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    before, now = None, state()
    while now != before and now[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _nearer(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        tied = _nearer(larger).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = stored(tied.where("a <> b").distinct())
        before, now = now, state()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
