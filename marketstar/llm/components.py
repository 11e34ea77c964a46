"""Connected components of a graph given as pairs of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.session import checkpoint_root

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settled(df: DataFrame) -> DataFrame:
    """``df`` as a reliable checkpoint; the shuffle files of its computation are removed at once.

    Otherwise they fill the executors' disks until the garbage collector finds them.
    """
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP)
    conf.set(_CLEANUP, "true")
    try:
        return df.select("*").checkpoint()  # a new query, planned under the setting
    finally:
        conf.set(_CLEANUP, before)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (long columns ``a`` and ``b``).

    ``root`` is the smallest node of the component. The edges are rewired in
    alternating steps: each node hangs its larger neighbours on its smallest one,
    then its smaller neighbours and itself. What is left is a star around each
    root. The number of steps grows with the logarithm of the longest path. Only
    the number of edges and a checksum come to the driver.

    Nulls and pairs of a node with itself are ignored; no edges give no rows.
    """
    checkpoint_root(edges.sparkSession)
    edges = _tidy(edges)
    before = None
    while True:
        edges = settled(_hang(_hang(edges, larger=True), larger=False))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())


def _tidy(edges: DataFrame) -> DataFrame:
    """Each pair once, the larger node first."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours of each node on the smallest of its neighbours and itself.

    ``larger`` moves the neighbours above the node, else those below it and the
    node itself.
    """
    if larger:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = around.groupBy("a").agg(F.min("b").alias("low"))
        moved = (edges.select(F.col("b").alias("a"), F.col("a").alias("up")).join(lowest, "a")
                 .select(F.col("up").alias("a"), F.least("a", "low").alias("b")))
    else:
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = (edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))))
    return _tidy(moved)
