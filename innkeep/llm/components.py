"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prepare_checkpoints(frame: DataFrame) -> None:
    """Use the session's checkpoint folder, or one beside its warehouse where none is set."""
    spark = frame.sparkSession
    context = spark.sparkContext._jsc.sc()
    if context.getCheckpointDir().isEmpty():
        shared = spark.conf.get("spark.checkpoint.dir", None)
        spark.sparkContext.setCheckpointDir(
            shared or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints")


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link every neighbour of a node to the least of them.

    The large star moves greater neighbours, the small star lesser ones; each keeps components.
    """
    if large:
        edges = edges.union(edges.select("v", "u"))
    least = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    near = edges.join(least, "u")
    if large:
        moved = near.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = near.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(
            F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*")
    return moved.where("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: ``node`` and ``root``, its least node.

    Takes two columns, whatever their names; edges from a node to itself count for nothing.
    Alternating stars need a number of rounds that grows with the logarithm of the graph.
    """
    prepare_checkpoints(edges)
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = edges.where("u != v").distinct().checkpoint()
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first()
        if now == state:
            break
        state = now
        edges = _star(_star(edges, large=True), large=False).checkpoint()
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
