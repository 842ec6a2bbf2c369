"""Connected components of a table of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.sources.sinks import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by one of its nodes.

    In each round every node adopts the first of itself and its neighbours in a
    random but fixed order (that of a hash), and links are redrawn between the
    adopted nodes; those inside one node vanish. Stars are done in two rounds and
    chains shrink by a constant factor in each. Each round is written to
    shared storage, and nothing of it reaches the driver. Repeated links, links
    of a node with itself and an empty table are fine; a link without one of its
    ends is ignored.
    """
    edges = links.select("a", "b").where("a is not null and b is not null")
    names = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    edges = edges.where("a <> b")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        place = lambda node: F.struct(F.xxhash64(node).alias("order"), F.col(node).alias("node"))
        adopted = both.groupBy("a").agg(F.min(place("b")).alias("first")).select("a", F.least(place("a"), "first")["node"].alias("new"))
        adopted = materialize(spark, adopted, "adopted")
        names = names.join(adopted, names["component"] == adopted["a"], "left").select(
            "node", F.coalesce("new", "component").alias("component"))
        ends = [adopted.select(F.col("a").alias(end), F.col("new").alias(f"new_{end}")) for end in ("a", "b")]
        edges = edges.join(ends[0], "a").join(ends[1], "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        edges = materialize(spark, edges.where("a <> b").distinct(), "links")
    return materialize(spark, names, "components")
