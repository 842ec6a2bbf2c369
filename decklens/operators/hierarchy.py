"""The archetype hierarchy: ancestry (transitive closure) and roll-ups to root families.

The closure is computed by repeated joins of the frontier with the edge list,
one hop per round, keeping only pairs not reached before; the number of rounds
is the depth of the hierarchy (or the length of the longest cycle). Each round
is written out and read back, so the plan does not grow with the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.functions import ratio
from decklens.sources.sinks import materialize

# Family of a deck whose archetype is not in the hierarchy or reaches no root.
UNRESOLVED = "unresolved"


def ancestry(spark: SparkSession, tree: DataFrame) -> DataFrame:
    """All ``(name, ancestorName, depth)`` pairs reachable by one or more ancestor links, least depth."""
    edges = tree.where(F.col("ancestor").isNotNull()).select("name", F.col("ancestor").alias("ancestorName")).distinct()
    reached = materialize(spark, edges.withColumn("depth", F.lit(1)), "ancestry")
    frontier = reached
    depth = 1
    while frontier.limit(1).count() > 0:
        depth += 1
        step = (
            frontier.select("name", F.col("ancestorName").alias("_via"))
            .join(edges.select(F.col("name").alias("_via"), "ancestorName"), "_via")
            .select("name", "ancestorName")
            .distinct()
        )
        new = step.join(reached.select("name", "ancestorName"), ["name", "ancestorName"], "left_anti")
        frontier = materialize(spark, new.withColumn("depth", F.lit(depth)), "ancestry")
        reached = materialize(spark, reached.unionByName(frontier), "ancestry")
    return reached.select("name", "ancestorName", F.col("depth").cast("int").alias("depth"))


def families(spark: SparkSession, tree: DataFrame) -> DataFrame:
    """``(name, family)``: the root each tree row reaches (itself for a root); rows reaching none are absent."""
    roots = tree.where(F.col("ancestor").isNull()).select(F.col("name").alias("family"))
    via_ancestors = ancestry(spark, tree).join(roots, F.col("ancestorName") == F.col("family")).select("name", "family")
    return via_ancestors.unionByName(roots.select(F.col("family").alias("name"), "family")).distinct()


def archetype_family_rollup(spark: SparkSession, decks: DataFrame, tree: DataFrame) -> DataFrame:
    """Per season and root family: decks, players, wins, matches and win rate."""
    fam = families(spark, tree).withColumnRenamed("name", "archetypeName")
    return (
        decks.join(fam, "archetypeName", "left")
        .withColumn("family", F.coalesce("family", F.lit(UNRESOLVED)))
        .groupBy("seasonId", "family")
        .agg(F.count(F.lit(1)).alias("decks"), F.count_distinct("personId").alias("players"),
             F.sum("wins").cast("bigint").alias("wins"), F.sum("matches").cast("bigint").alias("matches"))
        .withColumn("winRate", ratio("wins", "matches"))
    )
