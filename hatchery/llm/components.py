"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hatchery.session import default_partitions, materialize

LINKS_PER_TASK = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node that has a link.

    links: columns a and b.  Each step points every node, and its neighbours, at
    the smallest node it has seen, so the number of steps grows with the logarithm
    of a component's length.  The groups of a step combine before the shuffle,
    except for the neighbours of one node, which stay rows of their own.
    The tasks of a step follow the number of links, since links are few beside documents.
    """
    edges = materialize(links.where("a <> b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct())
    tasks = min(1 + edges.count() // LINKS_PER_TASK, default_partitions(links.sparkSession))
    while True:
        edges = edges.coalesce(tasks)
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).selectExpr("a as node", "least(a, least) as least")
        # Neighbours above a node move to its smallest neighbour; then each node links to the smallest one only.
        large = both.where("b > a").join(least, F.col("a") == F.col("node")).selectExpr("b as a", "least as b")
        large = materialize(large.union(least.where("least < node").select("node", "least")).coalesce(tasks))
        lowest = large.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "node")
        small = large.join(lowest, F.col("a") == F.col("node")).selectExpr("b as a", "least as b").where("a <> b")
        step = small.union(lowest.select("node", "least")).selectExpr("greatest(a, b) as a", "least(a, b) as b")
        step = materialize(step.coalesce(tasks).distinct().coalesce(tasks))
        # Done when every node has one link up at most, and none has links both up and down.
        ends = step.selectExpr("a as node", "1 as up", "0 as down").union(step.selectExpr("b", "0", "1"))
        if ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty():
            break
        edges = step
    members = step.selectExpr("a as node", "b as component")
    return members.union(step.selectExpr("b", "b").distinct())
