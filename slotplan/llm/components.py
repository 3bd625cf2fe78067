"""Connected components of a table of links, by alternating large and small stars.

Every round moves each node closer to the smallest node of its component; links that already form
stars settle in two rounds and chains in a logarithmic number. Only tables of links are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotplan.sources.sinks import shared_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = links.unionAll(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    around = both.join(least, "node").where("low > node")
    return around.select(F.col("low").alias("node"), F.least("node", "least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    moved = links.join(least, "node").where("low != least").select(F.col("low").alias("node"), "least")
    return moved.unionAll(least).distinct().withColumnRenamed("least", "low")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b); component is its smallest node.

    Links with a null end or from a node to itself are ignored. Needs ``spark.checkpoint.dir``.
    """
    shared_dir(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
    links, before = links.distinct().checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(20)"))).first()
        if state == before:
            return links.withColumnRenamed("low", "component")
        before, links = state, _small_star(_large_star(links)).checkpoint()
