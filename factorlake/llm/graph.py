"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.session import materialize


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def component_roots(edges: DataFrame) -> DataFrame:
    """Each linked node (node) and the smallest node of its component (root).

    ``edges`` has two long columns a and b. Large and small stars alternate: nodes
    are linked to the smallest node among their neighbours until every component
    is one star. All steps are joins and minima that combine before they shuffle;
    the number of rounds grows with the logarithm of the graph.
    """
    # From here on every edge has its larger end in node and its smaller one in root.
    stars = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    before, now = None, _fingerprint(stars)
    while now != before:
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("near")).select(F.col("node").alias("center"), F.least("node", "near").alias("least"))
        large = both.where("root > node").join(least, F.col("node") == F.col("center")).select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        large = materialize(large)
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least.withColumnRenamed("node", "center"), F.col("node") == F.col("center")).where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = materialize(small.union(least).distinct())
        before, now = now, _fingerprint(stars)
    return stars.union(stars.select("root", "root").distinct())
