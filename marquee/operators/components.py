"""Connected components by local contraction.

In each round every vertex joins the neighbour (or itself) with the lowest
seeded hash, and the graph shrinks to the vertices that were chosen. A random
order halves the graph in expectation, so long chains take logarithmically many
rounds. Each round's mapping is stored, and the mappings are composed at the end.
No vertex gathers its neighbours in one place: choosing is a minimum, which Spark
combines before shuffling, and the joins are between stored tables, whose hot keys
adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.storage import stored


def component_roots(edges: DataFrame) -> DataFrame:
    """For each vertex of ``edges`` (long columns a and b) one root per component.

    Returns vertex, root. Loops and repeated edges are allowed.
    """
    edges = stored(edges.where("a <> b").select("a", "b").distinct(), "components")
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        seed = len(mappings)
        both = edges.select("a", "b").union(edges.select("b", "a"))
        rank = lambda v: F.struct(F.xxhash64(F.col(v), F.lit(seed)), F.col(v).alias("v"))
        chosen = stored(
            both.groupBy(F.col("a").alias("vertex"))
            .agg(F.min(rank("b")).alias("near"))
            .select(
                "vertex",
                F.least("near", F.struct(F.xxhash64("vertex", F.lit(seed)), F.col("vertex").alias("v")))["v"].alias("root"),
            ),
            "components",
        )
        mappings.append(chosen)
        left = chosen.select(F.col("vertex").alias("a"), F.col("root").alias("root_a"))
        right = chosen.select(F.col("vertex").alias("b"), F.col("root").alias("root_b"))
        edges = stored(
            edges.join(left, "a").join(right, "b")
            .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
            .where("a <> b")
            .distinct(),
            "components",
        )
    if not mappings:
        return edges.select(F.col("a").alias("vertex"), F.col("b").alias("root"))
    roots = mappings.pop()
    while mappings:
        later = roots.select(F.col("vertex").alias("root"), F.col("root").alias("final"))
        roots = mappings.pop().join(later, "root", "left").select(
            "vertex", F.coalesce("final", "root").alias("root")
        )
    return roots
