"""Random samples that depend on the rows alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``.

    Repeated rows are numbered, and a row stays if the hash of the seed, its
    columns and its number falls into the lowest ``fraction`` of all hashes. The
    layout of files and partitions plays no part.
    """
    scale = 1_000_000
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = copies.select(*df.columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias("_copy"))
    draw = F.pmod(F.xxhash64(F.lit(seed), *df.columns, "_copy"), F.lit(scale))
    return numbered.where(draw < round(fraction * scale)).select(*df.columns)
