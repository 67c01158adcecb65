"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task, so a film receiving a
third of all ratings would make one task do a third of the work. Adaptive
execution can split such a partition only when both join inputs are plain
shuffles; a lookup side that is itself an aggregate (a distinct id list, say)
rules that out. Salting splits the hot key in every plan: each row of the big
side gets one of ``buckets`` salts, and every lookup row is copied once per
salt, so a key's rows are spread over ``buckets`` tasks while each still
finds its lookup row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def salted_lookup(
    big: DataFrame, lookup: DataFrame, key: str, how: str = "left", buckets: int = 16, seed: int = 7
) -> DataFrame:
    """Join ``big`` with ``lookup`` (at most one row per ``key``) on ``key``.

    The salt of a row of ``big`` is drawn from a seeded random number rather
    than from the row's content, so even identical repeated rows are spread.
    Over the same input files the draw repeats exactly, so a recomputed task
    gets the same salts. ``lookup`` grows ``buckets`` times, which is small
    next to ``big``.
    """
    salted_big = big.withColumn(SALT, F.floor(F.rand(seed) * buckets).cast("int"))
    copies = F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias(SALT)
    salted_lookup_rows = lookup.select("*", copies)
    return salted_big.join(salted_lookup_rows, [key, SALT], how).drop(SALT)
