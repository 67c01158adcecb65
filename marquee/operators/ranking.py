"""Per-group ranking and ordered listings.

Every "best film of each group" report is the same operator: number the rows
of each group by a ranking order and keep the first ``n``. The filter sits
directly on the ``row_number`` column, so Spark plans a partial
``WindowGroupLimit`` before the shuffle: each task forwards at most ``n`` rows
per group, and a group holding a large share of all rows never lands whole in
one task.

Orders are made total by ending them with tie-breakers (film id, then name),
so the SQL form and the DataFrame form of a report pick the same winner and a
rerun returns the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK = "rank"


RATING_TIES = ("movie_id", "movie_name")


def by_rating(
    avg: str = "rating_avg",
    count: str | None = "rating_count",
    tie_breakers: Sequence[str] = RATING_TIES,
) -> list[Column]:
    """Best first: highest mean (NaN above every number, NULL below all), then
    the highest count when ``count`` is given, then ``tie_breakers`` ascending."""
    falling = [c for c in (avg, count) if c]
    return [F.col(c).desc_nulls_last() for c in falling] + [F.col(c).asc_nulls_last() for c in tie_breakers]


def rating_place_sql() -> str:
    """A SQL struct that is smallest for the row that comes first under the default
    order of :func:`by_rating`. Structs compare NULL as smallest and NaN as largest,
    hence the flags before the values."""
    falling = ["rating_avg IS NULL, NOT isnan(rating_avg), -rating_avg", "rating_count IS NULL, -rating_count"]
    return f"struct({', '.join(falling + [f'{c} IS NULL, {c}' for c in RATING_TIES])})"


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """The first ``n`` rows of each group under ``order``.

    With ``rank_col`` the position (1..n) is kept as an int column of that
    name; otherwise it is dropped.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(RANK, F.row_number().over(window)).where(F.col(RANK) <= n)
    if rank_col is None:
        return ranked.drop(RANK)
    return ranked.withColumnRenamed(RANK, rank_col) if rank_col != RANK else ranked


def ordered_head(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order``, in that order.

    Spark plans this as a top-k (``TakeOrderedAndProject``): every task keeps
    only its own best ``k`` rows, so no full sort or shuffle of the input runs.
    """
    return df.orderBy(*order).limit(k)


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` with the 1-based position of every row under a total ``order``.

    No task ever holds all rows: the rows are range-partitioned and sorted,
    each row gets an id whose high bits are its partition and low bits its
    place in that partition, the sorted rows are checkpointed so both uses
    below see the same partitioning, each partition's first position is the
    number of rows in the partitions before it (one row per partition,
    broadcast), and a row's position is that offset plus its place.
    """
    local_bits = 33
    numbered = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_row_id"), local_bits)
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    located = numbered.join(F.broadcast(offsets), part == F.col("_part"))
    place = F.col("_row_id").bitwiseAND(F.lit((1 << local_bits) - 1))
    return located.withColumn(name, F.col("_offset") + place + 1).drop("_row_id", "_part", "_offset")
