"""Reports against rows worked out by hand."""

from __future__ import annotations

import os

from marquee.operators.silver import typed_silver
from marquee.plans import reports, runs
from marquee.streaming.ratings import read_ratings_stream
from tests.helpers import collect, movies_frame, ratings_frame


def test_weighted_mean_counts_each_film_once_and_ignores_nan(spark):
    movies = movies_frame(spark, [("1", "A (2000)", "Drama"), ("1", "A again (2000)", "Drama"),
                                  ("2", "B (2000)", "Drama"), ("3", "C (2001)", "Drama")])
    # The score NaN is made up for this test.
    ratings = ratings_frame(spark, [("1", "1", "5.0", "1"), ("2", "2", "1.0", "1"), ("3", "3", "NaN", "1")])
    rows = collect(reports.best_by_year_weighted(typed_silver(movies, ratings), min_votes=10.0))
    # C = (5 + 1) / 2 = 3
    assert rows == [(2001, "C (2001)", 3.0, rows[0][3], 1), (2000, "A (2000)", (5 + 30) / 11, 5.0, 1)]


def test_csv_delivery_gives_the_same_report(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    for name in ("movies_raw", "ratings_raw"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.option("header", True).option("escape", '"').csv(f"{scratch}/{name}.csv")
    assert collect(runs.best_by_year(spark, scratch)) == collect(runs.best_by_year(spark, tables))


def test_csv_stream_binds_columns_by_header(spark, scratch):
    ratings = ratings_frame(spark, [("1", "7", "4.5", "10")]).select("rating", "timestamp", "movieId", "userId")
    ratings.write.option("header", True).csv(f"{scratch}/in")
    stream = read_ratings_stream(spark, f"{scratch}/in", "csv").writeStream.format("memory").queryName("by_header")
    stream.option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert collect(spark.table("by_header")) == [("1", "7", "4.5", "10")]
