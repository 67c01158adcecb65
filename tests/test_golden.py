"""A hand-sized catalogue and ratings file, read as CSV, with every report's
expected rows written out, row order included."""

from __future__ import annotations

import os

import pytest

from marquee.operators.silver import typed_silver, untyped_silver
from marquee.plans import jobs, reports
from marquee.sources.landed import read_movies, read_ratings
from tests.helpers import collect

# Made-up films for the test. Titles cover a quoted title with a comma and
# doubled quotes, two parenthesised years, a year range, no year, NULL and
# placeholder genres and a repeated genre.
MOVIES_CSV = """movieId,title,genres
1,Amber Road (1995),Action|Romance
2,"Bright Hour, The (1995)",Action
3,Cold Signal (1995),Drama
4,Dry Season,Romance
5,Echo (1984) (2001),Action|Drama
6,Far Shore (2006-2007),(no genres listed)
7,"Say ""Go"", Ida (2001)",Romance
8,Glass Field (2001),Romance
9,Hollow Key (2001),Action
10,Iron Lake (2010),
11,Juniper (2010),Drama|Drama
"""

# Made-up ratings: an unrated film (9), a film absent from the catalogue (99),
# empty scores, and ties on mean and count.
RATINGS_CSV = """userId,movieId,rating,timestamp
1,2,4.5,100
1,1,4.0,101
2,1,5.0,102
1,3,5.0,103
1,4,5.0,104
2,4,5.0,105
1,5,3.0,106
2,5,,107
1,6,2.0,108
1,7,4.0,109
1,8,4.0,110
1,10,5.0,111
1,11,,112
1,99,5.0,113
3,2,4.5,114
4,2,4.5,115
"""


@pytest.fixture()
def golden(spark, scratch):
    movies_path = os.path.join(scratch, "movies.csv")
    ratings_path = os.path.join(scratch, "ratings.csv")
    with open(movies_path, "w", encoding="utf-8") as f:
        f.write(MOVIES_CSV)
    with open(ratings_path, "w", encoding="utf-8") as f:
        f.write(RATINGS_CSV)
    return read_movies(spark, movies_path), read_ratings(spark, ratings_path), movies_path, ratings_path


def _ids(df, names):
    """Map report rows back to film ids through their names."""
    by_name = {
        "Amber Road (1995)": 1, "Bright Hour, The (1995)": 2, "Cold Signal (1995)": 3,
        "Dry Season": 4, "Echo (1984) (2001)": 5, "Far Shore (2006-2007)": 6,
        'Say "Go", Ida (2001)': 7, "Glass Field (2001)": 8, "Juniper (2010)": 11,
    }
    return [(r[names[0]], by_name[r["movie_name"]]) for r in df.collect()]


def test_csv_quotes_survive(golden):
    movies, _, _, _ = golden
    titles = {r["movieId"]: r["title"] for r in movies.collect()}
    assert titles["7"] == 'Say "Go", Ida (2001)'
    assert titles["2"] == "Bright Hour, The (1995)"


def test_typed_silver(golden):
    movies, ratings, _, _ = golden
    rows = sorted(
        (r["movie_id"], r["year"], r["genre"], r["rating_count"], r["rating_avg"])
        for r in typed_silver(movies, ratings).collect()
    )
    assert rows == sorted([
        (1, 1995, "Action", 2, 4.5), (1, 1995, "Romance", 2, 4.5),
        (2, 1995, "Action", 3, 4.5),
        (3, 1995, "Drama", 1, 5.0),
        (4, None, "Romance", 2, 5.0),
        (5, 1984, "Action", 1, 3.0), (5, 1984, "Drama", 1, 3.0),
        (6, None, "(no genres listed)", 1, 2.0),
        (7, 2001, "Romance", 1, 4.0),
        (8, 2001, "Romance", 1, 4.0),
        (11, 2010, "Drama", 0, None), (11, 2010, "Drama", 0, None),
    ], key=lambda r: tuple((x is None, x) for x in r))


def test_best_reports_in_both_forms(spark, golden):
    movies, ratings, _, _ = golden
    silver = typed_silver(movies, ratings)
    silver.createOrReplaceTempView("golden_curated")
    expected = {
        "best_by_year": [(2010, 11), (2001, 7), (1995, 3), (1984, 5)],
        "best_by_genre": [("(no genres listed)", 6), ("Action", 2), ("Drama", 3), ("Romance", 4)],
        "best_action_by_year": [(1995, 2), (1984, 5)],
        "best_romance_by_year": [(2001, 7), (1995, 1)],
    }
    for name, rows in expected.items():
        group = "genre" if name == "best_by_genre" else "year"
        assert _ids(getattr(reports, name)(silver), [group]) == rows, name
        assert _ids(getattr(reports, f"{name}_sql")(spark, "golden_curated"), [group]) == rows, name


def test_untyped_reports(golden):
    movies, ratings, _, _ = golden
    silver = untyped_silver(movies, ratings)
    top_rated = {
        "top_rated_by_year": {("", 4), ("1984", 5), ("1995", 3), ("2001", 7), ("2010", 11)},
        "top_rated_by_genre": {("(no genres listed)", 6), ("Action", 1), ("Drama", 3), ("Romance", 4)},
        "top_rated_action_by_year": {("1984", 5), ("1995", 1)},
        "top_rated_romance_by_year": {("", 4), ("1995", 1), ("2001", 7)},
    }
    for name, rows in top_rated.items():
        group = "genre" if name.endswith("by_genre") else "year"
        assert set(_ids(getattr(reports, name)(silver), [group])) == rows, name
    listings = {
        "listing_by_year": [4, 6, 5, 5, 3, 1, 1, 2, 7, 8],
        "listing_by_genre": [6, 1, 2, 5, 3, 5, 11, 11, 4, 1],
        "listing_action_by_year": [5, 1, 2],
        "listing_romance_by_year": [4, 1, 7, 8],
    }
    for name, ids in listings.items():
        group = "genre" if name.endswith("by_genre") else "year"
        assert [i for _, i in _ids(getattr(reports, name)(silver), [group])] == ids, name


def test_untyped_listing_sql_form(spark, golden):
    movies, ratings, _, _ = golden
    untyped_silver(movies, ratings).createOrReplaceTempView("golden_curated_text")
    df = jobs.listing_sql(spark, "golden_curated_text", "year")
    assert [i for _, i in _ids(df, ["year"])] == [4, 6, 5, 5, 3, 1, 1, 2, 7, 8]


def test_typed_etl_job_stores_and_reports(spark, golden, scratch):
    _, _, movies_path, ratings_path = golden
    out = os.path.join(scratch, "job")
    result = jobs.typed_etl_job(spark, movies_path, ratings_path, out, view="golden_job_view")
    assert result.silver.count() == 12
    assert _ids(result.reports["best_by_year_sql"], ["year"]) == [(2010, 11), (2001, 7), (1995, 3), (1984, 5)]
    assert collect(result.reports["best_by_genre"]) == collect(result.reports["best_by_genre_sql"])
    # A rerun replaces the stored copy instead of adding to it.
    again = jobs.typed_etl_job(spark, movies_path, ratings_path, out, view="golden_job_view")
    assert again.silver.count() == 12
