"""The typed curated table and its best-per-year report on random dirty rows,
against a plain Python implementation of the same rules."""

from __future__ import annotations

import math
import re
import struct

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee.operators.silver import typed_silver
from marquee.plans import reports
from tests.helpers import movies_frame, ratings_frame

# Made-up id spellings, titles, genre lists and scores, dirty on purpose.
IDS = ["1", "2", "3", " 2", "02", "003", "x", "1e3", "", None]
TITLES = ["A (1999)", "B (1984) (2001)", "C (2006-2007)", "D ( 2001 )", "E", 'F "G", H (2010)', "I (12345) (1990)"]
GENRES = ["Drama", "Drama|Comedy", "Drama||War", "Action|", " Action", "drama|Drama|Drama", "(no genres listed)", "", None]
SCORES = ["4", "4.0", " 3.5", "5 ", "3.7", "4.25", "0", "10", "n/a", "4,5", "NaN", "1e0", "4f", "", None]

movie_rows = st.lists(st.tuples(st.sampled_from(IDS[:-1]), st.sampled_from(TITLES), st.sampled_from(GENRES)), max_size=8)
rating_rows = st.lists(
    st.tuples(st.sampled_from(["7", "8"]), st.sampled_from(IDS), st.sampled_from(SCORES), st.just("1")),
    max_size=25,
)


def read_int(text):
    if text is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", text):
        return None
    value = int(text.strip())
    return value if -(2**31) <= value < 2**31 else None


def read_float32(text):
    if text is None:
        return None
    t = text.strip()
    if re.fullmatch(r"(?i)[+-]?(nan|inf|infinity)", t):
        return float(t.replace("infinity", "inf").replace("Infinity", "inf"))
    if not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return struct.unpack("f", struct.pack("f", float(t)))[0]


def expected_silver(movies, ratings):
    figures = {}
    for _, movie_id, score, _ in ratings:
        key = read_int(movie_id)
        count, total = figures.get(key, (0, 0.0))
        value = read_float32(score)
        if value is not None:
            count, total = count + 1, total + value
        figures[key] = (count, total)
    rows = []
    for movie_id, title, genres in movies:
        key = read_int(movie_id)
        if key is None or key not in figures or genres is None:
            continue
        count, total = figures[key]
        found = re.search(r"[(]([0-9]{4})[)]", title)
        year = int(found.group(1)) if found else None
        for genre in genres.split("|"):
            rows.append((key, title, year, genre, count, total / count if count else None))
    return rows


def _canonical(rows):
    def value(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, 9)
        return v

    return sorted((tuple(value(v) for v in row) for row in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(movies=movie_rows, ratings=rating_rows)
def test_typed_silver_matches_brute_force(spark, movies, ratings):
    silver = typed_silver(movies_frame(spark, movies), ratings_frame(spark, ratings))
    got = [tuple(r) for r in silver.collect()]
    expected = expected_silver(movies, ratings)
    assert _canonical(got) == _canonical(expected)

    best = {r["year"]: (r["rating_avg"], r["rating_count"]) for r in reports.best_by_year(silver).collect()}
    by_year = {}
    for movie_id, title, year, _, count, avg in expected:
        if year is None:
            continue
        rank = (avg is not None, math.isnan(avg) if avg is not None else False, avg if avg is not None else 0.0, count)
        if year not in by_year or rank > by_year[year][0]:
            by_year[year] = (rank, (avg, count))
    assert set(best) == set(by_year)
    for year, (_, (avg, count)) in by_year.items():
        got_avg, got_count = best[year]
        assert got_count == count
        assert (got_avg is None and avg is None) or (
            got_avg is not None and avg is not None
            and ((math.isnan(got_avg) and math.isnan(avg)) or abs(got_avg - avg) < 1e-9)
        )
