"""Reading delivered text: ids, scores, years and genre lists.

The ids, scores, titles and genre lists below are made up for the tests,
dirty on purpose.
"""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions import (
    float32,
    float64,
    genre_pieces,
    int32,
    int64,
    on_half_star_scale,
    year_int,
    year_text,
)
from tests.helpers import text_frame


def _column(spark, values, expr):
    df = text_frame(spark, "s", [(v,) for v in values])
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_int32_accepts_sign_digits_and_blanks(spark):
    values = ["142", " 142", "0142", "00142", "+142", "-5", "142 ", None]
    assert _column(spark, values, int32) == [142, 142, 142, 142, 142, -5, 142, None]


def test_int32_rejects_everything_else(spark):
    values = ["1.0", "1.5", "1e3", "N/A", "movie", "tt0", "", "2147483648", "0x10", "1 2"]
    assert _column(spark, values, int32) == [None] * len(values)


def test_int64_reads_beyond_32_bits(spark):
    assert _column(spark, ["2147483648", " 7 ", "x"], int64) == [2147483648, 7, None]


def test_float32_reads_decimal_exponent_and_specials(spark):
    values = ["4", "4.0", " 4.0", "3.5 ", ".5", "5.", "1E1", "+3", "-1", "10"]
    assert _column(spark, values, float32) == [4.0, 4.0, 4.0, 3.5, 0.5, 5.0, 10.0, 3.0, -1.0, 10.0]
    specials = _column(spark, ["NaN", "nan", "Infinity", "inf", "-inf"], float32)
    assert math.isnan(specials[0]) and math.isnan(specials[1])
    assert specials[2:] == [math.inf, math.inf, -math.inf]


def test_float32_rejects_text_and_java_only_forms(spark):
    values = ["n/a", "?", "five", "4,5", "", "4f", "4d", "0x1p2", None]
    assert _column(spark, values, float32) == [None] * len(values)


def test_float32_keeps_single_precision(spark):
    assert _column(spark, ["3.7"], lambda c: float32(c).cast("double")) == [3.700000047683716]
    assert _column(spark, ["3.7"], float64) == [3.7]


def test_half_star_scale(spark):
    values = ["0.5", "4", "5.0", "0", "5.5", "3.7", "4.25", "-1", "NaN", None]
    got = _column(spark, values, lambda c: on_half_star_scale(float32(c)))
    assert got == [True, True, True, False, False, False, False, False, False, False]


def test_release_year_takes_first_parenthesised_four_digits(spark):
    titles = [
        "Quiet Harbor (1994)",
        "X (1984) (2001)",
        "X (2006-2007)",
        "X ( 2001 )",
        "X 1999",
        "X (12345) (1999)",
        "Trailing (2003)   ",
        "Signal, The",
        None,
    ]
    assert _column(spark, titles, year_int) == [1994, 1984, None, None, None, 1999, 2003, None, None]
    assert _column(spark, titles, year_text)[:3] == ["1994", "1984", ""]


def test_genre_pieces_are_kept_exactly(spark):
    values = ["Drama||War", "Drama|", "", " Action|drama|Drama|Drama", "(no genres listed)", None]
    assert _column(spark, values, genre_pieces) == [
        ["Drama", "", "War"],
        ["Drama", ""],
        [""],
        [" Action", "drama", "Drama", "Drama"],
        ["(no genres listed)"],
        None,
    ]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+- .e", min_size=0, max_size=8), min_size=1, max_size=20))
def test_int32_matches_a_plain_reading(spark, texts):
    def expected(text):
        stripped = text.strip(" ")
        body = stripped[1:] if stripped[:1] in "+-" else stripped
        if not body or not body.isdigit():
            return None
        value = int(stripped)
        return value if -(2**31) <= value < 2**31 else None

    assert _column(spark, texts, int32) == [expected(t) for t in texts]
