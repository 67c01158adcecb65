"""Column expressions for reading delivered text: lenient casts, release
years and genre lists."""

from marquee.functions.parsing import (
    FLOAT_TEXT_PATTERN,
    HALF_STAR_SCALE,
    YEAR_PATTERN,
    float32,
    float64,
    genre_pieces,
    int32,
    int64,
    on_half_star_scale,
    year_int,
    year_text,
)

__all__ = [
    "FLOAT_TEXT_PATTERN",
    "HALF_STAR_SCALE",
    "YEAR_PATTERN",
    "float32",
    "float64",
    "genre_pieces",
    "int32",
    "int64",
    "on_half_star_scale",
    "year_int",
    "year_text",
]
