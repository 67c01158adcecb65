"""Lenient readers for columns delivered as text.

Every raw column arrives as a string. These helpers turn the text into typed
values with the rules the curated tables rely on: surrounding whitespace is
ignored and anything that does not read becomes NULL instead of failing the
job. They are plain Column expressions, so they stay inside Spark's generated
code and are usable from both the DataFrame API and SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or exponent-form number, or one of the IEEE special spellings
# (nan, inf, infinity, any case, optionally signed), with optional whitespace
# around it. Spark's float cast alone would also accept Java-only forms such
# as "4f", "4d" or hexadecimal "0x1p2", which are not numbers in the delivery.
FLOAT_TEXT_PATTERN = (
    r"(?i)^\s*[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)\s*$"
)

# The half-star rating scale: 0.5, 1.0, ..., 5.0.
HALF_STAR_SCALE = [k / 2 for k in range(1, 11)]

# First "(" directly followed by exactly four ASCII digits and ")".
YEAR_PATTERN = r"[(]([0-9]{4})[)]"

# Genre lists are separated by a literal pipe.
GENRE_SEPARATOR = r"[|]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int32(c: str | Column) -> Column:
    """Text as a 32-bit integer: optional sign and decimal digits, whitespace
    around it ignored, leading zeros allowed; anything else or overflow is NULL."""
    return _col(c).try_cast("int")


def int64(c: str | Column) -> Column:
    """Text as a 64-bit integer, with the same rules as :func:`int32`."""
    return _col(c).try_cast("bigint")


def float32(c: str | Column) -> Column:
    """Text as a 32-bit float (decimal or exponent form, NaN and Infinity
    spellings included); other text is NULL."""
    c = _col(c)
    return F.when(c.rlike(FLOAT_TEXT_PATTERN), c.try_cast("float"))


def float64(c: str | Column) -> Column:
    """Text as a 64-bit float, with the same rules as :func:`float32`."""
    c = _col(c)
    return F.when(c.rlike(FLOAT_TEXT_PATTERN), c.try_cast("double"))


def on_half_star_scale(value: str | Column) -> Column:
    """True when a numeric value is one of 0.5, 1.0, ..., 5.0; false otherwise,
    including for NULL and NaN."""
    return F.coalesce(_col(value).isin(HALF_STAR_SCALE), F.lit(False))


def year_text(title: str | Column) -> Column:
    """The four digits of the first "(YYYY)" in a title, or '' when there is none."""
    return F.regexp_extract(_col(title), YEAR_PATTERN, 1)


def year_int(title: str | Column) -> Column:
    """The release year of a title as an integer, NULL when it has none."""
    return F.nullif(year_text(title), F.lit("")).cast("int")


def genre_pieces(genres: str | Column) -> Column:
    """The genre list split at every pipe. Pieces are kept exactly: empty,
    padded and repeated pieces stay; NULL input gives a NULL array."""
    return F.split(_col(genres), GENRE_SEPARATOR, -1)


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def float32_sql(column: str) -> str:
    """Spark SQL form of :func:`float32` for use in SQL text."""
    return (
        f"CASE WHEN {column} RLIKE {_sql_literal(FLOAT_TEXT_PATTERN)} "
        f"THEN TRY_CAST({column} AS FLOAT) END"
    )


def float64_sql(column: str) -> str:
    """Spark SQL form of :func:`float64` for use in SQL text."""
    return (
        f"CASE WHEN {column} RLIKE {_sql_literal(FLOAT_TEXT_PATTERN)} "
        f"THEN TRY_CAST({column} AS DOUBLE) END"
    )


def int32_sql(column: str) -> str:
    """Spark SQL form of :func:`int32`."""
    return f"TRY_CAST({column} AS INT)"


def year_int_sql(column: str) -> str:
    """Spark SQL form of :func:`year_int`."""
    return (
        f"CAST(NULLIF(regexp_extract({column}, {_sql_literal(YEAR_PATTERN)}, 1), '') AS INT)"
    )


def genre_pieces_sql(column: str) -> str:
    """Spark SQL form of :func:`genre_pieces`."""
    return f"split({column}, {_sql_literal(GENRE_SEPARATOR)}, -1)"


# ---------------------------------------------------------------------------
# The same reading rules as DuckDB SQL fragments. Reference statements built
# from these restate a query's result independently of Spark, for tests.
# ---------------------------------------------------------------------------

_REFERENCE_INT = "CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({c}) AS {t}) END"
_REFERENCE_FLOAT = (
    "CASE WHEN regexp_full_match({c}, "
    "'(?i)\\s*[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)\\s*') "
    "THEN TRY_CAST(trim({c}) AS {t}) END"
)


def reference_int32(c: str) -> str:
    """DuckDB form of :func:`int32`."""
    return _REFERENCE_INT.format(c=c, t="INTEGER")


def reference_int64(c: str) -> str:
    """DuckDB form of :func:`int64`."""
    return _REFERENCE_INT.format(c=c, t="BIGINT")


def reference_float32(c: str) -> str:
    """DuckDB form of :func:`float32`."""
    return _REFERENCE_FLOAT.format(c=c, t="FLOAT")


def reference_float64(c: str) -> str:
    """DuckDB form of :func:`float64`."""
    return _REFERENCE_FLOAT.format(c=c, t="DOUBLE")


def reference_year_text(c: str) -> str:
    """DuckDB form of :func:`year_text`."""
    return f"coalesce(regexp_extract({c}, '[(]([0-9]{{4}})[)]', 1), '')"


def reference_year_int(c: str) -> str:
    """DuckDB form of :func:`year_int`."""
    return f"TRY_CAST(NULLIF(regexp_extract({c}, '[(]([0-9]{{4}})[)]', 1), '') AS INTEGER)"


def reference_on_half_star_scale(c: str) -> str:
    """DuckDB form of :func:`on_half_star_scale`."""
    return f"coalesce({c} IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0), false)"
