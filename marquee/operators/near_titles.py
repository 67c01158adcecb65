"""Catalogue titles that differ by a letter or two.

A title is cut into one segment more than changes are allowed. Changes can't touch all
of them, so any near-equal title holds at least one segment unchanged, moved by no more
places than there are changes. Titles of the same year meet only where they share such a
segment; the edit distance then decides. The last letters of a title are left out of its
segments: most titles end in their year, which all titles compared with them share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.parsing import reference_year_text, year_text

YEAR_LETTERS = len("(1994)")
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def compared_titles(movies_raw: DataFrame) -> DataFrame:
    """The different titles of each release year, in the form in which they are compared:
    without spaces around them, with single spaces inside and A to Z as small letters."""
    title = F.translate(F.trim(F.regexp_replace("title", " +", " ")), CAPITALS, SMALL)
    year = year_text("title")
    return movies_raw.select(year.alias("year"), title.alias("title")).where(F.col("year") != "").distinct()


def near_equal_titles(movies_raw: DataFrame, changes: int = 2) -> DataFrame:
    """Pairs of different titles of the same year that at most ``changes`` added, removed
    or replaced code points turn into one another, with the least number of them."""
    titles = compared_titles(movies_raw).withColumn("size", F.length("title"))
    parts = changes + 1
    # Segment k of a title with n letters before its last ones starts at floor(k * n / parts).
    start = lambda k, n: F.floor(k * (n - YEAR_LETTERS) / parts).cast("int")
    number = F.explode(F.sequence(F.lit(0), F.lit(changes))).alias("part")
    piece = lambda at, n: F.substring(F.col("title"), at + 1, start(F.col("part") + 1, n) - start(F.col("part"), n))
    held = titles.select("year", "title", "size", number).select(
        "year", "size", "part", piece(start(F.col("part"), F.col("size")), F.col("size")).alias("piece"), "title"
    )
    # The longer title of a pair looks for the segments of the shorter one.
    shorter = F.explode(F.sequence(F.greatest(F.lit(YEAR_LETTERS), F.col("size") - changes), F.col("size"))).alias("other")
    moved = F.explode(F.sequence(F.lit(-changes), F.lit(changes))).alias("moved")
    at = start(F.col("part"), F.col("other")) + F.col("moved")
    sought = (
        titles.select("year", "title", "size", shorter)
        .select("*", number)
        .select("*", moved)
        .where((at >= 0) & (at <= F.col("size")))
        .select("year", F.col("other").alias("size"), "part", piece(at, F.col("other")).alias("piece"), F.col("title").alias("longer"))
        .distinct()
    )
    # Both sides hold many rows for each title, so neither is ever sent whole to every task.
    pairs = held.hint("merge").join(sought, ["year", "size", "part", "piece"]).where(F.col("title") != F.col("longer"))
    return (
        pairs.select(F.least("title", "longer").alias("title"), F.greatest("title", "longer").alias("near_title"))
        .withColumn("changes", F.levenshtein("title", "near_title", changes))
        .where(F.col("changes") >= 0)
        .distinct()
    )


NEAR_EQUAL_TITLES_REFERENCE_SQL = f"""
WITH titles AS (
  SELECT DISTINCT {reference_year_text("title")} AS year,
         translate(trim(regexp_replace(title, ' +', ' ', 'g'), ' '), '{CAPITALS}', '{SMALL}') AS title
  FROM movies_raw
), letters AS (
  SELECT year, title, length(title) AS size FROM titles WHERE year <> ''
), pairs AS (
  SELECT one.title AS title, other.title AS near_title
  FROM letters AS one JOIN letters AS other ON one.year = other.year AND one.title < other.title
  WHERE abs(one.size - other.size) <= 2
)
SELECT title, near_title, CAST(levenshtein(title, near_title) AS INTEGER) AS changes
FROM pairs WHERE levenshtein(title, near_title) <= 2
"""
