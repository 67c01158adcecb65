"""Format-preserving pseudonyms for personal numbers and dates.

A Feistel network permutes the values of a format among themselves: a card number
becomes another number of as many digits, a date another date. The permutation
depends on a secret key only, so equal values stay equal in all documents and
nothing has to be stored or looked up. Everything is a DataFrame expression.
Whoever knows the key can undo the pseudonyms, so there is no default one.

Every row gives one row, repeated ones included. A null text stays null.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import read_table

ROUNDS = 8
KEY_SETTING = "spark.marquee.pseudonymKey"

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]++\.)++[A-Za-z]{2,}+"
DATE = r"(?<![\d-])(?:19|20)\d\d-\d\d-\d\d(?![\d-])"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
PHONE = r"(?<![\d+])\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,3}(?!\d)"
CARD = r"(?<![\d.-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\d-])"
PERSONAL = "|".join([EMAIL, DATE, ADDRESS, PHONE, CARD])

#: 1900-01-01 to 2099-12-31 has 73,049 days, which is 319 times 229.
FIRST_DAY, DAY_RANGE = "1900-01-01", (319, 229)


def bound(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), function), 1)


def permuted(value: Column, left_size: Column, right_size: Column, key: str) -> Column:
    """A keyed permutation of the whole numbers below left_size * right_size.

    Each round adds a keyed hash of one half to the other half, modulo its size,
    so the halves may differ in size and no value leaves the range.
    """
    halves = F.struct(
        F.floor(value / right_size).cast("long").alias("left"), F.pmod(value, right_size).cast("long").alias("right")
    )

    def mask(i: Column, half: Column, size: Column) -> Column:
        text = F.concat_ws("/", F.lit(key), i.cast("string"), left_size.cast("string"), half.cast("string"))
        return F.pmod(F.conv(F.substring(F.sha2(text, 256), 1, 14), 16, 10).cast("long"), size)

    def turn(state: Column, i: Column) -> Column:
        left = F.pmod(state["left"] + mask(i, state["right"], left_size), left_size).cast("long")
        other = lambda half: F.pmod(state["right"] + mask(-i, half, right_size), right_size).cast("long")
        return bound(left, lambda half: F.struct(half.alias("left"), other(half).alias("right")))

    rounds = F.sequence(F.lit(1), F.lit(ROUNDS // 2))
    return F.aggregate(rounds, halves, turn, lambda s: s["left"] * right_size + s["right"])


def permuted_digits(digits: Column, key: str) -> Column:
    """Another string of as many digits, at most 18 of them."""
    length = F.length(digits)
    half = F.floor(length / 2)
    power = lambda n: F.round(F.pow(F.lit(10.0), n)).cast("long")
    return F.lpad(permuted(digits.cast("long"), power(half), power(length - half), key).cast("string"), length, "0")


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of a payment card number."""

    def worth(digit: Column, i: Column) -> Column:
        doubled = digit * 2
        return F.when(i % 2 == 0, digit).otherwise(doubled - F.when(doubled > 9, 9).otherwise(0))

    from_last = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    return F.aggregate(F.transform(from_last, worth), F.lit(0), lambda total, n: total + n) % 10 == 0


def refilled(original: Column, digits: Column) -> Column:
    """``original`` with its digits replaced one by one by ``digits``."""
    gaps = F.split(original, "[0-9]", -1)
    fill = lambda new: F.transform(gaps, lambda gap, i: F.concat(gap, F.coalesce(F.get(new, i), F.lit(""))))
    return F.array_join(bound(F.split(digits, ""), fill), "")


def new_card(digits: Column, key: str) -> Column:
    """A card number of as many digits, again with a right check digit; ``digits``
    itself if its own is wrong."""
    complete = lambda body: F.element_at(
        F.filter(
            F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))), passes_luhn
        ),
        1,
    )
    body = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    return F.when(passes_luhn(digits), bound(body, complete)).otherwise(digits)


def new_day(value: Column, key: str) -> Column:
    """Another date from 1900 to 2099; ``value`` itself if there is no such day."""
    first = F.lit(FIRST_DAY).cast("date")
    day = F.date_diff(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date"), first).cast("long")
    moved = permuted(day, *[F.lit(n).cast("long") for n in DAY_RANGE], key)
    return F.coalesce(F.date_format(F.date_add(first, moved.cast("int")), "yyyy-MM-dd"), value)


def new_address(value: Column, key: str) -> Column:
    """Another IPv4 address; ``value`` itself if a part exceeds 255."""
    half = F.lit(65536).cast("long")
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda n, o: n * 256 + o)
    dotted = lambda n: F.concat_ws(".", *[F.shiftright(n, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)])
    return F.when(F.forall(octets, lambda o: o <= 255), bound(permuted(number, half, half, key), dotted)).otherwise(value)


def new_email(value: Column, key: str) -> Column:
    """The same domain with another name."""
    name = F.lower(F.substring_index(value, "@", 1))
    digest = F.substring(F.sha2(F.concat(F.lit(key + "/"), name), 256), 1, 12)
    return F.concat(F.lit("user"), digest, F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that PERSONAL found; the value itself if it isn't
    valid: a card number with a wrong check digit, a day or address that can't be."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    refill = lambda change: bound(digits, lambda d: refilled(value, change(d)))
    return (
        F.when(value.contains("@"), new_email(value, key + "/name"))
        .when(value.rlike(f"^{DATE}$"), new_day(value, key + "/date"))
        .when(value.rlike(f"^{ADDRESS}$"), new_address(value, key + "/address"))
        .when(value.startswith("+"), refill(lambda d: permuted_digits(d, key + "/phone")))
        .otherwise(refill(lambda d: new_card(d, key + "/card")))
    )


def pseudonymised(text: Column, key: str) -> Column:
    """A struct of the text with pseudonyms in place of personal values, and
    replaced, how many values changed. Null stays null; all other text is kept."""
    around = F.split(text, PERSONAL, -1)

    def put(pairs: Column) -> Column:
        new = F.transform(around, lambda gap, i: F.concat(gap, F.coalesce(F.get(pairs, i)["new"], F.lit(""))))
        changed = F.size(F.filter(pairs, lambda p: p["old"] != p["new"]))
        return F.struct(F.array_join(new, "").alias("text"), changed.alias("replaced"))

    found = F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))
    pairs = F.transform(found, lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new")))
    untouched = F.struct(text.alias("text"), F.lit(0).alias("replaced"))
    return F.when(text.rlike(PERSONAL), bound(pairs, put)).otherwise(untouched)


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses under pseudonyms.

    The key is the session's setting ``spark.marquee.pseudonymKey``. Without it, each
    call draws a random key that is kept nowhere: equal values are then linked within
    the result, but not with other results.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.col("text").cast("string").alias("text"))
    return docs.select("doc_id", pseudonymised(F.col("text"), key).alias("found")).select("doc_id", "found.*")
