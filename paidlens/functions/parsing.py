"""Column expressions that turn export text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation. A value that does not fit its type becomes NULL instead of
failing the job, except where a feed asks for a failure explicitly
(``require_whole_number``).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL_DIGITS = r"\A[0-9]+\z"
DAY = r"\A(-?[0-9]{4}|[+-][0-9]{5,6})-[0-9]{2}-[0-9]{2}\z"  # years after 9999 have a sign


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_all_digits(c: str | Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return col(c).rlike(ALL_DIGITS)


def digits_to_long(c: str | Column) -> Column:
    """An ID as long when the text is all digits, else NULL (also on overflow)."""
    c = col(c)
    return F.when(is_all_digits(c), c.try_cast("long"))


def whole_number(c: str | Column) -> Column:
    """A count as long when the text is a whole number, else NULL."""
    return digits_to_long(c)


def require_whole_number(c: str | Column, what: str) -> Column:
    """A count as long; a non-NULL value that is not a whole number fails the job."""
    c = col(c)
    return (F.when(c.isNull(), F.lit(None).cast("long"))
            .when(is_all_digits(c), c.try_cast("long"))
            .otherwise(F.raise_error(F.concat(F.lit(f"non-numeric {what}: "), c)).cast("long")))


def to_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """A decimal, NULL when the text is not a number (such as ' --')."""
    return col(c).try_cast(f"decimal({precision},{scale})")


def truncated_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """A number truncated toward zero to a whole value, kept as a decimal."""
    whole = col(c).try_cast("decimal(38,6)").cast("long")
    return whole.cast(f"decimal({precision},{scale})")


MICRO = Decimal("0.000001")


def micros_to_units(c: str | Column) -> Column:
    """Google cost in micros to currency units, exactly, as decimal(18,6)."""
    c = col(c)
    micros = F.when(is_all_digits(c), c.try_cast("decimal(20,0)"))
    return (micros * F.lit(MICRO)).cast("decimal(18,6)")


def units(c: str | Column) -> Column:
    """Cost already in currency units (Bing), as decimal(18,6)."""
    return to_decimal(c, 18, 6)


def parse_day(c: str | Column) -> Column:
    """A ``yyyy-MM-dd`` date, NULL when the text is not one.

    Checking the text's shape and casting it takes a fraction of the time that parsing by a date pattern does.
    """
    c = col(c)
    return F.when(c.rlike(DAY), c.try_cast("date"))


def after_first(c: str | Column, key: str) -> Column:
    """Text after the first occurrence of ``key`` (case-sensitive), else NULL."""
    c = col(c)
    pos = F.instr(c, key)
    return F.when(pos > 0, F.substr(c, pos + F.lit(len(key))))


def url_value(url: str | Column, key: str, cut_fragment: bool) -> Column:
    """The value of a URL parameter found by substring: text after the first
    ``key`` up to ``&`` (and up to ``#`` when ``cut_fragment``); NULL if absent.

    Deliberately not ``parse_url``: keys match as substrings and URLs with
    unfilled ``{placeholders}`` must still parse.
    """
    value = F.split_part(after_first(url, key), F.lit("&"), F.lit(1))
    if cut_fragment:
        value = F.split_part(value, F.lit("#"), F.lit(1))
    return value


PAIR_PATTERN = r"[0-9]*___[0-9]*"


def id_pair(c: str | Column) -> Column:
    """The first ``digits___digits`` run in the text (either side may be empty), else NULL."""
    return F.regexp_substr(col(c), F.lit(PAIR_PATTERN))


def pair_left(pair: Column) -> Column:
    return F.split_part(pair, F.lit("___"), F.lit(1))


def pair_right(pair: Column) -> Column:
    return F.split_part(pair, F.lit("___"), F.lit(2))
