"""Column expressions for decoded cells, numbers, dates and money.

Decoded cells are text. Everything here stays inside Spark's built-in
expressions (no Python per row) and never raises under ANSI mode: bad input
gives NULL through ``try_cast`` / ``try_to_date`` / ``get``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"
QTY = "decimal(14,4)"
RATE = "decimal(10,5)"

# Matching tolerance: a billed amount agrees with the re-priced one when they
# differ by at most one cent.
TOLERANCE = "0.01"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cell(i: int | Column, cells: str = "cells") -> Column:
    """Zero-based cell ``i`` of a sheet row; NULL when the row is shorter."""
    return F.get(F.col(cells), i if isinstance(i, Column) else F.lit(i))


def last_cell(offset: int = 1, cells: str = "cells") -> Column:
    """Cell ``offset`` places from the right (1 is the last cell)."""
    return F.get(F.col(cells), F.size(F.col(cells)) - offset)


def number(c: Column | str, dtype: str = MONEY) -> Column:
    """Trimmed text read as a decimal; NULL when it is not a number."""
    return F.trim(col(c)).try_cast(dtype)


def integer(c: Column | str, dtype: str = "int") -> Column:
    """Trimmed text read as an integer; NULL when it is not one."""
    return F.trim(col(c)).try_cast(dtype)


def date_any(c: Column | str, *formats: str) -> Column:
    """Text read as a date with the first format that fits, else NULL."""
    c = col(c)
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def is_blank(c: Column | str) -> Column:
    c = col(c)
    return c.isNull() | (F.trim(c) == "")


def first_digits(c: Column | str) -> Column:
    """The first run of digits as a bigint; NULL when there is none."""
    return F.regexp_extract(col(c), r"(\d+)", 1).try_cast("bigint")


def digits_and_points(c: Column | str) -> Column:
    """Text with every character other than a digit or '.' removed."""
    return F.regexp_replace(col(c), r"[^0-9.]", "")


def money(c: Column) -> Column:
    """Round half-up to cents and keep the money type."""
    return F.round(c, 2).cast(MONEY)


def agrees(billed: Column, expected: Column) -> Column:
    """Billed and expected agree within the tolerance; NULL counts as not."""
    return F.coalesce(F.abs(billed - expected) <= F.lit(TOLERANCE).cast(MONEY), F.lit(False))


def disagrees(billed: Column, expected: Column) -> Column:
    """Billed and expected differ by more than the tolerance; NULL counts as not."""
    return F.coalesce(F.abs(billed - expected) > F.lit(TOLERANCE).cast(MONEY), F.lit(False))


def reasons(*pairs: tuple[Column, str]) -> Column:
    """Join the labels whose condition holds with ', ' in the given order."""
    return F.concat_ws(", ", *[F.when(cond, F.lit(label)) for cond, label in pairs])


def utc_date(ts: Column, spark) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    return F.to_date(F.to_utc_timestamp(ts, zone))
