"""Column rules shared by the catalog analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from librarium.functions.text import known

UNKNOWN_AUTHOR = "UNKNOWN"
UNKNOWN_YEAR = "Unknown"
UNCATEGORIZED = "Uncategorized"


def book_type() -> Column:
    """1 for an ebook, 0 for a physical book or an unknown format."""
    return F.when(F.col("isEbook"), F.lit(1)).otherwise(F.lit(0)).cast(T.IntegerType())


def first_author() -> Column:
    """First listed author, or NULL for an empty list."""
    return F.get(F.col("book_authors"), 0)


def first_known_author() -> Column:
    """First listed author when it is known, else NULL."""
    a = first_author()
    return F.when(known(a), a)


def first_category() -> Column:
    """First listed category; ``Uncategorized`` for an empty list or a NULL first element."""
    return F.coalesce(F.get(F.col("categories"), 0), F.lit(UNCATEGORIZED))


def pages_or_zero() -> Column:
    """Page count with NULL read as 0, as an exact decimal for averaging."""
    return F.coalesce(F.col("pageCount"), F.lit(0)).cast(T.DecimalType(10, 0))


def calendar_year(col: Column | str = "year") -> Column:
    """Leading four digits of the published-date text, or NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike("^[0-9]{4}"), F.substring(c, 1, 4))


def exact_avg(col: Column, scale: int, precision: int) -> Column:
    """Exact mean of a decimal column, rounded half up to ``scale`` places.

    Spark's decimal ``avg`` keeps four extra places and rounds half up, so
    the mean of ``decimal(p, s)`` is already ``decimal(p + 4, s + 4)``; the
    final cast only fixes the declared type.
    """
    return F.avg(col).cast(T.DecimalType(precision, scale))
