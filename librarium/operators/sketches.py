"""Approximate author statistics with mergeable sketches.

Sketches are built per partition and merged, so a single pass with bounded
memory per task answers the question whatever the number of distinct
authors; no shuffle of all distinct values is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from librarium.functions.catalog import first_known_author
from librarium.functions.text import known

# HyperLogLog with 2^14 registers: relative standard error about 0.8%.
HLL_LG_K = 14


def approx_distinct_authors(catalog: DataFrame) -> DataFrame:
    """Estimated number of distinct known authors, in any list position (0 for none)."""
    authors = catalog.select(F.explode("book_authors").alias("author")).where(known("author"))
    sketch = authors.agg(F.hll_sketch_agg("author", HLL_LG_K).alias("sketch"))
    return sketch.select(F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast(T.DoubleType())
                         .alias("distinct_authors"))


def approx_top_first_authors(catalog: DataFrame, min_share: float = 0.005, floor_share: float = 0.004,
                             max_tracked: int = 100_000) -> DataFrame:
    """First-listed known authors holding at least about ``min_share`` of all books.

    Pass one builds a frequent-items sketch of first authors; every author
    above the sketch's error bound is among its candidates. Pass two counts
    the candidates exactly -- they are at most ``1 / floor_share`` authors,
    a proven bound, so they are broadcast -- and keeps those at or above the
    midpoint of ``floor_share`` and ``min_share``. Every author at
    ``min_share`` is listed, none below ``floor_share`` is, and counts are
    exact.
    """
    first = catalog.select(first_known_author().alias("author"))
    n_books = catalog.agg(F.count(F.lit(1)).cast(T.DoubleType()).alias("n")).scalar()
    k = int(1 / floor_share) + 1
    top = first.where(F.col("author").isNotNull()).agg(
        F.expr(f"approx_top_k(author, {k}, {max_tracked})").alias("top"))
    candidates = top.select(F.explode("top").alias("c")).select(F.col("c")["item"].alias("author"))
    counts = (first.join(F.broadcast(candidates), "author")
                   .groupBy("author").agg(F.count(F.lit(1)).cast(T.DoubleType()).alias("approx_count")))
    cut = (min_share + floor_share) / 2
    return counts.where(F.col("approx_count") >= F.lit(cut) * n_books)
