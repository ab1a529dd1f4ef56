"""Canned analyses of the catalog.

Each function takes the catalog DataFrame (27 columns) and returns a lazy
DataFrame. They are partial/final aggregations, top-k (``orderBy().limit()``
plans as ``TakeOrderedAndProject``, no global sort) and uncorrelated scalar
subqueries (one-row aggregates), so every one of them is one or two scans of
the catalog with at most one shuffle on a small key.

Several analyses group on the published-date *text* (``year``), where
'2010' and '2010-05' differ; the ``*_by_calendar_year`` variants first apply
:func:`with_calendar_year`.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from librarium.functions.catalog import (
    UNKNOWN_AUTHOR,
    UNKNOWN_YEAR,
    book_type,
    calendar_year,
    exact_avg,
    first_author,
    first_category,
    first_known_author,
    pages_or_zero,
)
from librarium.functions.text import fold, known



def distinct_titles(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct (title, cols) rows where titles equal after folding are one.

    The title shown is the group's smallest spelling in binary order; NULL
    titles form their own group.
    """
    return (df.groupBy(fold("book_title").alias("_title_key"), *cols)
              .agg(F.min("book_title").alias("book_title"))
              .select("book_title", *cols))


def _folded_groups(df: DataFrame, col: str, *aggs) -> DataFrame:
    """Group on the folded text of ``col``; show its smallest spelling."""
    return (df.groupBy(fold(col).alias("_key"))
              .agg(F.min(col).alias(col), *aggs)
              .drop("_key"))


# --- formats -------------------------------------------------------------------

def format_counts(catalog: DataFrame) -> DataFrame:
    """Books per format: 1 is ebook, 0 is physical or unknown."""
    return catalog.groupBy(book_type().alias("book_type")).agg(F.count(F.lit(1)).alias("count"))


def avg_pages_by_format(catalog: DataFrame) -> DataFrame:
    """Mean page count per format, missing page counts read as 0."""
    return (catalog.groupBy(book_type().alias("book_type"))
                   .agg(exact_avg(pages_or_zero(), 4, 14).alias("avg_page_count")))


def avg_price_by_format(catalog: DataFrame) -> DataFrame:
    """Mean retail price of ebooks and of other books, always one row."""
    priced = catalog.where(F.col("amount_retailPrice").isNotNull())
    is_ebook = F.coalesce(F.col("isEbook"), F.lit(False))
    return priced.agg(
        exact_avg(F.when(is_ebook, F.col("amount_retailPrice")), 6, 14).alias("avg_ebook_price"),
        exact_avg(F.when(~is_ebook, F.col("amount_retailPrice")), 6, 14).alias("avg_physical_price"),
    )


def category_format_pages(catalog: DataFrame) -> DataFrame:
    """Books and mean page count per first category and format."""
    return (catalog.groupBy(first_category().alias("category"), book_type().alias("book_type"))
                   .agg(F.count(F.lit(1)).alias("book_count"),
                        exact_avg(pages_or_zero(), 4, 14).alias("avg_page_count")))


def avg_pages_by_category(catalog: DataFrame) -> DataFrame:
    """Mean page count per first category, missing page counts read as 0."""
    return (catalog.groupBy(first_category().alias("category"))
                   .agg(exact_avg(pages_or_zero(), 4, 14).alias("avg_page_count")))


# --- prices --------------------------------------------------------------------

def most_expensive(catalog: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` distinct (title, retail price) pairs by price."""
    priced = catalog.where(F.col("amount_retailPrice").isNotNull())
    return (distinct_titles(priced, "amount_retailPrice")
            .orderBy(F.col("amount_retailPrice").desc(), F.col("book_title").asc_nulls_last())
            .limit(n))


def discounted_books(catalog: DataFrame, min_discount: Decimal | str = Decimal("0.2")) -> DataFrame:
    """Distinct books whose retail price is more than ``min_discount`` below list price.

    The test ``(list - retail) > list * min_discount`` is the exact form of
    ``(list - retail) / list > min_discount`` for a positive list price.
    """
    threshold = F.lit(Decimal(str(min_discount)))
    lst, ret = F.col("amount_listPrice"), F.col("amount_retailPrice")
    kept = catalog.where((lst > 0) & ret.isNotNull() & ((lst - ret) > lst * threshold))
    return distinct_titles(kept, "amount_listPrice", "amount_retailPrice")


def _priciest(catalog: DataFrame, year_col) -> DataFrame:
    priced = catalog.where(F.col("amount_retailPrice").isNotNull())
    keyed = priced.select(F.coalesce(year_col, F.lit(UNKNOWN_YEAR)).alias("year"), "amount_retailPrice")
    return (_folded_groups(keyed, "year", exact_avg(F.col("amount_retailPrice"), 6, 14).alias("avg_price"))
            .orderBy(F.col("avg_price").desc(), F.col("year").asc())
            .limit(1))


def priciest_year(catalog: DataFrame) -> DataFrame:
    """Published-date text with the highest mean retail price; NULL reads 'Unknown'."""
    return _priciest(catalog, F.col("year"))


def priciest_calendar_year(catalog: DataFrame) -> DataFrame:
    """Calendar year with the highest mean retail price; undated reads 'Unknown'."""
    return _priciest(catalog, calendar_year("year"))


# --- pages, authors, years --------------------------------------------------------

def _long_recent(catalog: DataFrame, year_col, after: str, min_pages: int) -> DataFrame:
    pages = F.coalesce(F.col("pageCount"), F.lit(0))
    kept = (catalog.where(year_col.isNotNull() & (year_col > F.lit(after)) & (pages >= min_pages))
                   .withColumn("pageCount", pages))
    return distinct_titles(kept, "pageCount")


def long_recent_books(catalog: DataFrame, after: str = "2010", min_pages: int = 500) -> DataFrame:
    """Distinct long books whose date text sorts after ``after`` ('2010-05' > '2010')."""
    return _long_recent(catalog, F.col("year"), after, min_pages)


def long_recent_books_by_year(catalog: DataFrame, after: str = "2010", min_pages: int = 500) -> DataFrame:
    """As :func:`long_recent_books`, comparing calendar years."""
    return _long_recent(catalog, calendar_year("year"), after, min_pages)


def top_authors(catalog: DataFrame, n: int = 3) -> DataFrame:
    """Known first authors with the most books."""
    return (catalog.select(first_known_author().alias("author"))
                   .where(F.col("author").isNotNull())
                   .groupBy("author").agg(F.count(F.lit(1)).alias("count"))
                   .orderBy(F.col("count").desc(), F.col("author").asc())
                   .limit(n))


def many_author_books(catalog: DataFrame, more_than: int = 3) -> DataFrame:
    """Distinct books listing more than ``more_than`` authors, placeholders included."""
    counted = catalog.withColumn("author_count", F.size("book_authors").cast(T.IntegerType()))
    return distinct_titles(counted.where(F.col("author_count") > more_than), "author_count")


def _same_author_same_year(catalog: DataFrame, year_col, limit: int) -> DataFrame:
    author = F.coalesce(first_known_author(), F.lit(UNKNOWN_AUTHOR))
    return (catalog.select(author.alias("author"), year_col.alias("year"))
                   .where(F.col("year").isNotNull())
                   .groupBy("author", "year").agg(F.count(F.lit(1)).alias("book_count"))
                   .where(F.col("book_count") > 1)
                   .orderBy(F.col("book_count").desc(), F.col("author").asc(), F.col("year").asc())
                   .limit(limit))


def same_author_same_year(catalog: DataFrame, limit: int = 1000) -> DataFrame:
    """(first author, date text) groups with more than one book; unknown authors read 'UNKNOWN'."""
    return _same_author_same_year(catalog, F.col("year"), limit)


def same_author_same_calendar_year(catalog: DataFrame, limit: int = 1000) -> DataFrame:
    """As :func:`same_author_same_year`, by calendar year."""
    return _same_author_same_year(catalog, calendar_year("year"), limit)


def _multi_year(catalog: DataFrame, year_col, min_years: int, limit: int) -> DataFrame:
    return (catalog.select(first_known_author().alias("author"), year_col.alias("year"))
                   .where(F.col("author").isNotNull() & F.col("year").isNotNull())
                   .groupBy("author").agg(F.count_distinct("year").alias("years"))
                   .where(F.col("years") >= min_years)
                   .orderBy(F.col("author").asc())
                   .limit(limit))


def multi_year_authors(catalog: DataFrame, min_years: int = 3, limit: int = 1000) -> DataFrame:
    """Known first authors with at least ``min_years`` distinct date texts."""
    return _multi_year(catalog, F.col("year"), min_years, limit)


def multi_calendar_year_authors(catalog: DataFrame, min_years: int = 3, limit: int = 1000) -> DataFrame:
    """Known first authors with books in at least ``min_years`` calendar years."""
    return _multi_year(catalog, calendar_year("year"), min_years, limit)


def _author_year_publishers(catalog: DataFrame, year_col, max_authors: int | None) -> DataFrame:
    authors = F.col("book_authors")
    if max_authors is not None:
        authors = F.slice(authors, 1, max_authors)
    return (catalog.where(F.col("publisher").isNotNull())
                   .select("book_id", year_col.alias("year"), fold("publisher").alias("publisher_key"),
                           F.explode(F.array_distinct(authors)).alias("author"))
                   .where(known("author") & F.col("year").isNotNull()))


def _multi_publisher(catalog: DataFrame, year_col, max_authors: int) -> DataFrame:
    return (_author_year_publishers(catalog, year_col, max_authors)
            .groupBy("author", "year").agg(F.count_distinct("publisher_key").alias("publishers_count"))
            .where(F.col("publishers_count") > 1)
            .orderBy(F.col("publishers_count").desc(), F.col("author").asc(), F.col("year").asc()))


def multi_publisher_authors(catalog: DataFrame, max_authors: int = 5) -> DataFrame:
    """(author, date text) pairs, over each book's first authors, with several publishers."""
    return _multi_publisher(catalog, F.col("year"), max_authors)


def multi_publisher_authors_by_year(catalog: DataFrame, max_authors: int = 5) -> DataFrame:
    """As :func:`multi_publisher_authors`, by calendar year."""
    return _multi_publisher(catalog, calendar_year("year"), max_authors)


def multi_publisher_book_counts(catalog: DataFrame) -> DataFrame:
    """Books per (author, calendar year) for pairs with more than one publisher."""
    return (_author_year_publishers(catalog, calendar_year("year"), None)
            .groupBy("author", "year")
            .agg(F.count_distinct("book_id").alias("book_count"),
                 F.count_distinct("publisher_key").alias("publishers_count"))
            .where(F.col("publishers_count") > 1))


def consecutive_year_authors(catalog: DataFrame, run: int = 3) -> DataFrame:
    """Number of known authors, in any list position, with ``run`` consecutive calendar years.

    Distinct (author, year) pairs are numbered per author in year order;
    ``year - row_number`` is constant along a run of consecutive years, so a
    run is a group of that key. Each author's partition holds at most one row
    per distinct year, so no group grows with the number of books.
    """
    years = (catalog.select(F.explode(F.array_distinct("book_authors")).alias("author"),
                            calendar_year("year").cast(T.IntegerType()).alias("y"))
                    .where(known("author") & F.col("y").isNotNull())
                    .distinct())
    w = Window.partitionBy("author").orderBy("y")
    runs = (years.withColumn("run_key", F.col("y") - F.row_number().over(w))
                 .groupBy("author", "run_key").agg(F.count(F.lit(1)).alias("run_length"))
                 .where(F.col("run_length") >= run))
    return runs.agg(F.count_distinct("author").alias("author_count"))


# --- ratings ---------------------------------------------------------------------

def above_average_rating(catalog: DataFrame) -> DataFrame:
    """Distinct books rated strictly above the mean of rated books.

    ``rating > sum / n`` is tested exactly as ``rating * n > sum``; the
    one-row aggregate is a lazy scalar subquery.
    """
    stats = catalog.agg(F.struct(F.count("averageRating").alias("n"),
                                 F.sum("averageRating").alias("total"))).scalar()
    r = F.col("averageRating")
    kept = catalog.where(r * stats["n"] > stats["total"])
    return distinct_titles(kept, "averageRating")


def above_average_ratings_count(catalog: DataFrame) -> DataFrame:
    """Distinct books whose ratings count is above the mean count, most rated first."""
    wide = T.DecimalType(38, 0)
    stats = catalog.agg(F.struct(F.count("ratingsCount").cast(wide).alias("n"),
                                 F.sum(F.col("ratingsCount").cast(wide)).alias("total"))).scalar()
    kept = catalog.where(F.col("ratingsCount").cast(wide) * stats["n"] > stats["total"])
    return (distinct_titles(kept, "ratingsCount")
            .orderBy(F.col("ratingsCount").desc(), F.col("book_title").asc_nulls_last()))


def rating_outliers(catalog: DataFrame, sigmas: float | str | Decimal = 2) -> DataFrame:
    """Distinct books more than ``sigmas`` population deviations from the mean rating.

    With ratings in hundredths ``x``, ``n`` books, ``s1 = sum x`` and
    ``s2 = sum x*x``, a rating ``r`` is an outlier when
    ``(r*n - s1)^2 > sigmas^2 * (s2*n - s1^2)``: the exact form of
    ``|r - mean| > sigmas * stddev_pop`` in integers, so equal ratings never
    come out as outliers through rounding.
    """
    wide = T.DecimalType(38, 0)
    hundredths = (F.col("averageRating") * 100).cast(wide)
    rated = catalog.where(F.col("averageRating").isNotNull())
    stats = rated.agg(F.struct(F.count(F.lit(1)).cast(wide).alias("n"),
                               F.sum(hundredths).alias("s1"),
                               F.sum(hundredths * hundredths).alias("s2"))).scalar()
    k2 = Decimal(str(sigmas)) ** 2
    deviation = hundredths * stats["n"] - stats["s1"]
    spread = stats["s2"] * stats["n"] - stats["s1"] * stats["s1"]
    kept = (rated.where(deviation * deviation > F.lit(k2) * spread)
                 .withColumn("ratingsCount", F.coalesce(F.col("ratingsCount"), F.lit(0))))
    return distinct_titles(kept, "averageRating", "ratingsCount")


def best_rated_publisher(catalog: DataFrame, more_than: int = 10) -> DataFrame:
    """Best mean rating (unrated as 0) among publishers with more than ``more_than`` books."""
    keyed = catalog.select(F.coalesce(F.col("publisher"), F.lit("Unknown")).alias("publisher"),
                           F.coalesce(F.col("averageRating"), F.lit(0).cast(T.DecimalType(3, 2))).alias("rating"))
    return (_folded_groups(keyed, "publisher",
                           exact_avg(F.col("rating"), 6, 7).alias("avg_rating"),
                           F.count(F.lit(1)).alias("book_count"))
            .where((F.col("book_count") > more_than) & (F.col("avg_rating") > 0))
            .orderBy(F.col("avg_rating").desc(), F.col("publisher").asc())
            .limit(1))


# --- publishers --------------------------------------------------------------------

def _publisher_counts(catalog: DataFrame) -> DataFrame:
    return _folded_groups(catalog.where(known("publisher")), "publisher",
                          F.count(F.lit(1)).alias("book_count"))


def top_publisher(catalog: DataFrame) -> DataFrame:
    """Known publisher with the most books."""
    return _publisher_counts(catalog).orderBy(F.col("book_count").desc(), F.col("publisher").asc()).limit(1)


def prolific_publishers(catalog: DataFrame, more_than: int = 10) -> DataFrame:
    """Known publishers with more than ``more_than`` books."""
    return _publisher_counts(catalog).where(F.col("book_count") > more_than)


def publisher_profile(catalog: DataFrame) -> DataFrame:
    """Per known publisher: books, ebooks, rated books, mean rating and mean retail price."""
    return _folded_groups(
        catalog.where(known("publisher")), "publisher",
        F.count(F.lit(1)).alias("book_count"),
        F.count_if(F.coalesce(F.col("isEbook"), F.lit(False))).alias("ebook_count"),
        F.count("averageRating").alias("rated_count"),
        exact_avg(F.col("averageRating"), 6, 7).alias("avg_rating"),
        exact_avg(F.col("amount_retailPrice"), 6, 14).alias("avg_retail_price"),
    ).select("publisher", "book_count", "ebook_count", "rated_count", "avg_rating", "avg_retail_price")


def price_by_currency(catalog: DataFrame) -> DataFrame:
    """Number and mean of list and of retail prices per currency code; nothing is converted."""
    kinds = ("listPrice", "retailPrice")
    prices = catalog.select(F.explode(F.array(*[
        F.struct(F.coalesce(f"currencyCode_{kind}", F.lit("Unknown")).alias("currency"),
                 *[(F.col(f"amount_{k}") if k == kind else F.lit(None).cast("decimal(10,2)")).alias(k) for k in kinds])
        for kind in kinds])).alias("price")).select("price.*")
    return (prices.where(F.coalesce(*kinds).isNotNull()).groupBy("currency")
                  .agg(F.count("listPrice").alias("list_count"), exact_avg(F.col("listPrice"), 6, 14).alias("avg_list_price"),
                       F.count("retailPrice").alias("retail_count"),
                       exact_avg(F.col("retailPrice"), 6, 14).alias("avg_retail_price")))


def publisher_year_trend(catalog: DataFrame) -> DataFrame:
    """Books, rated books and mean rating per known publisher and calendar year.

    Spellings that differ in case or accents are one publisher, shown in every
    year by the smallest of them.
    """
    kept = (catalog.where(known("publisher") & calendar_year().isNotNull())
                   .select(fold("publisher").alias("key"), "publisher", calendar_year().alias("year"), "averageRating"))
    years = kept.groupBy("key", "year").agg(
        F.min("publisher").alias("spelling"), F.count(F.lit(1)).alias("book_count"),
        F.count("averageRating").alias("rated_count"), exact_avg(F.col("averageRating"), 6, 7).alias("avg_rating"))
    names = years.groupBy("key").agg(F.min("spelling").alias("publisher"))
    return years.join(names, "key").select("publisher", "year", "book_count", "rated_count", "avg_rating")


def author_profile(catalog: DataFrame) -> DataFrame:
    """Per known author in any position: books, first-author books, date texts, publishers."""
    listed = (catalog.select("book_id", "year", fold("publisher").alias("publisher_key"),
                             first_author().alias("first"),
                             F.explode(F.array_distinct("book_authors")).alias("author"))
                     .where(known("author")))
    return (listed.groupBy("author")
                  .agg(F.count(F.lit(1)).alias("book_count"),
                       F.count_if(F.col("author") == F.col("first")).alias("first_author_count"),
                       F.count_distinct("year").alias("year_count"),
                       F.count_distinct("publisher_key").alias("publisher_count")))


# --- keywords, keys, identifiers ----------------------------------------------------

def titles_with_keyword(catalog: DataFrame, keyword: str = "  ") -> DataFrame:
    """Distinct titles containing ``keyword``, ignoring case and accents."""
    from librarium.functions.text import contains_folded
    kept = catalog.where(contains_folded("book_title", keyword))
    return distinct_titles(kept)


def search_key_counts(catalog: DataFrame) -> DataFrame:
    """Books per stored search key (folded), largest first."""
    return (_folded_groups(catalog, "search_key", F.count(F.lit(1)).alias("book_count"))
            .orderBy(F.col("book_count").desc(), F.col("search_key").asc()))


def search_key_totals(changes: DataFrame) -> DataFrame:
    """As ``search_key_counts``, from numbers of ``books`` gained and lost by search keys."""
    books = changes.groupBy("search_key").agg(F.sum("books").alias("books")).where("books > 0")
    return (_folded_groups(books, "search_key", F.sum("books").alias("book_count"))
            .orderBy(F.col("book_count").desc(), F.col("search_key").asc()))


def shared_isbn_books(catalog: DataFrame) -> DataFrame:
    """ISBN-13 numbers claimed by more than one book, with the sorted book ids."""
    ids = (catalog.select("book_id", F.explode("industryIdentifiers").alias("ident"))
                  .where((F.col("ident")["type"] == "ISBN_13") & F.col("ident")["identifier"].isNotNull())
                  .select(F.col("ident")["identifier"].alias("isbn"), "book_id")
                  .distinct())
    return (ids.groupBy("isbn")
               .agg(F.count(F.lit(1)).alias("book_count"), F.sort_array(F.collect_list("book_id")).alias("book_ids"))
               .where(F.col("book_count") > 1)
               .select("isbn", "book_ids", "book_count"))


def with_calendar_year(catalog: DataFrame) -> DataFrame:
    """The catalog with ``year`` replaced by its calendar year (idempotent)."""
    return catalog.withColumn("year", calendar_year("year"))
