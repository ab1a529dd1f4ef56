"""Catalog reports over a folder of tables.

Each function reads the stored ``catalog`` of ``folder`` and returns the
lazy result of one analysis with its default parameters; the caller decides
where the result goes. The analyses themselves live in
:mod:`librarium.operators.analyses` and take DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from librarium.operators import analyses as A
from librarium.operators import search as S
from librarium.sources.tables import read_catalog


def format_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.format_counts(read_catalog(spark, folder))


def most_expensive(spark: SparkSession, folder: str) -> DataFrame:
    return A.most_expensive(read_catalog(spark, folder))


def long_recent_books(spark: SparkSession, folder: str) -> DataFrame:
    return A.long_recent_books(read_catalog(spark, folder))


def long_recent_books_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.long_recent_books_by_year(read_catalog(spark, folder))


def discounted_books(spark: SparkSession, folder: str) -> DataFrame:
    return A.discounted_books(read_catalog(spark, folder))


def avg_pages_by_format(spark: SparkSession, folder: str) -> DataFrame:
    return A.avg_pages_by_format(read_catalog(spark, folder))


def top_authors(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_authors(read_catalog(spark, folder))


def avg_pages_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return A.avg_pages_by_category(read_catalog(spark, folder))


def category_format_pages(spark: SparkSession, folder: str) -> DataFrame:
    return A.category_format_pages(read_catalog(spark, folder))


def many_author_books(spark: SparkSession, folder: str) -> DataFrame:
    return A.many_author_books(read_catalog(spark, folder))


def above_average_rating(spark: SparkSession, folder: str) -> DataFrame:
    return A.above_average_rating(read_catalog(spark, folder))


def same_author_same_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.same_author_same_year(read_catalog(spark, folder))


def same_author_same_calendar_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.same_author_same_calendar_year(read_catalog(spark, folder))


def priciest_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.priciest_year(read_catalog(spark, folder))


def priciest_calendar_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.priciest_calendar_year(read_catalog(spark, folder))


def multi_year_authors(spark: SparkSession, folder: str) -> DataFrame:
    return A.multi_year_authors(read_catalog(spark, folder))


def multi_calendar_year_authors(spark: SparkSession, folder: str) -> DataFrame:
    return A.multi_calendar_year_authors(read_catalog(spark, folder))


def multi_publisher_authors(spark: SparkSession, folder: str) -> DataFrame:
    return A.multi_publisher_authors(read_catalog(spark, folder))


def multi_publisher_authors_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.multi_publisher_authors_by_year(read_catalog(spark, folder))


def multi_publisher_book_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.multi_publisher_book_counts(read_catalog(spark, folder))


def avg_price_by_format(spark: SparkSession, folder: str) -> DataFrame:
    return A.avg_price_by_format(read_catalog(spark, folder))


def rating_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return A.rating_outliers(read_catalog(spark, folder))


def best_rated_publisher(spark: SparkSession, folder: str) -> DataFrame:
    return A.best_rated_publisher(read_catalog(spark, folder))


def top_publisher(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_publisher(read_catalog(spark, folder))


def prolific_publishers(spark: SparkSession, folder: str) -> DataFrame:
    return A.prolific_publishers(read_catalog(spark, folder))


def above_average_ratings_count(spark: SparkSession, folder: str) -> DataFrame:
    return A.above_average_ratings_count(read_catalog(spark, folder))


def consecutive_year_authors(spark: SparkSession, folder: str) -> DataFrame:
    return A.consecutive_year_authors(read_catalog(spark, folder))


def with_calendar_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.with_calendar_year(read_catalog(spark, folder))


def publisher_profile(spark: SparkSession, folder: str) -> DataFrame:
    return A.publisher_profile(read_catalog(spark, folder))


def author_profile(spark: SparkSession, folder: str) -> DataFrame:
    return A.author_profile(read_catalog(spark, folder))


def titles_with_keyword(spark: SparkSession, folder: str) -> DataFrame:
    return A.titles_with_keyword(read_catalog(spark, folder))


def search_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.search_key_counts(read_catalog(spark, folder))


def shared_isbn_books(spark: SparkSession, folder: str) -> DataFrame:
    return A.shared_isbn_books(read_catalog(spark, folder))


# --- search ------------------------------------------------------------------------
# Example terms of the search screen: a title with an accent, an author with an
# accent, a publisher word in capitals, a search-key prefix, a genre, four
# short combined filters and a wildcard title pattern.

def search_by_title(spark: SparkSession, folder: str) -> DataFrame:
    return S.search_books(read_catalog(spark, folder), title="Thé")


def search_by_author(spark: SparkSession, folder: str) -> DataFrame:
    return S.search_books(read_catalog(spark, folder), author="klå")


def search_by_publisher(spark: SparkSession, folder: str) -> DataFrame:
    return S.search_books(read_catalog(spark, folder), publisher="PRESS")


def search_by_search_key(spark: SparkSession, folder: str) -> DataFrame:
    return S.search_books(read_catalog(spark, folder), search_key="Py")


def search_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return S.search_books(read_catalog(spark, folder), category="fiction")


def search_combined(spark: SparkSession, folder: str) -> DataFrame:
    return S.search_books(read_catalog(spark, folder), title="ou", author="a", publisher="books", search_key="i")


def search_wildcard_title(spark: SparkSession, folder: str) -> DataFrame:
    return S.search_books(read_catalog(spark, folder), title="Br_n%th", wildcards=True)


def price_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    return A.price_by_currency(read_catalog(spark, folder))


def publisher_year_trend(spark: SparkSession, folder: str) -> DataFrame:
    return A.publisher_year_trend(read_catalog(spark, folder))
