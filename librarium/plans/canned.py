"""Run the whole set of canned catalog analyses in one job and write each result.

The columns that the analyses use are read once and cached for the duration of
the job; descriptions, links and other wide columns are never read. Each result goes to ``<out>/<analysis>``. The returned
table lists what was written: analysis name, row count and folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from librarium.operators import analyses as A
from librarium.session import new_run_dir
from librarium.sources.tables import read_catalog

# The canned analyses with their default parameters, in menu order.
CANNED = (
    ("format_counts", A.format_counts),
    ("top_publisher", A.top_publisher),
    ("best_rated_publisher", A.best_rated_publisher),
    ("most_expensive", A.most_expensive),
    ("long_recent_books", A.long_recent_books),
    ("discounted_books", A.discounted_books),
    ("avg_pages_by_format", A.avg_pages_by_format),
    ("top_authors", A.top_authors),
    ("prolific_publishers", A.prolific_publishers),
    ("avg_pages_by_category", A.avg_pages_by_category),
    ("many_author_books", A.many_author_books),
    ("above_average_ratings_count", A.above_average_ratings_count),
    ("same_author_same_year", A.same_author_same_year),
    ("titles_with_keyword", A.titles_with_keyword),
    ("priciest_year", A.priciest_year),
    ("multi_year_authors", A.multi_year_authors),
    ("consecutive_year_authors", A.consecutive_year_authors),
    ("multi_publisher_authors", A.multi_publisher_authors),
    ("multi_publisher_book_counts", A.multi_publisher_book_counts),
    ("avg_price_by_format", A.avg_price_by_format),
    ("rating_outliers", A.rating_outliers),
    ("above_average_rating", A.above_average_rating),
    ("search_key_counts", A.search_key_counts),
)

#: Columns that at least one of them uses.
USED_COLUMNS = ("book_id", "search_key", "book_title", "book_authors", "categories", "publisher", "year", "pageCount",
                "isEbook", "averageRating", "ratingsCount", "amount_listPrice", "amount_retailPrice")

RESULT_SCHEMA = T.StructType([
    T.StructField("analysis", T.StringType(), False),
    T.StructField("rows", T.LongType(), False),
    T.StructField("path", T.StringType(), False),
])


def run_analyses(catalog: DataFrame, out_dir: str, parallel: int = 8) -> DataFrame:
    """Write every canned analysis of ``catalog`` below ``out_dir``; returns what was written.

    The analyses are small, independent jobs, so up to ``parallel`` of them
    are submitted at once from driver threads and share the cluster.
    """
    spark = catalog.sparkSession
    cached = catalog.select(*USED_COLUMNS).cache()

    def run(item):
        name, analysis = item
        path = f"{out_dir}/{name}"
        analysis(cached).write.parquet(path)
        return name, spark.read.parquet(path).count(), path

    try:
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            written = list(pool.map(run, CANNED))
    finally:
        cached.unpersist()
    return spark.createDataFrame(written, RESULT_SCHEMA)


def run_canned_analyses(spark: SparkSession, folder: str) -> DataFrame:
    """Run all canned analyses over the folder's ``catalog``; one row per written result."""
    return run_analyses(read_catalog(spark, folder), new_run_dir(spark, "canned_analyses"))
