"""Catalog search by relevance: books that hold a query's words, best matches first.

The word index has a row per book and word with the word's count, so that a
query reads only the postings of its own words. Scores follow BM25: rare words
weigh more, repeats add less and less, and long books need more of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from librarium.functions.text import fold
from librarium.session import stage

#: How fast repeats of a word stop adding to a score, and how much a book's length counts.
SATURATION, LENGTH_SHARE = 1.2, 0.75
#: Words end at ASCII white space and punctuation.
WORD_END = r"[\x09-\x0D\x20-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]+"


def words_of(text: Column) -> Column:
    """The folded words of a text, repeats kept; none for NULL."""
    return F.filter(F.split(F.coalesce(fold(text), F.lit("")), WORD_END), lambda w: w != "")


def book_words(catalog: DataFrame) -> DataFrame:
    """(book_id, words): all words of each book's title, subtitle, description, authors and categories."""
    # Parts are joined by a space, at which words end anyway; NULL parts are left out.
    text = F.concat_ws(" ", "book_title", "book_subtitle", "book_description", "book_authors", "categories")
    return catalog.select("book_id", words_of(text).alias("words"))


def word_index(books: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """(word, book_id, n_words, hits): how often each word stands in each of the ``book_words``.

    With ``wanted`` (word), other words are dropped where the books are read, before anything is shuffled.
    """
    words = books.select("book_id", F.size("words").alias("n_words"), F.explode("words").alias("word"))
    if wanted is not None:
        words = words.join(wanted, "word", "left_semi")
    return words.groupBy("word", "book_id", "n_words").agg(F.count(F.lit(1)).alias("hits"))


def distinct_queries(queries: DataFrame, id_column: str, text_column: str, limit_column: str) -> tuple[DataFrame, DataFrame]:
    """(<id>, wanted, query) for every row, and (query, most, word) for the words of each distinct query."""
    # No word holds a space, so the joined words tell queries apart.
    words = F.array_join(F.array_sort(F.array_distinct(words_of(F.col(text_column)))), " ")
    runs = queries.select(F.col(id_column), F.col(limit_column).alias("wanted"), words.alias("query"))
    asked = (runs.groupBy("query").agg(F.max("wanted").alias("most"))
                 .select("query", "most", F.explode(F.split("query", " ")).alias("word")).where("word != ''"))
    return runs, asked


def ranked_search(catalog: DataFrame, queries: DataFrame, id_column: str = "run_id", text_column: str = "search_key",
                  limit_column: str = "max_results") -> DataFrame:
    """(<id>, position, book_id, score): per query, the books that share a word with it, best first.

    At most ``limit_column`` books are returned for a query; equal scores are
    ordered by ``book_id``. A word counts once in a query. Queries without
    words or matches have no rows. Queries of the same words are answered once.
    """
    books = book_words(catalog)
    runs, asked = distinct_queries(queries, id_column, text_column, limit_column)
    # Written once, for the words' frequencies and for the scores.
    postings = stage(word_index(books, asked.select("word").distinct()), "word-postings")
    spread = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n_books"))
    whole = books.agg(F.count(F.lit(1)).alias("all_books"), F.avg(F.size("words")).alias("mean_words"))
    # One row of totals joins the words, one row each.
    rarity = F.log(1 + (F.col("all_books") - F.col("n_books") + 0.5) / (F.col("n_books") + 0.5))
    weights = spread.join(F.broadcast(whole)).select("word", rarity.alias("rarity"), "mean_words")
    length = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("n_words") / F.col("mean_words")
    part = F.col("rarity") * (SATURATION + 1) * F.col("hits") / (F.col("hits") + SATURATION * length)
    scored = (asked.join(weights, "word").join(postings, "word")
                   .groupBy("query", "most", "book_id").agg(F.round(F.sum(part), 6).alias("score")))
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "book_id")
    answers = scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= F.col("most"))
    return (runs.join(answers, "query").where(F.col("position") <= F.col("wanted"))
                .select(id_column, "position", "book_id", "score"))
