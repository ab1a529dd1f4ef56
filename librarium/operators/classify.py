"""Suggest a first category for books that list none.

A multinomial naive Bayes model (Spark ML) learns from books whose first
category is known. Features are hashed words of the title, the publisher,
every author and the search key, each tagged with its field so that a word
in a title and the same word as a publisher stay distinct. Training and
scoring are distributed Spark ML stages; nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from librarium.functions.text import fold

NUM_FEATURES = 1 << 16
SPLIT = r"(?U)[\s\p{Punct}]+"


def _tagged_words(col: Column, tag: str) -> Column:
    words = F.filter(F.split(fold(col), SPLIT), lambda w: w != "")
    return F.transform(words, lambda w: F.concat(F.lit(tag + ":"), w))


def book_features(catalog: DataFrame) -> DataFrame:
    """``tokens``: field-tagged folded words describing each book."""
    authors = F.transform(F.coalesce(F.col("book_authors"), F.array().cast("array<string>")),
                          lambda a: F.concat(F.lit("author:"), fold(a)))
    tokens = F.concat(
        F.coalesce(_tagged_words(F.col("book_title"), "title"), F.array().cast("array<string>")),
        F.coalesce(_tagged_words(F.col("publisher"), "pub"), F.array().cast("array<string>")),
        F.array_compact(F.array(F.concat(F.lit("publisher:"), fold("publisher")),
                                F.concat(F.lit("key:"), fold("search_key")),
                                F.concat(F.lit("lang:"), F.col("language")))),
        F.array_compact(authors),
    )
    return catalog.withColumn("tokens", tokens)


def training_books(catalog: DataFrame) -> DataFrame:
    """Books with a non-empty category list and a known first element, labelled with it."""
    first = F.get(F.col("categories"), 0)
    return catalog.where(first.isNotNull()).withColumn("label_text", first)


def fit_category_model(training: DataFrame, smoothing: float = 1.0):
    """Fit on labelled books (``label_text``); returns (label names, fitted pipeline)."""
    indexer = StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="skip").fit(training)
    hashing = HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES)
    bayes = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial")
    model = Pipeline(stages=[hashing, bayes]).fit(indexer.transform(book_features(training)))
    return indexer.labels, model


def predict_categories(fitted, books: DataFrame) -> DataFrame:
    """(book_id, predicted_category) for ``books`` with a fitted model."""
    labels, model = fitted
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    scored = model.transform(book_features(books))
    return to_text.transform(scored).select("book_id", "predicted_category")


def predict_first_category(catalog: DataFrame) -> DataFrame:
    """A learned first category for every book whose category list is empty."""
    model = fit_category_model(training_books(catalog))
    unlabelled = catalog.where(F.size("categories") == 0)
    return predict_categories(model, unlabelled)
