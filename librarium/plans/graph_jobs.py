"""Catalog-wide link, sketch, similarity and learning jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from librarium.operators import classify, components, similarity, sketches
from librarium.sources.tables import read_catalog


def duplicate_isbn_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return components.duplicate_isbn_clusters(read_catalog(spark, folder))


def coauthor_components(spark: SparkSession, folder: str) -> DataFrame:
    return components.coauthor_components(read_catalog(spark, folder))


def approx_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_authors(read_catalog(spark, folder))


def approx_top_first_authors(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_first_authors(read_catalog(spark, folder))


def near_duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.near_duplicate_titles(read_catalog(spark, folder))


def near_duplicate_title_groups(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.near_duplicate_title_groups(read_catalog(spark, folder))


def predict_first_category(spark: SparkSession, folder: str) -> DataFrame:
    return classify.predict_first_category(read_catalog(spark, folder))
