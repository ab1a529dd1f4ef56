"""Snapshots share unchanged buckets, can be read as of a moment, and carry what streams keep between batches."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from librarium.operators import ingest as I
from librarium.sources.schema import CATALOG_COLUMNS
from librarium.sources.tables import read_catalog, read_table, read_volumes
from tests.support import data_dir


def rows(df):
    return sorted(map(repr, df.select(*CATALOG_COLUMNS).collect()))


def accepted(spark, scale):
    return I.with_reasons(I.flatten_volumes(read_volumes(spark, data_dir(scale)))).where("accepted")


def test_changes_with_a_stored_row_numbered_above_its_sightings(spark):
    catalog, sightings = read_catalog(spark, data_dir("sf0.001")), accepted(spark, "sf0.001")
    late = catalog.withColumn("last_seq", F.lit(10 ** 12)).withColumn("first_seq", F.lit(10 ** 12))
    merged = I.merge_into_catalog(late, sightings).select("book_id", F.col("search_key").alias("k"), F.col("book_title").alias("t"),
                                                         F.col("last_seq").alias("s"))
    changed = merged.join(late, "book_id", "left").where(
        "first_seq is null or not (k <=> search_key and t <=> book_title and s <=> last_seq)")
    found = I.catalog_changes(late, sightings)
    show = lambda df: sorted(map(repr, df.collect()))
    assert show(found.select("book_id", "new_title", "new_search_key")) == show(changed.select(
        "book_id", F.col("t").alias("new_title"), F.col("k").alias("new_search_key")))
    assert found.where("change_kind = 'updated'").count() > 0
