"""Reports over the sightings table ``volumes`` of a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from librarium.operators import ingest as I
from librarium.plans.ingest_jobs import quarantine
from librarium.session import new_run_dir, stage
from librarium.sources.tables import read_catalog, read_volumes


def flatten_volumes(spark: SparkSession, folder: str) -> DataFrame:
    return I.flatten_volumes(read_volumes(spark, folder))


def validate_books(spark: SparkSession, folder: str) -> DataFrame:
    """Write rejected sightings with their reasons to a quarantine table; the decision on every sighting."""
    volumes = read_volumes(spark, folder)
    quarantine(I.with_reasons(I.flatten_volumes(volumes))).write.parquet(
        f"{new_run_dir(spark, 'validate_books')}/quarantine")
    return I.validate_books(volumes)


def preview_volumes(spark: SparkSession, folder: str) -> DataFrame:
    return I.preview_volumes(read_volumes(spark, folder))


def rejected_reasons_report(spark: SparkSession, folder: str) -> DataFrame:
    return I.rejected_reasons(read_volumes(spark, folder))


def stale_titles(spark: SparkSession, folder: str) -> DataFrame:
    return I.stale_titles(read_catalog(spark, folder), read_volumes(spark, folder))


def merge_sightings(spark: SparkSession, folder: str) -> DataFrame:
    return I.merge_sightings(read_volumes(spark, folder))


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    return I.ingest_report(read_volumes(spark, folder))


def title_changes(spark: SparkSession, folder: str) -> DataFrame:
    return I.title_changes(read_volumes(spark, folder))


def most_sighted_books(spark: SparkSession, folder: str) -> DataFrame:
    return I.most_sighted_books(read_volumes(spark, folder))


def late_sightings(spark: SparkSession, folder: str) -> DataFrame:
    return I.late_sightings(read_volumes(spark, folder))


def book_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the versions that each book went through over its sightings; return the written table."""
    out = f"{new_run_dir(spark, 'book_history')}/book_history"
    I.book_history(stage(I.version_runs(read_volumes(spark, folder)), "version-runs")).write.parquet(out)
    return spark.read.parquet(out)
