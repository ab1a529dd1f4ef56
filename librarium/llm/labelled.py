"""Labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from librarium.session import stage


def labelled_sample(rows: DataFrame, labels: DataFrame, most: int, id_column: str, label_column: str) -> DataFrame:
    """``rows`` (with a column ``id``) that have a label of 0 or 1, with it as ``label``; written once.

    If more than ``most`` labels belong to a row, those with the smallest hashes
    of their ids are taken, so that a sample never depends on the order of rows.
    """
    picked = (labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
                    .select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
                    .join(rows.select("id"), "id", "left_semi")
                    .orderBy(F.xxhash64("id"), "id").limit(most))
    # At most ``most`` rows of two numbers: small enough to send to every executor.
    return stage(rows.join(F.broadcast(picked), "id"), "labelled-sample")
