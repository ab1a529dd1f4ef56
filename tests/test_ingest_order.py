"""Stored rows are older than any sighting; JSON text is judged whole; tables of many files stream whole."""

import os
import tempfile
from librarium.operators import ingest as I
from librarium.sources.tables import read_table, read_volumes
from tests.support import data_dir


def test_preview_has_defaults(spark):
    volumes = read_volumes(spark, data_dir("sf0.001"))
    shown = I.preview_volumes(volumes)
    assert shown.count() == volumes.count()
    assert shown.where(" or ".join(f"{c} is null" for c in shown.columns if c not in ("book_id",))).count() == 0
