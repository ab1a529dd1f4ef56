"""Searches over a catalog store that keeps its search index with each snapshot.

The index is a further table of the store. A merge adds the grams of the books
that it touches, so the index grows with the changes and is never rebuilt; grams
that a book has lost only lead to books that the exact check then rejects.
Searches read the buckets of the grams they look up, not the whole index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from librarium.operators import ranking
from librarium.operators import search as S
from librarium.sources.snapshots import CatalogStore
from librarium.sources.tables import read_catalog, read_table

GRAMS = "search_grams"
GRAMS_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in ("field", "gram", "book_id")])


def index_catalog(store: CatalogStore) -> str:
    """Index the newest snapshot, in the place of any index it has; returns the path of the new snapshot."""
    old = store.table(GRAMS)["layers"]
    new = store.write_layer(GRAMS, S.book_gram_index(store.read_latest()), "gram")
    return store.commit(store.replace_layers(GRAMS, old, new))


def merge_and_index(store: CatalogStore, sightings: DataFrame) -> str:
    """Merge catalog-typed sightings into an indexed store; catalog and index change in one snapshot."""
    grams = store.write_layer(GRAMS, S.book_gram_index(sightings), "gram")
    return store.merge(sightings, also=[store.add_layer(GRAMS, grams)])


def search_store(store: CatalogStore, requests: DataFrame) -> DataFrame:
    """``batch_search`` over the newest snapshot of an indexed store."""
    path = store.latest_path()
    layers = store.table(GRAMS, path)["layers"]
    if not layers:
        return S.batch_search(store.read_latest(), requests)
    # At most one number for each bucket.
    looked_up = {str(r[0]) for r in S.request_grams(requests).select(store.bucket_of(GRAMS, "gram")).distinct().collect()}
    index = store.read_layers({b: paths for b, paths in layers.items() if b in looked_up}, GRAMS_SCHEMA)
    return S.batch_search(store.read_marked(path), requests, index)


def batch_search(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every request of the folder's ``search_requests`` against its ``catalog``."""
    return S.batch_search(read_catalog(spark, folder), read_table(spark, folder, "search_requests"))


def unmet_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Requests of the folder's ``search_requests`` that no book of its ``catalog`` answers, most wanted first."""
    return S.unmet_searches(read_catalog(spark, folder), read_table(spark, folder, "search_requests"))


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The most relevant books of the folder's ``catalog`` for the search key of each of its ``fetch_runs``."""
    return ranking.ranked_search(read_catalog(spark, folder), read_table(spark, folder, "fetch_runs"))
