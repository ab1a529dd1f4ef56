"""History, duplicate records, title groups, run results and the flat export, against plain loops over the same rows."""

import json
import re

from pyspark.sql import functions as F

from librarium.functions.text import fold_text
from librarium.operators import ingest
from librarium.plans import  graph_jobs, sightings
from librarium.sources.tables import read_catalog, read_table, read_volumes
from tests.support import data_dir


def _roots(links):
    """Smallest member of each node's component."""
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in list(root)}


def _history(volumes):
    rows = ingest.to_catalog_types(ingest.with_reasons(ingest.flatten_volumes(volumes)).where("accepted"))
    books = {}
    for r in rows.select("book_id", "first_seq", *ingest.HISTORY_VALUES).distinct().orderBy("first_seq").collect():
        versions = books.setdefault(r[0], [])
        if not versions or versions[-1][0] != r[2:]:
            versions.append([r[2:], r[1], r[1], 0])
        versions[-1][2:] = [r[1], versions[-1][3] + 1]
    return {(b, i + 1, *v, first, last, n, i + 1 == len(versions))
            for b, versions in books.items() for i, (v, first, last, n) in enumerate(versions)}


def test_book_history_equals_a_walk_over_sightings(spark, monkeypatch):
    for scale in ("odd", "sf0.01"):
        assert {tuple(r) for r in sightings.book_history(spark, data_dir(scale)).collect()} == _history(
            read_volumes(spark, data_dir(scale)))
    monkeypatch.setattr(ingest, "SEQ_RANGE", 7)
    volumes = read_volumes(spark, data_dir("sf0.01")).withColumn("id", F.when(F.col("seq") % 3 > 0, F.lit("hot")).otherwise(F.col("id")))
    volumes = volumes.withColumn("volumeInfo", F.col("volumeInfo").withField("title", F.when(F.col("seq") % 40 > 9, "a")))
    volumes = volumes.withColumn("saleInfo", F.lit(None).cast(volumes.schema["saleInfo"].dataType))
    got = ingest.book_history(ingest.version_runs(volumes)).collect()
    assert {tuple(r) for r in got} == _history(volumes) and len(got) == len(_history(volumes))


def test_title_groups_equal_components_of_all_pairs(spark):
    titles = ["One two three four five", "five four three two one", "one two three four", "two three four five six", "alone",
              "Óne two three four five", "one two", None, " ", "twice", "twice", "one two"]
    made = spark.createDataFrame([(str(i), t) for i, t in enumerate(titles)], "book_id string, book_title string")
    for catalog in (made, read_catalog(spark, data_dir("sf0.001"))):
        words = {r["book_id"]: (r["book_title"], frozenset(re.findall(r"[^ \t\n\x0b\f\r]+", fold_text(r["book_title"] or ""))))
                 for r in catalog.select("book_id", "book_title").collect()}
        words = {b: w for b, w in words.items() if w[1]}
        roots = _roots((a, b) for a in words for b in words
                       if 5 * len(words[a][1] & words[b][1]) >= 4 * len(words[a][1] | words[b][1]))
        groups = {}
        for b, root in roots.items():
            groups.setdefault(root, []).append(words[b][0])
        want = sorted((min(g), len(g), len(set(g))) for g in groups.values() if len(g) > 1)
        from librarium.operators.similarity import near_duplicate_title_groups
        assert sorted(map(tuple, near_duplicate_title_groups(catalog).collect())) == want
    assert graph_jobs.near_duplicate_title_groups(spark, data_dir("odd")).columns == ["title", "book_count", "title_count"]
