"""Laws of the catalog jobs checked against brute force on the given tables."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from librarium.functions.text import known
from librarium.operators import classify, components, ingest as I, sketches
from librarium.sources.tables import read_catalog, read_table
from tests.support import data_dir


def union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), set()).add(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_isbn_clusters_equal_union_find(spark):
    cat = read_catalog(spark, data_dir("sf0.01"))
    idents = (cat.select("book_id", F.explode("industryIdentifiers").alias("i"))
                 .where(F.col("i")["type"].isin("ISBN_13", "ISBN_10") & F.col("i")["identifier"].isNotNull())
                 .select("book_id", F.concat_ws(":", F.col("i")["type"], F.col("i")["identifier"]).alias("k"))
                 .collect())
    by_key = {}
    for r in idents:
        by_key.setdefault(r["k"], []).append(r["book_id"])
    pairs = [(ids[0], other) for ids in by_key.values() for other in ids] + [(r["book_id"], r["book_id"]) for r in idents]
    want = {b: v for b, v in union_find_components(pairs).items() if v[1] >= 2}
    got = {r["book_id"]: (r["cluster_id"], r["cluster_size"]) for r in components.duplicate_isbn_clusters(cat).collect()}
    assert got == want


def test_coauthor_components_equal_union_find(spark):
    cat = read_catalog(spark, data_dir("sf0.01"))
    lists = [[a for a in r["book_authors"] if a is not None and a.lower() not in ("null", "unknown")]
             for r in cat.select("book_authors").collect()]
    pairs = [(names[0], n) for names in lists if names for n in names]
    want = union_find_components(pairs)
    got = {r["author"]: (r["component"], r["component_size"]) for r in components.coauthor_components(cat).collect()}
    assert got == want


def test_author_sketches(spark):
    cat = read_catalog(spark, data_dir("sf0.1"))
    exact = cat.select(F.explode("book_authors").alias("a")).where(known("a")).distinct().count()
    est = sketches.approx_distinct_authors(cat).first()[0]
    assert abs(est - exact) <= 0.05 * exact
    n = cat.count()
    firsts = (cat.select(F.get("book_authors", 0).alias("a")).where(known("a"))
                 .groupBy("a").count().collect())
    got = {r["author"]: r["approx_count"] for r in sketches.approx_top_first_authors(cat).collect()}
    for r in firsts:
        if r["count"] >= 0.005 * n:
            assert r["a"] in got
        if r["count"] < 0.004 * n:
            assert r["a"] not in got
        if r["a"] in got:
            assert abs(got[r["a"]] - r["count"]) <= 0.001 * n
    assert sketches.approx_distinct_authors(cat.limit(0)).first()[0] == 0


def test_category_model_beats_the_bar_on_held_out_books(spark):
    cat = read_catalog(spark, data_dir("sf0.1"))
    train = classify.training_books(cat)
    held, rest = train.randomSplit([0.1, 0.9], 1)
    fitted = classify.fit_category_model(rest)
    pred = classify.predict_categories(fitted, held).join(held.select("book_id", "label_text"), "book_id")
    accuracy = pred.agg(F.avg((F.col("predicted_category") == F.col("label_text")).cast("double"))).first()[0]
    majority = rest.groupBy("label_text").count().agg(F.max("count")).first()[0] / rest.count()
    assert accuracy >= 0.9 * majority
    labels = {r[0] for r in train.select("label_text").distinct().collect()}
    out = classify.predict_first_category(cat)
    assert out.count() == cat.where(F.size("categories") == 0).count()
    assert {r[0] for r in out.select("predicted_category").distinct().collect()} <= labels


def _split_files(table_path, folder, parts):
    """Write the rows of one parquet file into ``parts`` files, in reverse order of arrival."""
    t = pq.read_table(table_path)
    t = t.take(list(reversed(range(t.num_rows))))
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
