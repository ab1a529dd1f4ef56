"""Relevance search, unmet requests and searches over an indexed store against plain versions."""

import math
import os
import re
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from librarium.functions.text import fold_text
from librarium.operators import ingest as I
from librarium.operators import ranking
from librarium.operators import search as S
from librarium.plans import search_jobs
from librarium.plans.reference_sql import reference_sql
from librarium.session import shared_dir
from librarium.sources.tables import read_catalog, read_table
from tests.support import data_dir, duck, duck_rows

TERMS = list(S.REQUEST_TERMS.values())


def plain_words(*parts):
    return [w for part in parts if part for w in re.split(r"[^\w\u0080-\U0010ffff]+|_", fold_text(part), flags=re.ASCII) if w]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ranked_search_scores_every_book_that_shares_a_word(spark, scale):
    books = [(b["book_id"], Counter(plain_words(b["book_title"], b["book_subtitle"], b["book_description"],
                                                *(b["book_authors"] or []), *(b["categories"] or []))))
             for b in read_catalog(spark, data_dir(scale)).collect()]
    mean = sum(c.total() for _, c in books) / len(books)
    spread = Counter(w for _, c in books for w in c)
    want = {}
    for run in read_table(spark, data_dir(scale), "fetch_runs").collect():
        scores = []
        for book, count in books:
            shared = [w for w in set(plain_words(run["search_key"])) if w in count]
            score = sum(math.log(1 + (len(books) - spread[w] + 0.5) / (spread[w] + 0.5)) * 2.2 * count[w]
                        / (count[w] + 0.3 + 0.9 * count.total() / mean) for w in shared)
            scores += [(-round(score, 6), book)] if shared else []
        want |= {(run["run_id"], i + 1): (book, -score) for i, (score, book) in enumerate(sorted(scores)[:run["max_results"]])}
    got = {(r["run_id"], r["position"]): (r["book_id"], r["score"]) for r in search_jobs.ranked_search(spark, data_dir(scale)).collect()}
    assert got.keys() == want.keys() and want
    assert all(got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 2e-6 for k in want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unmet_searches_are_the_requests_without_a_match(spark, scale):
    met = {row[0] for row in duck_rows(duck(data_dir(scale)), reference_sql("batch_search"))[1]}
    want = defaultdict(list)
    for r in read_table(spark, data_dir(scale), "search_requests").collect():
        if r["request_id"] not in met:
            same = str.lower if r["wildcards"] else fold_text
            want[r["wildcards"], *[same(r[t]) if r[t] else None for t in TERMS]].append(r)
    got = search_jobs.unmet_searches(spark, data_dir(scale)).collect()
    least = lambda rows, term: min((r[term] for r in rows if r[term]), default=None)
    assert Counter(tuple(r) for r in got) == Counter(
        (*[least(rows, t) for t in TERMS], key[0], len(rows), min(r["requested_at"] for r in rows), max(r["requested_at"] for r in rows))
        for key, rows in want.items())
    assert [r["request_count"] for r in got] == sorted((r["request_count"] for r in got), reverse=True)


def test_short_terms_and_bare_wildcards_are_looked_up_too(spark):
    catalog = read_catalog(spark, data_dir("sf0.001"))
    rows = [(1, "a", None, False), (2, "%", None, True), (3, "_a", "o", True), (4, "", None, False), (5, "%", None, False), (6, None, "é", False)]
    requests = spark.createDataFrame([(i, t, a, None, None, None, w, 7) for i, t, a, w in rows],
                                     f"request_id long, {', '.join(f'{t} string' for t in TERMS)}, wildcards boolean, max_rows int")
    got = defaultdict(list)
    for r in S.batch_search(catalog, requests).collect():
        got[r["request_id"]].append(r["book_id"])
    for i, title, author, wildcards in rows:
        want = [r["book_id"] for r in S.search_books(catalog, title=title, author=author, wildcards=wildcards, limit=7).collect()]
        assert sorted(got[i]) == want


def small_catalog(spark, copies=1):
    """Made-up books; each copy of the catalog has ids of its own."""
    rows = [(f"{k}-{i}", f"Tale {i} of the river", None, None, [f"Author {i % 9}"], "House", "fiction" if i % 2 else "poetry", ["Fiction"])
            for k in range(copies) for i in range(60)]
    return spark.createDataFrame(rows, "book_id string, book_title string, book_subtitle string, book_description string, "
                                       "book_authors array<string>, publisher string, search_key string, categories array<string>")


def written_by(spark, job):
    """Bytes that a job leaves in the shared folder."""
    def size():
        return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(shared_dir(spark)) for f in files if f.endswith(".parquet"))
    before = size()
    job().count()
    return size() - before


@pytest.mark.parametrize("job", [S.batch_search, S.unmet_searches])
def test_searches_write_no_more_for_a_larger_catalog(spark, job):
    rows = [(i, term, None, None, None, None, False, 9) for i, term in enumerate(["river", "tale 1", "OF", "no such book"])]
    requests = (spark.createDataFrame(rows, f"request_id long, {', '.join(f'{t} string' for t in TERMS)}, wildcards boolean, max_rows int")
                     .withColumn("requested_at", F.lit("2026-01-01").cast("timestamp")))
    once = written_by(spark, lambda: job(small_catalog(spark), requests))
    assert 0 < written_by(spark, lambda: job(small_catalog(spark, 40), requests)) < 1.2 * once


def test_queries_of_the_same_words_are_answered_once(spark):
    runs = spark.createDataFrame([(1, " Fiction", 2), (2, "fiction", 5), (3, "FICTION!", 1), (4, "fiction fiction", 0), (5, " ", 9)],
                                 "run_id long, search_key string, max_results int")
    _, asked = ranking.distinct_queries(runs, "run_id", "search_key", "max_results")
    assert [tuple(r) for r in asked.collect()] == [("fiction", 5, "fiction")]
    got = defaultdict(list)
    for r in ranking.ranked_search(small_catalog(spark), runs).orderBy("run_id", "position").collect():
        got[r["run_id"]].append(r["book_id"])
    assert len(got[2]) == 5 and dict(got) == {1: got[2][:2], 2: got[2], 3: got[2][:1]}
