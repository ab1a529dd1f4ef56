"""Small hand-built catalogs that pin each rule of the analyses, search and ingest."""

from decimal import Decimal

import pytest

from librarium.operators import analyses as A
from librarium.operators import ingest as I
from librarium.operators import search as S
from librarium.sources.schema import CATALOG_COLUMNS, CATALOG_SCHEMA, VOLUMES_SCHEMA


def book(i, **kw):
    row = {c: None for c in CATALOG_COLUMNS}
    row.update(book_id=f"b{i:03d}", search_key="key", book_authors=[], industryIdentifiers=[], categories=[],
               imageLinks={}, first_seq=i, last_seq=i)
    for k, v in kw.items():
        if k in ("averageRating", "amount_listPrice", "amount_retailPrice") and v is not None:
            v = Decimal(str(v))
        row[k] = v
    return tuple(row[c] for c in CATALOG_COLUMNS)


def catalog(spark, *books):
    return spark.createDataFrame(list(books), CATALOG_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_format_counts_treats_unknown_format_as_physical(spark):
    c = catalog(spark, book(1, isEbook=True), book(2, isEbook=False), book(3, isEbook=None))
    assert sorted(rows(A.format_counts(c))) == [(0, 2), (1, 1)]


def test_long_recent_books_compares_date_text(spark):
    c = catalog(spark, book(1, book_title="A", pageCount=500, year="2010"),
                book(2, book_title="B", pageCount=500, year="2010-05"),
                book(3, book_title="C", pageCount=500, year="2011"))
    assert sorted(r[0] for r in rows(A.long_recent_books(c))) == ["B", "C"]
    assert sorted(r[0] for r in rows(A.long_recent_books_by_year(c))) == ["C"]


def test_discount_is_strict_and_exact(spark):
    c = catalog(spark, book(1, book_title="A", amount_listPrice=10, amount_retailPrice=8),
                book(2, book_title="B", amount_listPrice=10, amount_retailPrice=7.99),
                book(3, book_title="C", amount_listPrice=0, amount_retailPrice=0))
    assert [r[0] for r in rows(A.discounted_books(c))] == ["B"]


def test_average_pages_count_missing_as_zero(spark):
    c = catalog(spark, book(1, pageCount=100, isEbook=True), book(2, pageCount=None, isEbook=True))
    assert rows(A.avg_pages_by_format(c)) == [(1, Decimal("50.0000"))]


def test_top_authors_use_known_first_authors_only(spark):
    c = catalog(spark, book(1, book_authors=["A", "B"]), book(2, book_authors=["Unknown", "B"]),
                book(3, book_authors=[]))
    assert rows(A.top_authors(c)) == [("A", 1)]


def test_many_author_books_is_strict(spark):
    c = catalog(spark, book(1, book_title="T3", book_authors=["a", "b", "c"]),
                book(2, book_title="T4", book_authors=["a", "b", "c", "null"]))
    assert rows(A.many_author_books(c)) == [("T4", 4)]


def test_same_author_same_year_reads_missing_author_as_unknown(spark):
    c = catalog(spark, book(1, book_authors=[], year="2001"), book(2, book_authors=["unknown"], year="2001"))
    assert rows(A.same_author_same_year(c)) == [("UNKNOWN", "2001", 2)]


def test_priciest_year_lets_unknown_win(spark):
    c = catalog(spark, book(1, amount_retailPrice=50), book(2, amount_retailPrice=10, year="2001"))
    assert rows(A.priciest_year(c)) == [("Unknown", Decimal("50.000000"))]


def test_multi_year_counts_date_texts_not_runs(spark):
    c = catalog(spark, *[book(i, book_authors=["A"], year=y) for i, y in enumerate(["2001", "2001-02", "2009"])])
    assert rows(A.multi_year_authors(c)) == [("A", 3)]
    assert rows(A.consecutive_year_authors(c)) == [(0,)]


def test_consecutive_years_counted_for_any_position(spark):
    c = catalog(spark, *[book(i, book_authors=["X", "A"], year=f"{2000 + i}-01") for i in range(3)])
    assert rows(A.consecutive_year_authors(c)) == [(2,)]


def test_multi_publisher_authors_only_look_at_first_five(spark):
    authors = ["a1", "a2", "a3", "a4", "a5", "six"]
    c = catalog(spark, book(1, book_authors=authors, year="2001", publisher="P"),
                book(2, book_authors=authors, year="2001", publisher="Q"))
    got = rows(A.multi_publisher_authors(c))
    assert ("six", "2001", 2) not in got and len(got) == 5
    by_any = rows(A.multi_publisher_book_counts(c))
    assert ("six", "2001", 2, 2) in by_any


def test_avg_price_by_format_has_one_row_even_when_empty(spark):
    assert rows(A.avg_price_by_format(catalog(spark))) == [(None, None)]
    c = catalog(spark, book(1, isEbook=False, amount_retailPrice=3))
    assert rows(A.avg_price_by_format(c)) == [(None, Decimal("3.000000"))]


def test_rating_outliers_use_population_deviation(spark):
    ratings = [1, 4, 4, 4, 4, 5]
    c = catalog(spark, *[book(i, book_title=f"T{i}", averageRating=r) for i, r in enumerate(ratings)])
    assert [r[1] for r in rows(A.rating_outliers(c))] == [Decimal("1.00")]
    same = catalog(spark, *[book(i, book_title=f"T{i}", averageRating=4.1) for i in range(7)])
    assert rows(A.rating_outliers(same)) == []


def test_best_rated_publisher_counts_unrated_as_zero(spark):
    books = [book(i, publisher="X", averageRating=5) for i in range(10)]
    books += [book(20, publisher="Y", averageRating=4.4)] + [book(21 + i, publisher="Y") for i in range(10)]
    got = rows(A.best_rated_publisher(catalog(spark, *books)))
    assert got == [("Y", Decimal("0.400000"), 11)]


def test_top_publisher_folds_case_and_skips_placeholders(spark):
    c = catalog(spark, book(1, publisher="Acme"), book(2, publisher="ACME"),
                *[book(3 + i, publisher="unknown") for i in range(3)])
    assert rows(A.top_publisher(c)) == [("ACME", 2)]


def test_search_ignores_case_and_accents_and_keeps_wildcards_literal(spark):
    c = catalog(spark, book(1, book_title="Café"), book(2, book_title="abc"))
    assert [r[0] for r in rows(S.search_books(c, title="CAFE"))] == ["b001"]
    assert rows(S.search_books(c, title="a%c")) == []
    assert [r[0] for r in rows(S.search_books(c, title="a%c", wildcards=True))] == ["b002"]


def test_author_search_matches_each_name_on_its_own(spark):
    c = catalog(spark, book(1, book_authors=["Ann", "Bo"]))
    assert rows(S.search_books(c, author="n B")) == []
    assert len(rows(S.search_books(c, author="bo"))) == 1


def volume(seq, id_="v1", key="k", **vi):
    return (seq, key, id_, None, vi or None, None)


def volumes(spark, *rows_):
    import datetime as dt
    fixed = [(s, k, i, dt.datetime(2026, 1, 1), v, si) for s, k, i, _, v, si in rows_]
    return spark.createDataFrame(fixed, VOLUMES_SCHEMA)


def test_flatten_defaults_collections_when_only_id_is_present(spark):
    v = volumes(spark, (1, "k", "x", None, None, None))
    r = I.flatten_volumes(v).first()
    assert r["book_authors"] == [] and r["categories"] == [] and r["imageLinks"] == {}
    assert r["book_title"] is None and r["isEbook"] is None


def test_validation_rejects_bad_rows_and_keeps_the_rest(spark):
    v = volumes(spark, volume(1, None, title="ok"), volume(2, "x", title="t" * 256),
                volume(3, "y", averageRating=12.0), volume(4, "z", title="fine"))
    got = {r["seq"]: r["reasons"] for r in I.validate_books(v).collect()}
    assert got == {1: ["null_id"], 2: ["long_title"], 3: ["bad_rating"], 4: []}


def test_merge_takes_latest_title_and_first_other_columns(spark):
    v = volumes(spark, volume(1, "v", key="k1", title="T1"), volume(2, "v", key="k2", pageCount=9))
    r = I.merge_sightings(v).first()
    assert (r["search_key"], r["book_title"], r["pageCount"], r["first_seq"], r["last_seq"]) == ("k2", None, None, 1, 2)
    report = rows(I.ingest_report(v))
    assert sorted(report) == [("k1", 1, 1, 0), ("k2", 1, 1, 0)]


def page(run, start, items=None, status=200, max_results=100, body=None):
    import datetime as dt
    import json
    if body is None:
        body = json.dumps({"kind": "k", "items": [{"id": f"r{run}p{start}i{i}"} for i in range(items)]}
                          if items else {"kind": "k"})
    return (run, "key", max_results, start, status, dt.datetime(2026, 1, 1), body)
