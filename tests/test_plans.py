"""Plan shape: no Python UDFs, top-k without a global sort, filters and columns pushed to the scan."""

from librarium.operators import analyses as A
from librarium.operators import search as S
from librarium.sources.tables import read_catalog
from tests.support import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_analyses_stay_in_the_jvm(spark):
    cat = read_catalog(spark, data_dir("sf0.001"))
    for fn in (A.best_rated_publisher, A.multi_publisher_authors, A.rating_outliers, A.search_key_counts):
        text = plan(fn(cat))
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_k_uses_take_ordered(spark):
    cat = read_catalog(spark, data_dir("sf0.001"))
    assert "TakeOrderedAndProject" in plan(A.most_expensive(cat))
    assert "TakeOrderedAndProject" in plan(S.search_books(cat, title="a"))


def test_scan_reads_only_needed_columns(spark):
    cat = read_catalog(spark, data_dir("sf0.001"))
    text = plan(A.top_publisher(cat))
    assert "ReadSchema: struct<publisher:string>" in text
    text = plan(A.most_expensive(cat))
    assert "PushedFilters: [IsNotNull(amount_retailPrice)]" in text
