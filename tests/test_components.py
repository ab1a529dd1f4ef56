"""Connected components against a union-find over the same edges."""

import random

from librarium.operators.components import bipartite_components, connected_components


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def found(df):
    return {tuple(r)[0]: tuple(r)[1] for r in df.collect()}


def test_long_chain_whose_ids_fall_is_one_component(spark):
    chain = [(1000 - i, 999 - i) for i in range(1000)]
    assert set(found(connected_components(spark.createDataFrame(chain, "src long, dst long"))).values()) == {0}


def test_random_graphs_loops_repeats_and_nulls(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(7, 7), (None, 3), (4, None)]
    edges += edges[:20]
    got = found(connected_components(spark.createDataFrame(edges, "src long, dst long")))
    assert got == union_find(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_nodes_that_share_keys(spark):
    rows = [("b", 1), ("a", 1), ("c", 2), ("b", 2), ("d", 3)]
    assert found(bipartite_components(spark.createDataFrame(rows, "node string, key long"))) == \
        {"a": "a", "b": "a", "c": "a", "d": "d"}


def test_maps_of_all_rounds_are_joined_without_broadcasts(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(50)], "src long, dst long")
    plan = connected_components(chain)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
