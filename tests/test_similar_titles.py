"""Titles that share most of their words, against a comparison of all pairs."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from librarium.operators import similarity


def catalog_of(spark, titles):
    return spark.createDataFrame([(f"b{i:04}", title) for i, title in enumerate(titles)], "book_id string, book_title string")


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_pairs_equal_those_of_all_pairs(spark, threshold):
    rng = random.Random(6)
    titles = [" ".join(rng.sample("abcdefghijklmnopqrstuvwx", rng.randrange(1, 20))) for _ in range(60)]
    for title in titles[:]:
        words = title.split()
        words[rng.randrange(len(words))] = rng.choice(["new", "a", ""])
        titles.append(" ".join(words))
    want = {}
    for (i, a), (j, b) in combinations(enumerate(set(t.split()) for t in titles), 2):
        if a and b and Fraction(len(a & b), len(a | b)) >= Fraction(threshold):
            want[f"b{i:04}", f"b{j:04}"] = len(a & b) / len(a | b)
    got = similarity.near_duplicate_titles(catalog_of(spark, titles), threshold).collect()
    assert {(r[0], r[1]): r[2] for r in got} == want and len(got) == len(want) > 10


def test_titles_that_share_few_words_are_not_compared(spark):
    # Each title has words of its own, and one or two that many titles have.
    titles = [f"w{i % 7} v{i % 5} x{i} y{i} z{i}" for i in range(200)] + [f"common w{i % 50} v{i % 40} u{i % 30}" for i in range(200)]
    keys = similarity.prefix_keys(similarity.word_sets(similarity.title_words(catalog_of(spark, titles))), Fraction("0.8"))
    assert keys.groupBy("key").agg(F.count_distinct("words").alias("n")).where("n > 1").count() == 0
