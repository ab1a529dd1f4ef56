"""Source mixing, SimHash near-duplicates and URL rules against brute-force versions."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from librarium.llm import mixing, queries, simhash, url_rules

DOCUMENT = "doc_id long, text string, source string, size string, taken string"


def documents(spark, rows):
    """Rows of (doc_id, text, source) with two further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "x", "y") for row in rows], DOCUMENT)


# ---------------------------------------------------------------- mixing

def mix_rows(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.randrange(0, 60)), rng.choice(["a", "b", "b", "b", "ä", None])) for i in range(400)]
    return rows + [(400, None, "a"), (401, "", "empty"), (402, " \t\n", "b"), rows[0], rows[0]]


def test_mix_meets_targets_and_is_repeatable(spark):
    docs = documents(spark, mix_rows(spark))
    rows = mixing.mix(docs).select("document.doc_id", "document.source", "size", "source_size", "target", "taken",
                                   "positions").collect()
    assert len(rows) == 405
    sources = {r["source"] for r in rows}
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    for source in sources:
        own = [r for r in rows if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
        assert all(0 <= r["taken"] <= 3 * r["size"] for r in own)
        assert all(0 <= p < 1 for r in own for p in r["positions"])
    again = mixing.mix(docs.repartition(7)).select("document.doc_id", "taken")
    assert sorted(map(tuple, again.collect())) == sorted((r["doc_id"], r["taken"]) for r in rows)


def test_targets_reshare_what_sources_cannot_give():
    got = mixing.targets({"a": 10, "b": 100, "c": 1000}, {"a": 1, "b": 2, "c": 3}, 3)
    assert got == {"a": 30.0, "b": 300.0, "c": 780.0}
    assert mixing.targets({}, {}, 3) == {}
    assert mixing.targets({"a": 0}, {"a": 1}, 3) == {"a": 0.0}


def test_curriculum_moves_sources_in_time(spark):
    docs = documents(spark, [(i, "w w w w", "early" if i % 2 else "late") for i in range(400)])
    mixed = mixing.mix(docs, {"early": [3.0, 1.0], "late": [1.0, 3.0]})
    first = mixed.select("document.source", F.explode("positions").alias("p")).where("p < 0.5").groupBy("source").count()
    assert {r["source"]: r["count"] for r in first.collect()} == {"early": 150, "late": 50}


def test_mixed_documents_have_the_columns_of_the_input(spark):
    docs = documents(spark, mix_rows(spark))
    out = mixing.mixed_documents(mixing.mix(docs))
    assert out.columns == docs.columns
    assert out.count() > 0


def test_mix_of_nothing(spark):
    assert mixing.mix(documents(spark, []).limit(0)).count() == 0


# ---------------------------------------------------------------- SimHash

def plain_fingerprint(text, n):
    words = [w for w in "".join(c if c not in "\t\n\v\f\r" else " " for c in text or "").split(" ") if w]
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
    shingles = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_follow_the_definition():
    rng = random.Random(1)
    texts = [None, "", "  \n", "One", "one two", "Ä b\x00c d\u00a0e f g", " ".join(rng.choices("abcXYZ", k=70_000))]
    texts += [" ".join(rng.choices(["the", "cat", "SAT", "on", "é"], k=rng.randrange(1, 30))) for _ in range(50)]
    assert [simhash.fingerprint(t, 4) for t in texts] == [plain_fingerprint(t, 4) for t in texts]


def test_every_pair_within_four_bits_shares_a_key():
    rng = random.Random(2)
    for bits in [b for n in (1, 2) for b in combinations(range(64), n)] + [rng.sample(range(64), 4) for _ in range(4000)]:
        a = rng.getrandbits(64)
        pair = np.array([a, a ^ sum(1 << b for b in bits)], np.uint64)
        rows, keys = simhash.keys_of(pair)
        assert set(keys[rows == 0]) & set(keys[rows == 1]), bits


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    rows = [(1000 - i, " ".join(rng.choices("abcdefgh", k=300)), "s") for i in range(40)]
    for i in range(60):
        words = rng.choice(rows)[1].split(" ")
        words[rng.randrange(300)] = "new"
        rows.append((i, " ".join(words), "s"))
    rows += [(2000, None, "s"), (2001, "", "s"), (2002, "\t", "s"), (500, rows[0][1], None), rows[3]]
    prints = {i: plain_fingerprint(t, 4) for i, t, _ in rows}
    group = {i: i for i in prints}
    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = simhash.near_duplicates(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {r["id"]: r["component"] for r in got} == group
    assert len(set(group.values())) < len(group) - 20


def test_keys_of_fingerprints_are_joined_without_broadcasts(spark):
    prints = spark.range(50).toDF("fingerprint")
    plan = simhash.linked_fingerprints(prints, 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_no_documents_have_no_groups(spark):
    assert simhash.near_duplicates(documents(spark, []).limit(0)).count() == 0


# ---------------------------------------------------------------- URL rules

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"), ("deep.example.org", "/", "block")]
URLS = ["http://a.example.org/es/1", "https://EXAMPLE.org/en/12?x=/es/", "http://notexample.org/es/", "http://b.com/fr/",
        "http://b.com/fr", "http://com/de/x#y", "ftp://org", "http://org/", "http://x.org:80/", "mailto:a@b.org", "", None,
        "http://a.deep.example.org/es/1", "http://example.org./es/", "x://y://z.com/de/", "http:///de/",
        "http://" + "a." * 3000 + "com/de/" + "z" * 100_000, "http://e.org/a\nb?c"]


def plain_verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = rest.split("/")[0].split("?")[0].split("#")[0]
    path = rest[len(host):].split("?")[0].split("#")[0]
    host = host.lower()
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_url_verdicts(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)] + [(0, URLS[0], "x")],
                                  "page_id long, url string, host string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"))
    assert sorted(map(tuple, got.collect()), key=repr) == \
        sorted([(i, *plain_verdict(u)) for i, u in [*enumerate(URLS), (0, URLS[0])]], key=repr)


def test_url_verdicts_without_rules_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert [tuple(r) for r in url_rules.judge_urls(pages, none, "block").collect()] == [(1, "a.b", "/c", None, "block")]
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_rules_of_the_crawl(spark, tmp_path):
    urls = ["https://a.org/", "http://example.org/es/1", "http://www.example.org/en/12", "http://example.org/en/2",
            "http://b.com/fr/", "http://b.com/de/", "http://b.net/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = queries.judge_page_urls(spark, str(tmp_path)).orderBy("page_id").select("rule", "verdict").collect()
    assert list(map(tuple, got)) == [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
                                     ("org/", "allow"), ("com/fr/", "allow"), ("com/de/", "block"), (None, "allow")]
