"""The corpus pipeline over the smallest tables: stages keep the columns and drop what they should."""

import os
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from librarium.llm import decontamination, mixing, simhash, token_files
from librarium.session import stage
from librarium.sources.tables import read_table


def test_stages_in_turn(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_table(spark, folder, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, step in corpus_pipeline.STAGES:
        before, docs = docs, stage(step(spark, docs, folder), name)
        if name != "token_files":
            assert docs.columns == columns
            counts.append(docs.count())
        if name == "near_duplicates":
            assert simhash.near_duplicates(docs).where("id != component").count() == 0
        if name == "decontamination":
            found = decontamination.find_passages(decontamination.build_index(docs), read_table(spark, folder, "benchmark"))
            assert found.where("size(spans) > 0").count() == 0
    assert counts[0] >= counts[1] >= counts[2] >= counts[3] > counts[0] / 2
    written = token_files.read_token_files(docs, digest=True)
    assert written.count() == before.count() == counts[4]


def test_token_files_follow_the_training_order(spark):
    rows = [(i, f"some words of text {i}", "en", "ab"[i % 2], 20) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = stage(mixing.mix(docs), "mix")
    place = {(r["id"], r["copy"]): r["position"] for r in mixed.selectExpr(
        "document.doc_id id", "posexplode(positions) (copy, position)").collect()}
    files = corpus_pipeline.write_tokens(spark, stage(mixing.mixed_documents(mixed), "mixed"), "")
    copies, positions = Counter(), []
    for row in token_files.read_token_files(files).orderBy("start").collect():
        positions.append(place[row["id"], copies[row["id"]]])
        copies[row["id"]] += 1
    assert len(positions) > 30 and positions == sorted(positions)


def test_decisions_reach_rows_without_an_id_or_with_a_repeated_one(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs, items = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    leak = items.orderBy(F.length("text").desc()).first()["text"]
    # Made-up texts for the test.
    one, two = (" ".join(f"{word}{i}" for i in range(60)) for word in ("kelp", "moss"))
    rows = [(7, one), (7, one), (7, two), (None, one), (None, two), (-3, two), (None, leak), (None, "fern " + one[:200])]
    made = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], docs.schema)
    kept = corpus_pipeline.drop_near_duplicates(spark, stage(made, "made"), folder)
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(7, one), (-3, two), (None, leak), rows[-1]}
    assert kept.count() == 4
    clean = corpus_pipeline.drop_contaminated(spark, stage(kept, "kept"), folder)
    assert leak not in {r["text"] for r in clean.collect()} and clean.count() == 3
    twice = stage(docs.unionByName(docs.withColumn("doc_id", F.lit(None).cast("long"))), "twice")
    harmless = corpus_pipeline.drop_toxic(spark, twice, folder)
    assert harmless.where("doc_id is null").count() == harmless.where("doc_id is not null").count() < docs.count()


def test_rejected_documents_are_left_out_where_they_are_read(spark):
    docs = stage(spark.range(0, 70_000, 1, 2).selectExpr("if(id % 3 = 0, null, id % 5) doc_id", "id n"), "docs")
    keyed = corpus_pipeline._keyed(docs)
    rejected = stage(keyed.where("n % 7 = 0 or n between 40000 and 40100").select(F.col("key").alias("id")), "rejected")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = corpus_pipeline._without(keyed, rejected)
        assert kept.columns == docs.columns
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["n"] for r in kept.collect()) == [n for n in range(70_000) if n % 7 and not 40_000 <= n <= 40_100]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
