"""Jobs over a folder of tables: read, apply one operator to the whole table, return its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from librarium.llm import (
    decontamination,
    main_text,
    mixing,
    quality,
    quality_rules,
    simhash,
    token_alignment,
    token_files,
    toxicity,
    url_rules,
    vectors,
    warc,
)
from librarium.llm.labelled import labelled_sample
from librarium.session import stage
from librarium.sources.tables import read_table

#: URL rules of the crawl: host, path, verdict.
CRAWL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
               ("com", "/fr/", "allow"), ("com", "/de/", "block")]
#: Documents count as toxic from this score on.
TOXIC_FROM = 0.7
#: Documents count as good from this score on.
GOOD_FROM = 0.3
#: Texts labelled as good that quality rules trust at most; picked by a hash of their id.
TRUSTED_ROWS = 20_000
#: When the crawl's pages were fetched, as their archive records state it.
CRAWL_DATE = "2026-01-01T00:00:00Z"


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document, in training order."""
    sized = stage(read_table(spark, folder, "documents")
                  .select("doc_id", "source", mixing.count_words(F.col("text")).alias("words")), "document-sizes")
    mixed = mixing.mix(sized, size=F.col("words"))
    return (mixed.select("document.doc_id", "size", "source_size", "target", "taken",
                         F.element_at(F.concat("positions", F.array(F.lit(2.0))), 1).alias("position"))
                 .orderBy("position", "doc_id")
                 .withColumn("position", F.when(F.col("taken") > 0, F.col("position"))))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the group of near-duplicates that it belongs to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for each page's URL."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, folder, "pages"), rules)


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document belong to passages of benchmark items, and of which items."""
    index = decontamination.build_index(read_table(spark, folder, "documents"))
    found = decontamination.find_passages(index, read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    hit = decontamination.covered_words()
    return found.select(F.col("id").alias("doc_id"), "n_words", hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, by a model that has not seen the labels of every third one."""
    documents = read_table(spark, folder, "documents")
    held_out = held_out_fold("doc_id", 3, 1)
    model = toxicity.fit(documents, read_table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score(documents, model)
    return scored.select(F.col("id").alias("doc_id"), held_out_fold("id", 3, 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def held_out_fold(id_column: str, folds: int, fold: int) -> Column:
    """Whether an id belongs to the fold that models are never fitted on."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold


def write_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files, read them back, and describe what each document got."""
    files = token_files.write_token_files(read_table(spark, folder, "documents"), tokenizer_path())
    written = token_files.read_token_files(files, digest=True)
    return written.select(F.col("id").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), "ids_crc32")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer, by default the byte-level BPE one, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, by a model that has not seen the labels of every fifth one."""
    documents = read_table(spark, folder, "documents")
    model = quality.fit(documents, read_table(spark, folder, "labels").where(~held_out_fold("doc_id", 5, 0)), ["n_chars"])
    scored = quality.score(documents, model)
    return scored.select(F.col("id").alias("doc_id"), held_out_fold("id", 5, 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    found = main_text.extract_main_text(read_table(spark, folder, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read these back, and list their records."""
    pages = read_table(spark, folder, "pages")
    records = warc.read_archives(warc.write_archives(pages, CRAWL_DATE), payloads=False)
    kind = pages.schema["page_id"].dataType
    return records.select(F.col("page").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast(kind).alias("refers_to"))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all embeddings; one of each group is kept."""
    found = vectors.similar_vectors(read_table(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def align_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers relate in each document."""
    found = token_alignment.align_tokens(read_table(spark, folder, "documents"), tokenizer_path(),
                                         tokenizer_path("piece_bpe_32k.model"))
    return found.withColumnRenamed("id", "doc_id")


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document, and whether it reads like those labelled as good."""
    documents = read_table(spark, folder, "documents")
    good = read_table(spark, folder, "labels").where("quality = 1")
    trusted = labelled_sample(documents.select(F.col("doc_id").alias("id"), "text"), good, TRUSTED_ROWS, "doc_id", "quality")
    judged = quality_rules.judge(documents, quality_rules.fit(trusted, documents))
    return judged.withColumnRenamed("id", "doc_id")
