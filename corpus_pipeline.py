"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the stored documents that the one before kept and returns
those that it keeps, with the same columns; the last one returns what it wrote.
Every stage's result is a table in the shared folder, so a run that loses executors
repeats tasks, not stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from librarium.llm import decontamination, mixing, simhash, token_files, toxicity
from librarium.llm.queries import TOXIC_FROM, tokenizer_path
from librarium.session import stage
from librarium.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """Stored documents with a ``key`` for each row, whether its id is missing or repeated.

    Keys sort by id, negative ones first and missing ones last, then by the row's place in the table.
    """
    by_id = F.lpad(F.hex(F.col("doc_id").bitwiseXOR(F.lit(-1 << 63))), 16, "0")
    # A digest of the file's path keeps keys short, so that lists of them stay small.
    return docs.withColumn("key", F.concat_ws(" ", F.coalesce(by_id, F.lit("none")), F.hex(F.xxhash64("_metadata.file_path")),
                                              F.hex("_metadata.row_index")))


def _place(key: Column) -> tuple[Column, Column, Column]:
    """Where the row of a key stands: its file, a range of rows there, and its place in that range."""
    row = F.conv(F.split_part(key, F.lit(" "), F.lit(3)), 16, 10).cast("long") + 1
    return F.split_part(key, F.lit(" "), F.lit(2)), F.bitmap_bucket_number(row), F.bitmap_bit_position(row)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The keyed documents whose ``id`` in ``rejected`` is not their key, without the key.

    Rejected rows are marked in a bitmap for each range of some 32,000 rows of a file. These are small enough to send
    to every executor, so that documents are filtered where they are read and no text is shuffled.
    """
    file, rows, place = _place(F.col("id"))
    marks = rejected.groupBy(file.alias("file"), rows.alias("rows")).agg(F.bitmap_construct_agg(place).alias("marks"))
    file, rows, place = _place(F.col("key"))
    byte = F.conv(F.hex(F.substring("marks", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (place % 8).cast("int")) == 1
    return (docs.withColumns({"file": file, "rows": rows}).join(F.broadcast(marks), ["file", "rows"], "left")
                .where(~F.coalesce(marked, F.lit(False))).select(*[c for c in docs.columns if c != "key"]))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a model fitted on the labelled ones calls toxic."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    # The whole row serves as the id, so that the score decides on it where it stands.
    scored = toxicity.score(docs.select(F.struct("*").alias("row"), "text"), model, "row")
    return scored.where(F.col("score") < TOXIC_FROM).select("id.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the first of those with the smallest id, of each group of near-duplicates."""
    keyed = _keyed(docs)
    return _without(keyed, stage(simhash.near_duplicates(keyed, id_column="key").where("id != component"), "repeats"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold passages of benchmark items."""
    keyed = _keyed(docs)
    found = decontamination.find_passages(decontamination.build_index(keyed, "key"), read_table(spark, sf_dir, "benchmark"))
    return _without(keyed, stage(found.where(F.size("spans") > 0).select("id"), "contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks, in training order.

    Places are found from sizes alone; the texts join them at the end, on their way to their place.
    """
    keyed = _keyed(docs)
    sizes = stage(keyed.select("key", "doc_id", "source", mixing.count_words(F.col("text")).alias("words")), "sizes")
    copies = mixing.copies_of(mixing.mix(sizes, size=F.col("words")))
    places = stage(copies.select("document.key", "position", "order"), "places")
    return keyed.join(places, "key").orderBy("position", "order").select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents in the order in which their table holds them; returns the list of files."""
    return token_files.write_token_files(docs, tokenizer_path(), as_stored=True)


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_near_duplicates), ("decontamination", drop_contaminated),
          ("mixing", mix_sources), ("token_files", write_tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
