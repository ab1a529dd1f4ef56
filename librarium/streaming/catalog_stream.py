"""Incremental catalog maintenance with Structured Streaming.

Sightings (or landed pages) arrive as files in a folder. Each micro-batch is
applied with ``foreachBatch``:

* rejected rows of the batch go to a per-batch quarantine folder,
* the per-search-key report of the batch is written,
* accepted rows are folded and added to the catalog store as a layer, and a
  new snapshot lists it -- the commit point.

A batch writes in proportion to its own size. What a stream has to remember
between batches, such as the pages of runs that are still open, lies in further
tables of the same snapshot, so it is committed with the catalog or not at all.

Progress is durable twice over: Spark's checkpoint records the offsets of
every batch, and each snapshot records the last batch of every stream. After a
stop, Spark replays the first uncommitted batch; if its snapshot was already
written the batch is skipped. Arrival order inside or across batches does not
matter, since versions of a book are folded by their arrival numbers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from librarium.operators import analyses as A
from librarium.operators import ingest as I
from librarium.operators import paging as P
from librarium.plans.fetch_jobs import saved_sightings
from librarium.plans.ingest_jobs import quarantine
from librarium.session import stage
from librarium.sources.schema import CATALOG_COLUMNS, PAGE_LOG_SCHEMA, VOLUMES_SCHEMA
from librarium.sources.snapshots import CATALOG, CatalogStore, file_system
from librarium.sources.tables import table_path

KEY_COUNTS, OPEN_PAGES, CLOSED_RUNS = "search_key_counts", "open_pages", "closed_runs"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
KEY_COUNTS_SCHEMA = T.StructType([T.StructField("search_key", T.StringType()), T.StructField("books", T.LongType())])
CLOSED_RUNS_SCHEMA = T.StructType([T.StructField("run_id", T.LongType())])


def file_stream(spark: SparkSession, folder: str, schema, pattern: str = "*.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` (names matching ``pattern``) as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _batch_dir(out_dir: str, kind: str, batch_id: int) -> str:
    """A new folder for one attempt at one batch's output of ``kind``.

    A replayed batch writes a second attempt beside the first instead of
    replacing it; readers take attempts that Spark committed (``_SUCCESS``).
    """
    return f"{out_dir}/{kind}/batch={batch_id:012d}/attempt={uuid.uuid4().hex[:12]}"


def _already_applied(store: CatalogStore, stream: str, batch_id: int) -> bool:
    return store.latest_meta().get("batches", {}).get(stream, -1) >= batch_id


def _note(store: CatalogStore, stream: str, batch_id: int) -> dict:
    """The last batch of every stream, for the next snapshot."""
    return {"batches": {**store.latest_meta().get("batches", {}), stream: batch_id}}


def _start(store: CatalogStore, initial: DataFrame | None) -> None:
    """Write the catalog that a stream starts from, unless the store has one."""
    if store.latest_path() is None and initial is not None:
        store.write(initial, {"kind": "start"})
    store.ensure_exists()


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, on disk, instead of in the executors' heap.

    A stream takes over the setting when it starts, and a restarted one that of its checkpoint.
    """
    before = spark.conf.get(STATE_STORE_KEY)
    spark.conf.set(STATE_STORE_KEY, STATE_STORE)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE_KEY, before)


def _run(stream_df: DataFrame, apply_batch, checkpoint: str, available_now: bool = True):
    writer = stream_df.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_volumes_stream(store: CatalogStore, volumes: DataFrame, out_dir: str, checkpoint: str,
                          initial: DataFrame | None = None, count_keys: bool = False, available_now: bool = True):
    """Apply a stream of sightings to ``store`` batch by batch.

    ``initial`` is the catalog to start from when the store has no snapshot
    yet. With ``count_keys``, each snapshot also holds the books per search
    key, see ``stored_key_counts``.
    """
    _start(store, initial)
    if count_keys and not store.table(KEY_COUNTS)["layers"]:
        counts = store.read_latest().groupBy("search_key").agg(F.count(F.lit(1)).alias("books"))
        store.commit(store.add_layer(KEY_COUNTS, store.write_layer(KEY_COUNTS, counts, "search_key")))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if _already_applied(store, checkpoint, batch_id):
            return
        checked = I.with_reasons(I.flatten_volumes(batch))
        quarantine(checked).write.mode("errorifexists").parquet(_batch_dir(out_dir, "quarantine", batch_id))
        I.report_by_search_key(checked).write.mode("errorifexists").parquet(_batch_dir(out_dir, "ingest_report", batch_id))
        accepted = I.to_catalog_types(checked.where("accepted"))
        also = []
        if count_keys:
            accepted = stage(I.fold_versions(accepted), "sighted-books")
            also.append(store.add_layer(KEY_COUNTS, store.write_layer(KEY_COUNTS, _key_changes(store, accepted), "search_key")))
        store.merge(accepted, _note(store, checkpoint, batch_id), also=also)

    return _run(volumes, apply_batch, checkpoint, available_now)


def _key_changes(store: CatalogStore, sighted: DataFrame) -> DataFrame:
    """Books that search keys gain and lose once ``sighted`` books are merged; keys that they leave alone have no rows."""
    buckets = {r[0] for r in sighted.select(store.bucket_of(CATALOG, "book_id")).distinct().collect()}
    before = store.read_marked(buckets=buckets).join(sighted.select("book_id"), "book_id", "left_semi")
    changes = I.marked_changes(before, I.marked(sighted, True))
    moves = F.array(F.struct(F.col("new_search_key").alias("search_key"), F.lit(1).alias("books")),
                    F.struct(F.col("old_search_key").alias("search_key"),
                             F.when(F.col("change_kind") == "new", 0).otherwise(-1).alias("books")))
    return changes.select(F.inline(moves)).groupBy("search_key").agg(F.sum("books").alias("books")).where("books != 0")


def stored_key_counts(store: CatalogStore) -> DataFrame:
    """Books per search key of the newest snapshot, from the changes that its batches made."""
    return A.search_key_totals(store.read_layers(store.table(KEY_COUNTS)["layers"], KEY_COUNTS_SCHEMA))


def latest_batch_table(spark: SparkSession, out_dir: str, kind: str) -> DataFrame | None:
    """The output of the newest batch of ``kind`` written under ``out_dir`` (a committed attempt)."""
    fs, jpath = file_system(spark, f"{out_dir}/{kind}")
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    batches = sorted((st.getPath() for st in fs.listStatus(jpath) if st.getPath().getName().startswith("batch=")),
                     key=lambda p: p.getName(), reverse=True)
    for batch in batches:
        for attempt in sorted(fs.listStatus(batch), key=lambda st: st.getModificationTime(), reverse=True):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(attempt.getPath(), "_SUCCESS")):
                return spark.read.parquet(attempt.getPath().toString())
    return None


def ingest_report_stream(volumes: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Keep fetched/stored/rejected counts per search key current over a stream.

    A ``seq`` seen in any earlier batch counts once: streaming deduplication
    keeps the seen arrival numbers in the state store, checkpointed with the
    offsets, so a restart neither loses nor double-counts rows. They grow with
    the stream and lie on disk, so memory does not grow with them. Each batch
    writes the complete, current counts.
    """
    checked = I.with_reasons(I.flatten_volumes(volumes)).select("seq", "search_key", "accepted")
    counts = (checked.dropDuplicates(["seq"])
                     .groupBy("search_key")
                     .agg(F.count(F.lit(1)).alias("fetched_count"),
                          F.sum(F.col("accepted").cast("long")).alias("stored_count"),
                          F.sum((~F.col("accepted")).cast("long")).alias("rejected_count")))

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(_batch_dir(out_dir, "ingest_report", batch_id))

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write_counts)
                    .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with _state_on_disk(volumes.sparkSession):
        query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_pages_stream(store: CatalogStore, pages: DataFrame, fetch_runs: DataFrame, out_dir: str,
                        checkpoint: str, initial: DataFrame | None = None, available_now: bool = True):
    """Merge fetch runs into ``store`` as their landed pages arrive.

    A run is merged once its walk is decided by the pages present -- it
    reached a stopping page, ``max_results`` items, or a corrupt page -- so
    a committed merge never has to be undone. Until then its pages wait in a
    table of the store; a batch reads and rewrites only the buckets of that
    table that its own runs belong to. Later pages of a merged run change
    nothing. ``with_open_runs`` shows the catalog with what has landed so far.
    """
    _start(store, initial)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if _already_applied(store, checkpoint, batch_id):
            return
        P.corrupt_pages(batch).write.mode("errorifexists").parquet(_batch_dir(out_dir, "corrupt_pages", batch_id))
        # At most one number for each bucket.
        buckets = {str(r[0]) for r in batch.select(store.bucket_of(OPEN_PAGES, "run_id")).distinct().collect()}
        of_batch = lambda name: {b: paths for b, paths in store.table(name)["layers"].items() if b in buckets}
        waiting = of_batch(OPEN_PAGES)
        landed = store.read_layers(waiting, PAGE_LOG_SCHEMA).unionByName(batch.select(*PAGE_LOG_SCHEMA.fieldNames()))
        landed = stage(landed.join(store.read_layers(of_batch(CLOSED_RUNS), CLOSED_RUNS_SCHEMA), "run_id", "left_anti"), "landed-pages")
        decided = stage(_decided_runs(landed), "decided-runs")
        # Parsing page JSON is the costly step: stage the batch's checked items once.
        checked = stage(saved_sightings(fetch_runs, landed.join(decided, "run_id", "left_semi")), "page-sightings")
        quarantine(checked).write.mode("errorifexists").parquet(_batch_dir(out_dir, "quarantine", batch_id))
        still_open = store.write_layer(OPEN_PAGES, landed.join(decided, "run_id", "left_anti"), "run_id")
        store.merge(I.to_catalog_types(checked.where("accepted")), _note(store, checkpoint, batch_id), also=[
            store.replace_layers(OPEN_PAGES, waiting, still_open),
            store.add_layer(CLOSED_RUNS, store.write_layer(CLOSED_RUNS, decided, "run_id"))])

    return _run(pages, apply_batch, checkpoint, available_now)


def _decided_runs(landed: DataFrame) -> DataFrame:
    """Runs whose walk no further page can change."""
    taken = F.least(F.col("n_items"), F.col("max_results") - F.col("start_index"))
    return (P.walk_runs(P.parse_pages(landed)).groupBy("run_id", "max_results")
             .agg(F.bool_or("stopper").alias("stopped"), F.bool_or("abandoned").alias("abandoned"),
                  F.sum(F.when(F.col("kept"), taken).otherwise(0)).alias("items"))
             .where("stopped or abandoned or items >= max_results").select("run_id"))


def with_open_runs(store: CatalogStore, fetch_runs: DataFrame) -> DataFrame:
    """The newest catalog with the items that open runs have before their first gap; nothing is committed."""
    pages = store.read_layers(store.table(OPEN_PAGES)["layers"], PAGE_LOG_SCHEMA)
    waiting = I.to_catalog_types(saved_sightings(fetch_runs, pages).where("accepted"))
    return I.fold_marked(store.read_marked().unionByName(I.marked(waiting, True))).select(*CATALOG_COLUMNS)


def table_stream(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """Table ``name`` of a folder of tables as a stream, be it one file or a folder of part files."""
    path = table_path(folder, name)
    fs, jpath = file_system(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return file_stream(spark, path, schema)
    return file_stream(spark, folder, schema, f"{name}.parquet")


def volumes_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                   files_per_batch: int | None = None) -> DataFrame:
    return file_stream(spark, folder, VOLUMES_SCHEMA, pattern, files_per_batch)


def pages_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                 files_per_batch: int | None = None) -> DataFrame:
    return file_stream(spark, folder, PAGE_LOG_SCHEMA, pattern, files_per_batch)
