"""Session settings and shared locations.

Jobs never hard-code a folder. Written tables go below the output root, read
from the session setting ``librarium.output.dir`` or, when that is unset, from
``spark.sql.warehouse.dir`` (a shared location on a real cluster). Lineage is
cut with ``DataFrame.checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "librarium.output.dir"
#: Buckets of new catalog stores. A merge rewrites whole buckets at times, so one should hold some 100 MB.
BUCKETS_KEY, BUCKETS = "librarium.catalog.buckets", 8

# Settings a job relies on; applied by ``build_session`` and checked by
# ``configure``. ANSI mode stays on: overflow and bad casts raise.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
}


def build_session(app_name: str = "librarium", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Root folder for tables that jobs write (snapshots, quarantine, reports)."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def bucket_count(spark: SparkSession) -> int:
    """Number of buckets for new catalog stores."""
    return int(spark.conf.get(BUCKETS_KEY, str(BUCKETS)))


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the output root."""
    return f"{output_root(spark)}/librarium/{job}/run-{uuid.uuid4().hex[:12]}"


def shared_dir(spark: SparkSession) -> str:
    """The folder that the driver and every executor can read and write.

    It is the one the cluster names in ``spark.checkpoint.dir``. A local
    session without that setting gets a folder below its output root; any
    other session must set it, since a folder on one machine's disk would be
    missing on the others.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{output_root(spark)}/librarium/_shared"


def new_shared_dir(spark: SparkSession, purpose: str) -> str:
    """A path below the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def stage(df: DataFrame, purpose: str, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and return the written rows.

    Cuts the lineage once, with one pass over ``df``: a lost executor costs
    no more than the tasks that read the written table. Tasks hold some
    hundred megabytes of large rows while they write or read them, unless
    ``rows_at_once`` sets how many they hold.
    """
    path = new_shared_dir(df.sparkSession, purpose)
    written = df.write if rows_at_once is None else df.write.option("parquet.block.row.count.limit", rows_at_once)
    written.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to the shared folder if the context has none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir()
