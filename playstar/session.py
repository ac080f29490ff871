"""Session helpers: a configured SparkSession, table reading and scratch folders.

Jobs never pick a machine-local temporary folder.  Intermediate results that
must survive executor loss (lineage cuts, per-run warehouses, streaming
checkpoints) live under the shared folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = (
    "listen_log",
    "song_meta",
    "event_lines",
    "song_files",
    "songplay_hist",
    "json_paths",
)

#: Compressed bytes that a task reads at most while it sorts whole rows, which take about twenty times as much in memory.
SORTED_BYTES = 8 << 20


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "playstar", checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and skew handling on."""
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    The folder comes from the session (``spark.checkpoint.dir``).  A job has no
    business inventing one, so a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if current is None:
        if not configured:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    return configured or current


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint location."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/playstar-{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as parquet to the shared folder and return it read back.

    Cuts the lineage: what follows starts from files that every executor can
    read, so a lost executor costs the running stage only, and a result that
    feeds several later steps is computed once.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def size_limit(spark: SparkSession, setting: str, most: int) -> Iterator[None]:
    """Keep a size setting of the session at ``most`` bytes or less for the jobs of this block."""
    before = spark.conf.get(setting)
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", before.strip().lower()).groups()
    if int(number) << 10 * " kmgtp".index(unit or " ") <= most:
        yield
        return
    spark.conf.set(setting, str(most))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def small_tasks(df: DataFrame) -> Iterator[None]:
    """For writing sorted rows of ``df``: tasks read at most ``SORTED_BYTES`` of files or shuffled rows."""
    with ExitStack() as limits:
        for setting in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
            limits.enter_context(size_limit(df.sparkSession, setting, SORTED_BYTES))
        yield


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
