"""A warehouse of parquet catalog tables laid out as their specs declare.

* ``songplays`` and ``songs`` are bucketed on ``song_id`` with the same bucket
  count, so joining them on ``song_id`` moves neither side; ``time`` is
  bucketed on ``start_time``.
* ``users`` and ``artists`` are left unbucketed and are broadcast to every
  node by the joins that use them (after a size check).
* Rows are stored sorted by each table's sort keys within every file, and
  files of ``users`` and ``artists`` hold separate ranges of them, so parquet min/max
  statistics let range filters skip data.

Appends are all-or-nothing: rows pass through a required-column guard inside
the write job, and Spark's job commit makes files visible only when every
task succeeded.

A log next to the tables names each table's folder and records every insert
before it starts and after it ends.  A later process opens the same warehouse
from it, and a restarted job learns which inserts are done.  Each table has a
folder of its own.  Once a table is dropped or its rows are replaced, the old
folder is overwritten with no rows, so none of them is left on storage; after a stop
the next process to open the warehouse does that.
"""

from __future__ import annotations

import dataclasses
import time
import uuid
from collections.abc import Callable, Iterable
from contextlib import nullcontext

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playstar.operators.joins import DEFAULT_BROADCAST_ROWS
from playstar.operators.star import conform, null_guard
from playstar.schemas import ALL_TABLES, SPECS, STAGING_EVENTS, TableSpec
from playstar.session import scratch_dir, small_tasks

Completion = Callable[[DataFrame], DataFrame]

LOG_DDL = ("at bigint, table_name string, location string, status string, buckets int, run string, step string, "
           "rows_before bigint, rows_appended bigint, message string")


class Warehouse:
    """Tables of one warehouse, all stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None,
                 database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        self.database = database or f"playstar_{uuid.uuid4().hex[:10]}"
        self.locations: dict[str, str] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/tables'")
        self._open_tables()

    @classmethod
    def fresh(cls, spark: SparkSession, buckets: int | None = None) -> Warehouse:
        """A new, empty warehouse in a unique folder under the shared checkpoint location."""
        return cls(spark, scratch_dir(spark, "warehouse"), buckets=buckets)

    # -- catalog ---------------------------------------------------------------
    def name(self, table: str) -> str:
        return f"{self.database}.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def _open_tables(self) -> None:
        """Define the tables that an earlier process left, with the bucket count they were written with."""
        latest = (self.log().where("status IN ('created', 'dropped')").groupBy("table_name")
                  .agg(F.max_by(F.struct("status", "location", "buckets"), "at").alias("last")))
        tables = latest.collect()  # one row a table
        for row in tables:
            if row.last.status == "created":
                self.buckets = row.last.buckets
                self.locations[row.table_name] = row.last.location
        for table in self.locations:
            self._define(SPECS[table], self.locations[table])
        if tables:
            self._empty_old_folders()

    def _new_folder(self, table: str) -> str:
        return f"{self.root}/tables/{table}-{uuid.uuid4().hex[:12]}"

    def _define(self, spec: TableSpec, location: str) -> None:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
        layout = ""
        if spec.bucket_by:
            layout = f" CLUSTERED BY ({spec.bucket_by})"
            if spec.sort_by:
                layout += f" SORTED BY ({', '.join(spec.sort_by)})"
            layout += f" INTO {self.buckets} BUCKETS"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(spec.name)} ({cols}) USING parquet "
                       f"OPTIONS (compression 'zstd'){layout} LOCATION '{location}'")

    def create(self, spec: TableSpec) -> None:
        """``CREATE TABLE IF NOT EXISTS`` with the spec's layout."""
        self.create_all([spec])

    def create_all(self, specs: Iterable[TableSpec] = ALL_TABLES) -> None:
        specs = list(specs)
        new = [s.name for s in specs if s.name not in self.locations]
        for table in new:
            self.locations[table] = self._new_folder(table)
        self._record([{"table_name": t, "status": "created", "buckets": self.buckets} for t in new])
        for s in specs:
            self._define(s, self.locations[s.name])

    def drop(self, *specs: TableSpec) -> None:
        """``DROP TABLE IF EXISTS`` for tables of this warehouse."""
        for s in specs:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(s.name)}")
        known = [s.name for s in specs if s.name in self.locations]
        self._record([{"table_name": t, "status": "dropped"} for t in known])
        for table in known:
            del self.locations[table]
        if known:
            self._empty_old_folders()

    def _empty_old_folders(self) -> None:
        """Remove the rows of tables that were dropped or replaced."""
        entries = self.log().where(F.col("location").startswith(f"{self.root}/tables/")).groupBy("location").agg(
            F.any_value("table_name").alias("table_name"), F.bool_or(F.col("status") == "emptied").alias("emptied"))
        for old in entries.where("not emptied").collect():  # one row a table and rewrite that a stop left
            if old.location in self.locations.values():
                continue
            spec = dataclasses.replace(SPECS[old.table_name], name=f"{old.table_name}_old", bucket_by=None, sort_by=())
            self._define(spec, old.location)
            self.spark.createDataFrame([], spec.schema).write.insertInto(self.name(spec.name), overwrite=True)
            self.spark.sql(f"DROP TABLE {self.name(spec.name)}")
            self._record([{"table_name": old.table_name, "location": old.location, "status": "emptied"}])

    def reset(self, specs: Iterable[TableSpec] = ALL_TABLES) -> list[tuple[str, int]]:
        """Drop, then recreate empty, every table; returns (table, rows) pairs."""
        specs = list(specs)
        self.drop(*specs)
        self.create_all(specs)
        return [(s.name, self.count(s.name)) for s in specs]

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def count(self, table: str) -> int:
        return self.table(table).count()

    def join_dimension(self, fact: DataFrame, table: str, on: str | list[str], how: str = "inner",
                       max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
        """Join rows to a dimension table.

        A replicated dimension (users, artists) is sent whole to every task
        when its row count is within ``max_broadcast_rows``; otherwise, and for
        the other tables, Spark plans the join (bucketed tables on their
        bucket key join without moving data).
        """
        dim = self.table(table)
        if SPECS[table].replicated and dim.count() <= max_broadcast_rows:
            dim = F.broadcast(dim)
        return fact.join(dim, on, how)

    # -- writes ----------------------------------------------------------------
    def _checked(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        return null_guard(conform(rows, spec), list(spec.required), spec.name)

    def placed(self, spec: TableSpec, rows: DataFrame, complete: Completion | None = None) -> DataFrame:
        """Rows conformed, checked and arranged the way ``spec`` stores them.

        With ``complete``, rows of a bucketed table move to their buckets as they are, and
        ``complete`` then turns them into the table's.
        """
        if complete:
            return self._checked(spec, complete(rows.hint("rebalance", self.buckets, spec.bucket_by)))
        df = self._checked(spec, rows)
        if spec.bucket_by:
            # rows of a bucket meet in one task (one file per bucket), while adaptive
            # execution splits a bucket whose key holds a large share of the rows
            df = df.hint("rebalance", self.buckets, spec.bucket_by)
        elif spec.sort_by:
            # each file gets a range of keys, so a filter on them skips the others; the hash of
            # the whole row spreads equal keys
            keys = [F.col(c).asc_nulls_first() for c in spec.sort_by]
            df = df.repartitionByRange(*keys, F.xxhash64(*df.columns)).sortWithinPartitions(*keys)
        return df

    def append(self, spec: TableSpec, rows: DataFrame) -> int:
        """Append rows (bound by position, cast to the table's types); returns rows appended.

        Raises if any row breaks a required column, in which case nothing is appended.
        """
        return self.append_incomplete(spec, rows, None)

    def append_incomplete(self, spec: TableSpec, rows: DataFrame, complete: Completion | None) -> int:
        """:meth:`append` for rows that ``complete`` completes once they have moved, as in :meth:`placed`."""
        self.create(spec)
        written = Observation(f"append_{spec.name}_{uuid.uuid4().hex[:8]}")
        placed = self.placed(spec, rows, complete).observe(written, F.count(F.lit(1)).alias("rows"))
        self._insert(spec, placed)
        return int(written.get["rows"])

    def _insert(self, spec: TableSpec, placed: DataFrame) -> None:
        """Write placed rows, in small tasks if these sort them."""
        with small_tasks(placed) if spec.bucket_by or spec.sort_by else nullcontext():
            placed.write.insertInto(self.name(spec.name))

    def replace(self, spec: TableSpec, rows: DataFrame | None = None, kept: DataFrame | None = None,
                complete: Completion | None = None) -> None:
        """Replace a table's rows with ``rows``, which may be read from the table itself.

        ``kept`` are rows of the table that stay as they are, beside ``rows``.  Those of a
        bucketed table lie in their buckets already and are written without a shuffle.
        ``complete`` is that of :meth:`placed`.

        The new rows go to a folder of their own, and a log entry then makes it
        the table's folder, so a stop at any point leaves the old rows or the new.
        The inserts and event files logged for the old folder count for the new one.
        """
        self.create(spec)
        old, new = self.locations[spec.name], self._new_folder(spec.name)
        staged = dataclasses.replace(spec, name=f"{spec.name}_next")
        self._define(staged, new)
        if kept is not None:
            self._insert(staged, self._checked(spec, kept) if spec.bucket_by else self.placed(spec, kept))
        if rows is not None:
            self._insert(staged, self.placed(spec, rows, complete))
        self.spark.sql(f"DROP TABLE {self.name(staged.name)}")
        if spec is STAGING_EVENTS:
            self.loaded_files().write.mode("append").parquet(self._loaded_folder(new))
        inserts = self.log().where((F.col("location") == old) & F.col("step").isNotNull())
        inserts.withColumn("location", F.lit(new)).coalesce(1).write.mode("append").json(f"{self.root}/_log")
        self.locations[spec.name] = new
        self._record([{"table_name": spec.name, "status": "created", "buckets": self.buckets}])
        self.spark.sql(f"DROP TABLE {self.name(spec.name)}")
        self._define(spec, new)
        self._empty_old_folders()

    # -- identity ----------------------------------------------------------------
    def next_identity(self, spec: TableSpec) -> int:
        """The first unused id of ``spec``'s identity column (one writer at a time).

        Read from the stored rows, so an append whose writer stopped right after
        it counts as well; only the id column is scanned.
        """
        top = self.table(spec.name).agg(F.max(spec.identity)).first()[0]
        return 0 if top is None else int(top) + 1

    # -- log ---------------------------------------------------------------------
    def _record(self, entries: list[dict]) -> None:
        if not entries:
            return
        names = [c.split()[0] for c in LOG_DDL.split(", ")]
        rows = [{"at": time.time_ns(), "location": self.locations.get(e["table_name"])} | e for e in entries]
        (self.spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], LOG_DDL)
         .coalesce(1).write.mode("append").json(f"{self.root}/_log"))

    def record_step(self, run: str, step: str, table: str, status: str, **details) -> None:
        """Log that an insert ``started``, ended ``ok`` or ``failed``."""
        self._record([{"run": run, "step": step, "table_name": table, "status": status} | details])

    def _read(self, kind: str, folder: str, ddl: str) -> DataFrame:
        """The files in a folder, or no rows if nothing was written there yet."""
        try:
            return self.spark.read.schema(ddl).format(kind).load(folder)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], ddl)

    def log(self) -> DataFrame:
        return self._read("json", f"{self.root}/_log", LOG_DDL)

    def _loaded_folder(self, events_folder: str | None = None) -> str:
        # named after the staged events' folder, so that a reset forgets the files as well
        name = (events_folder or self.locations[STAGING_EVENTS.name]).rsplit("/", 1)[1]
        return f"{self.root}/_loaded/{name}"

    def loaded_files(self) -> DataFrame:
        """``file_path`` of the event files in ``staging_events``."""
        return self._read("parquet", self._loaded_folder(), "file_path string")

    def add_loaded_files(self, files: DataFrame) -> None:
        files.select("file_path").write.mode("append").parquet(self._loaded_folder())

    def store_run_input(self, run: str, rows: DataFrame) -> None:
        """Keep what a run works on, so that it can be finished after a stop."""
        rows.write.parquet(f"{self.root}/_runs/{run}")

    def run_input(self, run: str | None, ddl: str) -> DataFrame:
        return self._read("parquet", f"{self.root}/_runs/{run}", ddl)

    def last_run(self, step: str) -> tuple[str | None, set[str]]:
        """The latest run of ``step`` over the present tables, and the tables whose insert it finished.

        An insert that was logged as started only is finished if its table has
        grown since: the job was stopped between the write and the log entry.
        """
        steps = self.log().where((F.col("step") == step) & F.col("location").isin(list(self.locations.values())))
        last = steps.orderBy(F.desc("at")).first()
        if last is None:
            return None, set()
        entries = steps.where(F.col("run") == last.run).groupBy("table_name").agg(
            F.max(F.col("status") == "ok").alias("ok"), F.max_by("rows_before", F.when(
                F.col("status") == "started", F.col("at"))).alias("before"))
        return last.run, {e.table_name for e in entries.collect()  # one row a table
                          if e.ok or self.count(e.table_name) > e.before}


def step_rows(spark: SparkSession, results, with_status: bool = True) -> DataFrame:
    """A small result table of per-table outcomes."""
    if with_status:
        return spark.createDataFrame([(r.table_name, int(r.rows), r.status) for r in results],
                                     "table_name string, rows_appended bigint, status string")
    return spark.createDataFrame([(r.table_name, int(r.rows)) for r in results],
                                 "table_name string, rows_appended bigint")
