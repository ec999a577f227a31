"""A month-partitioned Parquet table with a restartable publish.

Layout under the table root::

    data/sale_month=YYYYMM/part-*.parquet   live rows, Hive-style partitions
    _table.json                             declared schema; marks the table as created
    _journal.json                           publish in progress (absent when idle)
    _last_publish.json                      journal of the last completed publish
    _runs/<run_id>/<attempt>/...            an attempt's staged snapshot, key manifest,
                                            staged files, trash and archived journal
    _state/...                              run metrics, decisions, refresh state

A run computes everything from one view of the live table and writes its
new files into a fresh attempt folder.  Only then does it write the journal,
which lists the moves that publish them: the folders of replaced months go to
the attempt's trash, and staged month folders and new files go into place.  A move counts as done once
its target exists, so the moves can be replayed.  If a run stops part way,
the next run finds the journal and rolls the publish forward from the staged
data, which was built from the original table, so the result equals one
clean run.  The journal is archived in the attempt folder once the publish
completes.

Plain Parquet has no row-level delete, so changed rows are removed by
rewriting the months that hold them, rows inserted into other months are
appended as new files, and a month left without files is retired.  Untouched
months are never rewritten.  Replaced data stays in the trash for
a retention job; the library never deletes table data.
"""

from __future__ import annotations

import json
import tempfile
import threading
import time
import uuid
from contextlib import contextmanager, nullcontext

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.operators.lookup import parts_without, rows_with, rows_without
from tablesync.sources.fs import Files
from tablesync.spec import TARGET_SCHEMA


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job under the session's checkpoint directory.

    The checkpoint directory is the shared folder the cluster names in
    ``spark.checkpoint.dir``.  Only a local session without one gets a private
    temporary folder.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for sync work tables")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablesync-"))
        base = sc.getCheckpointDir()
    return f"{base.rstrip('/')}/tablesync/{name}-{uuid.uuid4().hex[:12]}"


_GUARD = threading.Lock()
_CHANGED: dict[tuple[SparkSession, str], tuple[str | None, int]] = {}


@contextmanager
def setting(spark: SparkSession, name: str, value: int):
    """Change a session setting for the writes inside; of several at a time, the last restores it."""
    with _GUARD:
        before, users = _CHANGED.get((spark, name), (spark.conf.get(name, None), 0))
        _CHANGED[spark, name] = before, users + 1
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        with _GUARD:
            before, users = _CHANGED.pop((spark, name))
            if users > 1:
                _CHANGED[spark, name] = before, users - 1
            elif before is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, before)


#: Rows that one task groups by key, or sorts when it writes months; more are spread over more tasks, to fit their memory.
ROWS_PER_WRITE_TASK = 500_000
#: Months that a task writes side by side when its rows need no order; it sorts the rows only if there are more.
OPEN_MONTHS = 400


class TableBusy(RuntimeError):
    pass


class MonthStore:
    def __init__(self, spark: SparkSession, root: str, partition: str = "sale_month",
                 schema: T.StructType = TARGET_SCHEMA, sort_columns: tuple[str, ...] = ("sold_at", "doc_number", "line_id"),
                 lock_seconds: float = 120):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition = partition
        self.schema = schema
        self.sort_columns = sort_columns
        self.lock_seconds = lock_seconds
        self.lock_path = f"{self.root}/_lock"
        self._lock_file = threading.Lock()
        self._owner: str | None = None
        self.fs = Files(spark, self.root)

    # -- paths -----------------------------------------------------------
    @property
    def data(self) -> str:
        return f"{self.root}/data"

    @property
    def journal(self) -> str:
        return f"{self.root}/_journal.json"

    def run_dir(self, run_id: str) -> str:
        return f"{self.root}/_runs/{run_id}"

    def new_attempt(self, run_id: str) -> str:
        """A fresh folder for one attempt of a run: its staged snapshot, key
        manifest, staged files, and the live files it replaces (kept as trash
        for a retention job)."""
        return f"{self.run_dir(run_id)}/{uuid.uuid4().hex[:12]}"

    def state_dir(self, name: str) -> str:
        return f"{self.root}/_state/{name}"

    def month_dir(self, base: str, month: int) -> str:
        return f"{base}/{self.partition}={month}"

    # -- table -----------------------------------------------------------
    def exists(self) -> bool:
        return self.fs.exists(f"{self.root}/_table.json")

    def create(self) -> None:
        """Create an empty table with the declared (non-null) schema."""
        self.fs.mkdirs(self.data)
        self.fs.write_text(f"{self.root}/_table.json", json.dumps({
            "schema": json.loads(self.schema.json()), "partition": self.partition,
            "sort": list(self.sort_columns),
        }))

    def read(self) -> DataFrame:
        """The live rows with the declared column order and types."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(self.schema).option("basePath", self.data).parquet(self.data)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])

    def month_rows(self, months: list[int] | None = None) -> dict[int, int]:
        """Stored rows per month, of all months or the given ones; reads file footers only."""
        held = self.months()
        folders = [self.month_dir(self.data, m) for m in held if months is None or m in months]
        if not folders:
            return {}
        rows = self.spark.read.schema(self.schema).option("basePath", self.data).parquet(*folders)
        return {r[0]: r[1] for r in rows.groupBy(self.partition).count().collect()}

    def months(self) -> list[int]:
        prefix = f"{self.partition}="
        return [int(n[len(prefix):]) for n in self.fs.children(self.data) if n.startswith(prefix)]

    def clustered(self, df: DataFrame, tasks: int | None = None, slices: int | None = None,
                  unmoved: DataFrame | None = None) -> DataFrame:
        """Deal rows by month and sale hour, then sort each task's rows.

        Hours are grouped into ``slices`` per month, so a large month spreads over
        many tasks while a small one stays in one file.  Rows are dealt by hash,
        because dealing them by range would compute them once more to sample
        them.  Without ``tasks`` the session's shuffle partitions are used and
        adaptive execution joins small ones.  ``unmoved`` rows come from stored
        files, which hold one month each; they are sorted but not dealt again.
        """
        order = [self.partition, *self.sort_columns]
        hour = F.date_trunc("hour", F.col(self.sort_columns[0]).cast("timestamp"))
        deal = [F.col(self.partition), F.pmod(F.xxhash64(hour), F.lit(slices)) if slices else hour]
        dealt = df.repartition(tasks, *deal) if tasks else df.repartition(*deal)
        if unmoved is not None:
            dealt = dealt.unionByName(unmoved)
        return dealt.sortWithinPartitions(*order)

    def write_months(self, df: DataFrame, path: str, cluster: bool = True, tasks: int | None = None,
                     slices: int | None = None, unmoved: DataFrame | None = None, unmoved_rows: int = 0) -> list[int]:
        """Write rows partitioned by month under ``path``, a new folder of the
        calling run; returns the months written.

        ``unmoved_rows`` is the number of stored rows that are read for
        ``unmoved``.  The more there are, the more tasks read and sort them.
        """
        rows = df.select(*[f.name for f in self.schema.fields])
        if cluster:
            rows = self.clustered(rows, tasks, slices, unmoved)
            change = self.tasks_for(unmoved_rows) if unmoved_rows else nullcontext()
        else:
            change = setting(self.spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_MONTHS)
        with change:
            rows.write.mode("errorifexists").partitionBy(self.partition).parquet(path)
        prefix = f"{self.partition}="
        return [int(n[len(prefix):]) for n in self.fs.children(path) if n.startswith(prefix)]

    def tasks_for(self, rows: int):
        """Context in which tables of so many rows are read by enough tasks to sort or group them in memory."""
        name = "spark.sql.files.minPartitionNum"
        return setting(self.spark, name, max(int(self.spark.conf.get(name, None) or self.spark.sparkContext.defaultParallelism),
                                             -(-int(rows) // ROWS_PER_WRITE_TASK)))

    def adopt(self, df: DataFrame, cluster: bool = True) -> None:
        """Create the table from existing rows (e.g. a table kept elsewhere)."""
        if self.exists():
            raise RuntimeError(f"table already exists at {self.root}")
        self.fs.mkdirs(self.root)
        self.write_months(df, self.data, cluster)
        self.create()

    # -- locking ----------------------------------------------------------
    def _lock_text(self, run_id: str, owner: str) -> str:
        return json.dumps({"run_id": run_id, "owner": owner, "renewed": time.time()})

    def _lock_state(self, path: str | None = None) -> dict:
        """The lock as last written.

        Another process may meet it half written, which a file system with check
        sums reports as an error.  Such a lock was renewed when its file was last
        changed, so one whose owner died while writing it grows old as well.
        """
        path = path or self.lock_path
        with self._lock_file:
            try:
                return json.loads(self.fs.read_text(path) or "")
            except (ValueError, Py4JJavaError):
                return {"renewed": self.fs.modified(path) or time.time()}

    @contextmanager
    def lock(self, run_id: str):
        """One run at a time per table.

        The holder renews the lock while it lives.  Another run, or a restart of
        the same one, takes it over once it has not been renewed for
        ``lock_seconds``; until then it gets ``TableBusy`` and changes nothing.
        Call :meth:`recover` only while holding the lock.
        """
        owner = uuid.uuid4().hex
        if not self.fs.create_new(self.lock_path, self._lock_text(run_id, owner)):
            held = self._lock_state()
            if time.time() - held["renewed"] < self.lock_seconds:
                raise TableBusy(f"table {self.root} is locked by run {held.get('run_id')}")
            aside = f"{self.root}/_runs/_locks/{owner}"
            try:
                self.fs.rename(self.lock_path, aside)  # only one run can move the dead run's lock
            except Exception as e:
                raise TableBusy(f"table {self.root} was taken over by another run") from e
            if self._lock_state(aside).get("owner") != held.get("owner"):
                self.fs.move(aside, self.lock_path)  # it was a new owner's lock
                raise TableBusy(f"table {self.root} was taken over by another run")
            if not self.fs.create_new(self.lock_path, self._lock_text(run_id, owner)):
                raise TableBusy(f"table {self.root} was taken over by another run")
        self._owner, done = owner, threading.Event()

        def renew() -> None:
            while not done.wait(self.lock_seconds / 5):
                if self._lock_state().get("owner", owner) != owner:
                    return
                with self._lock_file:  # the run itself never reads a half-written lock
                    self.fs.overwrite(self.lock_path, self._lock_text(run_id, owner))

        thread = threading.Thread(target=renew, daemon=True)
        thread.start()
        try:
            yield
        finally:
            done.set()
            thread.join()
            self._owner = None
            if self._lock_state().get("owner") == owner:
                self.fs.delete(self.lock_path)

    # -- publish ------------------------------------------------------------
    def month_plan(self, tgt: DataFrame, keys: DataFrame, key: tuple[str, ...]) -> tuple[dict[int, int], dict[int, int]]:
        """Rows per month, and rows matching ``keys`` in each month that has any.

        One pass over the key columns; a month that loses rows is rewritten and
        swapped as one folder.
        """
        part = self.partition
        rows = tgt.groupBy(part).count().collect()
        hits = rows_with(tgt.select(*key, part), keys, key).groupBy(part).count().collect()
        return {r[0]: r[1] for r in rows}, {r[0]: r[1] for r in hits}

    def survivors(self, tgt: DataFrame, months: dict[int, int], keys: DataFrame, key: tuple[str, ...],
                  few_keys: bool = False) -> tuple[DataFrame | None, DataFrame]:
        """Rows of the given months that do not match ``keys``: those that can stay
        in the tasks that read them, and those to deal anew.

        Loads of few keys come often and leave small files, so with ``few_keys``
        all rows are dealt anew, which gathers each month's files.
        """
        rows = tgt.filter(F.col(self.partition).isin(sorted(months)))
        names = [f.name for f in self.schema.fields]
        if few_keys:
            return None, rows_without(rows, keys, key, few_keys).select(*names)
        unmoved, strays = parts_without(rows, keys, key)
        return unmoved.select(*names), strays.select(*names)

    def data_files(self, folder: str) -> list[str]:
        return [n for n in self.fs.children(folder) if not (n.startswith("_") or n.startswith("."))]

    def month_moves(self, work: str, staged: str, replaced=()) -> tuple[list[list[str]], list[int]]:
        """Moves that publish staged months: a replaced month's folder goes to the
        attempt's trash and the staged folder takes its place; other staged files
        join their month.  A move is done once its target exists."""
        prefix = f"{self.partition}="
        moves = [[self.month_dir(self.data, m), self.month_dir(f"{work}/trash", m)] for m in sorted(replaced)]
        months = set(replaced)
        for month in self.fs.children(staged):
            if not month.startswith(prefix):
                continue
            m = int(month[len(prefix):])
            months.add(m)
            if m in replaced:
                moves.append([f"{staged}/{month}", self.month_dir(self.data, m)])
            else:
                moves += [[f"{staged}/{month}/{n}", f"{self.data}/{month}/{n}"] for n in self.data_files(f"{staged}/{month}")]
        return moves, sorted(months)

    def begin_publish(self, run_id: str, kind: str, work: str, moves=(), months=(), marker: tuple[str, str] | None = None,
                      markers: list | None = None) -> dict:
        """Write the journal of a publish whose staged data is complete."""
        if self._owner and self._lock_state().get("owner", self._owner) != self._owner:
            raise TableBusy(f"another run has taken table {self.root} over")
        if self.fs.exists(self.journal):
            raise RuntimeError("another publish is pending; call recover() first")
        entry = {
            "run_id": run_id, "kind": kind, "work": work, "moves": [list(m) for m in moves],
            "months": sorted(int(m) for m in months), "staged": f"{work}/staged", "trash": f"{work}/trash",
            "markers": [list(m) for m in (markers or [])] + ([list(marker)] if marker else []),
        }
        self.fs.write_text(self.journal, json.dumps(entry))
        return entry

    def apply_moves(self, entry: dict, limit: int | None = None) -> None:
        """Carry out the journal's file moves; a move already done is skipped."""
        made: set = set()
        for src, dst in entry["moves"][:limit]:
            self.fs.move(src, dst, made)

    def finish_publish(self, entry: dict) -> None:
        if entry["kind"] == "swap":
            self._swap(entry)
        else:
            self.apply_moves(entry)
            for m in entry["months"]:
                folder = self.month_dir(self.data, m)
                if self.fs.exists(folder) and not self.data_files(folder):
                    # The publish emptied this month: retire the folder with the trash.
                    self.fs.move(folder, self.month_dir(f"{entry['trash']}/emptied", m))
        for path, text in entry.get("markers", []):
            self.fs.write_text(path, text)
        self.fs.overwrite(f"{self.root}/_last_publish.json", json.dumps(entry))
        self.fs.rename(self.journal, f"{entry['work']}/journal.json")  # the commit: no publish is pending

    def _swap(self, entry: dict) -> None:
        staged, trash = entry["staged"], entry["trash"]
        if not self.fs.exists(staged):
            return  # already swapped
        moved_old = False
        if self.fs.exists(self.data) and not self.fs.exists(trash):
            self.fs.rename(self.data, trash)
            moved_old = True
        try:
            self.fs.rename(staged, self.data)
        except Exception:
            if moved_old and not self.fs.exists(self.data):
                self.fs.rename(trash, self.data)  # restore the old table
            raise

    def last_publish(self) -> dict | None:
        """The journal of the last completed publish."""
        text = self.fs.read_text(f"{self.root}/_last_publish.json")
        return json.loads(text) if text else None

    def pending(self) -> dict | None:
        text = self.fs.read_text(self.journal)
        return json.loads(text) if text else None

    def recover(self) -> str | None:
        """Roll forward a publish left unfinished by a stopped run; returns its run id."""
        entry = self.pending()
        if entry is None:
            return None
        self.finish_publish(entry)
        return entry["run_id"]

    def cleanup(self, work: str) -> None:
        """Remove the staged files and the staged snapshot that this attempt created
        and no longer needs.  Replaced live data stays in the attempt's trash."""
        self.fs.delete(f"{work}/staged")
        self.fs.delete(f"{work}/snapshot")

    # -- small state tables ----------------------------------------------
    def write_state(self, name: str, df: DataFrame, run_id: str) -> None:
        """Store a run's rows in a state table; a rerun of the same run keeps the first record."""
        whole = f"{self.run_dir(run_id)}/{uuid.uuid4().hex[:12]}/{name}"
        df.write.parquet(whole)
        self.fs.move(whole, f"{self.state_dir(name)}/run_id={run_id}")

    def write_state_row(self, name: str, row: dict, run_id: str) -> None:
        """Store one small record (metrics, decisions) as JSON; a rerun replaces it."""
        self.fs.write_text(f"{self.state_dir(name)}/run_id={run_id}/part-0.json", json.dumps(row, default=str))

    def read_state(self, name: str, schema: T.StructType | str | None = None, fmt: str = "parquet") -> DataFrame:
        path = self.state_dir(name)
        reader = self.spark.read.option("basePath", path)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.format(fmt).load(path)
