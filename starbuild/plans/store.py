"""Snapshot store: every batch writes new table folders and publishes them at once.

Layout below the store's root folder:

* ``attempts/<load_date>-<id>/<table>/``  parquet written by one batch attempt
* ``attempts/<id>/steps/<step>.json``    a step's outputs, written after them
* ``commits/<seq>.json``                 a published batch: table paths, keys

A batch becomes visible only when its commit record is created, so a batch
that fails leaves every table exactly as the previous commit names it. Folders
are never overwritten: a retry or a resumed run writes next to them. Only
:meth:`SnapshotStore.keep_newest` deletes, and only what the same store object wrote.
Tables a batch does not change keep pointing at the earlier folder.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from starbuild.session import delete, list_names, path_exists, read_text, write_text


#: How many files a task keeps open; rows of further values are sorted before they are written.
OPEN_FILES = 64


#: Per session and setting how many users it has now, and the session's own value, which the last of them restores.
_in_use: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_in_use_lock = Lock()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a session setting ``value`` until the last of several threads that need it has ended."""
    key = spark, name
    with _in_use_lock:
        users, before = _in_use.get(key, (0, None))
        if not users:
            before = spark.conf.get(name, None)
            spark.conf.set(name, value)
        _in_use[key] = users + 1, before
    try:
        yield
    finally:
        with _in_use_lock:
            users, before = _in_use.pop(key)
            if users > 1:
                _in_use[key] = users - 1, before
            elif before is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, before)


def write_folders(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write ``df`` into a folder for each value of ``columns``.

    A task adds each row to the open file of its value. Sorting the rows by value
    first, as is the default, spills large tables to disk once more.
    """
    with setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)):
        df.write.mode("errorifexists").partitionBy(*columns).parquet(path)


@dataclass
class Snapshot:
    """One published state of the model."""

    seq: int
    load_date: dt.date | None
    tables: dict[str, str] = field(default_factory=dict)
    max_keys: dict[str, int] = field(default_factory=dict)
    audits: dict[str, list[str]] = field(default_factory=dict)
    # Tables stored in several folders: table -> {value: folder}. The fact table has one for each
    # order year, its index one for each bucket of row ids, the resolved lines one for each load
    # date, landed rows one for each write, and members one for each write and dimension.
    parts: dict[str, dict[str, str]] = field(default_factory=dict)
    # Every load date that the tables hold, in ISO form.
    dates: list[str] = field(default_factory=list)

    def to_json(self) -> str:
        return json.dumps(
            {
                "seq": self.seq,
                "load_date": self.load_date.isoformat() if self.load_date else None,
                "tables": self.tables,
                "max_keys": self.max_keys,
                "audits": self.audits,
                "parts": self.parts,
                "dates": self.dates,
            },
            sort_keys=True,
        )

    def folders(self) -> set[str]:
        """Every folder that this state reads."""
        whole = {path for name, path in self.tables.items() if not self.parts.get(name)}
        return whole.union(*self.audits.values(), *(own.values() for own in self.parts.values()))

    @staticmethod
    def from_json(text: str) -> "Snapshot":
        d = json.loads(text)
        return Snapshot(
            seq=d["seq"],
            load_date=dt.date.fromisoformat(d["load_date"]) if d["load_date"] else None,
            tables=d["tables"],
            max_keys=d.get("max_keys", {}),
            audits=d.get("audits", {}),
            parts=d.get("parts", {}),
            dates=d.get("dates", []),
        )


EMPTY = Snapshot(seq=0, load_date=None)


class AlreadyPublished(RuntimeError):
    """Another load was published since this one read the tables, so its result is outdated."""


class Attempt:
    """The folder one batch attempt writes into, with its finished steps."""

    def __init__(self, spark: SparkSession, root: str, attempt_id: str):
        self.spark = spark
        self.id = attempt_id
        self.path = f"{root}/attempts/{attempt_id}"

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}-{uuid.uuid4().hex[:8]}"

    def write(self, name: str, df: DataFrame) -> str:
        path = self.table_path(name)
        df.write.mode("errorifexists").parquet(path)
        return path

    def write_partitioned(self, name: str, df: DataFrame, column: str) -> dict[str, str]:
        """Write ``df`` into one folder per value of ``column``; returns value -> folder."""
        path = self.table_path(name)
        write_folders(df, path, [column])
        prefix = f"{column}="
        return {n[len(prefix):]: f"{path}/{n}" for n in list_names(self.spark, path) if n.startswith(prefix)}

    def finish_step(self, step: str, outputs: dict) -> None:
        write_text(self.spark, f"{self.path}/steps/{step}.json", json.dumps(outputs, sort_keys=True), overwrite=True)

    def finished_step(self, step: str) -> dict | None:
        p = f"{self.path}/steps/{step}.json"
        return json.loads(read_text(self.spark, p)) if path_exists(self.spark, p) else None


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._attempts: list[str] = []
        self._published: set[int] = set()

    def commits(self) -> list[Snapshot]:
        names = [n for n in list_names(self.spark, f"{self.root}/commits") if n.endswith(".json")]
        return [Snapshot.from_json(read_text(self.spark, f"{self.root}/commits/{n}")) for n in names]

    def latest(self) -> Snapshot:
        commits = self.commits()
        return commits[-1] if commits else EMPTY

    def new_attempt(self, load_date: dt.date) -> Attempt:
        stamp = f"{time.time_ns():020d}"
        attempt = Attempt(self.spark, self.root, f"{load_date.isoformat()}-{stamp}-{uuid.uuid4().hex[:8]}")
        self._attempts.append(attempt.path)
        return attempt

    def pending_attempt(self, load_date: dt.date) -> Attempt | None:
        """The newest attempt of an unpublished ``load_date`` that staged its rows, if any."""
        if any(s.load_date == load_date for s in self.commits()):
            return None
        ids = [n for n in list_names(self.spark, f"{self.root}/attempts") if n.startswith(load_date.isoformat() + "-")]
        for attempt_id in sorted(ids, reverse=True):
            att = self.attempt(attempt_id)
            if att.finished_step("_staged") is not None:
                return att
        return None

    def attempt(self, attempt_id: str) -> Attempt:
        return Attempt(self.spark, self.root, attempt_id)

    def publish(self, snap: Snapshot) -> None:
        """Create the commit record; fails if that sequence number is taken."""
        if not write_text(self.spark, f"{self.root}/commits/{snap.seq:06d}.json", snap.to_json()):
            raise AlreadyPublished(
                f"the load of {snap.load_date} started from tables that are no longer the newest ones of {self.root}; run it again"
            )
        self._published.add(snap.seq)

    def keep_newest(self, keep: int = 3) -> list[str]:
        """Delete what none of the newest ``keep`` states needs; returns the deleted paths.

        This covers superseded states, tables that only these read, and all that failed
        or stopped loads left behind, so a stopped load can't be resumed afterwards. Only
        states and folders written through this object go; states of other runs stay
        readable, with every folder they need. Call it while no load is running.
        """
        if keep < 1:
            raise ValueError("at least one state has to stay")
        commits = self.commits()
        old = [snap for snap in commits[:-keep] if snap.seq in self._published]
        needed = set().union(*(snap.folders() for snap in commits if snap not in old))
        # states go first, so that no readable state ever lacks a folder
        gone = [f"{self.root}/commits/{snap.seq:06d}.json" for snap in old]
        for path in gone:
            delete(self.spark, path)
        for attempt in self._attempts:
            gone += self._prune(attempt, needed)
        return gone

    def _prune(self, path: str, needed: set[str]) -> list[str]:
        """Delete ``path`` but for the folders in ``needed``."""
        if path in needed:
            return []
        if any(folder.startswith(f"{path}/") for folder in needed):
            return [gone for name in list_names(self.spark, path) for gone in self._prune(f"{path}/{name}", needed)]
        return [path] if delete(self.spark, path) else []

    def read(self, snap: Snapshot, table: str) -> DataFrame | None:
        path = snap.tables.get(table)
        return self.spark.read.parquet(path) if path else None


def read_folders(spark: SparkSession, folders: Iterable[str], schema: str) -> DataFrame:
    """The rows of several folders of one table; none when there is no folder."""
    folders = list(folders)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def publish_version(spark: SparkSession, root: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root`` and make it current.

    The rows go to a new folder; only after the write has finished does the
    ``_current`` pointer name it, so readers never see a partial table and the
    previous version stays intact until it is replaced.
    """
    path = f"{root.rstrip('/')}/versions/{uuid.uuid4().hex[:12]}"
    if partition_by:
        write_folders(df, path, partition_by)
    else:
        df.write.mode("errorifexists").parquet(path)
    write_text(spark, f"{root.rstrip('/')}/_current", path, overwrite=True)
    return path


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder the table at ``root`` currently names, if any."""
    p = f"{root.rstrip('/')}/_current"
    return read_text(spark, p).strip() if path_exists(spark, p) else None


def union_path(folders: list[str]) -> str:
    """One path naming several folders, as a Hadoop glob ``<common>/{a,b,...}``.

    Spark reads every folder the glob matches, so a table kept as partition
    folders from different writes reads as one DataFrame.
    """
    if len(folders) == 1:
        return folders[0]
    parts = [f.rstrip("/").split("/") for f in sorted(folders)]
    common = []
    for segs in zip(*parts):
        if len(set(segs)) != 1:
            break
        common.append(segs[0])
    rest = ["/".join(p[len(common):]) for p in parts]
    return "/".join(common) + "/{" + ",".join(rest) + "}"
