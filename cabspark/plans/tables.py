"""Versioned tables and run tagging.

A warehouse is a folder of Parquet tables. Every write goes to a folder of its own that
nobody sees until a version names it. A version is a small JSON file with the folders of
every table; the newest one is current. So several tables switch over at once, a load that
fails changes nothing, and whoever has begun to read keeps the old folders.

Old versions stay readable until ``retire`` deletes them. A process deletes only folders
that it wrote itself; ``retire`` names the others, for a lifecycle rule of the storage.

Every statement of a run is tagged by setting the Spark job description to
the run's JSON tag; the SQL execution events in Spark's event log carry it,
so the run can later be timed like a SQL service's query log.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cabspark.functions.runtag import run_tag
from cabspark.operators.unify import union_all
from cabspark.sources.files import child_files, child_folders, join_path, read_text, remove_folder, write_text

VERSIONS = "_versions"

_publishing = threading.Lock()
# Folders that this process wrote, and may therefore delete.
_written: set[str] = set()


class Warehouse:
    """Named Parquet tables under one root folder. One process publishes to it at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return join_path(self.root, name)

    # --- writing --------------------------------------------------------------------------

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] = (), lineage: Sequence[str] = ()) -> dict:
        """Write ``df`` to a folder of its own. The entry returned can be read, and published later.

        ``lineage`` columns are stored with the rows, but shown only to readers who ask for them.
        """
        folder = join_path("tables", f"{name}-{uuid.uuid4().hex}")
        _written.add(self.path(folder))
        df.write.partitionBy(*partition_by).parquet(self.path(folder))
        shown = [c for c in df.columns if c not in lineage]
        schema = df.schema.jsonValue()
        return {"folder": folder, "schema": schema, "shown": shown, "partitioned": bool(partition_by), "reloaded": {}}

    def publish(self, entries: dict[str, dict]) -> int:
        """Make ``entries`` the current tables of their names, all at once; other tables stay. Returns the version."""
        with _publishing:
            number = self.current_version() + 1
            text = json.dumps(self.tables() | entries)
            write_text(join_path(self.root, VERSIONS, f"{number:09d}.json"), text)
        return number

    @contextmanager
    def version(self) -> Iterator[dict[str, dict]]:
        """Publish the entries put into the yielded dict together, or delete them if the block fails."""
        entries: dict[str, dict] = {}
        try:
            yield entries
        except BaseException:
            for entry in entries.values():
                self.remove(entry)
            raise
        self.publish(entries)

    def replace(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write and publish one table, and return it."""
        entry = self.write(df, name, partition_by)
        self.publish({name: entry})
        return self.open(entry)

    def reload(self, df: DataFrame, name: str, column: str, values: Iterable) -> DataFrame:
        """Let ``df`` stand for the partitions ``column`` = one of ``values`` of table ``name``; other rows stay in place."""
        folder = self.write(df, name, (column,))["folder"]
        entry = self.tables()[name]
        entry = entry | {"column": column, "reloaded": entry["reloaded"] | {str(v): folder for v in values}}
        self.publish({name: entry})
        return self.open(entry)

    # --- reading --------------------------------------------------------------------------

    def versions(self) -> list[int]:
        return [int(f.split(".")[0]) for f in child_files(self.path(VERSIONS)) if f[0].isdigit()]

    def current_version(self) -> int:
        return max(self.versions(), default=0)

    def tables(self, version: int | None = None) -> dict[str, dict]:
        """The entries of one version by table name; by default of the current one."""
        number = version or self.current_version()
        return json.loads(read_text(join_path(self.root, VERSIONS, f"{number:09d}.json"))) if number else {}

    def read(self, name: str, version: int | None = None, lineage: bool = False) -> DataFrame:
        return self.open(self.tables(version)[name], lineage)

    def open(self, entry: dict, lineage: bool = False) -> DataFrame:
        """The rows of one entry, published or not."""
        schema = T.StructType.fromJson(entry["schema"])
        parts = []
        for folder, condition in self._parts(entry):
            rows = self.spark.read.schema(schema).parquet(self.path(folder))
            parts.append(rows.where(condition) if condition else rows)
        return union_all(parts).select(*(f"`{c}`" for c in (schema.names if lineage else entry["shown"])))

    def _parts(self, entry: dict) -> list[tuple[str, str | None]]:
        """The folders of an entry, each with the SQL condition of the rows that count."""
        if not entry["reloaded"]:
            return [(entry["folder"], None)]
        among = lambda values: f"CAST(`{entry['column']}` AS STRING) IN ({', '.join(repr(v) for v in sorted(values))})"
        parts = [(entry["folder"], f"NOT coalesce({among(entry['reloaded'])}, false)")]
        for folder in sorted(set(entry["reloaded"].values())):
            parts.append((folder, among(v for v, f in entry["reloaded"].items() if f == folder)))
        return parts

    def definition(self, name: str, version: int | None = None) -> str:
        """A statement that defines one version of a table as a view ``<name>_v<version>``, in any session."""
        number = version or self.current_version()
        entry = self.tables(number)[name]
        fields = [f for f in T.StructType.fromJson(entry["schema"]).fields if f.name in entry["shown"]]
        columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
        selects = []
        for folder, condition in self._parts(entry):
            path = self.path(folder)
            if entry["partitioned"] and not child_folders(path):  # no rows, so no file to take columns from
                selects.append(f"SELECT {nothing} WHERE false")
            else:
                selects.append(f"SELECT {columns} FROM parquet.`{path}`" + (f" WHERE {condition}" if condition else ""))
        return f"CREATE OR REPLACE VIEW {name}_v{number} AS\n" + "\nUNION ALL ".join(selects)

    # --- retention ------------------------------------------------------------------------

    def retire(self, name: str, keep: int) -> list[str]:
        """Delete what only versions of table ``name`` before its newest ``keep`` ones need.

        Folders that another process wrote are left, and their paths returned.
        """
        sets = []
        for number in self.versions():
            entry = self.tables(number).get(name)
            folders = folders_of(entry) if entry else set()
            if folders and (not sets or sets[-1] != folders):
                sets.append(folders)
        needed = set().union(*sets[-keep:]) if keep else set()
        old = sorted(set().union(*sets) - needed)
        return [self.path(folder) for folder in old if not self._remove(folder)]

    def remove(self, entry: dict) -> None:
        """Delete an entry that this process wrote and no version names."""
        for folder in folders_of(entry):
            self._remove(folder)

    def _remove(self, folder: str) -> bool:
        """Delete a folder that this process wrote. False if another one did."""
        path = self.path(folder)
        if path in _written:
            remove_folder(path)
            _written.remove(path)
            return True
        return not child_files(path) and not child_folders(path)

    def new_folder(self, name: str) -> str:
        """A folder, relative to the root, for files that a table's entry lists under ``more``."""
        folder = join_path("files", f"{name}-{uuid.uuid4().hex}")
        _written.add(self.path(folder))
        return folder


def folders_of(entry: dict) -> set[str]:
    return {entry["folder"], *entry["reloaded"].values(), *entry.get("more", ())}


@contextmanager
def tagged(spark: SparkSession, project: str, run_type: str, dag_epoch: float) -> Iterator[str]:
    """Tag every statement run inside the block with one run tag."""
    tag = run_tag(project, run_type, dag_epoch)
    sc = spark.sparkContext
    previous = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(tag)
    try:
        yield tag
    finally:
        sc.setJobDescription(previous)


def new_run_epoch() -> float:
    """A run's timestamp: epoch seconds with microseconds, shared by all its tags."""
    return round(time.time(), 6)
