"""Tables that readers always see together, with every earlier state kept.

Folder layout under the root::

    <table>/build=<build>/[<column>=<value>/]   files, never changed once written
    _snapshots                                  append-only log, one row a publication

A publication names, for every table, the folders that make it up. A job first
writes new folders, which nobody reads yet, and then publishes all of its tables
by adding one row to the log. If it stops before that, readers keep the old
state. Folders of days that didn't change are named again, not copied. One job
may publish at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.sources.readers import path_exists
from adledger.sources.sinks import overwrite_table, write_partitioned

_LOG_SCHEMA = "number bigint, published_at timestamp, tables map<string, struct<schema: string, folders: map<string, string>>>"
#: The one folder of a table without partitions.
WHOLE = ""


def new_build() -> str:
    """A sortable name that no other build has."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


@dataclass(frozen=True)
class Staged:
    """A written but unpublished change: new ``folders`` by partition, and the partitions to drop first (None: all)."""

    schema: str
    folders: dict[str, str]
    replaces: tuple[str, ...] | None = None


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    @property
    def _log(self) -> str:
        return f"{self.root}/_snapshots"

    def _entry(self, number: int | None = None):
        if not path_exists(self.spark, self._log):
            return None
        log = self.spark.read.schema(_LOG_SCHEMA).parquet(self._log)
        return (log if number is None else log.where(F.col("number") == number)).orderBy(F.desc("number")).first()

    def latest(self) -> int | None:
        """Number of the current publication, None before the first."""
        entry = self._entry()
        return entry and entry["number"]

    def has(self, table: str) -> bool:
        entry = self._entry()
        return entry is not None and table in entry["tables"]

    def folders(self, table: str, number: int | None = None) -> dict[str, str]:
        """The build that each partition of a table comes from; a table without partitions has the one ``WHOLE``."""
        return dict(self._published(table, number)["folders"])

    def read(self, table: str, number: int | None = None) -> DataFrame:
        """A table as of publication ``number``, by default the current one."""
        part = self._published(table, number)
        return self._frame(table, part["schema"], part["folders"])

    def preview(self, table: str, change: Staged) -> DataFrame:
        """The table as it will be once ``change`` is published."""
        return self._frame(table, change.schema, self._after(self._entry(), table, change))

    def _published(self, table: str, number: int | None):
        entry = self._entry(number)
        if entry is None or table not in entry["tables"]:
            raise FileNotFoundError(f"{table} isn't published under {self.root}")
        return entry["tables"][table]

    def _frame(self, table: str, schema: str, folders: dict[str, str]) -> DataFrame:
        columns = T.StructType.fromJson(json.loads(schema))
        if not folders:
            return self.spark.createDataFrame([], columns)
        paths = [f"{self.root}/{table}/build={build}/{partition}".rstrip("/") for partition, build in sorted(folders.items())]
        reader = self.spark.read.schema(columns)
        reader = reader if WHOLE in folders else reader.option("basePath", f"{self.root}/{table}")
        return reader.parquet(*paths).select(columns.fieldNames())

    @staticmethod
    def _after(entry, table: str, change: Staged) -> dict[str, str]:
        """Folders of a table after ``change``."""
        before = entry["tables"][table]["folders"] if entry and table in entry["tables"] and change.replaces is not None else {}
        return {p: b for p, b in before.items() if p not in (change.replaces or ())} | change.folders

    def stage(self, df: DataFrame, table: str, build: str, partition_by: str | None = None, cluster_by: Sequence[str] = (), replaces: Iterable[str] | None = None, finish: Callable[[DataFrame], DataFrame] | None = None) -> Staged:
        """Write ``df`` as part of ``build``, for ``publish`` to show.

        With ``partition_by`` it is laid out by that column, and ``replaces`` may name
        the only values that the change is about; such values without rows end up
        empty. By default the whole table is replaced. ``finish`` may add columns that
        follow from a row itself, after the rows are laid out.
        """
        path = f"{self.root}/{table}/build={build}"
        if partition_by is None:
            overwrite_table(df, path)
            return Staged(df.schema.json(), {WHOLE: build})
        write_partitioned(df, path, partition_by, cluster_by, finish=finish)
        location = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        found = location.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(location)
        folders = {f.getPath().getName(): build for f in found if f.isDirectory() and f.getPath().getName().startswith(f"{partition_by}=")}
        return Staged((finish(df) if finish else df).schema.json(), folders, None if replaces is None else tuple(f"{partition_by}={value}" for value in replaces))

    def publish(self, changes: dict[str, Staged]) -> int:
        """Show all ``changes`` at once; tables that aren't among them stay. Returns the publication's number."""
        entry = self._entry()
        tables = {name: (part["schema"], part["folders"]) for name, part in entry["tables"].items()} if entry else {}
        tables |= {name: (change.schema, self._after(entry, name, change)) for name, change in changes.items()}
        return self._append(entry, tables)

    def restore(self, number: int) -> int:
        """Publish the tables of an earlier publication again."""
        earlier = self._entry(number)
        if earlier is None:
            raise ValueError(f"no publication {number} under {self.root}")
        return self._append(self._entry(), {name: (part["schema"], part["folders"]) for name, part in earlier["tables"].items()})

    def _append(self, last, tables: dict) -> int:
        number = last["number"] + 1 if last else 1
        row = self.spark.createDataFrame([(number, None, tables)], _LOG_SCHEMA).withColumn("published_at", F.current_timestamp())
        row.coalesce(1).write.mode("append").parquet(self._log)
        return number
