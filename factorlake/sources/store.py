"""Stored tables that change together: immutable parts and one list of those that count.

A job writes new parts (a sector's closes, a month's, a whole small table) into fresh
folders and then commits, as one small file, the list of all current parts. Readers
follow the latest complete list, so they see all of a job's tables or none, and parts
that a job doesn't touch are neither read nor written by it.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.sources.sinks import hadoop_path

PARTS_SCHEMA = "table string, part string, folder string"
WHOLE = ""  # the part of a table that isn't split

Parts = dict[tuple[str, str], str]


class Store:
    """Tables under ``root``; version ``k`` of their list lies in ``root/_versions/version=k``.

    A version counts once Spark's job commit has written its ``_SUCCESS``. Applying a
    batch again under its version builds on the version before, so replays and restarts
    converge. Parts that this object wrote itself are removed once neither the latest
    list nor the one before names them; older ones stay.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own: set[str] = set()

    def versions(self) -> list[int]:
        """Committed versions, ascending."""
        found = []
        for name, status in self._folders(f"{self.root}/_versions", "version="):
            if status.getPath().getFileSystem(self._conf()).exists(status.getPath().suffix("/_SUCCESS")):
                found.append(int(name))
        return sorted(found)

    def parts(self, before: int | None = None) -> Parts:
        """Folders by (table, part) as of the latest version, or the latest below ``before``."""
        versions = [v for v in self.versions() if before is None or v < before]
        if not versions:
            return {}
        rows = self.spark.read.schema(PARTS_SCHEMA).parquet(self._version(versions[-1])).collect()
        return {(r["table"], r["part"]): r["folder"] for r in rows}

    def read(self, table: str, schema: str, parts=None, before: int | None = None, written: Parts | None = None) -> DataFrame:
        """A table, or some of its parts; without any it is empty. With ``written``, what a job wrote but hasn't committed."""
        current = self.parts(before) if written is None else written
        folders = [f"{self.root}/{f}" for (t, p), f in sorted(current.items()) if t == table and (parts is None or p in parts)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def write(self, table: str, df: DataFrame, part: Column | None = None) -> Parts:
        """Write ``df`` into fresh folders, one for each value of ``part``; it counts only once it is committed."""
        folder = f"{table}/{uuid.uuid4().hex[:12]}"
        self._own.add(folder)
        path = f"{self.root}/{folder}"
        if part is None:
            df.write.parquet(path)
            return {(table, WHOLE): folder}
        # Rebalancing lets adaptive execution join small parts in a task and split large ones.
        df.withColumn("_part", part.cast("string")).hint("rebalance", "_part").write.partitionBy("_part").parquet(path)
        names = [name for name, _ in self._folders(path, "_part=")]
        return {(table, unquote(name)): f"{folder}/_part={name}" for name in names}

    def commit(self, written: Parts, version: int | None = None, replaced=()) -> None:
        """Make ``written`` count, in one step, in place of the same parts and of all others of the ``replaced`` tables."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        before = self.parts(version)
        current = {key: folder for key, folder in before.items() if key[0] not in replaced} | written
        rows = [(table, part, folder) for (table, part), folder in sorted(current.items())]
        self.spark.createDataFrame(rows, PARTS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(self._version(version))
        needed = {"/".join(folder.split("/")[:2]) for folder in [*before.values(), *current.values()]}
        for folder in self._own - needed:
            fs, path = hadoop_path(self.spark, f"{self.root}/{folder}")
            fs.delete(path, True)
        self._own &= needed

    def _version(self, version: int) -> str:
        return f"{self.root}/_versions/version={version}"

    def _conf(self):
        return self.spark.sparkContext._jsc.hadoopConfiguration()

    def _folders(self, path: str, prefix: str) -> list:
        fs, folder = hadoop_path(self.spark, path)
        found = [(s.getPath().getName(), s) for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return [(name[len(prefix) :], status) for name, status in found if name.startswith(prefix)]
