"""Maintained tables on shared storage: version folders, and a pointer to those in force.

Each change of a table adds a folder and never alters one, so a reader always
sees one consistent state. A small pointer file names the folders in force
with the batch each belongs to. Replacing it makes a batch's changes visible in
all tables at once, and a batch that runs again replaces its own folders.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import exists, filesystem
from ..sources.topics import side_by_side

OPEN_FILES = 32


@dataclass(frozen=True)
class Version:
    """A folder of a table: the last batch it holds, and how often its rows were merged."""

    table: str
    folder: str
    batch: int
    level: int = 0


@dataclass
class ViewStore:
    """All tables of one set of views, under one root folder."""

    root: str
    made: set[str] = field(default_factory=set)
    retired: list[str] = field(default_factory=list)

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.root, "_checkpoints", name)

    def days(self, spark: SparkSession, version: Version) -> list[date]:
        """The dates that a version partitioned by date holds, as its folders name them."""
        fs, path = filesystem(spark, os.path.join(self.root, version.table, version.folder))
        names = [entry.getPath().getName().split("=")[-1] for entry in fs.listStatus(path) if entry.isDirectory()]
        return sorted(date.fromisoformat(name) for name in names if name[:1].isdigit())

    def drop_days(self, spark: SparkSession, table: str, versions: list[Version], oldest: date) -> None:
        """Delete a table's rows of dates before ``oldest``, in the folders that this store wrote."""
        for version in versions:
            path = os.path.join(self.root, table, version.folder)
            if version.table == table and path in self.made:
                for day in self.days(spark, version):
                    if day < oldest:
                        fs, folder = filesystem(spark, os.path.join(path, f"recordered_date={day}"))
                        fs.delete(folder, True)

    def versions(self, spark: SparkSession, before: int | None = None) -> list[Version]:
        """Versions in force; with ``before``, only those of earlier batches, which a repeated batch starts from."""
        pointer = os.path.join(self.root, "current.json")
        if not exists(spark, pointer):
            return []
        fs, path = filesystem(spark, pointer)
        stream = fs.open(path)
        try:
            text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return [v for v in (Version(**entry) for entry in json.loads(text)) if before is None or v.batch < before]

    def write(self, rows: DataFrame, table: str, batch: int, *partitions: str, level: int = 0) -> Version:
        """Store rows as a new folder, which no reader sees before it is published.

        Tasks keep the files of up to ``OPEN_FILES`` partitions open, so they need not sort their rows.
        """
        folder = f"version={batch}-{uuid.uuid4().hex[:8]}"
        path = os.path.join(self.root, table, folder)
        self.made.add(path)
        writer = rows.write.partitionBy(*partitions) if partitions else rows.write
        with side_by_side(rows.sparkSession, OPEN_FILES):
            writer.option("compression", "zstd").parquet(path)
        return Version(table, folder, batch, level)

    def apart(self, spark: SparkSession, version: Version, *parts: str) -> list[Version]:
        """A partitioned version as one version per partition folder, so that one can be replaced and the others stay."""
        base = os.path.join(self.root, version.table)
        found = [f"{version.folder}/{part}" for part in parts if exists(spark, os.path.join(base, version.folder, part))]
        if os.path.join(base, version.folder) in self.made:
            self.made.remove(os.path.join(base, version.folder))
            self.made.update(os.path.join(base, folder) for folder in found)
        return [Version(version.table, folder, version.batch, version.level) for folder in found]

    def read(self, spark: SparkSession, table: str, schema: str, versions: list[Version]) -> DataFrame:
        """Rows of the table's versions, with the column ``version`` naming their folder."""
        base = os.path.join(self.root, table)
        folders = [os.path.join(base, v.folder) for v in versions if v.table == table]
        schema = f"{schema}, version string"
        if not folders:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", base).parquet(*folders)

    def publish(self, spark: SparkSession, versions: list[Version]) -> None:
        """Put ``versions`` in force by replacing the pointer in one step.

        Folders that this store wrote and that went out of force one publication
        ago are deleted, so a query begun just before a change still ends.
        """
        before = {os.path.join(self.root, v.table, v.folder) for v in self.versions(spark)}
        pointer = os.path.join(self.root, "current.json")
        fs, draft = filesystem(spark, f"{pointer}.{uuid.uuid4().hex}")
        stream = fs.create(draft)
        stream.write(json.dumps([vars(v) for v in versions]).encode())
        stream.close()
        jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
        hadoop = jvm.org.apache.hadoop.fs
        replace = gateway.new_array(hadoop.Options.Rename, 1)
        replace[0] = hadoop.Options.Rename.OVERWRITE
        files = hadoop.FileContext.getFileContext(draft.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
        files.rename(draft, hadoop.Path(pointer), replace)
        for path in self.retired:
            fs.delete(hadoop.Path(path), True)
        self.made.difference_update(self.retired)
        now = {os.path.join(self.root, v.table, v.folder) for v in versions}
        self.retired = sorted((before - now) & self.made)


def newest(rows: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """The row with the largest ``batch_id`` per key; null keys match null keys."""
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*values, "batch_id"), "batch_id").alias("_row"))
    return latest.select(*key, "_row.*")
