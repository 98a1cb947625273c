"""Stored tables that are replaced as a whole while others read them.

Every version is written to a folder of its own. A small pointer file names the current one,
together with notes of the writer, such as which inputs the version covers. The pointer is
replaced by one atomic rename, so readers see the old version or the new one, never a mixture,
and a writer that stops halfway leaves the current version and its notes as they were.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    """The table stored under ``root``, a folder that all tasks share. One writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._pointer = self._hadoop.Path(f"{self.root}/CURRENT")
        self._files = self._pointer.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._written: list[str] = []

    def _current(self) -> dict:
        if not self._files.exists(self._pointer):
            return {"data": None, "notes": {}}
        stream = self._files.open(self._pointer)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    @property
    def notes(self) -> dict:
        """The notes published with the current version; empty before the first."""
        return self._current()["notes"]

    def read(self) -> DataFrame | None:
        """The current version, or None before the first."""
        data = self._current()["data"]
        return None if data is None else self.spark.read.parquet(data)

    def publish(self, table: DataFrame, notes: dict) -> None:
        """Write ``table``, which may read the current version, and make it the current one.

        Of the versions that this object wrote, the last two stay: someone may still read the
        one before.
        """
        data = f"{self.root}/version-{uuid.uuid4().hex[:12]}"
        table.write.parquet(data)
        draft = self._hadoop.Path(f"{data}.pointer")
        stream = self._files.create(draft, False)
        stream.write(bytearray(json.dumps({"data": data, "notes": notes}).encode()))
        stream.close()
        self._replace_pointer(draft)
        self._written.append(data)
        for old in self._written[:-2]:
            self._files.delete(self._hadoop.Path(old), True)
        self._written = self._written[-2:]

    def _replace_pointer(self, draft) -> None:
        context = self.spark.sparkContext
        rename = self._hadoop.Options.Rename
        options = context._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        folder = self._files.makeQualified(self._pointer).toUri()
        files = self._hadoop.FileContext.getFileContext(folder, context._jsc.hadoopConfiguration())
        files.rename(self._files.makeQualified(draft), self._files.makeQualified(self._pointer), options)
