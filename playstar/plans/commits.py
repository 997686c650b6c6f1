"""Write-once batch folders on shared storage.

A batch is written into its own new folder; Spark's job commit leaves a
``_SUCCESS`` marker only when every file is in place. Readers take committed
folders only, so a crash mid-write leaves nothing visible, and writing a batch
whose id is already committed is skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class BatchFolders:
    """Committed batch folders ``<root>/batch-<id>-<attempt>`` of one dataset."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path_of(self, folder: str) -> str:
        """A folder's absolute path without scheme and host."""
        return self._fs.makeQualified(self._path(folder)).toUri().getPath()

    def committed(self) -> dict[int, str]:
        """Batch id to its committed folder (the first committed attempt)."""
        base = self._path(self.root)
        if not self._fs.exists(base):
            return {}
        out: dict[int, str] = {}
        for status in sorted(self._fs.listStatus(base), key=lambda s: s.getPath().getName()):
            name = status.getPath().getName()
            if not name.startswith("batch-"):
                continue
            folder = status.getPath().toString()
            if self._fs.exists(self._path(folder + "/_SUCCESS")):
                batch_id = int(name.split("-")[1])
                out.setdefault(batch_id, folder)
        return out

    def write_once(self, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> bool:
        """Write df as batch `batch_id` unless that batch is committed already. Returns True if written."""
        if batch_id in self.committed():
            return False
        df.write.parquet(f"{self.root}/batch-{batch_id:012d}-{uuid.uuid4().hex[:12]}", partitionBy=partition_by)
        return True

    def delete(self, folder: str) -> None:
        """Delete a folder that the caller wrote."""
        self._fs.delete(self._path(folder), True)

    def read(self, schema: str) -> DataFrame:
        folders = list(self.committed().values())
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)
