"""Packing many small files into few large ones."""

from __future__ import annotations

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playstar.plans.commits import BatchFolders

#: A packed file takes small files up to this many bytes; a file as large as that is packed alone.
PACK_BYTES = 128_000_000
BUCKETS = 1 << 12


def assigned(files: DataFrame, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """files(file_path, length) with the number of its pack.

    Small files are laid end to end and cut every `pack_bytes`, so a pack holds
    less than twice that, and all packs but one come to `pack_bytes` on average. The
    offsets are running sums within hash buckets, over the sums of the buckets.
    """
    alone = F.col("length") >= pack_bytes
    sized = files.withColumn("bucket", F.pmod(F.xxhash64("file_path"), F.lit(BUCKETS))).withColumn("small", F.when(alone, 0).otherwise(F.col("length")))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # one row per bucket
    offsets = sized.groupBy("bucket").agg(F.sum("small").alias("total")).select("bucket", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("bucket").orderBy("file_path").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.col("offset") + F.sum("small").over(within) - F.col("small")
    pack = F.when(alone, F.concat(F.lit("large-"), F.sha2("file_path", 256))).otherwise(F.floor(start / pack_bytes).cast("string"))
    return sized.join(F.broadcast(offsets), "bucket").select("file_path", "length", pack.alias("pack"))


class PackedFiles:
    """Small files of several deliveries, packed under `root`.

    Each delivery is packed once, into a folder of its own that is never
    written again. A run that stops halfway leaves nothing that readers see.
    """

    def __init__(self, spark: SparkSession, root: str, pack_bytes: int = PACK_BYTES):
        self.spark, self.pack_bytes = spark, pack_bytes
        self.folders = BatchFolders(spark, root)

    def pack(self, folder: str, delivery: int) -> bool:
        """Pack all files at any depth below a folder as one delivery. Returns False if that delivery is packed already."""
        if delivery in self.folders.committed():
            return False
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
        # Spark's readers skip empty files; only its list of names, which it keeps on the driver, has them.
        names = self.spark.createDataFrame(pa.table({"path": pa.array(map(unquote, files.inputFiles()), pa.string())}))
        # Both name the same file with and without an empty host, so only what follows scheme and host counts.
        below = F.substring(F.regexp_replace("path", "^[A-Za-z0-9+.-]+:(//[^/]*)?", ""), len(self.folders.path_of(folder)) + 2, 1 << 30).alias("file_path")
        lengths = names.select(below).join(files.select(below, "length"), "file_path", "left").select("file_path", F.coalesce("length", F.lit(0)).alias("length"))
        packs = assigned(lengths.checkpoint(), self.pack_bytes).select("file_path", "pack").checkpoint()
        contents = files.select(below, F.col("content").cast("string").alias("content"))
        rows = packs.join(contents, "file_path", "left").select("file_path", F.coalesce("content", F.lit("")).alias("content"), "pack")
        # All files of a pack meet in one task, which writes one file for it.
        return self.folders.write_once(rows.repartition("pack"), delivery, ["pack"])

    def read(self) -> DataFrame:
        """(delivery, file_path, content, packed_file) for each small file, file_path from its delivery's folder on."""
        rows = self.spark.createDataFrame([], "delivery int, file_path string, content string, packed_file string")
        for delivery, folder in self.folders.committed().items():
            packed = self.spark.read.schema("file_path string, content string").parquet(folder)
            rows = rows.unionAll(packed.select(F.lit(delivery).alias("delivery"), "file_path", "content", F.col("_metadata.file_path").alias("packed_file")))
        return rows
