"""Reading the delivered tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data
folder. Reads are lazy, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PARSED_LOG = "play_log"
PARSED_CATALOG = "song_catalog"
RAW_LOG_LINES = "log_lines"
RAW_SONG_FILES = "song_files"
LOG_PATHS = "log_paths"
RESENT_LOG_LINES = "resent_log_lines"
LATE_SONG_FILES = "late_song_files"
FIELD_RULES = "field_rules"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
