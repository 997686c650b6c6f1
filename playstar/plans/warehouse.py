"""Stored tables of the warehouse and the jobs that fill them.

Tables are Parquet tables in the session catalog, kept in one database whose
folder lies on shared storage. Each table's data lives in a versioned folder
(``<root>/<table>/v-<id>``):

* replacing a table writes a new version and then points the catalog entry at
  it with ``ALTER TABLE ... SET LOCATION``, a metadata switch, so readers see
  either the old or the new contents, never a mix;
* appending inserts into the current version by column position, as the
  original ``INSERT INTO ... SELECT`` did.

Dropping a table removes only its catalog entry; data folders are left for the
storage's retention policy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.operators import star
from playstar.operators.keys import with_dense_id
from playstar.schemas import SONGPLAY_KEY, STAGING_TABLES, STAR_TABLES

ALL_TABLES: dict[str, T.StructType] = {**STAGING_TABLES, **STAR_TABLES}


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """The staging and star tables of one database rooted at a shared folder."""

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark = spark
        self.database = database
        self.root = root.rstrip("/")
        self._versions: dict[str, list[str]] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}'")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def _new_version(self, table: str) -> str:
        location = f"{self.root}/{table}/v-{uuid.uuid4().hex[:16]}"
        self._versions.setdefault(table, []).append(location)
        return location

    def remove_old_versions(self, tables: list[str]) -> None:
        """Delete the replaced contents of tables, as far as this object wrote them.

        Folders that other runs wrote stay; the storage's retention policy removes them.
        """
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for table in tables:
            written = self._versions.get(table, [])
            for location in written[:-1]:
                old = path(location)
                old.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
            self._versions[table] = written[-1:]

    def create(self, table: str, schema: T.StructType | None = None) -> None:
        """Create an empty table; fails if it exists (no IF NOT EXISTS, as a reset expects)."""
        schema = schema or ALL_TABLES[table]
        location = self._new_version(table)
        self.spark.sql(f"CREATE TABLE {self.name(table)} ({_ddl(schema)}) USING parquet LOCATION '{location}'")

    def drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def create_tables(self, tables: list[str] | None = None) -> None:
        for t in tables or list(ALL_TABLES):
            self.create(t)

    def drop_tables(self, tables: list[str] | None = None) -> None:
        for t in tables or list(ALL_TABLES):
            self.drop(t)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def replace(self, table: str, df: DataFrame) -> None:
        """Write df as the table's new contents, switched in atomically after the write succeeds."""
        location = self._new_version(table)
        df.write.mode("errorifexists").parquet(location)
        if self.exists(table):
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(self.name(table))
        else:
            self.spark.sql(f"CREATE TABLE {self.name(table)} USING parquet LOCATION '{location}'")

    def append(self, table: str, df: DataFrame) -> None:
        """Insert df's rows, matched to the table's columns by position."""
        if not self.exists(table):
            self.create(table, df.schema)
        df.write.insertInto(self.name(table))
        self.spark.catalog.refreshTable(self.name(table))

    def write(self, table: str, df: DataFrame, mode: str) -> None:
        if mode == "overwrite":
            self.replace(table, df)
        elif mode == "append":
            self.append(table, df)
        else:
            raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")

    def row_count(self, table: str) -> int:
        return self.read(table).count()

    def next_songplay_id(self) -> int:
        """First free songplay id: one past the stored maximum, 0 for an empty or missing table."""
        if not self.exists("songplays"):
            return 0
        top = self.read("songplays").agg(F.max("songplay_id")).first()[0]
        return 0 if top is None else int(top) + 1


def build_keyed_star(wh: Warehouse) -> None:
    """Fill the star so that each table's first column is a key: joining a dimension never repeats a play.

    A play matches one catalogue record only, and each user, song, artist and
    time has one row.
    """
    events, songs = wh.read("staging_events"), wh.read("staging_songs")
    wh.replace("songplays", star.fact_songplays(events, star.one_record_per_song(songs)))
    for table, rows in {"users": star.dim_users(events), "songs": star.dim_songs(songs), "artists": star.dim_artists(songs), "times": star.dim_times(events)}.items():
        wh.replace(table, star.one_row_per_key(rows))


def build_star(wh: Warehouse, mode: str = "overwrite") -> dict[str, int]:
    """Fill the five star tables from the stored staging tables.

    In append mode the new songplay ids continue after the stored maximum.
    Returns each star table's stored row count, read back after the writes.
    """
    events = wh.read("staging_events")
    songs = wh.read("staging_songs")
    start = wh.next_songplay_id() if mode == "append" else 0
    outputs = {
        "songplays": star.fact_songplays(events, songs, start),
        "users": star.dim_users(events),
        "songs": star.dim_songs(songs),
        "artists": star.dim_artists(songs),
        "times": star.dim_times(events),
    }
    for table, df in outputs.items():
        wh.write(table, df.select(*STAR_TABLES[table].fieldNames()), mode)
    return {t: wh.row_count(t) for t in outputs}


def load_staging(wh: Warehouse, events: DataFrame, songs: DataFrame, mode: str = "append") -> None:
    """Store already validated staging rows: events first, then songs."""
    wh.write("staging_events", events.select(*STAGING_TABLES["staging_events"].fieldNames()), mode)
    wh.write("staging_songs", songs.select(*STAGING_TABLES["staging_songs"].fieldNames()), mode)


def merge_songplays(wh: Warehouse, new_rows: DataFrame) -> None:
    """Add eight-column songplay rows not yet stored, with ids above the stored maximum.

    A left anti join on all eight columns (NULL-safe) keeps only unseen rows;
    rerunning with the same rows adds nothing.
    """
    stored = wh.read("songplays").select(*SONGPLAY_KEY)
    cond = [new_rows[c].eqNullSafe(stored[c]) for c in SONGPLAY_KEY]
    unseen = new_rows.select(*SONGPLAY_KEY).distinct().join(stored, cond, "left_anti")
    start = wh.next_songplay_id()
    wh.append("songplays", with_dense_id(unseen, "songplay_id", SONGPLAY_KEY, start).select("songplay_id", *SONGPLAY_KEY))


def merge_distinct(wh: Warehouse, table: str, new_rows: DataFrame) -> None:
    """Append rows of new_rows that the table does not hold yet (all columns, NULL-safe)."""
    cols = STAR_TABLES[table].fieldNames()
    stored = wh.read(table).select(*cols)
    cond = [new_rows[c].eqNullSafe(stored[c]) for c in cols]
    wh.append(table, new_rows.select(*cols).distinct().join(stored, cond, "left_anti"))
