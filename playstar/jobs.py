"""Runnable jobs: each takes a SparkSession and the folder of delivered tables.

A job reads the delivered Parquet tables it needs (``play_log``,
``song_catalog``, ``log_lines``, ``song_files``, ``log_paths``), runs the
operators and returns the result as a lazy DataFrame. Jobs that must store
tables write them into a fresh warehouse database under the session's shared
checkpoint folder and return what they read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.config import run_dir
from playstar.functions import timeparts as tp
from playstar.operators import (
    activity, approx, artists, charts, field_rules, graph, keys, loaders, models, pairs, payouts, publishing, quality, reports,
    staging, star,
)
from playstar.plans import deliveries, incremental, packing, releases
from playstar.plans import folders as folder_plan
from playstar.plans import warehouse as wh_plan
from playstar.streaming import log_stream
from playstar.schemas import EVENT_COLUMNS, SONG_COLUMNS
from playstar.sources.tables import (
    FIELD_RULES,
    LATE_SONG_FILES,
    LOG_PATHS,
    PARSED_CATALOG,
    PARSED_LOG,
    RAW_LOG_LINES,
    RAW_SONG_FILES,
    RESENT_LOG_LINES,
    read_table,
)


# ---------------------------------------------------------------- inputs


def staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of staging_events derived from the parsed log (rejects left out).

    The frame is lazy, so a job's scan reads the log once and writes no copy of it.
    """
    return staging.staged_events(read_table(spark, data_dir, PARSED_LOG))


def staged_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.staged_songs(read_table(spark, data_dir, PARSED_CATALOG))


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows without ids, for results that show none."""
    return star.songplay_rows(staged_events(spark, data_dir), staged_songs(spark, data_dir))


def _numbered_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.fact_songplays(staged_events(spark, data_dir), staged_songs(spark, data_dir))


def _star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    songs = staged_songs(spark, data_dir)
    return star.star_join(_fact(spark, data_dir), star.dim_artists(songs), star.dim_songs(songs))


def _song_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    songs = staged_songs(spark, data_dir)
    return reports.song_counts(_fact(spark, data_dir), star.dim_artists(songs), star.dim_songs(songs))


def new_warehouse(spark: SparkSession, purpose: str = "warehouse") -> wh_plan.Warehouse:
    """A fresh warehouse database for one job run, rooted in the shared folder."""
    root = run_dir(spark, purpose)
    return wh_plan.Warehouse(spark, f"playstar_{uuid.uuid4().hex[:12]}", root)


def _log_paths(spark: SparkSession, data_dir: str) -> list[str]:
    return loaders.jsonpaths(read_table(spark, data_dir, LOG_PATHS))


# ---------------------------------------------------------------- staging


def stage_play_log(spark: SparkSession, data_dir: str, mode: str = "overwrite") -> DataFrame:
    """Stage the parsed log: fitting rows to staging_events, misfits to a rejects table."""
    wh = new_warehouse(spark, "stage-events")
    staged, rejected = staging.stage_events(read_table(spark, data_dir, PARSED_LOG))
    wh.write("staging_events", staged, mode)
    wh.write("staging_events_rejects", rejected, mode)
    return wh.read("staging_events")


def stage_song_catalog(spark: SparkSession, data_dir: str, mode: str = "overwrite") -> DataFrame:
    wh = new_warehouse(spark, "stage-songs")
    staged, rejected = staging.stage_songs(read_table(spark, data_dir, PARSED_CATALOG))
    wh.write("staging_songs", staged, mode)
    wh.write("staging_songs_rejects", rejected, mode)
    return wh.read("staging_songs")


def count_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.row_count(staged_events(spark, data_dir))


def count_staging_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.row_count(staged_songs(spark, data_dir))


def staging_width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    from playstar.schemas import EVENT_COLUMNS

    return staging.width_violations(read_table(spark, data_dir, PARSED_LOG), EVENT_COLUMNS)


# ---------------------------------------------------------------- raw loads


def load_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaders.json_path_values(read_table(spark, data_dir, RAW_LOG_LINES), _log_paths(spark, data_dir))


def load_json_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaders.song_key_values(read_table(spark, data_dir, RAW_SONG_FILES))


def load_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw log lines: good rows appended to staging_events, bad lines quarantined."""
    wh = new_warehouse(spark, "load-events")
    staged, quarantine = loaders.load_events(
        read_table(spark, data_dir, RAW_LOG_LINES), _log_paths(spark, data_dir), reuse=True
    )
    wh.append("staging_events", staged)
    wh.append("log_quarantine", quarantine)
    return wh.read("staging_events")


def load_staging_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "load-songs")
    staged, quarantine = loaders.load_songs(read_table(spark, data_dir, RAW_SONG_FILES), reuse=True)
    wh.append("staging_songs", staged)
    wh.append("song_quarantine", quarantine)
    return wh.read("staging_songs")


def quarantine_bad_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaders.load_events(read_table(spark, data_dir, RAW_LOG_LINES), _log_paths(spark, data_dir))[1]


def quarantine_bad_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaders.load_songs(read_table(spark, data_dir, RAW_SONG_FILES))[1]


def event_file_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaders.file_load_status(read_table(spark, data_dir, RAW_LOG_LINES), _log_paths(spark, data_dir))


# ---------------------------------------------------------------- star


def match_events_to_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.match_events_to_songs(staged_events(spark, data_dir), staged_songs(spark, data_dir))


def _built_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    wh = new_warehouse(spark, f"star-{table}")
    builders = {  # each reads only the input it needs
        "songplays": lambda: _numbered_fact(spark, data_dir),
        "users": lambda: star.dim_users(staged_events(spark, data_dir)),
        "songs": lambda: star.dim_songs(staged_songs(spark, data_dir)),
        "artists": lambda: star.dim_artists(staged_songs(spark, data_dir)),
        "times": lambda: star.dim_times(staged_events(spark, data_dir)),
    }
    wh.replace(table, builders[table]())
    return wh.read(table)


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    return _built_table(spark, data_dir, "songplays")


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _built_table(spark, data_dir, "users")


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _built_table(spark, data_dir, "songs")


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return _built_table(spark, data_dir, "artists")


def dim_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return _built_table(spark, data_dir, "times")


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star_join(spark, data_dir)


def _counts_frame(spark: SparkSession, counts: dict[str, int], extra: dict[str, int] | None = None) -> DataFrame:
    rows = [(t, int(n)) + ((int(extra[t]),) if extra else ()) for t, n in counts.items()]
    schema = "table_name string, rows bigint" + (", distinct_rows bigint" if extra else "")
    return spark.createDataFrame(rows, schema)


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both inputs, store them, and rebuild the five star tables in overwrite mode."""
    wh = new_warehouse(spark, "build-star")
    wh.replace("staging_events", staged_events(spark, data_dir))
    wh.replace("staging_songs", staged_songs(spark, data_dir))
    return _counts_frame(spark, wh_plan.build_star(wh, "overwrite"))


def append_star_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two append-mode builds over the same staging data, as the original scripts behave on a rerun."""
    wh = new_warehouse(spark, "append-star")
    wh.replace("staging_events", staged_events(spark, data_dir))
    wh.replace("staging_songs", staged_songs(spark, data_dir))
    wh.create_tables(list(wh_plan.STAR_TABLES))
    wh_plan.build_star(wh, "append")
    counts = wh_plan.build_star(wh, "append")
    distinct = {}
    for t in counts:
        cols = [c for c in wh_plan.STAR_TABLES[t].fieldNames() if c != "songplay_id"]
        distinct[t] = wh.read(t).select(*cols).distinct().count()
    return _counts_frame(spark, counts, distinct)


# ---------------------------------------------------------------- reports


def plays_by_song(spark: SparkSession, data_dir: str) -> DataFrame:
    return _song_counts(spark, data_dir)


def plays_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plays_by_location(_fact(spark, data_dir))


def ranked_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ranked_songs(_song_counts(spark, data_dir))


def top_song(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_song(_song_counts(spark, data_dir))


def top_k_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_k_songs(_song_counts(spark, data_dir), 10)


def top_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_location(reports.plays_by_location(_fact(spark, data_dir)))


def warehouse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    events, songs = staged_events(spark, data_dir), staged_songs(spark, data_dir)
    fact = star.songplay_rows(events, songs).checkpoint()  # read by both reports
    song_counts = reports.song_counts(fact, star.dim_artists(songs), star.dim_songs(songs))
    return reports.warehouse_report(
        events, songs, reports.top_song(song_counts), reports.top_location(reports.plays_by_location(fact))
    )


def plays_by_year_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plays_by_year_week(_fact(spark, data_dir))


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plays_by_hour(_fact(spark, data_dir))


def plays_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plays_by_weekday(_fact(spark, data_dir))


def plays_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plays_by_artist(_fact(spark, data_dir))


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_artists(reports.plays_by_artist(_fact(spark, data_dir)), 10)


def plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plays_by_level(_fact(spark, data_dir))


def plays_by_location_and_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plays_by_location_and_level(_fact(spark, data_dir))


def user_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_top_songs(_fact(spark, data_dir), 5)


def plays_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plays_by_platform(_fact(spark, data_dir))


def plays_by_location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plays_by_location_rollup(_fact(spark, data_dir))


# ---------------------------------------------------------------- activity


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_active_users(staged_events(spark, data_dir))


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.monthly_active_users(staged_events(spark, data_dir))


def listening_time_by_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.listening_time_by_user_day(staged_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.session_summary(staged_events(spark, data_dir))


def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.inactivity_sessions(staged_events(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_level_history(staged_events(spark, data_dir))


def level_changes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.level_changes_by_month(staged_events(spark, data_dir))


def current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.current_users(staged_events(spark, data_dir))


def first_play_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.first_play_per_user(staged_events(spark, data_dir))


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.churned_users(read_table(spark, data_dir, PARSED_LOG))


def retention_by_registration_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.retention_by_registration_cohort(staged_events(spark, data_dir))


def back_to_back_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.back_to_back_repeats(staged_events(spark, data_dir))


# ---------------------------------------------------------------- quality and matching


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unmatched_plays(staged_events(spark, data_dir), staged_songs(spark, data_dir))


def match_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.match_rate_by_day(staged_events(spark, data_dir), staged_songs(spark, data_dir))


def normalized_song_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.normalized_song_matches(staged_events(spark, data_dir), staged_songs(spark, data_dir))


def duplicate_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_log_rows(read_table(spark, data_dir, PARSED_LOG))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_events(read_table(spark, data_dir, PARSED_LOG))


def artist_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.artist_name_conflicts(read_table(spark, data_dir, PARSED_CATALOG))


def duplicate_song_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_song_titles(read_table(spark, data_dir, PARSED_CATALOG))


def song_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.song_id_conflicts(read_table(spark, data_dir, PARSED_CATALOG))


def orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    events, songs = staged_events(spark, data_dir), staged_songs(spark, data_dir)
    return quality.orphan_fact_keys(
        star.songplay_rows(events, songs), star.dim_users(events), star.dim_songs(songs),
        star.dim_artists(songs), star.dim_times(events),
    )


# ---------------------------------------------------------------- graphs and estimates


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.next_song_transitions(staged_events(spark, data_dir))


def song_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.pagerank(graph.next_song_transitions(staged_events(spark, data_dir)))


def approx_listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_listeners_per_song(_fact(spark, data_dir))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_quantiles(activity.session_summary(staged_events(spark, data_dir)), "events", "events")


def approx_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_hitter_songs(_fact(spark, data_dir), 0.01)


SAMPLE_SEED = 20240101


def sample_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.sample_rows(_numbered_fact(spark, data_dir), 0.01, SAMPLE_SEED, ["songplay_id"])


# ---------------------------------------------------------------- stored warehouse runs


def _batch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good rows of the newly delivered raw log files."""
    staged, _ = loaders.load_events(read_table(spark, data_dir, RAW_LOG_LINES), _log_paths(spark, data_dir))
    return staged.checkpoint(eager=True)


def _stored_star(spark: SparkSession, data_dir: str, purpose: str) -> wh_plan.Warehouse:
    wh = new_warehouse(spark, purpose)
    wh.replace("staging_events", staged_events(spark, data_dir))
    wh.replace("staging_songs", staged_songs(spark, data_dir))
    wh_plan.build_star(wh, "overwrite")
    return wh


def incremental_star_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star over the parsed log, then merge the newly delivered log batch into it."""
    wh = _stored_star(spark, data_dir, "incremental-star")
    incremental.add_event_batch(wh, _batch_events(spark, data_dir))
    return wh.read("songplays")


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store current users of the parsed log, then merge in the users of the new log batch."""
    wh = new_warehouse(spark, "upsert-users")
    wh.replace("current_users", activity.current_users(staged_events(spark, data_dir)))
    incremental.upsert_current_users(wh, "current_users", _batch_events(spark, data_dir))
    return wh.read("current_users")


def export_songplays_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    path = run_dir(spark, "songplays-export")
    incremental.export_by_month(_numbered_fact(spark, data_dir), path)
    return incremental.folder_rows(spark, path)


def restart_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resumable load of the delivered log files, run as interrupted pieces, then completed and rerun.

    The first run stops after one batch, as a crash would; the next run
    resumes from the committed batches; a final rerun finds nothing to do.
    """
    lines = read_table(spark, data_dir, RAW_LOG_LINES)
    paths = _log_paths(spark, data_dir)
    load = incremental.ResumableEventLoad(spark, run_dir(spark, "resumable-load"), files_per_batch=2)
    load.run(lines, paths, max_batches=1)
    load.run(lines, paths)
    load.run(lines, paths)
    return load.staged()


def load_build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw files to report: load and quarantine, store staging, rebuild the star, report from stored tables."""
    wh = new_warehouse(spark, "load-build-report")
    events, bad_lines = loaders.load_events(
        read_table(spark, data_dir, RAW_LOG_LINES), _log_paths(spark, data_dir), reuse=True
    )
    files = read_table(spark, data_dir, RAW_SONG_FILES).unionByName(read_table(spark, data_dir, LATE_SONG_FILES))
    songs, bad_files = loaders.load_songs(files, reuse=True)
    wh.replace("log_quarantine", bad_lines)
    wh.replace("song_quarantine", bad_files)
    wh_plan.load_staging(wh, events, songs, "overwrite")
    wh_plan.build_star(wh, "overwrite")
    fact = wh.read("songplays")
    song_counts = reports.plays_by_song(star.star_join(fact, wh.read("artists"), wh.read("songs")))
    return reports.warehouse_report(
        wh.read("staging_events"), wh.read("staging_songs"),
        reports.top_song(song_counts), reports.top_location(reports.plays_by_location(fact)),
    )


def build_keyed_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """The songplays of a star whose tables have true keys."""
    wh = new_warehouse(spark, "keyed-star")
    wh.replace("staging_events", staged_events(spark, data_dir))
    wh.replace("staging_songs", staged_songs(spark, data_dir))
    wh_plan.build_keyed_star(wh)
    return wh.read("songplays")


def build_star_by_field_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The songplays of a star whose input was mended or rejected by the analysts' rules."""
    wh = new_warehouse(spark, "ruled-star")
    rules = read_table(spark, data_dir, FIELD_RULES)
    for source, target, columns in ((PARSED_LOG, "staging_events", EVENT_COLUMNS), (PARSED_CATALOG, "staging_songs", SONG_COLUMNS)):
        staged, rejected = field_rules.stage_by_rules(read_table(spark, data_dir, source), columns, field_rules.rules_for(rules, source))
        wh.replace(target, staged)
        wh.replace(f"{target}_rejects", rejected)
    wh_plan.build_star(wh, "overwrite")
    return wh.read("songplays")


def add_late_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays after a catalogue delivery that comes later than the plays of its songs."""
    wh = _stored_star(spark, data_dir, "late-songs")
    deliveries.add_late_songs(wh, read_table(spark, data_dir, LATE_SONG_FILES))
    return wh.read("songplays")


def replace_resent_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays after corrected log files took the place of their first versions."""
    wh = new_warehouse(spark, "resent-files")
    events, _ = staging.stage_events(read_table(spark, data_dir, PARSED_LOG), keep=["log_file"])
    wh.replace("staging_events", events)
    wh.replace("staging_songs", staged_songs(spark, data_dir))
    wh_plan.build_star(wh, "overwrite")
    deliveries.replace_log_files(wh, read_table(spark, data_dir, RESENT_LOG_LINES), _log_paths(spark, data_dir))
    return wh.read("songplays")


def nightly_warehouse_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays after a night's log and catalogue deliveries, which readers see in all tables at once."""
    store = releases.Releases(spark, run_dir(spark, "nightly"))
    events, _ = staging.stage_events(read_table(spark, data_dir, PARSED_LOG), keep=["log_file"])
    releases.first_release(store, events, staged_songs(spark, data_dir))
    lines = read_table(spark, data_dir, RAW_LOG_LINES).unionByName(read_table(spark, data_dir, RESENT_LOG_LINES))
    files = read_table(spark, data_dir, RAW_SONG_FILES).unionByName(read_table(spark, data_dir, LATE_SONG_FILES))
    releases.apply_deliveries(store, "night-1", lines, _log_paths(spark, data_dir), files)
    store.remove_replaced()
    return store.tables()["songplays"]


def erase_cancelled_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows deleted and left per table after the listeners who cancelled were erased."""
    wh = _stored_star(spark, data_dir, "erase-listeners")
    log = read_table(spark, data_dir, PARSED_LOG)
    wh.replace("rejected_events", staging.stage_events(log)[1])
    return deliveries.erase_listeners(wh, activity.churned_users(log))


def warehouse_from_folders(spark: SparkSession, log_folder: str, song_folder: str, jsonpaths: str) -> DataFrame:
    """Songplays of a warehouse loaded from folders of log files and one-song files.

    Files load in batches; a run that was stopped goes on with the files left.
    """
    wh = new_warehouse(spark, "from-folders")
    logs = folder_plan.FolderLoad(spark, f"{wh.root}/log-batches", folder_plan.read_jsonpaths(spark, jsonpaths))
    songs = folder_plan.FolderLoad(spark, f"{wh.root}/song-batches")
    logs.run(log_folder)
    songs.run(song_folder)
    for name, load in (("log_quarantine", logs), ("song_quarantine", songs)):
        wh.replace(name, load.read("bad"))
    wh_plan.load_staging(wh, logs.read("rows"), songs.read("rows"), "overwrite")
    wh_plan.build_star(wh, "overwrite")
    return wh.read("songplays")


def publish_anonymous_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of plays for outside readers, as published."""
    wh = new_warehouse(spark, "published")
    plays = _fact(spark, data_dir).checkpoint()
    wh.replace("anonymous_plays", publishing.anonymous_plays(plays, activity.current_users(staged_events(spark, data_dir))))
    return wh.read("anonymous_plays")


def pack_song_files(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Every small catalogue file of some deliveries (a folder each), read back from the packed files that hold it.

    Staging songs are loaded from the packed files too, bad files to a quarantine.
    """
    wh = new_warehouse(spark, "packed-songs")
    packed = packing.PackedFiles(spark, f"{wh.root}/packed")
    for delivery, folder in enumerate(folders, 1):
        packed.pack(folder, delivery)
    songs, bad = loaders.load_songs(packed.read(), reuse=True)
    wh.replace("staging_songs", songs)
    wh.replace("song_quarantine", bad)
    return packed.read()


# ---------------------------------------------------------------- charts and profiles


def artist_payout_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    songs = star.one_record_per_song(staged_songs(spark, data_dir))
    return payouts.artist_payout_shares(star.songplay_rows(staged_events(spark, data_dir), songs))


def listener_year_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.listener_year_recap(staged_events(spark, data_dir))


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.weekly_song_chart(_fact(spark, data_dir))


def peak_concurrent_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.peak_concurrent_streams(staged_events(spark, data_dir))


def resolve_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist popularity with all ids of an artist taken together, late catalogue files included."""
    late, _ = loaders.load_songs(read_table(spark, data_dir, LATE_SONG_FILES))
    songs = staged_songs(spark, data_dir).unionByName(late).checkpoint()
    return artists.resolve_artists(songs, star.songplay_rows(staged_events(spark, data_dir), songs))


def profile_staging_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    events = quality.profile_columns(staged_events(spark, data_dir), "staging_events")
    return events.unionAll(quality.profile_columns(staged_songs(spark, data_dir), "staging_songs"))


# ---------------------------------------------------------------- streams

# A pattern, because a stream can't start from the path of a single file; it fits a folder of part files too.
_LOG_FILES = f"{PARSED_LOG}.parque[t]"


def _log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_stream.read_log_stream(spark, f"{data_dir}/{_LOG_FILES}")


def stream_plays_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "stream-plays-per-minute")
    log_stream.plays_per_minute(_log_stream(spark, data_dir), f"{base}/out", f"{base}/checkpoint")
    return log_stream.plays_per_minute_result(spark, f"{base}/out")


def stream_top_songs_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "stream-top-songs")
    log_stream.song_counts_hourly(_log_stream(spark, data_dir), f"{base}/out", f"{base}/checkpoint")
    return log_stream.top_songs_hourly_result(spark, f"{base}/out")


def stream_active_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "stream-active-users")
    log_stream.active_users_daily(_log_stream(spark, data_dir), f"{base}/out", f"{base}/checkpoint")
    return log_stream.active_users_daily_result(spark, f"{base}/out")


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "stream-dedup")
    log_stream.dedup_records(_log_stream(spark, data_dir), f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


def stream_songplays_append(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "stream-songplays")
    songs = staged_songs(spark, data_dir)
    log_stream.songplays_append(_log_stream(spark, data_dir), songs, f"{base}/out", f"{base}/checkpoint")
    return log_stream.songplays_result(spark, f"{base}/out")


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "stream-sessions")
    log_stream.clean_events_stream(_log_stream(spark, data_dir), f"{base}/clean", f"{base}/clean-checkpoint")
    log_stream.closed_sessions(spark, f"{base}/clean", f"{base}/closed", f"{base}/closed-checkpoint")
    return log_stream.sessions_result(spark, f"{base}/clean", f"{base}/closed")


# ---------------------------------------------------------------- pairs


def song_cooccurrence_in_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.song_cooccurrence(_fact(spark, data_dir))


def artist_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.artist_similarity(_fact(spark, data_dir))


# ---------------------------------------------------------------- models


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.recommend_songs(_fact(spark, data_dir), k=10)


def evaluate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.evaluate_recommendations(_fact(spark, data_dir))


def listener_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.listener_segments(staged_events(spark, data_dir))


def predict_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.upgrade_scores(staged_events(spark, data_dir))


def predict_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    cancellations = models.cancellations_of(read_table(spark, data_dir, PARSED_LOG))
    return models.churn_scores(staged_events(spark, data_dir), cancellations)


# ---------------------------------------------------------------- single operators over the log


def epoch_millis_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed log timestamp in epoch milliseconds next to its UTC wall-clock value."""
    log = read_table(spark, data_dir, PARSED_LOG)
    return log.select(F.col("ts").alias("ts_ms"), tp.epoch_ms_to_timestamp(F.col("ts")).alias("start_time"))


def _distinct_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_events(spark, data_dir).select(F.col("ts").alias("start_time")).distinct()


def extract_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct_times(spark, data_dir).select("start_time", tp.hour(F.col("start_time")).alias("hour"))


def extract_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct_times(spark, data_dir).select("start_time", tp.day(F.col("start_time")).alias("day"))


def extract_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct_times(spark, data_dir).select("start_time", tp.iso_week(F.col("start_time")).alias("week"))


def extract_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct_times(spark, data_dir).select("start_time", tp.month(F.col("start_time")).alias("month"))


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct_times(spark, data_dir).select("start_time", tp.year(F.col("start_time")).alias("year"))


def extract_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct_times(spark, data_dir).select("start_time", tp.weekday(F.col("start_time")).alias("weekday"))


def coerce_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed log row converted to staging types, with the first column that does not fit (NULL if all fit).

    Numbers and timestamps that do not fit their type are NULL; text is kept as
    delivered, and a text wider than its column shows only in failed_column.
    """
    from playstar.schemas import EVENT_COLUMNS

    annotated = staging.annotate(read_table(spark, data_dir, PARSED_LOG), EVENT_COLUMNS)
    return annotated.select(
        *[staging.typed_col(n).alias(n) for n, _ in EVENT_COLUMNS], staging.failed_col().alias(staging.FAILED_COLUMN)
    )


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged events that carry a listener id."""
    return staged_events(spark, data_dir).where(F.col("userId").isNotNull())


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged events with exact repeats removed (all columns, NULLs equal)."""
    return staged_events(spark, data_dir).distinct()


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged songs projected to the artists layout, one row per record, repeats kept."""
    return staged_songs(spark, data_dir).select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"),
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users dimension with a dense, deterministic id per row, from 0."""
    users = star.dim_users(staged_events(spark, data_dir))
    return keys.with_dense_id(users, "user_key", users.columns).select("user_key", *users.columns)


def order_by_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every location with its plays and a dense position: plays descending, then location, NULL last."""
    counts = reports.plays_by_location(_fact(spark, data_dir))
    order = [F.col("plays").desc(), F.col("location").asc_nulls_last()]
    return keys.with_position(counts, "position", order).select("position", "location", "plays")


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged events appended by column position into a freshly created staging_events table, read back."""
    wh = new_warehouse(spark, "insert-select")
    wh.create("staging_events")
    wh.append("staging_events", staged_events(spark, data_dir))
    return wh.read("staging_events")


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored staging_songs table, read through the catalog after it was written."""
    wh = new_warehouse(spark, "scan-table")
    wh.replace("staging_songs", staged_songs(spark, data_dir))
    return wh.read("staging_songs")


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered raw log lines, then the raw catalogue files, into stored staging tables."""
    wh = new_warehouse(spark, "load-staging")
    events, bad_lines = loaders.load_events(read_table(spark, data_dir, RAW_LOG_LINES), _log_paths(spark, data_dir), reuse=True)
    songs, bad_files = loaders.load_songs(read_table(spark, data_dir, RAW_SONG_FILES), reuse=True)
    wh.replace("log_quarantine", bad_lines)
    wh.replace("song_quarantine", bad_files)
    wh_plan.load_staging(wh, events, songs, "append")
    return _counts_frame(spark, {t: wh.row_count(t) for t in ("staging_events", "staging_songs")})
