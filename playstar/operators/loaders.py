"""Loading raw delivered files into staging rows, with quarantine.

Log files arrive as lines (one JSON object per line) and catalogue files as
whole texts (one JSON object per file). Values are extracted as text
(JSONPaths for the log, top-level keys for the catalogue), then converted to
staging types by the same rules as ``staging``. A bad record never stops a
load: it is routed to a quarantine with its raw text and a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.operators.staging import annotate, failed_col, typed_col
from playstar.schemas import EVENT_COLUMNS, EVENT_NAMES, SONG_COLUMNS, SONG_NAMES
from playstar.sources.json_records import extract_records

STATUS = "record_status"


def jsonpaths(log_paths: DataFrame) -> list[str]:
    """The loader's JSONPaths list in staging column order.

    The list is configuration (one path per staging column), so it is the one
    thing brought to the driver.
    """
    rows = log_paths.select("position", "path").orderBy("position").collect()
    positions = [r["position"] for r in rows]
    if positions != list(range(1, len(EVENT_NAMES) + 1)):
        raise ValueError(f"JSONPaths must give positions 1..{len(EVENT_NAMES)} once each, got {positions}")
    return [r["path"] for r in rows]


def parse_log_lines(log_lines: DataFrame, paths: list[str]) -> DataFrame:
    """Every line with its parse status and one text value per staging column."""
    return extract_records(log_lines, "line", ["file_path", "line_no"], paths, EVENT_NAMES, STATUS)


def json_path_values(log_lines: DataFrame, paths: list[str]) -> DataFrame:
    """One row per line that holds exactly one JSON object: file_path, line_no and the text values."""
    parsed = parse_log_lines(log_lines, paths)
    return parsed.where(F.col(STATUS).isNull()).select("file_path", "line_no", *EVENT_NAMES)


def _annotated_lines(log_lines: DataFrame, paths: list[str], reuse: bool = False) -> DataFrame:
    """Parsed lines plus typed values and failure reason; blank lines marked, not dropped.

    With `reuse`, the parsed lines are checkpointed to the shared folder so the
    Python extraction runs once even when both the staged rows and the
    quarantine are written.
    """
    parsed = parse_log_lines(log_lines, paths)
    if reuse:
        parsed = parsed.checkpoint(eager=True)
    annotated = annotate(parsed, EVENT_COLUMNS)
    reason = (
        F.when(F.col(STATUS).isin("not_json", "not_one_object"), F.col(STATUS))
        .when(F.col(STATUS).isNull() & failed_col().isNotNull(), F.lit("bad_value"))
    )
    column_name = F.when(F.col(STATUS).isNull(), failed_col())
    return annotated.withColumn("reason", reason).withColumn("column_name", column_name)


def load_events(log_lines: DataFrame, paths: list[str], keep_file: bool = False, reuse: bool = False) -> tuple[DataFrame, DataFrame]:
    """(staged event rows, quarantined lines) of raw log lines.

    Blank lines are skipped silently. The quarantine holds file_path, line_no,
    the raw line, the reason ('not_json', 'not_one_object' or 'bad_value') and,
    for bad values, the first failing column in staging order. Pass `reuse`
    when both results will be computed.
    """
    annotated = _annotated_lines(log_lines, paths, reuse)
    good = annotated.where(F.col(STATUS).isNull() & failed_col().isNull())
    keep = ["file_path"] if keep_file else []
    staged = good.select(*keep, *[typed_col(n).alias(n) for n in EVENT_NAMES])
    quarantine = annotated.where(F.col("reason").isNotNull()).select(
        "file_path", "line_no", "line", "reason", "column_name"
    )
    return staged, quarantine


def file_load_status(log_lines: DataFrame, paths: list[str]) -> DataFrame:
    """Per delivered file: records, bad records, whether an all-or-nothing load accepts it, first bad line."""
    annotated = _annotated_lines(log_lines, paths)
    bad = F.col("reason").isNotNull()
    return (
        annotated.groupBy("file_path")
        .agg(
            F.count_if(F.col(STATUS).isNull() | (F.col(STATUS) != "blank")).alias("records"),
            F.count_if(bad).alias("bad_records"),
            F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"),
        )
        .select(
            "file_path", F.col("records").cast("bigint"), F.col("bad_records").cast("bigint"),
            (F.col("bad_records") == 0).alias("loads"), "first_bad_line",
        )
    )


def parse_song_files(song_files: DataFrame) -> DataFrame:
    paths = [f"$['{n}']" for n in SONG_NAMES]
    return extract_records(song_files, "content", ["file_path"], paths, SONG_NAMES, STATUS)


def song_key_values(song_files: DataFrame) -> DataFrame:
    """One row per file holding exactly one JSON object: file_path and the text of each staging key."""
    parsed = parse_song_files(song_files)
    return parsed.where(F.col(STATUS).isNull()).select("file_path", *SONG_NAMES)


def load_songs(song_files: DataFrame, keep_file: bool = False, reuse: bool = False) -> tuple[DataFrame, DataFrame]:
    """(staged song rows, quarantined files) of raw catalogue files.

    Reasons: 'empty' (only white space), 'not_json', 'not_one_object',
    'bad_value' with the first failing column. Pass `reuse` when both results
    will be computed: the parsed files are then checkpointed once.
    """
    parsed = parse_song_files(song_files)
    if reuse:
        parsed = parsed.checkpoint(eager=True)
    annotated = annotate(parsed, SONG_COLUMNS)
    reason = (
        F.when(F.col(STATUS) == "blank", F.lit("empty"))
        .when(F.col(STATUS).isNotNull(), F.col(STATUS))
        .when(failed_col().isNotNull(), F.lit("bad_value"))
    )
    annotated = annotated.withColumn("reason", reason).withColumn(
        "column_name", F.when(F.col(STATUS).isNull(), failed_col())
    )
    keep = ["file_path"] if keep_file else []
    staged = annotated.where(F.col("reason").isNull()).select(*keep, *[typed_col(n).alias(n) for n in SONG_NAMES])
    quarantine = annotated.where(F.col("reason").isNotNull()).select("file_path", "content", "reason", "column_name")
    return staged, quarantine
