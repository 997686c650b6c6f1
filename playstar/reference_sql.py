"""Reference SQL (DuckDB dialect) for jobs whose rows SQL can state exactly.

Each statement runs over the delivered tables registered as views under their
names (play_log, song_catalog, ...). The tests compare every job listed in
ORACLES with its statement. Jobs whose output is open by design (surrogate ids,
estimates, samples, models) have no statement here.
"""

from __future__ import annotations

# Staging rules of the event loader, as a CTE: rows of play_log whose every
# value fits its declared column, typed as staging_events.
STAGED_EVENTS_CTE = """
se AS (
  SELECT artist, auth, firstName, gender, CAST(itemInSession AS INTEGER) AS itemInSession, lastName,
    TRY_CAST(CAST(length AS VARCHAR) AS DECIMAL(9,5)) AS length, level, location, method, page,
    TRY_CAST(CAST(registration AS VARCHAR) AS DECIMAL(13,0)) AS registration,
    CAST(sessionId AS INTEGER) AS sessionId, song, CAST(status AS INTEGER) AS status,
    CAST(epoch_ms(ts) AS TIMESTAMP) AS ts, userAgent,
    CASE WHEN userId = '' THEN NULL ELSE TRY_CAST(userId AS INTEGER) END AS userId
  FROM play_log
  WHERE coalesce(strlen(artist) <= 250, true) AND coalesce(strlen(auth) <= 10, true)
    AND coalesce(strlen(firstName) <= 50, true) AND coalesce(strlen(gender) <= 1, true)
    AND coalesce(itemInSession BETWEEN -2147483648 AND 2147483647, true)
    AND coalesce(strlen(lastName) <= 50, true)
    AND (length IS NULL OR TRY_CAST(CAST(length AS VARCHAR) AS DECIMAL(9,5)) IS NOT NULL)
    AND coalesce(strlen(level) <= 10, true) AND coalesce(strlen(location) <= 50, true)
    AND coalesce(strlen(method) <= 10, true) AND coalesce(strlen(page) <= 20, true)
    AND (registration IS NULL OR TRY_CAST(CAST(registration AS VARCHAR) AS DECIMAL(13,0)) IS NOT NULL)
    AND coalesce(sessionId BETWEEN -2147483648 AND 2147483647, true)
    AND coalesce(strlen(song) <= 250, true)
    AND coalesce(status BETWEEN -2147483648 AND 2147483647, true)
    AND coalesce(strlen(userAgent) <= 150, true)
    AND (userId IS NULL OR userId = ''
         OR (regexp_full_match(userId, '[0-9]+') AND TRY_CAST(userId AS INTEGER) IS NOT NULL))
)"""

# Staging rules of the song loader, as a CTE over song_catalog.
STAGED_SONGS_CTE = """
ss AS (
  SELECT CAST(num_songs AS INTEGER) AS num_songs, artist_id,
    TRY_CAST(CAST(artist_latitude AS VARCHAR) AS DECIMAL(9,6)) AS artist_latitude,
    TRY_CAST(CAST(artist_longitude AS VARCHAR) AS DECIMAL(9,6)) AS artist_longitude,
    artist_location, artist_name, song_id, title,
    TRY_CAST(CAST(duration AS VARCHAR) AS DECIMAL(9,5)) AS duration, CAST(year AS INTEGER) AS year
  FROM song_catalog
  WHERE coalesce(num_songs BETWEEN -2147483648 AND 2147483647, true)
    AND coalesce(strlen(artist_id) <= 18, true)
    AND (artist_latitude IS NULL OR TRY_CAST(CAST(artist_latitude AS VARCHAR) AS DECIMAL(9,6)) IS NOT NULL)
    AND (artist_longitude IS NULL OR TRY_CAST(CAST(artist_longitude AS VARCHAR) AS DECIMAL(9,6)) IS NOT NULL)
    AND coalesce(strlen(artist_location) <= 400, true) AND coalesce(strlen(artist_name) <= 400, true)
    AND coalesce(strlen(song_id) <= 18, true) AND coalesce(strlen(title) <= 400, true)
    AND (duration IS NULL OR TRY_CAST(CAST(duration AS VARCHAR) AS DECIMAL(9,5)) IS NOT NULL)
    AND coalesce(year BETWEEN -2147483648 AND 2147483647, true)
)"""

# The eight-column songplay rows (without ids).
SONGPLAY_ROWS_CTE = """
sp AS (
  SELECT DISTINCT e.ts AS start_time, e.userId AS user_id, e.level, s.song_id, s.artist_id,
    e.sessionId AS session_id, e.location, e.userAgent AS user_agent
  FROM se e JOIN ss s ON e.song = s.title AND e.artist = s.artist_name
)"""

DIMENSIONS_CTE = """
ar AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude FROM ss),
so AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM ss),
sj AS (SELECT a.name, s.title FROM sp p JOIN ar a ON p.artist_id = a.artist_id JOIN so s ON s.song_id = p.song_id),
song_counts AS (SELECT name, title, count(*) AS plays FROM sj GROUP BY name, title)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_STAR = _with(STAGED_EVENTS_CTE, STAGED_SONGS_CTE, SONGPLAY_ROWS_CTE, DIMENSIONS_CTE)
_FACT = _with(STAGED_EVENTS_CTE, STAGED_SONGS_CTE, SONGPLAY_ROWS_CTE)
_EVENTS = _with(STAGED_EVENTS_CTE)
_SONGS = _with(STAGED_SONGS_CTE)

COUNT_STAGING_EVENTS = _EVENTS + " SELECT count(*) AS n FROM se"
COUNT_STAGING_SONGS = _SONGS + " SELECT count(*) AS n FROM ss"
STAGED_EVENTS = _EVENTS + " SELECT * FROM se"
STAGED_SONGS = _SONGS + " SELECT * FROM ss"

MATCHED_PAIRS = _with(STAGED_EVENTS_CTE, STAGED_SONGS_CTE) + """
SELECT e.ts, e.userId, e.sessionId, e.itemInSession, e.level, e.song, e.artist, s.song_id, s.artist_id, s.duration
FROM se e JOIN ss s ON e.song = s.title AND e.artist = s.artist_name"""

USERS_DIMENSION = _EVENTS + """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM se WHERE userId IS NOT NULL"""

SONGS_DIMENSION = _SONGS + " SELECT DISTINCT song_id, title, artist_id, year, duration FROM ss"

ARTISTS_DIMENSION = _SONGS + """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
  artist_latitude AS latitude, artist_longitude AS longitude FROM ss"""

TIMES_DIMENSION = _EVENTS + """
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
  CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
  CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM (SELECT DISTINCT ts AS start_time FROM se) t"""

STAR_JOIN = _with(STAGED_EVENTS_CTE, STAGED_SONGS_CTE, SONGPLAY_ROWS_CTE) + """
SELECT p.start_time, p.user_id, p.session_id, p.level, p.location, a.artist_id, a.name,
  s.song_id, s.title, s.year, s.duration
FROM sp p
JOIN (SELECT DISTINCT artist_id, artist_name AS name, artist_location, artist_latitude, artist_longitude FROM ss) a
  ON p.artist_id = a.artist_id
JOIN (SELECT DISTINCT song_id, title, artist_id, year, duration FROM ss) s ON p.song_id = s.song_id"""

PLAYS_BY_SONG = _STAR + " SELECT name, title, plays FROM song_counts"

RANKED_SONGS = _STAR + """
SELECT row_number() OVER (ORDER BY plays DESC, name ASC NULLS LAST, title ASC NULLS LAST) AS position,
  name, title, plays FROM song_counts"""

TOP_SONG = _STAR + """
SELECT name, title, plays FROM song_counts ORDER BY plays DESC, name ASC NULLS LAST, title ASC NULLS LAST LIMIT 1"""

TOP_K_SONGS = _STAR + """
SELECT * FROM (SELECT row_number() OVER (ORDER BY plays DESC, name ASC NULLS LAST, title ASC NULLS LAST) AS position,
  name, title, plays FROM song_counts) r WHERE position <= 10"""

PLAYS_BY_LOCATION = _FACT + " SELECT location, count(*) AS plays FROM sp GROUP BY location"

TOP_LOCATION = _FACT + """
SELECT location, count(*) AS plays FROM sp GROUP BY location ORDER BY plays DESC, location ASC NULLS LAST LIMIT 1"""

WAREHOUSE_REPORT = _STAR + """,
top_song AS (SELECT name, title, plays FROM song_counts
             ORDER BY plays DESC, name ASC NULLS LAST, title ASC NULLS LAST LIMIT 1),
top_loc AS (SELECT location, count(*) AS plays FROM sp GROUP BY location
            ORDER BY plays DESC, location ASC NULLS LAST LIMIT 1)
SELECT (SELECT count(*) FROM se) AS events_staged, (SELECT count(*) FROM ss) AS songs_staged,
  t.name AS top_song_artist, t.title AS top_song_title, t.plays AS top_song_plays,
  l.location AS top_location, l.plays AS top_location_plays
FROM (SELECT 1) one LEFT JOIN top_song t ON true LEFT JOIN top_loc l ON true"""

PLAYS_BY_YEAR_WEEK = _FACT + """
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(weekofyear(start_time) AS INTEGER) AS week, count(*) AS plays
FROM sp GROUP BY 1, 2"""

PLAYS_BY_HOUR = _FACT + " SELECT CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS plays FROM sp GROUP BY 1"

PLAYS_BY_WEEKDAY = _FACT + " SELECT CAST(dayofweek(start_time) AS INTEGER) AS weekday, count(*) AS plays FROM sp GROUP BY 1"

PLAYS_BY_ARTIST = _FACT + """
SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM sp GROUP BY artist_id"""

TOP_ARTISTS = _FACT + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist_id ASC NULLS LAST) AS INTEGER) AS rank,
    artist_id, plays, listeners
  FROM (SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM sp GROUP BY artist_id) a
) r WHERE rank <= 10"""

PLAYS_BY_LEVEL = _FACT + """
SELECT level, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM sp GROUP BY level"""

PLAYS_BY_LOCATION_AND_LEVEL = _FACT + " SELECT location, level, count(*) AS plays FROM sp GROUP BY location, level"

USER_TOP_SONGS = _FACT + """
SELECT user_id, rank, song_id, plays FROM (
  SELECT user_id, song_id, plays,
    CAST(row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, song_id ASC) AS INTEGER) AS rank
  FROM (SELECT user_id, song_id, count(*) AS plays FROM sp
        WHERE user_id IS NOT NULL AND song_id IS NOT NULL GROUP BY user_id, song_id) c
) r WHERE rank <= 5"""

PLAYS_BY_PLATFORM = _FACT + """
SELECT CASE WHEN user_agent IS NULL THEN NULL
  WHEN contains(user_agent, 'iPhone') THEN 'iPhone' WHEN contains(user_agent, 'Android') THEN 'Android'
  WHEN contains(user_agent, 'Windows') THEN 'Windows' WHEN contains(user_agent, 'Macintosh') THEN 'Mac'
  WHEN contains(user_agent, 'Linux') THEN 'Linux' ELSE 'Other' END AS platform,
  count(*) AS plays
FROM sp GROUP BY 1"""

PLAYS_BY_LOCATION_ROLLUP = _FACT + """
SELECT state, location, CAST(GROUPING(state, location) AS INTEGER) AS grouping, count(*) AS plays
FROM (SELECT CASE WHEN contains(location, ', ') THEN string_split(location, ', ')[-1] END AS state, location FROM sp) t
GROUP BY ROLLUP (state, location)"""

ORACLES: dict[str, str] = {
    "count_staging_events": COUNT_STAGING_EVENTS,
    "count_staging_songs": COUNT_STAGING_SONGS,
    "stage_play_log": STAGED_EVENTS,
    "stage_song_catalog": STAGED_SONGS,
    "match_events_to_songs": MATCHED_PAIRS,
    "dim_users": USERS_DIMENSION,
    "dim_songs": SONGS_DIMENSION,
    "dim_artists": ARTISTS_DIMENSION,
    "dim_times": TIMES_DIMENSION,
    "star_join": STAR_JOIN,
    "plays_by_song": PLAYS_BY_SONG,
    "ranked_songs": RANKED_SONGS,
    "top_song": TOP_SONG,
    "top_k_songs": TOP_K_SONGS,
    "plays_by_location": PLAYS_BY_LOCATION,
    "top_location": TOP_LOCATION,
    "warehouse_report": WAREHOUSE_REPORT,
    "plays_by_year_week": PLAYS_BY_YEAR_WEEK,
    "plays_by_hour": PLAYS_BY_HOUR,
    "plays_by_weekday": PLAYS_BY_WEEKDAY,
    "plays_by_artist": PLAYS_BY_ARTIST,
    "top_artists": TOP_ARTISTS,
    "plays_by_level": PLAYS_BY_LEVEL,
    "plays_by_location_and_level": PLAYS_BY_LOCATION_AND_LEVEL,
    "user_top_songs": USER_TOP_SONGS,
    "plays_by_platform": PLAYS_BY_PLATFORM,
    "plays_by_location_rollup": PLAYS_BY_LOCATION_ROLLUP,
}

# Distinct staged events with a listener and a timestamp.
CLEAN_EVENTS_CTE = """
ce AS (SELECT DISTINCT * FROM se WHERE userId IS NOT NULL AND ts IS NOT NULL)"""

_CLEAN = _with(STAGED_EVENTS_CTE, CLEAN_EVENTS_CTE)

DAILY_ACTIVE_USERS = _EVENTS + """
SELECT CAST(ts AS DATE) AS day, count(DISTINCT userId) AS active_users,
  count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM se WHERE userId IS NOT NULL AND ts IS NOT NULL GROUP BY 1"""

MONTHLY_ACTIVE_USERS = _EVENTS + """
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
  count(DISTINCT userId) AS active_users, count(DISTINCT userId) FILTER (WHERE level = 'paid') AS paid_users
FROM se WHERE userId IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2"""

LISTENING_TIME_BY_USER_DAY = _CLEAN + """
SELECT userId AS user_id, CAST(ts AS DATE) AS day, count(*) AS plays,
  CAST(coalesce(sum(length), 0) AS DECIMAL(19,5)) AS seconds
FROM ce WHERE page = 'NextSong' GROUP BY 1, 2"""

SESSION_SUMMARY = _CLEAN + """
SELECT userId AS user_id, sessionId AS session_id, min(ts) AS started_at, max(ts) AS ended_at,
  count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
  count(DISTINCT (artist, song)) FILTER (WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL) AS songs
FROM ce WHERE sessionId IS NOT NULL GROUP BY 1, 2"""

INACTIVITY_SESSIONS = _CLEAN + """,
g AS (SELECT userId, ts, page,
        CASE WHEN lag(ts) OVER (PARTITION BY userId ORDER BY ts) IS NULL
               OR ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
      FROM ce),
n AS (SELECT *, sum(new_session) OVER (PARTITION BY userId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT userId AS user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
  count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM n GROUP BY userId, sid"""

FIRST_PLAY_PER_USER = _CLEAN + """
SELECT user_id, first_play_at, song, artist FROM (
  SELECT userId AS user_id, ts AS first_play_at, song, artist,
    row_number() OVER (PARTITION BY userId ORDER BY ts, song ASC NULLS LAST, artist ASC NULLS LAST) AS rn
  FROM ce WHERE page = 'NextSong') r WHERE rn = 1"""

NEXT_SONG_TRANSITIONS = _CLEAN + """,
p AS (SELECT userId, sessionId, artist, song,
        lag(artist) OVER w AS from_artist, lag(song) OVER w AS from_song
      FROM ce WHERE page = 'NextSong' AND sessionId IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
      WINDOW w AS (PARTITION BY userId, sessionId ORDER BY ts, itemInSession NULLS FIRST, artist, song))
SELECT from_artist, from_song, artist AS to_artist, song AS to_song, count(*) AS transitions
FROM p WHERE from_artist IS NOT NULL GROUP BY 1, 2, 3, 4"""

BACK_TO_BACK_REPEATS = _CLEAN + """,
p AS (SELECT userId, artist, song, lag(artist) OVER w AS pa, lag(song) OVER w AS ps
      FROM ce WHERE page = 'NextSong' AND sessionId IS NOT NULL
      WINDOW w AS (PARTITION BY userId, sessionId ORDER BY ts, itemInSession NULLS FIRST, artist NULLS FIRST, song NULLS FIRST))
SELECT userId AS user_id, count(*) AS plays,
  count(*) FILTER (WHERE artist = pa AND song = ps) AS repeats
FROM p GROUP BY 1"""

UNMATCHED_PLAYS = _with(STAGED_EVENTS_CTE, STAGED_SONGS_CTE) + """
SELECT artist, song, count(*) AS plays FROM se e
WHERE page = 'NextSong' AND NOT EXISTS (SELECT 1 FROM ss s WHERE s.title = e.song AND s.artist_name = e.artist)
GROUP BY 1, 2"""

MATCH_RATE_BY_DAY = _with(STAGED_EVENTS_CTE, STAGED_SONGS_CTE) + """,
k AS (SELECT DISTINCT title, artist_name FROM ss WHERE title IS NOT NULL AND artist_name IS NOT NULL),
m AS (SELECT CAST(e.ts AS DATE) AS day, k.title IS NOT NULL AS hit
      FROM se e LEFT JOIN k ON k.title = e.song AND k.artist_name = e.artist
      WHERE e.page = 'NextSong' AND e.ts IS NOT NULL)
SELECT day, count(*) AS plays, count(*) FILTER (WHERE hit) AS matched,
  CAST(count(*) FILTER (WHERE hit) AS DOUBLE) / count(*) AS rate FROM m GROUP BY 1"""

DUPLICATE_LOG_ROWS = """
SELECT log_file, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS extra_rows
FROM (SELECT log_file, artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
        method, page, registration, sessionId, song, status, ts, userAgent, userId, count(*) AS n
      FROM play_log GROUP BY ALL) g
GROUP BY log_file HAVING sum(n) > count(*)"""

LATE_EVENTS = """
SELECT log_file, file_date, count(*) AS late_rows, CAST(max(file_date - event_day) AS INTEGER) AS max_days_late
FROM (SELECT log_file, CAST(regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_date,
        CAST(epoch_ms(ts) AS DATE) AS event_day FROM play_log WHERE ts IS NOT NULL) t
WHERE event_day < file_date GROUP BY 1, 2"""

ARTIST_NAME_CONFLICTS = """
SELECT artist_id, list_sort(list(DISTINCT artist_name)) AS names, count(*) AS records
FROM song_catalog WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
GROUP BY artist_id HAVING count(DISTINCT artist_name) >= 2"""

DUPLICATE_SONG_TITLES = """
SELECT title, artist_name, list_sort(list(DISTINCT song_id)) AS song_ids
FROM song_catalog WHERE title IS NOT NULL AND artist_name IS NOT NULL AND song_id IS NOT NULL
GROUP BY title, artist_name HAVING count(DISTINCT song_id) >= 2"""

SONG_ID_CONFLICTS = """
SELECT song_id, count(*) AS versions, sum(n) AS records
FROM (SELECT song_id, num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name,
        title, duration, year, count(*) AS n FROM song_catalog GROUP BY ALL) g
GROUP BY song_id HAVING count(*) > 1"""

ORACLES.update({
    "daily_active_users": DAILY_ACTIVE_USERS,
    "monthly_active_users": MONTHLY_ACTIVE_USERS,
    "listening_time_by_user_day": LISTENING_TIME_BY_USER_DAY,
    "session_summary": SESSION_SUMMARY,
    "inactivity_sessions": INACTIVITY_SESSIONS,
    "first_play_per_user": FIRST_PLAY_PER_USER,
    "next_song_transitions": NEXT_SONG_TRANSITIONS,
    "back_to_back_repeats": BACK_TO_BACK_REPEATS,
    "unmatched_plays": UNMATCHED_PLAYS,
    "match_rate_by_day": MATCH_RATE_BY_DAY,
    "duplicate_log_rows": DUPLICATE_LOG_ROWS,
    "late_events": LATE_EVENTS,
    "artist_name_conflicts": ARTIST_NAME_CONFLICTS,
    "duplicate_song_titles": DUPLICATE_SONG_TITLES,
    "song_id_conflicts": SONG_ID_CONFLICTS,
})

CURRENT_USERS = _CLEAN + """
SELECT user_id, first_name, last_name, gender, level, last_seen FROM (
  SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level, ts AS last_seen,
    row_number() OVER (PARTITION BY userId ORDER BY ts DESC, level DESC NULLS LAST, firstName DESC NULLS LAST,
                       lastName DESC NULLS LAST, gender DESC NULLS LAST) AS rn
  FROM ce) r WHERE rn = 1"""

LEVEL_RUNS_CTE = """
lv AS (SELECT DISTINCT userId, ts, level FROM ce WHERE level IS NOT NULL),
lp AS (SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS prev_level FROM lv),
runs AS (SELECT userId AS user_id, level, ts AS valid_from, prev_level FROM lp
         WHERE prev_level IS NULL OR prev_level <> level)"""

USER_LEVEL_HISTORY = _with(STAGED_EVENTS_CTE, CLEAN_EVENTS_CTE, LEVEL_RUNS_CTE) + """
SELECT user_id, level, valid_from,
  lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from, level) AS valid_to,
  lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from, level) IS NULL AS is_current
FROM runs"""

LEVEL_CHANGES_BY_MONTH = _with(STAGED_EVENTS_CTE, CLEAN_EVENTS_CTE, LEVEL_RUNS_CTE) + """
SELECT CAST(year(valid_from) AS INTEGER) AS year, CAST(month(valid_from) AS INTEGER) AS month,
  count(*) FILTER (WHERE prev_level = 'free' AND level = 'paid') AS upgrades,
  count(*) FILTER (WHERE prev_level = 'paid' AND level = 'free') AS downgrades
FROM runs WHERE prev_level IS NOT NULL GROUP BY 1, 2"""

RETENTION_BY_REGISTRATION_COHORT = _CLEAN + """,
c AS (SELECT userId, CAST(date_trunc('month', epoch_ms(CAST(min(registration) AS BIGINT))) AS DATE) AS cohort_month
      FROM ce WHERE registration IS NOT NULL GROUP BY userId),
a AS (SELECT DISTINCT userId, CAST(date_trunc('month', ts) AS DATE) AS m FROM ce)
SELECT cohort_month, CAST(datediff('month', cohort_month, m) AS INTEGER) AS months_after, count(*) AS active_users
FROM a JOIN c USING (userId) WHERE m >= cohort_month GROUP BY 1, 2"""

CHURNED_USERS = """
WITH r AS (SELECT DISTINCT * EXCLUDE (log_file) FROM play_log WHERE regexp_full_match(userId, '[0-9]+')),
ce AS (SELECT TRY_CAST(userId AS INTEGER) AS userId, level, page, CAST(epoch_ms(ts) AS TIMESTAMP) AS ts FROM r
       WHERE ts IS NOT NULL AND TRY_CAST(userId AS INTEGER) IS NOT NULL),
c AS (SELECT userId, ts, level FROM ce WHERE page = 'Cancellation Confirmation'),
f AS (SELECT userId, min(ts) AS cancelled_at FROM c GROUP BY userId),
l AS (SELECT f.userId, f.cancelled_at, max(c.level) AS level FROM f JOIN c ON c.userId = f.userId AND c.ts = f.cancelled_at
      GROUP BY 1, 2)
SELECT l.userId AS user_id, l.cancelled_at, l.level,
  (SELECT count(*) FROM ce p WHERE p.userId = l.userId AND p.page = 'NextSong' AND p.ts < l.cancelled_at) AS plays_before
FROM l"""

SONG_COOCCURRENCE_IN_SESSIONS = _FACT + """,
p AS (SELECT DISTINCT user_id, session_id, song_id FROM sp
      WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND song_id IS NOT NULL)
SELECT a.song_id AS song_a, b.song_id AS song_b, count(*) AS sessions
FROM p a JOIN p b ON a.user_id = b.user_id AND a.session_id = b.session_id AND a.song_id < b.song_id
GROUP BY 1, 2 HAVING count(*) >= 2"""

ARTIST_SIMILARITY = _FACT + """,
l AS (SELECT DISTINCT artist_id, user_id FROM sp WHERE user_id IS NOT NULL AND artist_id IS NOT NULL),
n AS (SELECT artist_id, count(*) AS n FROM l GROUP BY artist_id),
s AS (SELECT a.artist_id AS a, b.artist_id AS b, count(*) AS shared
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.artist_id <> b.artist_id GROUP BY 1, 2),
j AS (SELECT s.a, s.b, CAST(shared AS DOUBLE) / (na.n + nb.n - shared) AS jaccard
      FROM s JOIN n na ON na.artist_id = s.a JOIN n nb ON nb.artist_id = s.b)
SELECT a AS artist_id, rank, b AS similar_artist_id, jaccard FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY a ORDER BY jaccard DESC, b) AS INTEGER) AS rank FROM j) r
WHERE rank <= 5"""


def _violation(name: str, kind: tuple) -> str:
    """DuckDB condition for a parsed log value that breaks its staging rule."""
    if kind[0] == "text":
        return f"strlen({name}) > {kind[1]}"
    if name == "userId":
        return f"{name} <> '' AND NOT (regexp_full_match({name}, '[0-9]+') AND TRY_CAST({name} AS INTEGER) IS NOT NULL)"
    if kind[0] == "int":
        return f"{name} NOT BETWEEN -2147483648 AND 2147483647"
    if kind[0] == "decimal":
        return f"{name} IS NOT NULL AND TRY_CAST(CAST({name} AS VARCHAR) AS DECIMAL({kind[1]},{kind[2]})) IS NULL"
    return f"{name} NOT BETWEEN -62135596800000 AND 253402300799999"


def _width_violations_sql() -> str:
    from playstar.schemas import EVENT_COLUMNS

    parts = [
        f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {_violation(name, kind)}) AS violations, "
        "count(*) AS rows_checked FROM play_log"
        for name, kind in EVENT_COLUMNS
    ]
    return "\nUNION ALL\n".join(parts)


STAGING_WIDTH_VIOLATIONS = _width_violations_sql()

ORACLES.update({
    "current_users": CURRENT_USERS,
    "user_level_history": USER_LEVEL_HISTORY,
    "level_changes_by_month": LEVEL_CHANGES_BY_MONTH,
    "retention_by_registration_cohort": RETENTION_BY_REGISTRATION_COHORT,
    "churned_users": CHURNED_USERS,
    "song_cooccurrence_in_sessions": SONG_COOCCURRENCE_IN_SESSIONS,
    "artist_similarity": ARTIST_SIMILARITY,
    "staging_width_violations": STAGING_WIDTH_VIOLATIONS,
})

EPOCH_MILLIS_TO_TIMESTAMP = """
SELECT ts AS ts_ms, CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999 THEN CAST(epoch_ms(ts) AS TIMESTAMP) END
  AS start_time
FROM play_log"""

_TIMES = _EVENTS + ", t AS (SELECT DISTINCT ts AS start_time FROM se)"
EXTRACT_HOUR = _TIMES + " SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour FROM t"
EXTRACT_DAY = _TIMES + " SELECT start_time, CAST(day(start_time) AS INTEGER) AS day FROM t"
EXTRACT_WEEK = _TIMES + " SELECT start_time, CAST(weekofyear(start_time) AS INTEGER) AS week FROM t"
EXTRACT_MONTH = _TIMES + " SELECT start_time, CAST(month(start_time) AS INTEGER) AS month FROM t"
EXTRACT_YEAR = _TIMES + " SELECT start_time, CAST(year(start_time) AS INTEGER) AS year FROM t"
EXTRACT_WEEKDAY = _TIMES + " SELECT start_time, CAST(dayofweek(start_time) AS INTEGER) AS weekday FROM t"


def _typed(name: str, kind: tuple) -> str:
    """DuckDB value of a parsed log column in its staging type; NULL where a number does not fit."""
    if kind[0] == "text":
        return name
    if name == "userId":
        return f"CASE WHEN regexp_full_match({name}, '[0-9]+') THEN TRY_CAST({name} AS INTEGER) END"
    if kind[0] == "int":
        return f"TRY_CAST({name} AS INTEGER)"
    if kind[0] == "decimal":
        return f"TRY_CAST(CAST({name} AS VARCHAR) AS DECIMAL({kind[1]},{kind[2]}))"
    return f"CASE WHEN {name} BETWEEN -62135596800000 AND 253402300799999 THEN CAST(epoch_ms({name}) AS TIMESTAMP) END"


def _coerce_sql() -> str:
    from playstar.schemas import EVENT_COLUMNS

    values = ", ".join(f"{_typed(n, k)} AS {n}" for n, k in EVENT_COLUMNS)
    first = " ".join(f"WHEN {_violation(n, k)} THEN '{n}'" for n, k in EVENT_COLUMNS)
    return f"SELECT {values}, CASE {first} END AS failed_column FROM play_log"


COERCE_TO_SCHEMA = _coerce_sql()
FILTER_NOT_NULL = _EVENTS + " SELECT * FROM se WHERE userId IS NOT NULL"
DISTINCT_ROWS = _EVENTS + " SELECT DISTINCT * FROM se"
PROJECT_RENAME = _SONGS + """
SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
  artist_longitude AS longitude FROM ss"""
ORDER_BY_PLAYS = _FACT + """
SELECT row_number() OVER (ORDER BY plays DESC, location ASC NULLS LAST) AS position, location, plays
FROM (SELECT location, count(*) AS plays FROM sp GROUP BY location) c"""

ORACLES.update({
    "epoch_millis_to_timestamp": EPOCH_MILLIS_TO_TIMESTAMP,
    "extract_hour": EXTRACT_HOUR,
    "extract_day": EXTRACT_DAY,
    "extract_week": EXTRACT_WEEK,
    "extract_month": EXTRACT_MONTH,
    "extract_year": EXTRACT_YEAR,
    "extract_weekday": EXTRACT_WEEKDAY,
    "coerce_to_schema": COERCE_TO_SCHEMA,
    "filter_not_null": FILTER_NOT_NULL,
    "distinct_rows": DISTINCT_ROWS,
    "project_rename": PROJECT_RENAME,
    "order_by_plays": ORDER_BY_PLAYS,
    "insert_select": STAGED_EVENTS,
    "scan_table": STAGED_SONGS,
})
