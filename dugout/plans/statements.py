"""DuckDB statements stating what some jobs return, over the raw tables as views.

They are independent restatements used to check the Spark jobs: each names
the job it restates, reads the raw tables by their names, and returns the
job's columns.
"""

# Stable id of a key, laid out like dugout.functions.ids.stable_id.
def _id(table: str, *cols: str) -> str:
    parts = ", ".join([f"'{table}'"] + [f"coalesce(CAST({c} AS VARCHAR), chr(0))" for c in cols])
    h = f"md5(concat_ws(chr(31), {parts}))"
    return (f"concat_ws('-', substr({h}, 1, 8), substr({h}, 9, 4), '4' || substr({h}, 14, 3), "
            f"'8' || substr({h}, 18, 3), substr({h}, 21, 12))")


OBJECT_RECORDS_SQL = """
WITH messages AS (
    SELECT message_id, any_value(sent_at) AS sent_at, any_value(body) AS body
    FROM object_events GROUP BY message_id),
records AS (
    SELECT message_id, sent_at, CAST(json_extract(body, '$.Records') AS JSON[]) AS recs
    FROM messages WHERE json_valid(body) AND json_type(json_extract(body, '$.Records')) = 'ARRAY'),
one AS (
    SELECT message_id, sent_at, CAST(i - 1 AS INTEGER) AS record_index, recs[i] AS r
    FROM records, range(1, len(recs) + 1) AS t(i)),
decoded AS (
    SELECT *, url_decode(replace(json_extract_string(r, '$.s3.object.key'), '+', '%20')) AS k FROM one)
SELECT message_id, record_index, sent_at,
       try_cast(replace(json_extract_string(r, '$.eventTime'), 'Z', '') AS TIMESTAMP) AS event_time,
       json_extract_string(r, '$.s3.bucket.name') AS bucket,
       k AS key,
       regexp_extract(k, '[^/]*$') AS file_name,
       try_cast(json_extract(r, '$.s3.object.size') AS BIGINT) AS size
FROM decoded
"""

READ_OBJECT_EVENTS_SQL = OBJECT_RECORDS_SQL

CLASSIFY_FILES_SQL = f"""
WITH recs AS ({OBJECT_RECORDS_SQL}),
numbered AS (
    SELECT row_number() OVER (ORDER BY sent_at, message_id, record_index) AS arrival_seq, key, file_name,
           string_split(file_name, '-') AS parts
    FROM recs WHERE key IS NOT NULL),
parsed AS (
    SELECT *, (len(parts) = 3 AND regexp_full_match(parts[1], '[0-9]{{8}}')
               AND try_strptime(parts[1], '%Y%m%d') IS NOT NULL
               AND regexp_matches(parts[3], '^[0-9]')) AS ok
    FROM numbered)
SELECT CAST(arrival_seq AS BIGINT) AS arrival_seq, key, file_name, coalesce(ok, false) AS parsed,
       CASE WHEN ok THEN parts[2] END AS ballpark,
       CASE WHEN ok THEN CAST(substr(parts[3], 1, 1) AS INTEGER) END AS daily_game_number,
       CASE WHEN ok THEN NOT starts_with(substr(parts[3], 3), 'unverified') END AS verified,
       CASE WHEN ok THEN CASE WHEN ends_with(parts[3], 'playerpositioning_FHC.csv') THEN 'player positioning'
                              ELSE 'pitch data' END END AS file_type,
       CASE WHEN ok THEN CAST(strptime(parts[1], '%Y%m%d') AS DATE) END AS name_date
FROM parsed
"""

DISCOVER_NEW_FILES_SQL = f"""
WITH landed AS (SELECT DISTINCT key FROM ({OBJECT_RECORDS_SQL}) WHERE key IS NOT NULL),
listed AS (
    SELECT path, size, modified_at,
           regexp_extract(path, '^/v3/([0-9]{{4}})/([0-9]{{2}})/([0-9]{{2}})/CSV/([^/]+)$', ['y', 'm', 'd', 'n']) AS p
    FROM ftp_listing WHERE regexp_full_match(path, '/v3/[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}/CSV/[^/]+'))
SELECT substr(path, 5) AS key, CAST(try_strptime(p.y || '-' || p.m || '-' || p.d, '%Y-%m-%d') AS DATE) AS folder_date,
       p.n AS file_name, size, modified_at
FROM listed
WHERE try_strptime(p.y || '-' || p.m || '-' || p.d, '%Y-%m-%d') IS NOT NULL
  AND substr(path, 5) NOT IN (SELECT key FROM landed)
"""

SEED_ENTRIES_SQL = """
WITH docs AS (
    SELECT doc_id, CAST(json_extract(body, '$.ballparks') AS JSON[]) AS parks
    FROM seed_docs WHERE json_valid(body) AND json_type(json_extract(body, '$.ballparks')) = 'ARRAY')
SELECT doc_id, CAST(i - 1 AS INTEGER) AS position,
       json_extract_string(parks[i], '$.name') AS name, json_extract_string(parks[i], '$.city') AS city,
       json_extract_string(parks[i], '$.state') AS state, json_extract_string(parks[i], '$.teamCode') AS team_code,
       json_extract_string(parks[i], '$.teamName') AS team_name, json_extract_string(parks[i], '$.league') AS league
FROM docs, range(1, len(parks) + 1) AS t(i)
"""

READ_SEED_SQL = SEED_ENTRIES_SQL

SEED_LEAGUE_SQL = f"""
WITH e AS ({SEED_ENTRIES_SQL})
SELECT {_id('team', 'team_code')} AS team_id, team_code,
       arg_min(team_name, doc_id * 1000000 + position) AS team_name,
       arg_min(league, doc_id * 1000000 + position) AS league,
       arg_max(name, doc_id * 1000000 + position) AS home_ballpark_name
FROM e WHERE team_code IS NOT NULL GROUP BY team_code
"""

SEED_BALLPARKS_SQL = f"""
WITH e AS ({SEED_ENTRIES_SQL})
SELECT {_id('ballpark', 'name')} AS ballpark_id, name AS ballpark_name,
       arg_min(city, doc_id * 1000000 + position) AS city,
       arg_min(state, doc_id * 1000000 + position) AS state,
       arg_max(team_code, doc_id * 1000000 + position) AS home_team_code
FROM e WHERE name IS NOT NULL GROUP BY name
"""

SCOREBOARD_GAMES_SQL = """
WITH feeds AS (
    SELECT fetch_id, fetched_at, body FROM scoreboard_feeds
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
chosen AS (
    SELECT fetch_id, fetched_at,
           CASE WHEN json_type(json_extract(body, '$.games')) IS NOT NULL
                     AND json_type(json_extract(body, '$.games')) <> 'NULL'
                THEN CASE WHEN json_type(json_extract(body, '$.games')) = 'ARRAY'
                          THEN CAST(json_extract(body, '$.games') AS JSON[]) END
                WHEN json_type(json_extract(body, '$.schedule.game')) = 'OBJECT'
                THEN [json_extract(body, '$.schedule.game')]
                WHEN json_type(json_extract(body, '$.schedule.game')) = 'ARRAY'
                THEN CAST(json_extract(body, '$.schedule.game') AS JSON[]) END AS games
    FROM feeds)
SELECT fetch_id, fetched_at, CAST(i - 1 AS INTEGER) AS position, games[i] AS g
FROM chosen, range(1, coalesce(len(games), 0) + 1) AS t(i)
"""


def _int(path: str) -> str:
    v = f"json_extract(g, '{path}')"
    s = f"json_extract_string(g, '{path}')"
    return (f"CASE WHEN json_type({v}) IN ('BIGINT', 'UBIGINT') THEN try_cast({s} AS INTEGER) "
            f"WHEN json_type({v}) = 'VARCHAR' AND regexp_full_match({s}, '[0-9]+') THEN try_cast({s} AS INTEGER) END")


FLATTEN_SCORES_SQL = f"""
WITH games AS ({SCOREBOARD_GAMES_SQL}),
flat AS (
    SELECT fetch_id, position, fetched_at,
           CASE WHEN json_type(json_extract(g, '$.gameid')) IN ('BIGINT', 'UBIGINT')
                THEN CAST(CAST(json_extract(g, '$.gameid') AS BIGINT) AS VARCHAR)
                WHEN json_type(json_extract(g, '$.gameid')) = 'VARCHAR' THEN json_extract_string(g, '$.gameid')
           END AS game_id,
           CAST(try_strptime(json_extract_string(g, '$.gamedate'), '%Y-%m-%d') AS DATE) AS date,
           json_extract_string(g, '$.hometeam.teamname') AS home_team_name,
           json_extract_string(g, '$.awayteam.teamname') AS visiting_team_name,
           {_int('$.homescore')} AS home_team_score,
           {_int('$.awayscore')} AS visiting_team_score,
           json_extract_string(g, '$.gamestatus.status') AS game_status,
           {_int('$.gamestatus.inningsplayed')} AS innings_played,
           {_int('$.gamestatus.regulationinnings')} AS regulation_innings,
           json_extract_string(g, '$.gametime') AS gametime,
           json_extract_string(g, '$.field') AS field,
           json_extract_string(g, '$.timezone') AS timezone,
           fetched_at AS last_updated
    FROM games)
SELECT * EXCLUDE (fetched_at) FROM flat WHERE game_id IS NOT NULL
"""

REFRESH_SCOREBOARD_SQL = f"""
WITH flat AS ({FLATTEN_SCORES_SQL}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY last_updated DESC, fetch_id DESC, position DESC) AS r
    FROM flat)
SELECT game_id, date, home_team_name, visiting_team_name, home_team_score, visiting_team_score, game_status,
       innings_played, regulation_innings, gametime, field, timezone, last_updated
FROM ranked WHERE r = 1
"""

SEASON_STANDINGS_SQL = f"""
WITH flat AS (SELECT *, row_number() OVER (ORDER BY last_updated, fetch_id, position) AS n FROM ({FLATTEN_SCORES_SQL})),
finals AS (
    SELECT game_id, home_team_score AS home, visiting_team_score AS visiting FROM flat
    WHERE game_status = 'Final' AND home_team_score IS NOT NULL AND visiting_team_score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY n DESC) = 1),
about AS (
    SELECT game_id, year(arg_max(date, n) FILTER (WHERE date IS NOT NULL)) AS season,
           arg_max(home_team_name, n) FILTER (WHERE home_team_name IS NOT NULL) AS home_name,
           arg_max(visiting_team_name, n) FILTER (WHERE visiting_team_name IS NOT NULL) AS visiting_name
    FROM flat GROUP BY game_id),
games AS (
    SELECT * FROM finals JOIN about USING (game_id)
    WHERE season IS NOT NULL AND home_name IS NOT NULL AND visiting_name IS NOT NULL),
sides AS (
    SELECT season, home_name AS team_name, home AS own, visiting AS other FROM games
    UNION ALL SELECT season, visiting_name, visiting, home FROM games),
leagues AS (
    SELECT team_name, lower(league) AS league FROM ({SEED_LEAGUE_SQL}) WHERE team_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY team_name ORDER BY team_code) = 1),
counts AS (
    SELECT CAST(season AS INTEGER) AS season, team_name, league, count(*) FILTER (WHERE own > other) AS wins,
           count(*) FILTER (WHERE own < other) AS losses, count(*) FILTER (WHERE own = other) AS ties,
           CAST(sum(own) AS BIGINT) AS runs_for, CAST(sum(other) AS BIGINT) AS runs_against
    FROM sides LEFT JOIN leagues USING (team_name) GROUP BY season, team_name, league)
SELECT season, team_name, league, wins, losses, ties,
       CASE WHEN wins + losses > 0 THEN wins / (wins + losses) END AS win_pct,
       (max(wins - losses) OVER (PARTITION BY season, league) - (wins - losses)) / 2 AS games_behind, runs_for, runs_against
FROM counts
"""

MATCH_PITCH_FILE_SQL = f"""
WITH c AS ({CLASSIFY_FILES_SQL}),
pos AS (
    SELECT arrival_seq, key, file_name, CAST(strptime(substr(file_name, 1, 8), '%Y%m%d') AS DATE) AS d
    FROM c WHERE parsed AND file_type = 'player positioning'),
cand AS (
    SELECT arrival_seq, p,
           strftime(CASE WHEN p <= 2 THEN d ELSE d + INTERVAL 1 DAY END, '%Y/%m/%d/CSV/')
           || CASE WHEN p IN (1, 3) THEN split_part(file_name, '_', 1)
                   ELSE split_part(file_name, '_', 1) || '_' || split_part(file_name, '_', 2) END
           || '.csv' AS candidate
    FROM pos, range(1, 5) AS t(p)),
hits AS (
    SELECT arrival_seq, arg_min(candidate, p) AS matched_key, CAST(min(p) AS INTEGER) AS priority
    FROM cand WHERE candidate IN (SELECT key FROM c) GROUP BY arrival_seq)
SELECT pos.arrival_seq, pos.key, hits.matched_key, hits.priority
FROM pos LEFT JOIN hits USING (arrival_seq)
"""

# Missing-value markers (pandas' defaults, compared lower-cased after trimming).
_MARKERS = "'', '#n/a', '#n/a n/a', '#na', '-1.#ind', '-1.#qnan', '-nan', '1.#ind', '1.#qnan', '<na>', 'n/a', " \
           "'na', 'nan', 'null', 'none'"
# Raw pitch-line columns read as integers; ``date`` is a date; the named text
# columns stay text; every other raw pitch column is a double measurement.
_PITCH_INTS = "'balls', 'inning', 'outs', 'outs_on_play', 'pa_of_inning', 'pitch_no', 'pitch_of_pa', " \
              "'runs_scored', 'strikes'"
_PITCH_TEXT = ("'auto_hit_type', 'auto_pitch_type', 'batter_side', 'batter_team', 'catcher_throw_catch_confidence', "
               "'catcher_throw_location_confidence', 'catcher_throw_release_confidence', 'catcher_throws', "
               "'hit_landing_confidence', 'hit_launch_confidence', 'k_or_bb', 'local_date_time', 'notes', "
               "'pitch_call', 'pitch_location_confidence', 'pitch_movement_confidence', 'pitch_release_confidence', "
               "'pitcher_set', 'pitcher_team', 'pitcher_throws', 'play_result', 'tagged_hit_type', "
               "'tagged_pitch_type', 'tilt', 'time', 'top_bottom', 'pitcher_id', 'batter_id', 'catcher_id', "
               "'home_team', 'away_team', 'pitcher', 'batter', 'catcher', 'catcher_team'")


def _quality(table: str, kind_case: str) -> str:
    # UNPIVOT drops null values, so null cells travel through it as chr(1).
    d = "nullif(try_cast(v AS DOUBLE), 'NaN'::DOUBLE)"
    converted = (f"CASE {kind_case} WHEN 'double' THEN {d} IS NOT NULL "
                 f"WHEN 'int' THEN ({d} = floor({d}) AND {d} BETWEEN -2147483648 AND 2147483647) "
                 f"WHEN 'date' THEN try_strptime(trim(v), '%Y-%m-%d') IS NOT NULL ELSE true END")
    missing = f"(v IS NULL OR lower(trim(v)) IN ({_MARKERS}))"
    return f"""
(WITH src AS (SELECT file_key, coalesce(COLUMNS(* EXCLUDE (file_key, line_no)), chr(1)) FROM {table}),
cells AS (SELECT file_key, column_name, nullif(v, chr(1)) AS v
          FROM (UNPIVOT src ON COLUMNS(* EXCLUDE (file_key)) INTO NAME column_name VALUE v))
SELECT file_key, column_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_cells,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND {missing}) AS BIGINT) AS marker_cells,
       CAST(count(*) FILTER (WHERE v = 'Undefined') AS BIGINT) AS undefined_cells,
       CAST(count(*) FILTER (WHERE NOT {missing} AND NOT coalesce({converted}, false)) AS BIGINT) AS bad_cells
FROM cells
GROUP BY file_key, column_name)"""


TRACKING_DATA_QUALITY_SQL = (
    _quality("pitch_rows", f"CASE WHEN column_name IN ({_PITCH_INTS}) THEN 'int' WHEN column_name = 'date' THEN 'date' "
                           f"WHEN column_name IN ({_PITCH_TEXT}) THEN 'text' ELSE 'double' END")
    + "\nUNION ALL\n"
    + _quality("positioning_rows", "CASE WHEN column_name = 'pitch_no' THEN 'int' WHEN column_name = 'date' "
                                   "THEN 'date' WHEN column_name LIKE '%_position_at_release_%' THEN 'double' "
                                   "ELSE 'text' END"))


def _bad_lines(table: str, kind_case: str) -> str:
    # UNPIVOT drops null values, so null cells travel through it as chr(1).
    d = "nullif(try_cast(v AS DOUBLE), 'NaN'::DOUBLE)"
    converted = (f"CASE kind WHEN 'double' THEN {d} IS NOT NULL "
                 f"WHEN 'int' THEN ({d} = floor({d}) AND {d} BETWEEN -2147483648 AND 2147483647) "
                 f"WHEN 'date' THEN try_strptime(trim(v), '%Y-%m-%d') IS NOT NULL ELSE true END")
    missing = f"(v IS NULL OR lower(trim(v)) IN ({_MARKERS}))"
    return f"""
(WITH src AS (SELECT file_key, line_no, coalesce(COLUMNS(* EXCLUDE (file_key, line_no)), chr(1)) FROM {table}),
cells AS (SELECT file_key, line_no, column_name, nullif(v, chr(1)) AS v
          FROM (UNPIVOT src ON COLUMNS(* EXCLUDE (file_key, line_no)) INTO NAME column_name VALUE v)),
typed AS (SELECT *, {kind_case} AS kind FROM cells)
SELECT file_key, line_no,
       list_sort(list(CASE WHEN column_name = 'pitch_no' THEN 'pitch_number' ELSE column_name END)) AS bad_columns
FROM typed
WHERE kind <> 'text' AND NOT {missing} AND NOT coalesce({converted}, false)
GROUP BY file_key, line_no)"""


SPLIT_REJECTS_SQL = (
    _bad_lines("pitch_rows", f"CASE WHEN column_name IN ({_PITCH_INTS}) THEN 'int' WHEN column_name = 'date' "
                             f"THEN 'date' WHEN column_name IN ({_PITCH_TEXT}) THEN 'text' ELSE 'double' END")
    + "\nUNION ALL\n"
    + _bad_lines("positioning_rows", "CASE WHEN column_name = 'pitch_no' THEN 'int' WHEN column_name = 'date' "
                                     "THEN 'date' WHEN column_name LIKE '%_position_at_release_%' THEN 'double' "
                                     "ELSE 'text' END"))
