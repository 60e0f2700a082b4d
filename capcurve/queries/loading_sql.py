"""DuckDB SQL equivalents of the ``loading`` queries, over views named after the raw tables."""

BOX_SCORE_COLUMNS_SQL = (
    "fgm, fga, fg3m, fg3a, ftm, fta, oreb, dreb, reb, ast, tov, stl, blk, pf, pfd, pts"
)
EARLY_RECORDS = "(FROM raw_gamelogs WHERE landed_at < TIMESTAMP '2026-02-01')"


def season_label_sql(start_year: str) -> str:
    return f"printf('%d-%02d', {start_year}, ({start_year} + 1) % 100)"


def _parse_date_sql(expr: str) -> str:
    format_check = (
        rf"regexp_matches({expr}, '^\d{{4}}-\d\d-\d\d') AND {expr} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {format_check} THEN try_cast(left({expr}, 10) AS date) END"


def _round_to_int_sql(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN try_cast(round_even({expr}, 0) AS int) END"


_MINUTES_PLAYED_EXPR = r"""CASE
    WHEN coalesce(trim(min_text, ' '), '') = '' THEN 0
    WHEN regexp_full_match(trim(min_text, ' '), '\d{1,4}(\.\d*)?')
        THEN regexp_extract(min_text, '\d+')::int
    WHEN regexp_full_match(trim(min_text, ' '), '\d{1,4}:\d{0,2}')
        THEN regexp_extract(min_text, '\d+')::int
            + round_even(('0' || regexp_extract(min_text, ':(\d*)', 1))::int / 60, 0)::int END"""
_REJECTION_REASON_EXPR = rf"""CASE
    WHEN season_year IS NULL OR NOT regexp_full_match(season_year, '\d{{4}}-\d\d') THEN 'season'
    WHEN {_parse_date_sql("game_date")} IS NULL THEN 'date'
    WHEN {_MINUTES_PLAYED_EXPR} IS NULL THEN 'minutes' END"""


def _normalize_gamelogs_sql(source: str) -> str:
    return f"""
    SELECT DISTINCT record_id, game_id, player_id AS nba_id, season_year AS season,
        {_parse_date_sql("game_date")} AS game_date, {_MINUTES_PLAYED_EXPR} AS minutes_played, {BOX_SCORE_COLUMNS_SQL},
        {_round_to_int_sql("plus_minus")} AS plus_minus
    FROM (FROM {source} WHERE {_REJECTION_REASON_EXPR} IS NULL)"""


def games(source: str = "raw_gamelogs", ids: str = "player_ids") -> str:
    return f"""
    SELECT * EXCLUDE (record_id) FROM ({_normalize_gamelogs_sql(source)}) SEMI JOIN {ids} USING (nba_id)
    QUALIFY row_number() OVER (PARTITION BY game_id, nba_id ORDER BY record_id) = 1"""


def players(ids: str = "player_ids") -> str:
    return f"""
    SELECT DISTINCT player_id AS nba_id, first_name, last_name FROM raw_players
    WHERE player_id IN (SELECT nba_id FROM {ids})"""


def ratings(ids: str = "player_ids") -> str:
    finite_exprs = ", ".join(
        f"if(isfinite({x}), {x}, NULL) AS {x}"
        for x in ("ws", "ws_per_48", "vorp", "bpm")
    )
    return f"""
    SELECT bbref_id AS bref_id, season, games AS games_played, {finite_exprs} FROM raw_season_stats
    WHERE bbref_id IN (SELECT bref_id FROM {ids})
    QUALIFY row_number() OVER (PARTITION BY bbref_id, season ORDER BY record_id) = 1"""


SCAN_CONTRACT_SEASON = rf"""
    SELECT record_id, season, season_key, bbref_id AS bref_id, y1
    FROM (
        SELECT *, if(len(season_key) = 7, season_key, {season_label_sql("(left(season_key, 4)::int - 1)")}) AS season
        FROM raw_contracts WHERE regexp_full_match(season_key, '\d{{4}}(-\d\d)?'))
    QUALIFY len(season_key) = max(len(season_key)) OVER (PARTITION BY season)"""

NORMALIZE_CONTRACTS = rf"""
    SELECT record_id, bref_id, season, trim(y1, ' ')::bigint AS salary FROM ({SCAN_CONTRACT_SEASON})
    WHERE regexp_full_match(y1, ' *\d{{1,18}} *')"""


def contracts(ids: str = "player_ids") -> str:
    return f"""
    SELECT bref_id, season, arg_min(salary, record_id) AS salary, 'bref_api' AS source
    FROM ({NORMALIZE_CONTRACTS}) SEMI JOIN {ids} USING (bref_id) GROUP BY ALL"""


NORMALIZE_GAMELOGS = _normalize_gamelogs_sql("raw_gamelogs")
LOAD_GAMELOGS = games()
LOAD_PLAYERS = players()
LOAD_SEASON_STATS = ratings()
LOAD_CONTRACTS = contracts()

LAND_TEAMS = "SELECT * FROM raw_teams"

_COMPARISON_COLUMNS = [
    "season",
    "game_date",
    "minutes_played",
    *BOX_SCORE_COLUMNS_SQL.split(", "),
    "plus_minus",
]
IGNORED_CORRECTIONS = f"""
    WITH typed AS (FROM ({NORMALIZE_GAMELOGS}) SEMI JOIN player_ids USING (nba_id)),
    held AS (FROM typed QUALIFY record_id = min(record_id) OVER (PARTITION BY game_id, nba_id)),
    compared AS (
        SELECT typed.record_id, unnest({_COMPARISON_COLUMNS}) AS field, game_id, nba_id, held.record_id AS stored_record_id,
            unnest([{", ".join(f"held.{name}::varchar" for name in _COMPARISON_COLUMNS)}]) AS stored_value,
            unnest([{", ".join(f"typed.{name}::varchar" for name in _COMPARISON_COLUMNS)}]) AS sent_value
        FROM typed JOIN held USING (game_id, nba_id) WHERE typed.record_id > held.record_id)
    FROM compared WHERE stored_value IS DISTINCT FROM sent_value"""

CSV_TABLES = "SELECT * FROM raw_salaries"

JDBC_TABLES = f"FROM ({LOAD_SEASON_STATS}) WHERE games_played >= 20"

NORMALIZE_SEASON_STATS = """
    SELECT record_id, bbref_id AS bref_id, season, games AS games_played, ws, ws_per_48, vorp, bpm
    FROM raw_season_stats"""

ATTACH_IDS = f"""
    SELECT game_id, nba_id, bref_id, season, game_date FROM ({LOAD_GAMELOGS}) JOIN player_ids USING (nba_id)"""

FIRST_PER_KEY = """
    FROM raw_salaries
    QUALIFY line_id = min(line_id) OVER (PARTITION BY player_name, season_end_year)"""

REJECTED_GAMELOGS = f"""
    SELECT DISTINCT record_id, game_id, player_id, season_year, game_date, min_text, {_REJECTION_REASON_EXPR} AS reason
    FROM raw_gamelogs WHERE reason IS NOT NULL"""

INSERT_IF_ABSENT = (
    f"FROM ({LOAD_GAMELOGS}) ANTI JOIN ({games(EARLY_RECORDS)}) USING (game_id, nba_id)"
)

LAND_RAW_PARTITIONS = f"""
    SELECT {_parse_date_sql("game_date")} AS partition_date, count(*) AS records, count(DISTINCT game_id) AS games,
        count(DISTINCT player_id) AS players, sum(pts)::bigint AS pts
    FROM raw_gamelogs
    WHERE partition_date >= DATE '2025-10-01'
        OR partition_date IS NOT NULL AND landed_at < TIMESTAMP '2026-02-01'
    GROUP BY ALL"""

LOAD_AUDIT = f"""
    WITH delivered AS (
        SELECT game_id, player_id, landed_at::date AS load_date, {_REJECTION_REASON_EXPR} IS NULL AS valid FROM raw_gamelogs),
    judged AS (
        SELECT load_date, CASE
            WHEN NOT valid THEN 'invalid'
            WHEN player_id NOT IN (SELECT nba_id FROM player_ids) THEN 'orphan'
            WHEN rank() OVER arrival > 1 THEN 'already_present'
            WHEN row_number() OVER arrival = 1 THEN 'inserted'
            ELSE 'duplicate' END AS fate
        FROM delivered WINDOW arrival AS (PARTITION BY game_id, player_id, valid ORDER BY load_date))
    SELECT load_date, count(*) AS staged,
        count(*) FILTER (fate = 'inserted') AS inserted, count(*) FILTER (fate != 'inserted') AS skipped,
        count(*) FILTER (fate = 'invalid') AS invalid, count(*) FILTER (fate = 'orphan') AS orphan,
        count(*) FILTER (fate = 'already_present') AS already_present,
        count(*) FILTER (fate = 'duplicate') AS duplicate
    FROM judged GROUP BY ALL"""

_PLAYER_REFERENCES = """
    SELECT 'raw_gamelogs' AS table_name, player_id::varchar AS player_key,
        player_id IN (SELECT nba_id FROM player_ids) AS known FROM raw_gamelogs
    UNION ALL
    SELECT 'raw_players', player_id::varchar, player_id IN (SELECT nba_id FROM player_ids) FROM raw_players
    UNION ALL
    SELECT 'raw_season_stats', bbref_id, bbref_id IN (SELECT bref_id FROM player_ids) FROM raw_season_stats
    UNION ALL
    SELECT 'raw_contracts', bbref_id, bbref_id IN (SELECT bref_id FROM player_ids) FROM raw_contracts"""

UNKNOWN_ENTITIES = f"""
    SELECT table_name, player_key, count(*) AS row_count FROM ({_PLAYER_REFERENCES}) WHERE NOT known GROUP BY ALL"""

KNOWN_ENTITIES = f"""
    SELECT table_name, count(DISTINCT player_key) AS players,
        count(DISTINCT player_key) FILTER (known) AS known_players,
        count(*) AS row_count, count(*) FILTER (known) AS known_rows
    FROM ({_PLAYER_REFERENCES}) GROUP BY ALL"""

ASSIGN_SEASONS = f"""
    SELECT game_date, {season_label_sql("opened")} AS current_season, {season_label_sql("opened + 1")} AS upcoming_season,
        {season_label_sql("year(game_date - INTERVAL 18 MONTH)")} AS last_completed_season,
        count(*) AS game_rows, count(*) FILTER (season != {season_label_sql("opened")}) AS mislabelled_rows
    FROM (SELECT *, year(game_date - INTERVAL 9 MONTH) AS opened FROM ({LOAD_GAMELOGS}))
    GROUP BY game_date, opened"""

SEASON_CALENDAR = f"""
    SELECT c.*, salary_cap,
        (SELECT count(*) FROM ({LOAD_GAMELOGS}) t WHERE t.season = c.season) AS game_rows,
        (SELECT count(*) FROM ({LOAD_SEASON_STATS}) t WHERE t.season = c.season) AS stat_rows,
        (SELECT count(*) FROM ({LOAD_CONTRACTS}) t WHERE t.season = c.season) AS contract_rows
    FROM (
        SELECT {season_label_sql("y")} AS season, y::int AS start_year, (y + 1)::int AS end_year
        FROM range(1999, 2027) years(y)) c
    LEFT JOIN salary_caps USING (season)"""

_FILE_FIELDS_CTE = f"""
    files AS (
        SELECT object_key, CASE WHEN json_valid(json_text) THEN json_text::json END AS document
        FROM gamelog_files),
    objects AS (
        SELECT object_key, unnest(items) AS item, generate_subscripts(items, 1)::int AS record_no
        FROM (SELECT object_key, json_extract(document, '$[*]') AS items FROM files)),
    fields AS (
        SELECT object_key, record_no, lower(name) AS field, json_extract(item, '/' || name) AS content
        FROM (SELECT *, unnest(json_keys(item)) AS name FROM objects)),
    lacking AS (
        SELECT object_key, string_agg(shown, ',' ORDER BY shown) AS missing
        FROM (
            SELECT object_key,
                unnest(split('game_id, player_id, season_year, game_date, min, {BOX_SCORE_COLUMNS_SQL}, plus_minus', ', ')) AS field,
                unnest(split('game_id, nba_id, season, game_date, minutes_played, {BOX_SCORE_COLUMNS_SQL}, plus_minus', ', ')) AS shown
            FROM files)
        ANTI JOIN fields USING (object_key, field) GROUP BY ALL),
    checked AS (
        SELECT *, CASE
            WHEN json_type(document) IS DISTINCT FROM 'ARRAY'
                OR object_key IN (SELECT object_key FROM objects WHERE json_type(item) IS DISTINCT FROM 'OBJECT')
                THEN 'malformed'
            WHEN json_array_length(document) = 0 THEN 'empty'
            WHEN missing IS NOT NULL THEN 'missing_fields'
            ELSE 'ok' END AS status
        FROM files LEFT JOIN lacking USING (object_key))"""

CHECK_RAW_FILES = f"""
    WITH {_FILE_FIELDS_CTE}
    SELECT object_key, {_parse_date_sql("regexp_extract(object_key, 'game_date=(.*)', 1)")} AS partition_date, status,
        if(status = 'malformed', NULL, json_array_length(document)::int) AS records,
        if(status = 'missing_fields', missing, NULL) AS missing_fields
    FROM checked"""

_FILE_COUNT_EXPRS = ", ".join(
    f"any_value({_round_to_int_sql('number')}) FILTER (field = '{name}') AS {name}"
    for name in (*BOX_SCORE_COLUMNS_SQL.split(", "), "plus_minus")
)

SCAN_RAW_JSON = f"""
    WITH {_FILE_FIELDS_CTE},
    valued AS (
        SELECT *, content ->> '$' AS text,
            if(json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(text AS double), NULL) AS number
        FROM fields WHERE object_key IN (SELECT object_key FROM checked WHERE status = 'ok')),
    records AS (
        SELECT object_key, record_no,
            any_value(text) FILTER (field = 'game_id') AS game_id,
            any_value(try_cast(text AS bigint)) FILTER (field = 'player_id') AS nba_id,
            any_value(text) FILTER (field = 'season_year') AS season_year,
            any_value(text) FILTER (field = 'game_date') AS game_date,
            any_value(if(isnan(number), '0', text)) FILTER (field = 'min') AS min_text,
            {_FILE_COUNT_EXPRS}
        FROM valued GROUP BY ALL)
    SELECT object_key, record_no, game_id, nba_id, season_year AS season, {_parse_date_sql("game_date")} AS game_date,
        {_MINUTES_PLAYED_EXPR} AS minutes_played, {BOX_SCORE_COLUMNS_SQL}, plus_minus
    FROM (FROM records WHERE game_id IS NOT NULL AND nba_id IS NOT NULL AND {_REJECTION_REASON_EXPR} IS NULL)"""
