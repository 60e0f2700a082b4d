"""DuckDB SQL equivalents of the ``features`` queries, using standard window frames."""

from capcurve.queries.loading_sql import (
    EARLY_RECORDS,
    LOAD_GAMELOGS,
    LOAD_SEASON_STATS,
    games,
    season_label_sql,
)

_EARLY_GAMES = games(EARLY_RECORDS)
_MILESTONES = "(5, 10, 15, 25, 40, 60, 75)"
_PRODUCTION = ("pts", "reb", "ast", "stl", "blk", "tov", "plus_minus")


def _window_expressions(prefix: str, window: str) -> dict[str, str]:
    def sum_sql(column: str) -> str:
        return f"(sum({column}) OVER {window})::double"

    expressions = {
        "games" if prefix else "games_seen": f"(count(*) OVER {window})::int",
        "minutes_pg": f"{sum_sql('minutes_played')} / count(minutes_played) OVER {window}",
        **{
            f"{stat}_pg": f"{sum_sql(stat)} / count({stat}) OVER {window}"
            for stat in _PRODUCTION
        },
        **{
            f"{stat}_per_36": f"{sum_sql(stat)} / nullif({sum_sql('minutes_played')}, 0) * 36"
            for stat in _PRODUCTION
        },
        **{
            f"{stat}_pct": f"{sum_sql(stat + 'm')} / nullif({sum_sql(stat + 'a')}, 0)"
            for stat in ("fg", "fg3", "ft")
        },
        "ts_pct": f"{sum_sql('pts')} / nullif(2 * ({sum_sql('fga')} + 0.44 * {sum_sql('fta')}), 0)",
    }
    return {prefix + name: sql for name, sql in expressions.items()}


_TO_DATE = _window_expressions("", "so_far")
_ROLLING = _window_expressions("roll15_", "last15") | _window_expressions(
    "roll40_", "last40"
)
_PRIORS = [
    f"prior_{name}" for name in ("games_played", "ws", "ws_per_48", "vorp", "bpm")
]
MODEL_INPUTS = ["milestone_n", *list(_TO_DATE)[1:], *_ROLLING, *_PRIORS]
_SHOWN = ", ".join(
    [
        "snapshot_date",
        *_TO_DATE,
        *(
            f"roll{size}_{stat}"
            for size in (15, 40)
            for stat in ("games", "pts_pg", "pts_per_36", "fg_pct", "ts_pct")
        ),
        *_PRIORS,
    ]
)
_SAMPLED = "snapshot_date, pts_pg, ts_pct, roll15_pts_pg, roll40_pts_per_36, prior_bpm"


def _statistics_sql(games_sql: str) -> str:
    return f"""
    SELECT nba_id, season, (row_number() OVER playing)::int AS game_number, game_id, game_date AS snapshot_date,
        {", ".join(f"{sql} AS {name}" for name, sql in (_TO_DATE | _ROLLING).items())}
    FROM ({games_sql})
    WINDOW playing AS (PARTITION BY nba_id, season ORDER BY game_date, game_id),
        so_far AS (playing ROWS UNBOUNDED PRECEDING),
        last15 AS (playing ROWS 14 PRECEDING),
        last40 AS (playing ROWS 39 PRECEDING)"""


def _join_priors_sql(
    rows: str, ratings_sql: str = LOAD_SEASON_STATS, ids: str = "player_ids"
) -> str:
    prior_season = season_label_sql("(left(r.season, 4)::int - 1)")
    return f"""
    SELECT r.*, i.bref_id, {prior_season} AS prior_season,
        {", ".join(f"p.{name.removeprefix('prior_')} AS {name}" for name in _PRIORS)}
    FROM ({rows}) r JOIN {ids} i USING (nba_id)
    LEFT JOIN ({ratings_sql}) p ON p.bref_id = i.bref_id AND p.season = {prior_season}"""


def snapshots(
    games_sql: str = LOAD_GAMELOGS,
    ratings_sql: str = LOAD_SEASON_STATS,
    ids: str = "player_ids",
) -> str:
    return f"""
    SELECT f.*, game_number AS milestone_n, games_played AS label_games_played, bpm AS label_bpm
    FROM ({_join_priors_sql(_statistics_sql(games_sql), ratings_sql, ids)}) f JOIN ({ratings_sql}) USING (bref_id, season)
    WHERE game_number IN {_MILESTONES} AND games_played >= greatest(20, game_number) AND bpm IS NOT NULL"""


ALL_FEATURES = _join_priors_sql(_statistics_sql(LOAD_GAMELOGS))
_EARLY_FEATURES = _join_priors_sql(_statistics_sql(_EARLY_GAMES))

NUMBER_GAMES = f"""
    SELECT nba_id, season,
        (row_number() OVER (PARTITION BY nba_id, season ORDER BY game_date, game_id))::int AS game_number,
        game_id, game_date
    FROM ({LOAD_GAMELOGS})"""

MILESTONE_ROWS = f"""
    SELECT nba_id, season, game_number AS milestone_n, game_date AS snapshot_date
    FROM ({NUMBER_GAMES}) WHERE game_number IN {_MILESTONES}"""

PENDING_ROWS = f"FROM ({NUMBER_GAMES}) ANTI JOIN ({_EARLY_FEATURES}) USING (nba_id, season, game_number)"

SEASON_TO_DATE_STATS = (
    f"SELECT nba_id, season, game_number, {', '.join(_TO_DATE)} FROM ({ALL_FEATURES})"
)

ROLLING_STATS = (
    f"SELECT nba_id, season, game_number, {', '.join(_ROLLING)} FROM ({ALL_FEATURES})"
)

PRIOR_SEASON_STATS = _join_priors_sql(
    f"SELECT DISTINCT nba_id, season FROM ({LOAD_GAMELOGS})"
)

INFERENCE_FEATURES = (
    f"SELECT nba_id, bref_id, season, game_number, {_SHOWN} FROM ({ALL_FEATURES})"
)

TRAINING_SNAPSHOTS = f"""
    SELECT nba_id, bref_id, season, milestone_n, {_SHOWN}, label_games_played, label_bpm FROM ({snapshots()})"""

ATTACH_LABELS = f"""
    SELECT nba_id, bref_id, season, milestone_n, label_games_played, label_bpm FROM ({snapshots()})"""

LATEST_PER_ENTITY = f"""
    FROM ({TRAINING_SNAPSHOTS}) QUALIFY milestone_n = max(milestone_n) OVER (PARTITION BY nba_id, season)"""

APPEND_INFERENCE_FEATURES = f"""
    SELECT nba_id, season, game_number, 1 AS run_no, {_SAMPLED} FROM ({_EARLY_FEATURES})
    UNION ALL
    SELECT nba_id, season, game_number, 2, {_SAMPLED}
    FROM ({ALL_FEATURES}) ANTI JOIN ({_EARLY_FEATURES}) USING (nba_id, season, game_number)"""

REPAIR_LATE_GAMES = f"""
    WITH first_new AS (
        SELECT nba_id, season, min(game_number) AS lowest
        FROM ({NUMBER_GAMES}) ANTI JOIN ({_EARLY_GAMES}) USING (game_id, nba_id) GROUP BY ALL),
    early AS (SELECT nba_id, season, count(*) AS held FROM ({_EARLY_GAMES}) GROUP BY ALL)
    SELECT nba_id, season, game_number, if(game_number <= held, 'update', 'insert') AS action, {_SAMPLED}
    FROM ({ALL_FEATURES}) JOIN first_new USING (nba_id, season) LEFT JOIN early USING (nba_id, season)
    WHERE game_number >= lowest"""

_SHARED_CHECKS = """
    count(*) FILTER (snapshot_date != game_date) AS incorrect_snapshot_dates,
    count(*) FILTER (roll15_games != least(games_seen, 15)) AS incorrect_roll15_games,
    count(*) FILTER (roll40_games != least(games_seen, 40)) AS incorrect_roll40_games"""

VALIDATE_TRAINING = f"""
    WITH candidates AS (
        SELECT f.*, games, bpm, row_number() OVER (PARTITION BY nba_id, f.season, game_number) AS repeat
        FROM ({_EARLY_FEATURES}) f JOIN raw_season_stats s ON bbref_id = bref_id AND s.season = f.season
        WHERE game_number IN {_MILESTONES}),
    counts AS (
        SELECT count(*) FILTER (repeat = 2) AS duplicate_keys,
            count(*) FILTER (game_number > games) AS milestones_over_label_games,
            count(*) FILTER (games < 20) AS low_quality_labels,
            count(*) FILTER (bpm IS NULL OR isnan(bpm)) AS null_labels, {_SHARED_CHECKS}
        FROM candidates LEFT JOIN ({NUMBER_GAMES}) USING (nba_id, season, game_number))
    SELECT *, violations = 0 AS passed
    FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE violations)"""

VALIDATE_INFERENCE = f"""
    WITH counts AS (
        SELECT season, count(*) FILTER (games_seen IS NULL) AS missing_gamelog_coverage,
            count(*) FILTER (games_seen != game_number) AS games_seen_mismatch, {_SHARED_CHECKS}
        FROM ({NUMBER_GAMES}) LEFT JOIN ({_EARLY_FEATURES}) USING (nba_id, season, game_number)
        GROUP BY season)
    SELECT *, violations = 0 AS passed
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (season)) INTO NAME check_name VALUE violations)"""

ROLLING_EVENT_STATS = """
    WITH kept AS (
        SELECT event_id, user_id, ts, strftime(ts, '%Y-%m') AS period, if(isfinite(value), value, NULL) AS amount
        FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts, user_id, amount NULLS LAST) = 1)
    SELECT event_id, user_id, period, (row_number() OVER timeline)::int AS event_number,
        (count(*) OVER last15)::int AS roll15_events, (count(*) OVER last40)::int AS roll40_events,
        avg(amount) OVER timeline AS value_mean,
        avg(amount) OVER last15 AS roll15_value_mean, avg(amount) OVER last40 AS roll40_value_mean
    FROM kept
    WINDOW timeline AS (PARTITION BY user_id, period ORDER BY ts, event_id),
        last15 AS (timeline ROWS 14 PRECEDING), last40 AS (timeline ROWS 39 PRECEDING)"""
