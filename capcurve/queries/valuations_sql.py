"""DuckDB SQL equivalents of the ``valuations`` queries."""

from capcurve.queries.features_sql import ALL_FEATURES
from capcurve.queries.loading_sql import (
    LOAD_CONTRACTS,
    LOAD_GAMELOGS,
    LOAD_PLAYERS,
    LOAD_SEASON_STATS,
)
from capcurve.queries.modelling_sql import (
    CHAMPION_RUN,
    FITTED_KNOTS,
    PROJECTOR_RUNS,
    interpolate_trend_sql,
    project_bpm_sql,
)

_CHAMPION_KNOTS = """
    SELECT knot.bpm + 0 AS x, avg(knot.cap_pct) AS y
    FROM (
        SELECT unnest(knots) AS knot
        FROM (
            FROM model_runs WHERE model_name = 'bpm-to-cap-trend' AND training_rows IS NOT NULL
            ORDER BY model_version DESC LIMIT 1))
    WHERE isfinite(knot.bpm) AND isfinite(knot.cap_pct) GROUP BY 1"""
_SCORING_INPUT = f"SELECT *, game_number AS milestone_n FROM ({ALL_FEATURES})"
_SEASON_BPM = f"SELECT bref_id, season, bpm FROM ({LOAD_SEASON_STATS})"
_DISPLAY_STATS = "minutes_pg pts_pg reb_pg ast_pg stl_pg blk_pg tov_pg fg_pct ts_pct plus_minus_pg".split()
_WINDOW_PREFIXES = {"season": "", "roll15": "roll15_", "roll40": "roll40_"}


def _add_pay_columns_sql(source_sql: str) -> str:
    return f"""
    SELECT r.*, salary, salary / nullif(salary_cap, 0) AS cap_pct, cap_pct - trend_cap_pct AS delta_from_trend
    FROM ({source_sql}) r LEFT JOIN ({LOAD_CONTRACTS}) USING (bref_id, season) LEFT JOIN salary_caps USING (season)"""


def _predictions_sql(run_sql: str) -> str:
    return f"""
    SELECT nba_id, bref_id, season, game_number, snapshot_date, predicted_bpm, trend_cap_pct, salary, cap_pct,
        delta_from_trend, model_version::varchar AS model_version
    FROM ({_add_pay_columns_sql(interpolate_trend_sql(project_bpm_sql(_SCORING_INPUT, run_sql), "predicted_bpm", _CHAMPION_KNOTS))})"""


def _display_stats_sql(prefix: str) -> str:
    struct_fields = ", ".join(f"{name}: {prefix}{name}" for name in _DISPLAY_STATS)
    return f"{{games: {prefix + 'games' if prefix else 'games_seen'}, {struct_fields}}}"


PREDICTIONS = _predictions_sql(CHAMPION_RUN)

PROJECT_BPM = f"""
    SELECT nba_id, season, game_number, snapshot_date, predicted_bpm, model_version::varchar AS model_version
    FROM ({project_bpm_sql(_SCORING_INPUT)})"""

SCORE_PENDING = f"""
    FROM ({_predictions_sql(f"{PROJECTOR_RUNS} ORDER BY model_version LIMIT 1")}) WHERE snapshot_date < DATE '2026-02-01'
    UNION ALL
    FROM ({PREDICTIONS}) WHERE snapshot_date >= DATE '2026-02-01'"""

SORTED_GAPS = f"""
    SELECT season, list(delta_from_trend ORDER BY delta_from_trend) AS gaps
    FROM ({PREDICTIONS}) WHERE delta_from_trend IS NOT NULL GROUP BY season"""

APPLY_TREND = interpolate_trend_sql(_SEASON_BPM, "bpm", _CHAMPION_KNOTS)

VALUE_VS_TREND = f"""
    SELECT * REPLACE (if(abs(delta_from_trend) < 1e-9, 0, delta_from_trend) AS delta_from_trend)
    FROM ({_add_pay_columns_sql(interpolate_trend_sql(_SEASON_BPM, "bpm", FITTED_KNOTS))})"""

LEADERBOARD = f"""
    SELECT season, nba_id, bref_id, first_name || ' ' || last_name AS name, game_number AS games_played,
        snapshot_date, predicted_bpm, salary, cap_pct, trend_cap_pct, delta_from_trend,
        row_number() OVER (PARTITION BY season ORDER BY predicted_bpm DESC, nba_id) AS board_rank
    FROM (FROM ({PREDICTIONS}) QUALIFY game_number = max(game_number) OVER (PARTITION BY nba_id, season))
    JOIN ({LOAD_PLAYERS}) USING (nba_id)
    WHERE game_number >= 20 AND salary IS NOT NULL"""

_LEADERBOARD_FEATURES = f"""
    SELECT b.*, f.* EXCLUDE (nba_id, season, bref_id, snapshot_date) FROM ({LEADERBOARD}) b
    JOIN ({ALL_FEATURES}) f ON f.nba_id = b.nba_id AND f.season = b.season AND game_number = games_played"""

HISTORY_SERIES = f"""
    SELECT season, nba_id, game_number, snapshot_date, predicted_bpm, delta_from_trend
    FROM ({PREDICTIONS}) SEMI JOIN ({LEADERBOARD}) USING (nba_id, season)"""

SEARCH_LEADERBOARD = f"""
    SELECT season, nba_id, name, roll15_blk_pg AS sort_value,
        row_number() OVER (PARTITION BY season ORDER BY sort_value DESC NULLS LAST, board_rank) AS position_desc,
        row_number() OVER (PARTITION BY season ORDER BY sort_value NULLS LAST, board_rank) AS position_asc
    FROM ({_LEADERBOARD_FEATURES}) WHERE contains(lower(name), 'ar')"""

NEST_WINDOW_STATS = f"""
    SELECT season, nba_id, name,
        {{{", ".join(f"{name}: {_display_stats_sql(prefix)}" for name, prefix in _WINDOW_PREFIXES.items())}}} AS stats
    FROM ({_LEADERBOARD_FEATURES})"""

EXPORT_SNAPSHOT = f"""
    SELECT season, nba_id, unnest({list(_WINDOW_PREFIXES)}) AS stat_window, name, predicted_bpm, delta_from_trend,
        unnest([{", ".join(map(_display_stats_sql, _WINDOW_PREFIXES.values()))}], recursive := true)
    FROM ({_LEADERBOARD_FEATURES})"""

_CHART_POINTS = interpolate_trend_sql(
    "SELECT range / 10 AS bpm FROM range(-150, 151)", "bpm", _CHAMPION_KNOTS
)

PUBLISH_SITE = f"""
    SELECT season, 'players.json' AS file_name, 'players' AS array_name, board_rank AS element_no,
        'bpm-projector' AS model_name, nba_id, bref_id, name, games_played, NULL::int AS game_number, snapshot_date,
        predicted_bpm, salary, cap_pct, trend_cap_pct, delta_from_trend, NULL::double AS bpm
    FROM ({LEADERBOARD})
    UNION ALL BY NAME
    SELECT * EXCLUDE (nba_id), 'history.json' AS file_name, nba_id::varchar AS array_name,
        row_number() OVER (PARTITION BY season, nba_id ORDER BY game_number) AS element_no,
        'bpm-projector' AS model_name
    FROM ({HISTORY_SERIES})
    UNION ALL BY NAME
    SELECT *, 'trend_curve.json' AS file_name, 'points' AS array_name, 'bpm-to-cap-trend' AS model_name,
        row_number() OVER (PARTITION BY season ORDER BY bpm) AS element_no
    FROM (SELECT DISTINCT season FROM ({PREDICTIONS})), ({_CHART_POINTS})"""

VALUE_EXTREMES = f"""
    SELECT season, if(delta_from_trend > 0, 'above', 'below') AS side,
        (row_number() OVER (PARTITION BY season, side ORDER BY abs(delta_from_trend) DESC, nba_id))::int AS gap_rank,
        nba_id, name, predicted_bpm, salary, cap_pct, trend_cap_pct, delta_from_trend
    FROM ({LEADERBOARD}) WHERE delta_from_trend != 0 QUALIFY gap_rank <= 10"""

VALUATION_COVERAGE = f"""
    WITH seasons AS (
        SELECT season, games >= 20 AS regular, salary IS NOT NULL AS paid,
            nba_id IN (SELECT nba_id FROM ({LOAD_PLAYERS})) AS listed
        FROM (SELECT nba_id, season, count(*) AS games FROM ({LOAD_GAMELOGS}) GROUP BY ALL)
        JOIN player_ids USING (nba_id) LEFT JOIN ({LOAD_CONTRACTS}) USING (bref_id, season))
    SELECT season, count(*) AS players, count(*) FILTER (NOT regular) AS too_few_games,
        count(*) FILTER (regular AND NOT paid) AS no_contract,
        count(*) FILTER (regular AND paid AND NOT listed) AS not_listed,
        count(*) FILTER (regular AND paid AND listed) AS on_board,
        season IN (SELECT season FROM salary_caps WHERE salary_cap != 0) AS has_cap
    FROM seasons GROUP BY season"""

SEASON_VALUE_POINTS = f"""
    SELECT season, count(*) AS rotation_players, sum(greatest(bpm + 2, 0)) AS league_value_points,
        league_value_points / 30 AS team_value_points
    FROM (
        FROM ({LOAD_SEASON_STATS}) WHERE games_played >= 20 AND bpm IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY season ORDER BY bpm DESC) <= 300)
    GROUP BY season"""

REPLACEMENT_VALUE = f"""
    SELECT *, greatest(predicted_bpm + 2, 0) / nullif(team_value_points, 0) AS fair_cap_pct,
        cap_pct - fair_cap_pct AS delta_from_fair
    FROM (
        SELECT season, nba_id, predicted_bpm, cap_pct,
            (SELECT avg(team_value_points) FROM ({SEASON_VALUE_POINTS})) AS team_value_points
        FROM ({LEADERBOARD}))"""
