"""DuckDB SQL equivalents of the ``jobs`` queries. Incremental and streaming results must match a full rebuild."""

from capcurve.queries import loading_sql
from capcurve.queries.features_sql import INFERENCE_FEATURES, snapshots
from capcurve.queries.identities_sql import LOAD_CROSSWALK
from capcurve.queries.loading_sql import LOAD_GAMELOGS, LOAD_SEASON_STATS, SCAN_RAW_JSON
from capcurve.queries.valuations_sql import LEADERBOARD, PREDICTIONS

_SUMMARY = """
    SELECT table_name, season, count(*) AS row_count, count(DISTINCT player) AS players, sum(amount) AS total
    FROM stored GROUP BY ALL"""
_FACTS = f"""
    SELECT 'contracts' AS table_name, season, bref_id AS player, salary::double AS amount FROM paid
    UNION ALL SELECT 'advanced_stats', season, bref_id, games_played FROM rated
    UNION ALL SELECT 'gamelogs', season, nba_id, pts FROM played
    UNION ALL SELECT 'feature_snapshots', season, nba_id, roll15_pts_pg
    FROM ({snapshots("FROM played", "FROM rated", "ids")})"""

INITIAL_LOAD = f"""
    WITH ids AS MATERIALIZED ({LOAD_CROSSWALK}),
    played AS ({loading_sql.games(ids="ids")}),
    rated AS ({loading_sql.ratings("ids")}),
    paid AS ({loading_sql.contracts("ids")}),
    stored AS (
        {_FACTS}
        UNION ALL SELECT 'ids', 'all', nba_id, NULL FROM ids
        UNION ALL SELECT 'players', 'all', nba_id, NULL FROM ({loading_sql.players("ids")}))
    {_SUMMARY}"""

STREAM_RAW_FILES = f"""
    SELECT * EXCLUDE (object_key, record_no) FROM ({SCAN_RAW_JSON}) SEMI JOIN player_ids USING (nba_id)
    QUALIFY row_number() OVER (PARTITION BY game_id, nba_id ORDER BY object_key, record_no) = 1"""

# Page parsing and name linkage are not available in SQL, so this query requires two extra views:
# ``scraped`` (ratings from the stats pages) and ``paid`` (contracts, including linked salaries).
BACKFILL_SUMMARY = f"""
    WITH ids AS (FROM player_ids),
    played AS (
        FROM ({LOAD_GAMELOGS})
        UNION ALL FROM ({STREAM_RAW_FILES}) ANTI JOIN ({LOAD_GAMELOGS}) USING (game_id, nba_id)),
    rated AS (
        FROM ({LOAD_SEASON_STATS})
        UNION ALL
        SELECT bref_id, season, games_played, ws, ws_per_48, vorp, bpm
        FROM scraped SEMI JOIN ids USING (bref_id) ANTI JOIN ({LOAD_SEASON_STATS}) USING (bref_id, season)
        QUALIFY row_number() OVER (PARTITION BY bref_id, season ORDER BY page_id, row_no) = 1),
    stored AS ({_FACTS})
    {_SUMMARY}"""

BACKFILL_PREDICTIONS = PREDICTIONS

# Requires a ``paid`` view containing the contracts from both sources.
NEWLY_PAID_PREDICTIONS = f"""
    SELECT scored.* REPLACE (
        paid.salary AS salary,
        paid.salary / nullif(salary_cap, 0) AS cap_pct,
        paid.salary / nullif(salary_cap, 0) - trend_cap_pct AS delta_from_trend)
    FROM ({PREDICTIONS}) scored JOIN paid USING (bref_id, season) LEFT JOIN salary_caps USING (season)
    WHERE scored.salary IS NULL"""

DAILY_REFRESH = f"""
    SELECT *, snapshot_date = DATE '2026-03-14' AS is_new FROM ({PREDICTIONS})
    WHERE season = '2025-26' AND snapshot_date <= DATE '2026-03-14'"""

DAILY_CATCH_UP = f"""
    SELECT run_date, count(*) FILTER (snapshot_date = run_date - 1) AS games_added,
        games_added AS features_added, games_added AS predictions_added, count(nba_id) AS predictions_total,
        avg(predicted_bpm) FILTER (snapshot_date = run_date - 1) AS mean_predicted_bpm, games_added > 0 AS exported
    FROM (SELECT DATE '2026-04-02' + days::int AS run_date FROM range(3) missed(days))
    LEFT JOIN (FROM ({PREDICTIONS}) WHERE season = '2025-26') ON snapshot_date < run_date
    GROUP BY run_date"""

STREAM_LOAD_GAMELOGS = LOAD_GAMELOGS
STREAM_FEATURES = INFERENCE_FEATURES
STREAM_PREDICTIONS = PREDICTIONS
STREAM_LEADERBOARD = f"SELECT * EXCLUDE (board_rank) FROM ({LEADERBOARD})"
