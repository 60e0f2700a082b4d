"""DuckDB SQL equivalents of the ``modelling`` queries that do not depend on trained tree models."""

from capcurve.queries.features_sql import MODEL_INPUTS, snapshots
from capcurve.queries.loading_sql import (
    LOAD_CONTRACTS,
    LOAD_SEASON_STATS,
    season_label_sql,
)

PROJECTOR_RUNS = "FROM model_runs WHERE model_name = 'bpm-projector'"
CHAMPION_RUN = f"{PROJECTOR_RUNS} AND NOT isnan(test_rmse) ORDER BY test_rmse, model_version LIMIT 1"


def project_bpm_sql(source_sql: str, runs_sql: str = CHAMPION_RUN) -> str:
    """Build SQL that scores the feature rows in ``source_sql`` with each linear model in ``runs_sql``."""
    feature_exprs = ", ".join(f"{name}::double" for name in MODEL_INPUTS)
    term_expr = "if(isfinite(w.weight) AND isfinite(inputs[w.place]), w.weight * inputs[w.place], 0)"
    return f"""
    SELECT * EXCLUDE (inputs, terms, base),
        base + coalesce(list_sum(list_transform(terms, lambda w: {term_expr})), 0) AS predicted_bpm
    FROM (SELECT *, [{feature_exprs}] AS inputs FROM ({source_sql})), (
        SELECT run_id, model_version, if(isfinite(intercept), intercept, 0) AS base,
            list_transform(weights, lambda w: {{place: list_position({MODEL_INPUTS}, w.feature), weight: w.weight}})
                AS terms
        FROM ({runs_sql}))"""


def interpolate_trend_sql(source_sql: str, bpm_col: str, knots_sql: str) -> str:
    """Build SQL that adds ``trend_cap_pct``, interpolated at ``bpm_col`` from knots with columns ``x`` and ``y``."""
    return f"""
    WITH points AS MATERIALIZED ({knots_sql}),
    pieces AS (
        SELECT x, y, coalesce((lead(y) OVER rising - y) / (lead(x) OVER rising - x), 0) AS slope
        FROM points WINDOW rising AS (ORDER BY x))
    SELECT r.* EXCLUDE (clamped), if(r.{bpm_col} IS NULL, NULL, y + slope * (clamped - x)) AS trend_cap_pct
    FROM (SELECT *, greatest({bpm_col}, (SELECT min(x) FROM points)) AS clamped FROM ({source_sql})) r
    ASOF LEFT JOIN pieces ON clamped >= x"""


_SNAPSHOTS_WITH_SPLIT = f"""
    SELECT *, CASE
        WHEN season = '2025-26' THEN 'test'
        WHEN season = '2024-25' THEN 'validation'
        WHEN season IN (SELECT {season_label_sql("y")} FROM range(1999, 2024) years(y)) THEN 'train'
        ELSE 'excluded' END AS split
    FROM ({snapshots()})"""
_TEST_SNAPSHOTS = f"FROM ({_SNAPSHOTS_WITH_SPLIT}) WHERE split = 'test'"
_ERROR_EXPRS = """
    sqrt(avg((label_bpm - predicted_bpm) ** 2)) AS rmse, avg(abs(label_bpm - predicted_bpm)) AS mae"""
_METRIC_EXPRS = f"""
    count(*) AS row_count, {_ERROR_EXPRS},
    CASE WHEN count(*) < 2 THEN NULL
        WHEN count(DISTINCT label_bpm) = 1 THEN bool_and(label_bpm = predicted_bpm)::double
        ELSE 1 - sum((label_bpm - predicted_bpm) ** 2) / regr_sxx(label_bpm, label_bpm) END AS r2"""

CHRONOLOGICAL_SPLIT = f"SELECT nba_id, season, milestone_n, split, label_bpm FROM ({_SNAPSHOTS_WITH_SPLIT})"

FEATURE_MATRIX = f"""
    SELECT split, feature, list_position({MODEL_INPUTS}, feature) AS feature_no,
        count(*) AS row_count, count(*) - count(amount) AS missing,
        min(amount) AS min_value, max(amount) AS max_value, avg(abs(amount)) AS mean_abs_value
    FROM (
        SELECT split, unnest({MODEL_INPUTS}) AS feature, unnest([{", ".join(MODEL_INPUTS)}]) AS amount
        FROM ({_SNAPSHOTS_WITH_SPLIT}) WHERE split != 'excluded')
    GROUP BY ALL"""

REGRESSION_METRICS = f"""
    SELECT split, {_METRIC_EXPRS} FROM ({project_bpm_sql(_SNAPSHOTS_WITH_SPLIT)}) WHERE split IN ('validation', 'test') GROUP BY split"""

METRICS_BY_MILESTONE = f"SELECT milestone_n, {_METRIC_EXPRS} FROM ({project_bpm_sql(_TEST_SNAPSHOTS)}) GROUP BY milestone_n"

METRICS_BY_BUCKET = f"""
    SELECT bucketed_on,
        ['<-2', '-2 to 0', '0 to 2', '2 to 4', '4 to 6', '6+'][floor(least(greatest(bpm, -4), 6) / 2)::int + 3]
            AS bpm_bucket,
        count(*) AS row_count, avg(label_bpm) AS actual_bpm_mean, avg(predicted_bpm) AS predicted_bpm_mean,
        avg(label_bpm - predicted_bpm) AS mean_error, {_ERROR_EXPRS}
    FROM (
        SELECT *, unnest(['actual', 'predicted']) AS bucketed_on, unnest([label_bpm, predicted_bpm]) AS bpm
        FROM ({project_bpm_sql(_TEST_SNAPSHOTS)}))
    GROUP BY ALL"""

RANKED_RESIDUALS = f"""
    SELECT nba_id, bref_id, season, milestone_n, snapshot_date, label_bpm, predicted_bpm,
        label_bpm - predicted_bpm AS residual, abs(residual) AS absolute_error,
        row_number() OVER (ORDER BY absolute_error DESC, nba_id, milestone_n) AS error_rank
    FROM ({project_bpm_sql(_TEST_SNAPSHOTS)})"""

COMPARE_ON_HOLDOUT = f"""
    SELECT *, rmse < min(rmse) FILTER (is_champion) OVER () AS beats_champion
    FROM (
        SELECT run_id, model_version, {_METRIC_EXPRS}, run_id = (SELECT run_id FROM ({CHAMPION_RUN})) AS is_champion
        FROM ({project_bpm_sql(_TEST_SNAPSHOTS, PROJECTOR_RUNS)}) GROUP BY run_id, model_version)"""

SELECT_CHAMPION = """
    WITH runs AS (
        SELECT *, model_name = 'bpm-to-cap-trend' AS is_trend,
            if(is_trend, training_rows, nullif(test_rmse, 'nan'::double)) AS new_metric
        FROM model_runs WHERE model_name IN ('bpm-projector', 'bpm-to-cap-trend')),
    judged AS (
        SELECT *, CASE
            WHEN new_metric IS NULL THEN 'missing metric'
            WHEN is_trend THEN 'annual calibration refresh'
            WHEN champion_metric IS NULL THEN 'no existing champion'
            WHEN new_metric < champion_metric THEN 'test_rmse improved'
            ELSE 'test_rmse did not improve' END AS reason,
            reason NOT IN ('missing metric', 'test_rmse did not improve') AS promoted
        FROM (
            SELECT *, (
                SELECT min(new_metric) FROM runs e
                WHERE NOT e.is_trend AND NOT r.is_trend AND e.model_version < r.model_version) AS champion_metric
            FROM runs r))
    SELECT run_id, model_name, model_version, promoted, reason, new_metric, champion_metric,
        promoted AND model_version = max(model_version) OVER (PARTITION BY model_name, promoted) AS is_champion
    FROM judged"""

CALIBRATION_SET = f"""
    SELECT bref_id, season, games_played, bpm, salary, source, salary_cap, salary / salary_cap AS cap_pct
    FROM ({LOAD_SEASON_STATS}) JOIN ({LOAD_CONTRACTS}) USING (bref_id, season) JOIN salary_caps USING (season)
    WHERE salary_cap != 0 AND games_played >= 20 AND bpm IS NOT NULL"""

# Covers only the contract feed. To include linked salaries, substitute their table for ``LOAD_CONTRACTS``.
CALIBRATION_SUMMARY = f"""
    SELECT count(*) AS training_rows, count(DISTINCT bref_id) AS unique_players,
        string_agg(DISTINCT season, ',' ORDER BY season) AS seasons,
        string_agg(DISTINCT source, ',' ORDER BY source) AS sources
    FROM ({CALIBRATION_SET})"""

# Max-min formula for isotonic regression: the fit at point i is the maximum over start <= i
# of the minimum over end >= i of the weighted mean of [start, end].
FIT_TREND = f"""
    WITH pooled AS MATERIALIZED (
        SELECT bpm + 0 AS bpm, count(*) AS row_count, avg(cap_pct) AS mean_cap_pct
        FROM ({CALIBRATION_SET}) GROUP BY 1),
    runs AS (
        SELECT a.bpm AS opening, b.bpm,
            sum(b.row_count * b.mean_cap_pct) OVER run / sum(b.row_count) OVER run AS mean
        FROM pooled a JOIN pooled b ON a.bpm <= b.bpm WINDOW run AS (PARTITION BY a.bpm ORDER BY b.bpm))
    SELECT bpm, row_count, mean_cap_pct, max(lowest) AS trend_cap_pct
    FROM pooled
    JOIN (SELECT bpm, min(mean) OVER (PARTITION BY opening ORDER BY bpm DESC) AS lowest FROM runs) USING (bpm)
    GROUP BY ALL"""
FITTED_KNOTS = f"SELECT bpm AS x, trend_cap_pct AS y FROM ({FIT_TREND})"

_BPM_GRID = "SELECT tenths::int AS bpm_tenths, tenths / 10 AS bpm FROM range(-150, 151) grid(tenths)"
TREND_CURVE = f"FROM ({interpolate_trend_sql(_BPM_GRID, 'bpm', FITTED_KNOTS)}) WHERE trend_cap_pct IS NOT NULL"
