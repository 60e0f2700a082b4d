"""Training and evaluation queries for the BPM projector and the salary trend model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from capcurve.league import PROJECTOR_MODEL
from capcurve.models import dataset
from capcurve.models.dataset import SeasonSplit
from capcurve.models.projector import (
    LEARNING_CURVE_SCHEMA,
    IMPORTANCE_SCHEMA,
    BoostingSettings,
)
from capcurve.models.registry import load_all_projectors
from capcurve.models.trend import CHART_RANGE, TrendCurve, aggregate_by_bpm
from capcurve.operators import features, metrics, valuation
from capcurve.operators.features import FEATURE_KEY, SNAPSHOT_KEY
from capcurve.plans import feature_tables, scoring, training
from capcurve.plans.warehouse import RawLeague, Warehouse
from capcurve.queries.context import AS_OF, materialize_games
from capcurve.queries.identities import load_all_contracts
from capcurve.session import apply_session_defaults
from capcurve.sources.csv import read_csv
from capcurve.sources.files import Location
from capcurve.sources.scratch import create_scratch_folder, materialize

_SPLIT = SeasonSplit.as_of(AS_OF)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each training snapshot as train, validation, test or excluded based on its season."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    return _SPLIT.tag(_build_training_snapshots(league)).select(
        *SNAPSHOT_KEY, "split", "label_bpm"
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the projector's 65 ordered features for each split and return their summary statistics."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    snapshots = _build_training_snapshots(league)
    return dataset.profile_feature_matrix(
        training.export_matrix(snapshots, _SPLIT, warehouse.reports)
    )


def train_projector(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Train and register a projector, then return the saved model's holdout predictions."""
    predictions = spark.read.parquet(
        (_run_projector_training(spark, data_dir, settings) / "holdouts").path
    )
    return predictions.select(*SNAPSHOT_KEY, "split", "label_bpm", "predicted_bpm")


def projector_learning_curve(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Train a projector and return its validation error per boosting iteration to help detect overfitting."""
    return read_csv(
        _run_projector_training(spark, data_dir, settings),
        "learning_curve",
        LEARNING_CURVE_SCHEMA,
    )


def feature_importance(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Train a projector and rank its features by importance."""
    return read_csv(
        _run_projector_training(spark, data_dir, settings),
        "feature_importance",
        IMPORTANCE_SCHEMA,
    )


def score_with_new_models(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Train and register both models, then load them from the registry and score every game."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    games = materialize_games(league)
    registry = warehouse.registry
    snapshots = materialize(
        features.build_training_snapshots(games, league.ids, league.ratings),
        "snapshots",
    )
    projector = registry.projector(
        training.train_projector(warehouse, snapshots, _SPLIT, settings)
    )
    curve = registry.curve(
        training.train_trend(warehouse, _build_calibration_set(league))
    )
    feature_tables.extend_features(warehouse, league, games, validate=False)
    scoring.score_pending(
        warehouse, league, warehouse["inference_features"].read(), projector, curve
    )
    return (
        warehouse["predictions"]
        .read()
        .select(*FEATURE_KEY, "predicted_bpm", *valuation.PAY_COLUMNS)
    )


def select_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the promotion checks over the registered runs and flag each model's champion."""
    apply_session_defaults(spark)
    runs = spark.read.parquet(f"{data_dir}/model_runs.parquet")
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    registry = warehouse.registry
    registry.adopt(runs)
    return registry.promote().select(
        "run_id",
        "model_name",
        "model_version",
        "promoted",
        "reason",
        "new_metric",
        "champion_metric",
        "is_champion",
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion projector's RMSE, MAE and R2 on the validation and test seasons."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    holdout = _SPLIT.tag(
        _build_training_snapshots(league, _SPLIT.validation, _SPLIT.test)
    )
    return metrics.regression_metrics(league.projector.project(holdout), ["split"])


def metrics_by_milestone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion's test-season metrics at each games-played milestone."""
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    return training.report_milestones(
        _score_test_split(spark, data_dir), warehouse.reports
    )


def metrics_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion's test-season bias and error for each BPM bucket."""
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    return training.report_buckets(
        _score_test_split(spark, data_dir), warehouse.reports
    )


def ranked_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion's residual for each test snapshot, ranked by descending absolute error."""
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    return training.report_residuals(
        _score_test_split(spark, data_dir), warehouse.reports
    )


def compare_on_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all registered projectors on the same test season, since their stored metrics are not comparable."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    projectors = load_all_projectors(league.raw["model_runs"])
    return metrics.compare_projectors(
        _build_training_snapshots(league, _SPLIT.test),
        projectors,
        league.projector.version,
    )


def calibration_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player-season's actual BPM and its salary as a share of that season's cap."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    return _build_calibration_set(league)


def calibration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the calibration set's row count, player count, seasons and salary sources."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    contracts = load_all_contracts(warehouse, league)
    return valuation.profile_calibration_set(
        valuation.build_calibration_set(league.ratings, contracts, league.caps)
    )


def train_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the salary trend on both salary sources, register it, and sample the saved curve."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    calibration = valuation.build_calibration_set(
        league.ratings, load_all_contracts(warehouse, league), league.caps
    )
    return warehouse.registry.curve(
        training.train_trend(warehouse, calibration)
    ).sample_fitted_range(spark)


def fit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean cap share and its isotonic regression fit for each distinct BPM."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    bpm_aggregates = aggregate_by_bpm(_build_calibration_set(league)).checkpoint()
    return TrendCurve.fit_pooled(bpm_aggregates).apply(bpm_aggregates)


def trend_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the salary trend and sample it on the chart's BPM grid. Return no rows if there is no data to fit."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    grid = TrendCurve.fit(_build_calibration_set(league)).sample(spark, *CHART_RANGE)
    return grid.dropna().select(col("bpm_tenths").cast("int"), "bpm", "trend_cap_pct")


def _build_training_snapshots(league: RawLeague, *seasons: str) -> DataFrame:
    games = (
        league.games().filter(col("season").isin(*seasons))
        if seasons
        else league.games()
    )
    return features.build_training_snapshots(games, league.ids, league.ratings)


def _run_projector_training(
    spark: SparkSession, data_dir: str, settings: BoostingSettings
) -> Location:
    league = RawLeague(apply_session_defaults(spark), data_dir)
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    """Train and register a projector on all training snapshots, and return the folder of that run."""
    snapshots = _build_training_snapshots(league).checkpoint()
    version = training.train_projector(warehouse, snapshots, _SPLIT, settings)
    return Location(spark, warehouse.registry.run(PROJECTOR_MODEL, version).folder)


def _score_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    league = RawLeague(apply_session_defaults(spark), data_dir)
    return league.projector.project(_build_training_snapshots(league, _SPLIT.test))


def _build_calibration_set(league: RawLeague) -> DataFrame:
    return valuation.build_calibration_set(
        league.ratings, league.contracts, league.caps
    )
