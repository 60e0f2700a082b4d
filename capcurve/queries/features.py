"""Queries for point-in-time statistics, feature tables and their data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    date_format,
    lit,
    try_divide,
)

from capcurve.functions.parsing import finite_or_null
from capcurve.league import ROLLING_WINDOW_SIZES
from capcurve.operators import checks, features
from capcurve.operators.features import (
    FEATURE_KEY,
    INPUT_COLUMNS,
    ORDER_COLUMNS,
    PLAYER_SEASON_KEY,
    SNAPSHOT_KEY,
)
from capcurve.operators.gamelogs import GAME_KEY
from capcurve.operators.keys import first_per_key
from capcurve.operators.ordered import Ordering, frame_prefix, with_running_totals
from capcurve.operators.rosters import normalize_ratings
from capcurve.plans import feature_tables, late_games
from capcurve.plans.warehouse import RawLeague, Warehouse
from capcurve.queries.context import (
    FEATURE_COLUMNS,
    SNAPSHOT_COLUMNS,
    is_in_first_load,
    materialize_games,
)
from capcurve.session import run_concurrently, apply_session_defaults
from capcurve.sources.raw import SCHEMAS
from capcurve.sources.scratch import create_scratch_folder

_SAMPLED = (
    "snapshot_date",
    "pts_pg",
    "ts_pct",
    "roll15_pts_pg",
    "roll40_pts_per_36",
    "prior_bpm",
)


def number_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number games chronologically within each player-season."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    return features.with_game_number(materialize_games(league, columns=ORDER_COLUMNS))


def season_to_date_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20 season-to-date statistics for each player after every game."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    return _compute_game_statistics(league, [None])


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20 statistics over rolling 15- and 40-game windows for each player after every game."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    return _compute_game_statistics(league, ROLLING_WINDOW_SIZES)


def rolling_event_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative and rolling means over an event log, per user and calendar month.

    Events with a null user or timestamp are dropped, and the rest are deduplicated by ``event_id``.
    """
    apply_session_defaults(spark)
    events = (
        spark.read.schema(SCHEMAS["events"])
        .parquet(f"{data_dir}/events.parquet")
        .dropna(subset=["user_id", "ts"])
    )
    cleaned = events.select(
        "event_id", "user_id", "ts", finite_or_null(col("value")).alias("value")
    )
    deduplicated = first_per_key(
        cleaned, ["event_id"], ["ts", "user_id", asc_nulls_last("value")]
    )
    events_with_period = deduplicated.withColumn(
        "period", date_format("ts", "yyyy-MM")
    ).checkpoint()

    ordering = Ordering(group=("user_id", "period"), by=("ts", "event_id"))
    prefixes = [frame_prefix(size) for size in ROLLING_WINDOW_SIZES]
    return with_running_totals(
        events_with_period, ordering, ["value"], ROLLING_WINDOW_SIZES
    ).select(
        "event_id",
        "user_id",
        "period",
        col("rows").cast("int").alias("event_number"),
        *(
            col(f"{prefix}rows").cast("int").alias(f"{prefix}events")
            for prefix in prefixes
        ),
        *(
            try_divide(f"{p}sum_value", f"{p}n_value").alias(f"{p}value_mean")
            for p in ["", *prefixes]
        ),
    )


def prior_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player-season that has games, with ratings from the immediately preceding season."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    return features.with_prior_season_ratings(
        league.games().select(PLAYER_SEASON_KEY).distinct(), league.ids, league.ratings
    )


def milestone_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date each player reached each milestone game, whether or not it has a label."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    milestones = features.compute_milestone_statistics(league.games())
    return milestones.select(*SNAPSHOT_KEY, "snapshot_date")


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return milestones whose season has a reliable final rating, using that rating as the label."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    snapshots = features.build_training_snapshots(
        league.games(), league.ids, league.ratings
    )
    return snapshots.select(
        "nba_id", "bref_id", "season", "milestone_n", *features.LABEL_COLUMNS
    )


def training_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the training table: statistics at seven milestones, prior-season ratings and labels."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    feature_tables.rebuild_training_table(warehouse, league, materialize_games(league))
    return warehouse["feature_snapshots"].read().select(*SNAPSHOT_COLUMNS)


def latest_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest training snapshot for each player-season."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    snapshots = features.build_training_snapshots(
        league.games(), league.ids, league.ratings
    )
    return features.get_latest_per_player_season(snapshots, "milestone_n").select(
        *SNAPSHOT_COLUMNS
    )


def inference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the inference feature table, with one row per player and game."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    feature_tables.extend_features(warehouse, league, materialize_games(league))
    return warehouse["inference_features"].read().select(*FEATURE_COLUMNS)


def pending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows pending for the next run: game numbers missing from a table built from the first load."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    early_games, games = _materialize_early_and_all_games(league, columns=ORDER_COLUMNS)
    return features.with_game_number(games).join(
        features.with_game_number(early_games), FEATURE_KEY, "left_anti"
    )


def append_inference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table after two append-only runs: on the first load, then on all records.

    Validation is disabled because it would reject the first-run rows that late-arriving games leave stale.
    """
    league = RawLeague(apply_session_defaults(spark), data_dir)
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    for run_no, games in enumerate(_materialize_early_and_all_games(league), start=1):
        feature_tables.extend_features(
            warehouse.for_run(str(run_no)), league, games, validate=False
        )
    stored_features = warehouse["inference_features"].read(audit=True)
    return stored_features.select(
        *FEATURE_KEY, col("written_by").cast("int").alias("run_no"), *_SAMPLED
    )


def repair_late_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from the first load, merge the remaining games, and return the rows they insert or update."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    warehouse["gamelogs"].insert_absent(
        league.games(league.raw["raw_gamelogs"].filter(is_in_first_load()))
    )
    early_games = warehouse.games
    feature_tables.extend_features(warehouse, league, early_games, validate=False)
    existing_keys = (
        warehouse["inference_features"]
        .read()
        .select(*FEATURE_KEY, lit("update").alias("action"))
    )

    repair_warehouse = warehouse.for_run("repair")
    late_games.absorb_games(repair_warehouse, league, league.games())
    new_games = warehouse.games.join(early_games, GAME_KEY, "left_anti")
    earliest_new_games = (
        new_games.groupBy(PLAYER_SEASON_KEY)
        .agg(late_games.earliest_game())
        .checkpoint()
    )
    return (
        repair_warehouse["inference_features"]
        .written_by_run()
        .join(earliest_new_games, PLAYER_SEASON_KEY)
        .filter(late_games.from_then_on())
        .join(existing_keys, FEATURE_KEY, "left")
        .select(
            *FEATURE_KEY, coalesce("action", lit("insert")).alias("action"), *_SAMPLED
        )
    )


def validate_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training checks on a deliberately flawed table: first-load games labelled with unfiltered ratings."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    labels = features.build_season_labels(
        normalize_ratings(league.raw["raw_season_stats"]), league.ids
    )
    milestones = features.compute_milestone_statistics(
        league.games(league.raw["raw_gamelogs"].filter(is_in_first_load()))
    )
    candidates = labels.join(
        milestones.select(*SNAPSHOT_KEY, *checks.CHECKED_COLUMNS).checkpoint(),
        PLAYER_SEASON_KEY,
    )
    return checks.check_training_snapshots(
        candidates, materialize_games(league, columns=ORDER_COLUMNS)
    )


def validate_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature checks per season on a stale table built from the first load only."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    early_games, games = _materialize_early_and_all_games(league)
    return checks.check_features(features.compute_game_statistics(early_games), games)


def _compute_game_statistics(
    league: RawLeague, window_sizes: Sequence[int | None]
) -> DataFrame:
    columns = [
        name for size in window_sizes for name in features.frame_statistic_names(size)
    ]
    return features.compute_game_statistics(materialize_games(league)).select(
        *FEATURE_KEY, *columns
    )


def _materialize_early_and_all_games(
    league: RawLeague, columns: Sequence[str] = INPUT_COLUMNS
) -> list[DataFrame]:
    return run_concurrently(
        league.spark,
        lambda: materialize_games(
            league, league.raw["raw_gamelogs"].filter(is_in_first_load()), columns
        ),
        lambda: materialize_games(league, None, columns),
    )
