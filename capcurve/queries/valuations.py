"""Queries for BPM projections, salary comparisons against the trend, and site views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from capcurve.league import PROJECTOR_MODEL
from capcurve.models.registry import load_projector
from capcurve.models.trend import TrendCurve
from capcurve.operators import audits, features, valuation
from capcurve.operators import board as boards
from capcurve.operators.features import PLAYER_SEASON_KEY
from capcurve.operators.ordered import GroupSizes
from capcurve.plans import export, feature_tables, scoring
from capcurve.plans.site import read_elements
from capcurve.plans.warehouse import RawLeague, Warehouse
from capcurve.queries.context import FIRST_LOAD_DATE, materialize_games
from capcurve.session import apply_session_defaults
from capcurve.sources.files import Location
from capcurve.sources.scratch import create_scratch_folder, materialize

# Smaller gaps are floating-point error, which occurs when a single player determines the fit at that BPM.
_GAP_TOLERANCE = 1e-9


def project_bpm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each player's full-season BPM after every game using the champion projector."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    return valuation.project_games(
        _build_inference_features(league), league.projector
    ).drop("bref_id")


def score_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score games before ``FIRST_LOAD_DATE`` with the oldest projector, then unscored games with the champion."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    feature_tables.extend_features(
        warehouse, league, materialize_games(league), validate=False
    )
    inference_features = warehouse["inference_features"].read()
    runs = league.raw["model_runs"].filter(col("model_name") == PROJECTOR_MODEL)
    oldest_projector = load_projector(spark, runs.orderBy("model_version").first())
    scoring.score_pending(
        warehouse,
        league,
        inference_features.filter(col("snapshot_date") < FIRST_LOAD_DATE),
        oldest_projector,
    )
    scoring.score_pending(warehouse, league, inference_features)
    return warehouse["predictions"].read()


def gap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-season percentiles of ``delta_from_trend`` over all scored games."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    return valuation.compute_gap_percentiles(
        scoring.value_features(_build_inference_features(league), league)
    )


def apply_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the champion salary trend at each player-season's actual BPM."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    return league.curve.apply(league.ratings.select("bref_id", "season", "bpm"))


def value_vs_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player-season's cap share with a newly fitted trend evaluated at its actual BPM."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    curve = TrendCurve.fit(
        valuation.build_calibration_set(league.ratings, league.contracts, league.caps)
    )
    season_bpm = league.ratings.select("bref_id", "season", "bpm")
    valuations = valuation.add_pay_columns(
        curve.apply(season_bpm), league.contracts, league.caps
    )
    gap = col("delta_from_trend")
    return valuations.withColumn(
        "delta_from_trend", when(F.abs(gap) < _GAP_TOLERANCE, 0.0).otherwise(gap)
    )


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's salaried players who meet the minimum game count by their latest projected BPM."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    return boards.with_board_rank(_build_leaderboard(league).drop("stats").checkpoint())


def history_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each leaderboard player's per-game projections and salary gaps as JSON, then read them back."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    site = warehouse.site
    predictions = materialize(
        scoring.value_features(_build_inference_features(league), league), "predictions"
    )
    history = boards.build_player_history(
        predictions, boards.build_board_rows(predictions, league.players).checkpoint()
    )
    export.publish_pages(site, export.history_pages(history))
    return export.read_history(site)


def nest_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leaderboard player's display statistics, nested by window for the site."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    return _build_leaderboard(league).select("season", "nba_id", "name", "stats")


def search_leaderboard(
    spark: SparkSession,
    data_dir: str,
    search_text: str = "AR",
    sort_field: str = "blk_pg",
    window: str = "roll15",
) -> DataFrame:
    """Filter the leaderboard by name substring and add ascending and descending ranks by ``sort_field``."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    board = _build_leaderboard(league)
    return boards.search_board(board, search_text, sort_field=sort_field, window=window)


def value_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most overpaid and ten most underpaid players per season, relative to the trend."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    return boards.find_value_extremes(_build_leaderboard(league))


def valuation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per season why players with games are excluded from the leaderboard and whether a salary cap exists."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    return audits.audit_board_coverage(
        league.games(), league.ids, league.players, league.contracts, league.caps
    )


def season_value_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's BPM above replacement level as a league total and a per-team average."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    return valuation.compute_season_value_points(league.ratings)


def replacement_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each leaderboard player's fair cap share from projected BPM above replacement level."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    board = _build_leaderboard(league)
    return valuation.add_fair_cap_pct(
        board, valuation.compute_season_value_points(league.ratings)
    )


def export_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the site's three JSON documents and read back one row per player and statistics window."""
    site = _export_site(RawLeague(apply_session_defaults(spark), data_dir))
    return boards.explode_window_statistics(
        export.read_players(site), "name", "predicted_bpm", "delta_from_trend"
    )


def publish_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each season's three JSON files as one generation and read back every array element."""
    return read_elements(
        _export_site(RawLeague(apply_session_defaults(spark), data_dir))
    )


def _export_site(league: RawLeague) -> Location:
    """Export every season's documents to a new site folder and return its location."""
    site = Warehouse(create_scratch_folder(league.spark, "warehouse")).site
    games = materialize_games(league)
    game_counts = games.groupBy(PLAYER_SEASON_KEY).count().checkpoint()
    inference_features = features.inference_features(
        games, league.ids, league.ratings, game_counts, GroupSizes.of(game_counts)
    )

    # Score every game once. Only the last row of each player-season needs the wide display statistics.
    stats = when(col("game_number") == col("count"), boards.window_statistics_struct())
    predictions = materialize(
        scoring.value_features(inference_features.withColumn("stats", stats), league),
        "predictions",
    )
    board = boards.build_board_rows(
        predictions.filter(col("stats").isNotNull()), league.players
    )
    export.write_site(site, board, predictions, league.curve)
    return site


def _build_inference_features(league: RawLeague) -> DataFrame:
    return features.inference_features(
        materialize_games(league), league.ids, league.ratings
    )


def _build_leaderboard(league: RawLeague) -> DataFrame:
    """Build the leaderboard with its display ``stats``, scoring only each player-season's latest game."""
    latest_features = features.build_latest_features(
        materialize_games(league), league.ids, league.ratings
    )
    predictions = scoring.value_features(
        latest_features.withColumn("stats", boards.window_statistics_struct()), league
    )
    return boards.build_board_rows(predictions, league.players)
