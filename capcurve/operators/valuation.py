"""Compute pay as a share of the salary cap, and its gap from the league trend for a given rating.

The league sets one cap per year, so the salary cap table is always broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    greatest,
    lit,
    percentile_approx,
    row_number,
    sort_array,
    struct,
    try_divide,
)

from capcurve.league import (
    MIN_GAMES,
    REPLACEMENT_LEVEL_BPM,
    ROTATION_SPOTS_PER_TEAM,
    TEAMS,
)
from capcurve.models.projector import Projector
from capcurve.models.trend import TrendCurve
from capcurve.operators.rosters import RATED_SEASON

PAY_COLUMNS = ["trend_cap_pct", "salary", "cap_pct", "delta_from_trend"]


def add_cap_pct(contracts_df: DataFrame, caps_df: DataFrame) -> DataFrame:
    """Add ``salary_cap`` and ``cap_pct`` to contracts. ``cap_pct`` is null if the cap is missing or 0."""
    joined_df = contracts_df.join(caps_df, "season", "left")
    return joined_df.withColumn("cap_pct", try_divide("salary", "salary_cap"))


def is_trusted_rating() -> Column:
    return (col("games_played") >= MIN_GAMES) & col("bpm").isNotNull()


def build_calibration_set(
    ratings_df: DataFrame, contracts_df: DataFrame, caps_df: DataFrame
) -> DataFrame:
    """Join actual BPM to actual pay to build the training set for the league trend."""
    pay_df = add_cap_pct(contracts_df, caps_df).filter(col("cap_pct").isNotNull())
    return (
        ratings_df.filter(is_trusted_rating())
        .join(pay_df, RATED_SEASON)
        .select(
            *RATED_SEASON,
            "games_played",
            "bpm",
            "salary",
            "source",
            "salary_cap",
            "cap_pct",
        )
    )


def profile_calibration_set(calibration_df: DataFrame) -> DataFrame:
    """Summarize a calibration set in one row. Only seasons with a cap appear, so there are few to collect."""
    return calibration_df.agg(
        count("*").alias("training_rows"),
        count_distinct("bref_id").alias("unique_players"),
        array_join(sort_array(collect_set("season")), ",").alias("seasons"),
        array_join(sort_array(collect_set("source")), ",").alias("sources"),
    )


def add_pay_columns(
    trend_df: DataFrame, contracts_df: DataFrame, caps_df: DataFrame
) -> DataFrame:
    """Set ``salary``, ``cap_pct`` and ``delta_from_trend`` on rows that have ``trend_cap_pct``.

    A positive delta means pay is above the trend. Rows without a contract are kept, with all three null.
    """
    pay_df = add_cap_pct(contracts_df, caps_df).select(
        struct(*RATED_SEASON, "salary", "cap_pct").alias("pay")
    )
    join_conditions = [col(name).eqNullSafe(col("pay")[name]) for name in RATED_SEASON]
    pay_exprs = {
        "salary": col("pay.salary"),
        "cap_pct": col("pay.cap_pct"),
        "delta_from_trend": col("pay.cap_pct") - col("trend_cap_pct"),
    }
    return (
        trend_df.join(pay_df, join_conditions, "left")
        .withColumns(pay_exprs)
        .drop("pay")
    )


def project_games(features_df: DataFrame, projector: Projector) -> DataFrame:
    """Project full-season BPM after each game, using the game number as the milestone.

    The nested ``stats`` display column is passed through if present.
    """
    return projector.project(
        features_df.withColumn("milestone_n", col("game_number"))
    ).select(
        "nba_id",
        "bref_id",
        "season",
        "game_number",
        "snapshot_date",
        "predicted_bpm",
        *(["stats"] if "stats" in features_df.columns else []),
        lit(str(projector.version)).alias("model_version"),
    )


def build_predictions(
    features_df: DataFrame,
    projector: Projector,
    curve: TrendCurve,
    contracts_df: DataFrame,
    caps_df: DataFrame,
) -> DataFrame:
    """Build one prediction per feature row, with projected BPM and pay relative to the trend."""
    projected_df = project_games(features_df, projector)
    predictions_df = add_pay_columns(curve.apply(projected_df), contracts_df, caps_df)
    return predictions_df.select(
        *projected_df.drop("model_version").columns, *PAY_COLUMNS, "model_version"
    )


def compute_gap_percentiles(
    predictions_df: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate pay gap percentiles per season, with a relative rank error of at most 1/10,000."""
    approx_percentiles = percentile_approx(
        "delta_from_trend", [p / 100 for p in percentiles], accuracy=10_000
    )
    return (
        predictions_df.filter(col("delta_from_trend").isNotNull())
        .groupBy("season")
        .agg(count("*").alias("row_count"), approx_percentiles.alias("gaps"))
        .select(
            "season",
            "row_count",
            *(col("gaps")[i].alias(f"p{p:02d}") for i, p in enumerate(percentiles)),
        )
    )


def compute_season_value_points(ratings_df: DataFrame) -> DataFrame:
    """Sum BPM above replacement level per season, over the top players who fill the league's rotation spots."""
    return (
        ratings_df.filter(is_trusted_rating())
        .withColumn(
            "spot", row_number().over(Window.partitionBy("season").orderBy(desc("bpm")))
        )
        .filter(col("spot") <= TEAMS * ROTATION_SPOTS_PER_TEAM)
        .groupBy("season")
        .agg(
            count("*").alias("rotation_players"),
            F.sum(_value_above_replacement("bpm")).alias("league_value_points"),
        )
        .withColumn("team_value_points", col("league_value_points") / TEAMS)
    )


def add_fair_cap_pct(board_df: DataFrame, value_points_df: DataFrame) -> DataFrame:
    """Add an alternative pay estimate: the player's share of an average team's value points."""
    avg_team_points = value_points_df.select(avg("team_value_points")).scalar()
    return (
        board_df.select(
            "season",
            "nba_id",
            "predicted_bpm",
            "cap_pct",
            avg_team_points.alias("team_value_points"),
        )
        .withColumn(
            "fair_cap_pct",
            try_divide(_value_above_replacement("predicted_bpm"), "team_value_points"),
        )
        .withColumn("delta_from_fair", col("cap_pct") - col("fair_cap_pct"))
    )


def _value_above_replacement(bpm_col: str) -> Column:
    return greatest(col(bpm_col) - REPLACEMENT_LEVEL_BPM, lit(0.0))
