"""Data quality checks for the training and feature tables.

Each returns a report with ``check_name``, ``violations`` and ``passed``; ``enforce_checks`` raises
if any check in a report failed. A comparison with a null is not a violation.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    isnan,
    lit,
    row_number,
    when,
)

from capcurve.errors import ValidationError
from capcurve.league import MIN_GAMES, ROLLING_WINDOW_SIZES
from capcurve.operators.digests import digest
from capcurve.operators.features import (
    FEATURE_KEY,
    PLAYER_SEASON_KEY,
    GAME_ORDERING,
    SNAPSHOT_KEY,
    games_column,
    with_game_number,
)
from capcurve.operators.ordered import GroupSizes

CHECKED_COLUMNS = [
    "snapshot_date",
    "games_seen",
    *map(games_column, ROLLING_WINDOW_SIZES),
]


def check_training_snapshots(snapshots: DataFrame, games: DataFrame) -> DataFrame:
    """Run seven checks that validate a stored table of training snapshots against the game table."""
    rules = {
        "milestones_over_label_games": col("milestone_n") > col("label_games_played"),
        "low_quality_labels": col("label_games_played") < MIN_GAMES,
        "null_labels": col("label_bpm").isNull() | isnan("label_bpm"),
        **_common_check_rules(),
    }
    # Only games at the table's few milestones can match. The upper bound lets Spark drop later games before the shuffle.
    milestones = snapshots.agg(collect_set("milestone_n")).first()[0]
    is_milestone = (col("milestone_n") <= max(milestones, default=0)) & col(
        "milestone_n"
    ).isin(milestones)
    game_number = row_number().over(GAME_ORDERING.window())
    numbered_games = games.select(
        *PLAYER_SEASON_KEY, game_number.alias("milestone_n"), "game_date"
    )
    check_names = ["duplicate_keys", *rules]
    return (
        snapshots.select(
            *SNAPSHOT_KEY, *CHECKED_COLUMNS, "label_games_played", "label_bpm"
        )
        .join(numbered_games.filter(is_milestone), SNAPSHOT_KEY, "left")
        .groupBy(SNAPSHOT_KEY)
        .agg(
            (F.count("*") > 1).cast("long").alias("duplicate_keys"),
            *(
                count_if(is_violation).alias(name)
                for name, is_violation in rules.items()
            ),
        )
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in check_names))
        .unpivot([], check_names, "check_name", "violations")
        .withColumn("passed", col("violations") == 0)
    )


def check_features(
    features: DataFrame, games: DataFrame, group_sizes: GroupSizes | None = None
) -> DataFrame:
    """Run five checks per season to detect games without features and rows made stale by late-arriving games."""
    return check_features_against_numbered_games(
        features, with_game_number(games, group_sizes)
    )


def games_digest() -> Column:
    """Return an aggregate digest of the game columns that ``check_features`` reads for a player-season."""
    return digest(*GAME_ORDERING.by).alias("games_digest")


def features_digest() -> Column:
    """Return an aggregate digest of the feature columns that ``check_features`` reads for a player-season."""
    return digest("game_number", *CHECKED_COLUMNS).alias("features_digest")


def check_features_against_numbered_games(
    features: DataFrame, numbered_games: DataFrame
) -> DataFrame:
    """Run the checks of ``check_features`` against games that already have a ``game_number``."""
    rules = {
        "missing_gamelog_coverage": col("covered").isNull(),
        "games_seen_mismatch": col("games_seen") != col("game_number"),
        **_common_check_rules(),
    }
    stored_features = features.select(
        *FEATURE_KEY, *CHECKED_COLUMNS, lit(True).alias("covered")
    )
    return (
        numbered_games.join(stored_features, FEATURE_KEY, "left")
        .groupBy("season")
        .agg(
            *(
                count_if(is_violation).alias(name)
                for name, is_violation in rules.items()
            )
        )
        .unpivot(["season"], list(rules), "check_name", "violations")
        .withColumn("passed", col("violations") == 0)
    )


def enforce_checks(report: DataFrame, dataset_name: str) -> None:
    """Raise ``ValidationError`` if any check failed, listing each failed check and its violation count."""
    violation_counts = Counter()
    for check in report.filter(~col("passed")).collect():
        violation_counts[check.check_name] += check.violations
    if violation_counts:
        summary = ", ".join(
            f"{name}={count}" for name, count in sorted(violation_counts.items())
        )
        raise ValidationError(f"{dataset_name} failed validation: {summary}")


def _common_check_rules() -> dict[str, Column]:
    rules = {"incorrect_snapshot_dates": col("snapshot_date") != col("game_date")}
    for length in ROLLING_WINDOW_SIZES:
        expected = when(col("games_seen") > length, length).otherwise(col("games_seen"))
        rules[f"incorrect_{games_column(length)}"] = (
            col(games_column(length)) != expected
        )
    return rules
