"""Point-in-time features for each player-season as of each game.

Training and inference share one definition of the statistics, which prevents training-serving skew.
Functions that take ``games`` expect a stored game table unless noted otherwise.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, try_divide

from capcurve.functions.seasons import previous_season
from capcurve.league import (
    MILESTONE_GAMES,
    MIN_GAMES,
    ROLLING_WINDOW_SIZES,
    SEASON_RATINGS,
)
from capcurve.operators.carried import compute_carryover_state, add_prior_totals
from capcurve.operators.keys import first_per_key
from capcurve.operators.ordered import (
    GroupSizes,
    Ordering,
    compute_final_totals,
    frame_prefix,
    with_row_number,
    running_totals_for_first_rows,
    with_running_totals,
)

PLAYER_SEASON_KEY = ["nba_id", "season"]
FEATURE_KEY = [*PLAYER_SEASON_KEY, "game_number"]
SNAPSHOT_KEY = [*PLAYER_SEASON_KEY, "milestone_n"]
GAME_ORDERING = Ordering(tuple(PLAYER_SEASON_KEY), by=("game_date", "game_id"))

_PRODUCTION_STATS = ("pts", "reb", "ast", "stl", "blk", "tov", "plus_minus")
_SHOT_TYPES = ("fg", "fg3", "ft")
_RATE_COLUMNS = (
    "minutes_pg",
    *(f"{name}_pg" for name in _PRODUCTION_STATS),
    *(f"{name}_per_36" for name in _PRODUCTION_STATS),
    *(f"{shot}_pct" for shot in _SHOT_TYPES),
    "ts_pct",
)
MEASURES = (
    "minutes_played",
    *_PRODUCTION_STATS,
    "fgm",
    "fga",
    "fg3m",
    "fg3a",
    "ftm",
    "fta",
)
# The columns needed to order games, and the full set needed to compute the statistics.
ORDER_COLUMNS = [*PLAYER_SEASON_KEY, *GAME_ORDERING.by]
INPUT_COLUMNS = [*ORDER_COLUMNS, *MEASURES]


def games_column(length: int | None) -> str:
    """Return the name of a window frame's game count column."""
    return f"{frame_prefix(length)}games" if length else "games_seen"


def frame_statistic_names(length: int | None) -> list[str]:
    """Return the twenty column names for the last ``length`` games, or for the season to date if ``None``."""
    return [
        games_column(length),
        *(frame_prefix(length) + name for name in _RATE_COLUMNS),
    ]


WINDOW_FRAMES = (None, *ROLLING_WINDOW_SIZES)
STATISTIC_COLUMNS = [
    name for length in WINDOW_FRAMES for name in frame_statistic_names(length)
]
PRIOR_COLUMNS = {f"prior_{name}": name for name in ("games_played", *SEASON_RATINGS)}
LABEL_COLUMNS = ("label_games_played", "label_bpm")


def with_game_number(
    games: DataFrame, group_sizes: GroupSizes | None = None
) -> DataFrame:
    """Number the games in each player-season by game date, regardless of arrival order."""
    return with_row_number(
        games.select(ORDER_COLUMNS), GAME_ORDERING, "place", group_sizes
    ).select(
        *PLAYER_SEASON_KEY,
        col("place").cast("int").alias("game_number"),
        "game_id",
        "game_date",
    )


def with_prior_season_ratings(
    player_seasons: DataFrame, crosswalk: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Add ``bref_id`` and the immediately preceding season's ratings to each player-season.

    The ratings are null if the player missed that season.
    """
    prior_ratings = ratings.select(
        "bref_id",
        col("season").alias("prior_season"),
        *(col(source).alias(name) for name, source in PRIOR_COLUMNS.items()),
    )
    return (
        player_seasons.join(crosswalk, "nba_id")
        .withColumn("prior_season", previous_season(col("season")))
        .join(prior_ratings, ["bref_id", "prior_season"], "left")
        .select(*player_seasons.columns, "bref_id", "prior_season", *PRIOR_COLUMNS)
    )


def build_season_labels(ratings: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Build each player-season's training labels from its full-season ratings."""
    return ratings.join(crosswalk, "bref_id").select(
        *PLAYER_SEASON_KEY,
        col("games_played").alias("label_games_played"),
        col("bpm").alias("label_bpm"),
    )


def compute_game_statistics(
    games: DataFrame,
    context: DataFrame | None = None,
    group_sizes: GroupSizes | None = None,
    partition_expr: Column | None = None,
) -> DataFrame:
    """Compute all statistics as of each game, adding the columns of ``context`` (one row per player-season)."""
    inputs = games.select(INPUT_COLUMNS)
    totals = with_running_totals(
        inputs,
        GAME_ORDERING,
        MEASURES,
        ROLLING_WINDOW_SIZES,
        context,
        group_sizes,
        partition_expr,
    )
    return _statistics_from_totals(
        totals, context.columns if context is not None else ()
    )


def inference_features(
    games: DataFrame,
    crosswalk: DataFrame,
    ratings: DataFrame,
    scope: DataFrame | None = None,
    group_sizes: GroupSizes | None = None,
    partition_expr: Column | None = None,
) -> DataFrame:
    """Build the projection model's input features for every player as of each game.

    ``scope`` optionally lists the player-seasons in ``games``, one row each; its other columns are passed through.
    If it has a ``past`` column from ``build_season_state``, ``games`` only needs the recent games and any new ones.
    The features for those new games then match a full-season recompute.
    Pass a table's ``filing`` as ``partition_expr`` to partition the output for writing to that table.
    """
    if scope is None:
        counts = games.groupBy(PLAYER_SEASON_KEY).count().checkpoint()
        scope = counts.drop("count")
        group_sizes = GroupSizes.of(counts)
    return compute_game_statistics(
        games,
        with_prior_season_ratings(scope, crosswalk, ratings).drop("prior_season"),
        group_sizes,
        partition_expr,
    )


def build_latest_features(
    games: DataFrame,
    crosswalk: DataFrame,
    ratings: DataFrame,
    scope: DataFrame | None = None,
) -> DataFrame:
    """Compute only the latest ``inference_features`` row per player-season, at much lower cost."""
    totals = compute_final_totals(
        games.select(INPUT_COLUMNS), GAME_ORDERING, MEASURES, ROLLING_WINDOW_SIZES
    )
    context_columns = []
    if scope is not None:
        totals = totals.join(scope, PLAYER_SEASON_KEY)
        context_columns = scope.columns
    return with_prior_season_ratings(
        _statistics_from_totals(totals, context_columns), crosswalk, ratings
    ).drop("prior_season")


def build_season_state(games: DataFrame, scope: DataFrame) -> DataFrame:
    """Build each player-season's incremental state: its ``recent`` games and its ``past`` totals.

    ``scope`` lists the player-seasons with their ``past`` totals before ``games`` (null at the start of a season).
    """
    prior_totals = scope.select(*PLAYER_SEASON_KEY, "past")
    return compute_carryover_state(
        games.select(INPUT_COLUMNS),
        prior_totals,
        GAME_ORDERING,
        MEASURES,
        keep=max(ROLLING_WINDOW_SIZES) - 1,
    )


def compute_milestone_statistics(
    games: DataFrame, milestones: Sequence[int] = MILESTONE_GAMES
) -> DataFrame:
    """Compute all statistics as of each milestone game. ``games`` is read once and can be any DataFrame."""
    totals = running_totals_for_first_rows(
        games.select(INPUT_COLUMNS),
        GAME_ORDERING,
        MEASURES,
        ROLLING_WINDOW_SIZES,
        count=max(milestones),
    )
    milestone_stats = _statistics_from_totals(
        totals.filter(col("rows").isin(*milestones))
    )
    return milestone_stats.withColumnRenamed("game_number", "milestone_n").drop(
        "game_id"
    )


def build_training_snapshots(
    games: DataFrame,
    crosswalk: DataFrame,
    ratings: DataFrame,
    milestones: Sequence[int] = MILESTONE_GAMES,
    min_games: int = MIN_GAMES,
) -> DataFrame:
    """Join milestone statistics, prior ratings and labels for player-seasons with a reliable final rating."""
    is_valid_label = (col("label_games_played") >= min_games) & col(
        "label_bpm"
    ).isNotNull()
    labels = build_season_labels(ratings, crosswalk).filter(is_valid_label)
    return (
        compute_milestone_statistics(games, milestones)
        .join(with_prior_season_ratings(labels, crosswalk, ratings), PLAYER_SEASON_KEY)
        .filter(col("milestone_n") <= col("label_games_played"))
        .select(
            "nba_id",
            "bref_id",
            "season",
            "milestone_n",
            "snapshot_date",
            *STATISTIC_COLUMNS,
            *PRIOR_COLUMNS,
            *LABEL_COLUMNS,
        )
    )


def get_latest_per_player_season(df: DataFrame, order_column: str) -> DataFrame:
    """Return each player-season's row with the highest ``order_column``, a game or milestone number."""
    return first_per_key(df, PLAYER_SEASON_KEY, [desc(order_column)])


def _statistics_from_totals(
    totals: DataFrame, context_columns: Sequence[str] = ()
) -> DataFrame:
    if "past" in totals.columns:
        totals = add_prior_totals(totals, MEASURES)
    return totals.select(
        *PLAYER_SEASON_KEY,
        col("rows").cast("int").alias("game_number"),
        "game_id",
        col("game_date").alias("snapshot_date"),
        *(
            statistic
            for length in WINDOW_FRAMES
            for statistic in _frame_statistic_expressions(length)
        ),
        *(name for name in context_columns if name not in PLAYER_SEASON_KEY),
    )


@cache
def _frame_statistic_expressions(length: int | None) -> list[Column]:
    """Derive a window frame's statistics from its totals. Rates are ratios of sums, so low-minute games weigh less."""
    prefix = frame_prefix(length)
    sums = {measure: col(f"{prefix}sum_{measure}") for measure in MEASURES}
    rates = {
        "minutes_pg": try_divide(sums["minutes_played"], f"{prefix}n_minutes_played"),
        **{
            f"{name}_pg": try_divide(sums[name], f"{prefix}n_{name}")
            for name in _PRODUCTION_STATS
        },
        **{
            f"{name}_per_36": try_divide(sums[name], sums["minutes_played"]) * 36
            for name in _PRODUCTION_STATS
        },
        **{
            f"{shot}_pct": try_divide(sums[f"{shot}m"], sums[f"{shot}a"])
            for shot in _SHOT_TYPES
        },
        "ts_pct": try_divide(sums["pts"], 2 * (sums["fga"] + 0.44 * sums["fta"])),
    }
    game_count = col(f"{prefix}rows").cast("int").alias(games_column(length))
    return [game_count, *(rates[name].alias(prefix + name) for name in _RATE_COLUMNS)]
