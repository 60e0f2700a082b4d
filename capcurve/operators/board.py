"""Datasets served by the site: season leaderboards, player histories and valuation extremes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    explode,
    lit,
    lower,
    nanvl,
    row_number,
    struct,
    when,
)

from capcurve.league import MIN_GAMES
from capcurve.operators.features import (
    WINDOW_FRAMES,
    PLAYER_SEASON_KEY,
    games_column,
    get_latest_per_player_season,
)
from capcurve.operators.ordered import Ordering, frame_prefix, with_row_number

# The statistics that the site shows for each window.
DISPLAY_STATISTICS = (
    "minutes_pg",
    "pts_pg",
    "reb_pg",
    "ast_pg",
    "stl_pg",
    "blk_pg",
    "tov_pg",
    "fg_pct",
    "ts_pct",
    "plus_minus_pg",
)
DISPLAY_WINDOWS = {
    f"roll{length}" if length else "season": length for length in WINDOW_FRAMES
}
VALUATION_COLUMNS = (
    "predicted_bpm",
    "salary",
    "cap_pct",
    "trend_cap_pct",
    "delta_from_trend",
)


def build_board_rows(
    predictions: DataFrame, players: DataFrame, min_games: int = MIN_GAMES
) -> DataFrame:
    """Return the latest prediction per season for each listed player with enough games and a salary."""
    return (
        get_latest_per_player_season(predictions, "game_number")
        .filter((col("game_number") >= min_games) & col("salary").isNotNull())
        .join(players, "nba_id")
        .select(
            "season",
            "nba_id",
            "bref_id",
            concat("first_name", lit(" "), "last_name").alias("name"),
            col("game_number").alias("games_played"),
            "snapshot_date",
            *VALUATION_COLUMNS,
            *(["stats"] if "stats" in predictions.columns else []),
        )
    )


def with_board_rank(board: DataFrame) -> DataFrame:
    """Rank each season's rows by descending predicted BPM. ``board`` should be stored or checkpointed."""
    ordering = Ordering(
        group=("season",), by=("predicted_bpm", "nba_id"), descending=("predicted_bpm",)
    )
    return with_row_number(board, ordering, "board_rank")


def window_statistics_struct() -> Column:
    """Return a struct of a feature row's display statistics, nested by window."""

    def build_window_struct(length: int | None) -> Column:
        stat_columns = (
            nanvl(frame_prefix(length) + name, lit(None)).alias(name)
            for name in DISPLAY_STATISTICS
        )
        return struct(col(games_column(length)).alias("games"), *stat_columns)

    return struct(
        *(
            build_window_struct(length).alias(name)
            for name, length in DISPLAY_WINDOWS.items()
        )
    )


def with_window_statistics(board: DataFrame, features: DataFrame) -> DataFrame:
    """Add a ``stats`` column holding the ``window_statistics_struct`` as of each board row's game."""
    stats = features.select(
        *PLAYER_SEASON_KEY,
        col("game_number").alias("games_played"),
        window_statistics_struct().alias("stats"),
    )
    return board.join(stats, [*PLAYER_SEASON_KEY, "games_played"]).select(
        *board.columns, "stats"
    )


def explode_window_statistics(board: DataFrame, *columns: str) -> DataFrame:
    """Explode ``stats`` into one row per player and ``stat_window``, keeping ``columns``."""
    stats_by_window = create_map(
        *(expr for name in DISPLAY_WINDOWS for expr in (lit(name), col("stats")[name]))
    )
    exploded = board.select("*", explode(stats_by_window).alias("stat_window", "shown"))
    return exploded.select("season", "nba_id", "stat_window", *columns, "shown.*")


def build_player_history(predictions: DataFrame, board: DataFrame) -> DataFrame:
    """Return the prediction and salary delta after every game for the players on a stored or checkpointed board."""
    return predictions.join(board, PLAYER_SEASON_KEY, "left_semi").select(
        "season",
        "nba_id",
        "game_number",
        "snapshot_date",
        "predicted_bpm",
        "delta_from_trend",
    )


def search_board(
    board: DataFrame,
    name_query: str = "",
    player_ids: Sequence[int] = (),
    sort_field: str = "predicted_bpm",
    window: str = "season",
) -> DataFrame:
    """Filter players by id, or by name substring if no ids are given, and rank them in both sort directions.

    ``board`` needs a ``stats`` column to sort on a statistic of ``window``. Nulls sort last
    in both directions, and ties keep the board's order.
    """
    if sort_field in ("name", "games_played", *VALUATION_COLUMNS):
        sort_value = col(sort_field)
    elif sort_field in ("games", *DISPLAY_STATISTICS) and window in DISPLAY_WINDOWS:
        sort_value = col("stats")[window][sort_field]
    else:
        raise ValueError(f"cannot sort on {sort_field!r} in window {window!r}")

    if player_ids:
        board = board.filter(col("nba_id").isin(*player_ids))
    elif name_query:
        board = board.filter(lower("name").contains(lower(lit(name_query))))
    matches = board.select(
        "season", "nba_id", "name", sort_value.alias("sort_value"), "predicted_bpm"
    ).checkpoint()

    order_by = ("sort_value", "predicted_bpm", "nba_id")
    ranked_desc = with_row_number(
        matches,
        Ordering(("season",), order_by, descending=order_by[:2]),
        "position_desc",
    )
    ranked = with_row_number(
        ranked_desc.checkpoint(),
        Ordering(("season",), order_by, descending=order_by[1:2]),
        "position_asc",
    )
    return ranked.drop("predicted_bpm")


def find_value_extremes(board: DataFrame, top_n: int = 10) -> DataFrame:
    """Return, per season, the ``top_n`` players paid furthest ``above`` and furthest ``below`` the trend."""
    delta = col("delta_from_trend")
    rank_window = Window.partitionBy("season", "side").orderBy(
        F.abs(delta).desc(), "nba_id"
    )
    return (
        board.filter(delta != 0)
        .withColumn("side", when(delta > 0, "above").otherwise("below"))
        .withColumn("gap_rank", row_number().over(rank_window))
        .filter(col("gap_rank") <= top_n)
        .select("season", "side", "gap_rank", "nba_id", "name", *VALUATION_COLUMNS)
    )
