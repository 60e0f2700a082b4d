"""Deduplicate players, season ratings and contracts by key, and filter them to known players."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, trim, when

from capcurve.functions.parsing import parse_digits, finite_or_null, matches_pattern
from capcurve.functions.seasons import is_season_label, season_ending
from capcurve.league import CONTRACT_FEED_SOURCE, SEASON_RATINGS
from capcurve.operators.keys import first_per_key

RATED_SEASON = ["bref_id", "season"]


def select_known_players(raw_players_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the names of players in the crosswalk. Repeated rows are assumed to be exact duplicates."""
    names_df = raw_players_df.select(
        col("player_id").alias("nba_id"), "first_name", "last_name"
    )
    return names_df.distinct().join(ids_df.select("nba_id"), "nba_id")


def normalize_ratings(raw_stats_df: DataFrame) -> DataFrame:
    """Map raw rating records to the rating table's column names."""
    return raw_stats_df.select(
        "record_id",
        col("bbref_id").alias("bref_id"),
        "season",
        col("games").alias("games_played"),
        *SEASON_RATINGS
    )


def deduplicate_season_ratings(
    records_df: DataFrame, ids_df: DataFrame, order_cols: list[str]
) -> DataFrame:
    """Keep the first record per player-season, which for a traded player is the all-team total."""
    deduplicated_df = first_per_key(records_df, RATED_SEASON, order_cols).join(
        ids_df, "bref_id"
    )
    rating_exprs = (finite_or_null(col(name)).alias(name) for name in SEASON_RATINGS)
    return deduplicated_df.select(*RATED_SEASON, "games_played", *rating_exprs)


def build_ratings_from_feed(raw_stats_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    return deduplicate_season_ratings(
        normalize_ratings(raw_stats_df), ids_df, ["record_id"]
    )


def select_contract_records(raw_contracts_df: DataFrame) -> DataFrame:
    """Select each season's records from its season-label folder, falling back to its end-year folder."""
    season_key = col("season_key")
    season = when(is_season_label(season_key), season_key).when(
        matches_pattern(season_key, "[0-9]{4}"),
        season_ending(season_key.try_cast("int")),
    )
    records_df = raw_contracts_df.select(
        "record_id",
        season.alias("season"),
        season_key,
        col("bbref_id").alias("bref_id"),
        "y1",
    )
    # A season label has only six digits, which bounds the size of the broadcast.
    labels_df = (
        raw_contracts_df.filter(is_season_label(season_key))
        .select(season_key.alias("label"))
        .distinct()
    )
    is_superseded = (col("season") == col("label")) & (season_key != col("label"))
    return records_df.filter(col("season").isNotNull()).join(
        broadcast(labels_df), is_superseded, "left_anti"
    )


def normalize_contracts(records_df: DataFrame) -> DataFrame:
    """Parse the season salary of the selected contract records, dropping those without a numeric one."""
    parsed_df = records_df.select(
        "record_id", *RATED_SEASON, parse_digits(trim("y1")).alias("salary")
    )
    return parsed_df.filter(col("salary").isNotNull())


def deduplicate_season_contracts(
    contracts_df: DataFrame, ids_df: DataFrame, order_cols: list[str], source: str
) -> DataFrame:
    """Keep the first contract with a salary per player-season. Salaries are never summed."""
    deduplicated_df = first_per_key(
        contracts_df.dropna(subset=["bref_id", "salary"]), RATED_SEASON, order_cols
    )
    return deduplicated_df.join(ids_df, "bref_id").select(
        *RATED_SEASON, "salary", lit(source).alias("source")
    )


def build_contracts_from_feed(records_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    return deduplicate_season_contracts(
        normalize_contracts(records_df), ids_df, ["record_id"], CONTRACT_FEED_SOURCE
    )
