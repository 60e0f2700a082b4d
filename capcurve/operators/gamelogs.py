"""Validate, parse and deduplicate raw box-score records into one row per player and game."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lit,
    substring,
    when,
)

from capcurve.functions.parsing import (
    is_valid_minutes,
    leading_date,
    nearest_int,
    parse_minutes,
)
from capcurve.functions.seasons import is_season_label
from capcurve.league import BOX_SCORE_COUNTS
from capcurve.operators.keys import first_per_key
from capcurve.sources.bloom import split_by_bloom_filters
from capcurve.sources.raw import require_columns

GAME_KEY = ["nba_id", "game_id"]
GAME_COLUMNS = [
    "game_id",
    "nba_id",
    "season",
    "game_date",
    "minutes_played",
    *BOX_SCORE_COUNTS,
    "plus_minus",
]
REQUIRED_COLUMNS = [
    "record_id",
    "game_id",
    "player_id",
    "season_year",
    "game_date",
    "min_text",
    *BOX_SCORE_COUNTS,
    "plus_minus",
]

# Lineage columns: a file and the record's position in it, or an empty file name and the feed's record id.
# Deduplication keeps each game's first record in this order.
SOURCE_ORDER = ["source_file", "source_record"]
# Broadcast the crosswalk if it has at most this many players.
MAX_BROADCAST_PLAYERS = 100_000


def rejection_reason() -> Column:
    """Return why a raw record cannot be parsed (``season``, ``date`` or ``minutes``), or null if it is valid."""
    return (
        when(~coalesce(is_season_label(col("season_year")), lit(False)), "season")
        .when(leading_date(col("game_date")).isNull(), "date")
        .when(~is_valid_minutes(col("min_text")), "minutes")
    )


def typed_column_expressions() -> dict[str, Column]:
    """Return expressions for the game columns that are renamed or parsed from a valid raw record."""
    return {
        "nba_id": col("player_id"),
        "season": col("season_year"),
        "game_date": substring("game_date", 1, 10).try_cast("date"),
        "minutes_played": parse_minutes(col("min_text")),
        "plus_minus": nearest_int(col("plus_minus")),
    }


def normalize_records(records: DataFrame) -> DataFrame:
    """Return the valid records with typed columns. Duplicates, redelivered games and unknown players are kept."""
    valid_records = _lowercase_column_names(records).filter(rejection_reason().isNull())
    return valid_records.withColumns(typed_column_expressions()).select(
        "record_id", *GAME_COLUMNS
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the deduplicated invalid records with all their raw fields and a rejection ``reason``."""
    classified = _lowercase_column_names(records).withColumn(
        "reason", rejection_reason()
    )
    return deduplicate_records(classified.filter(col("reason").isNotNull()))


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep one row per ``record_id``. Rows with the same id are exact duplicates."""
    return first_per_key(records, ["record_id"], ["record_id"])


def build_games_from_records(records: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Build one row per known player and game from the valid record with the lowest ``record_id``."""
    candidates = normalize_records(records).select(
        *GAME_COLUMNS,
        lit("").alias("source_file"),
        col("record_id").alias("source_record"),
    )
    return deduplicate_games(candidates, crosswalk)


def deduplicate_games(candidates: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Keep the first typed record by ``SOURCE_ORDER`` for each known player and game.

    The crosswalk join avoids a second shuffle of the games. If the crosswalk is too large to broadcast, unknown
    players and duplicate games are identified first, using only the keys. Only records that match a Bloom filter
    of those keys are then sorted and joined; the rest bypass the shuffle.
    """

    def deduplicate_and_filter(records: DataFrame, players: DataFrame) -> DataFrame:
        # The crosswalk is one-to-one. A semi join would be pushed below the deduplication and shuffle every duplicate.
        return (
            first_per_key(records, GAME_KEY, SOURCE_ORDER)
            .join(players, "nba_id")
            .select(candidates.columns)
        )

    known_ids = crosswalk.select("nba_id")
    if known_ids.count() <= MAX_BROADCAST_PLAYERS:
        return deduplicate_and_filter(candidates, broadcast(known_ids))
    players = (
        candidates.select("nba_id")
        .distinct()
        .join(known_ids.withColumn("is_known", lit(True)), "nba_id", "left")
    )
    unknown_ids = players.filter(isnull("is_known")).select("nba_id")
    duplicate_keys = (
        candidates.groupBy(GAME_KEY).count().filter(col("count") > 1).select(GAME_KEY)
    )
    clean_records, flagged_records = split_by_bloom_filters(
        candidates, unknown_ids, duplicate_keys
    )
    return clean_records.unionByName(deduplicate_and_filter(flagged_records, known_ids))


def profile_delivery(records: DataFrame, reason: Column) -> tuple[int, int, Column]:
    """Compute the record count, the rejected count (non-null ``reason``) and the game id range in one pass.

    The range is returned as a predicate on ``game_id``. Ids increase with the date and stored games are
    clustered by date, so Parquet statistics let a scan skip most historical data.
    """
    total_count, rejected_count, min_id, max_id = records.agg(
        count("*"), count(reason), F.min("game_id"), F.max("game_id")
    ).first()
    return total_count, rejected_count, col("game_id").between(min_id, max_id)


def extract_game_keys(records: DataFrame) -> DataFrame:
    """Return the game keys of raw records, valid or not. A very late record widens the id range but adds only one key."""
    return records.select(
        col("player_id").alias("nba_id"), col("game_id").alias("game_id")
    )


def exclude_games_with_earlier_records(
    games: DataFrame, records: DataFrame
) -> DataFrame:
    """Keep the games whose source record precedes every valid record with the same key in ``records``."""
    min_record_ids = (
        normalize_records(records)
        .groupBy(GAME_KEY)
        .agg(F.min("record_id").alias("rival"))
    )
    is_first = col("rival").isNull() | (col("source_record") < col("rival"))
    return games.join(min_record_ids, GAME_KEY, "left").filter(is_first).drop("rival")


def _lowercase_column_names(records: DataFrame) -> DataFrame:
    require_columns(records, REQUIRED_COLUMNS, "the game feed")
    return records.toDF(*(name.lower() for name in records.columns))
