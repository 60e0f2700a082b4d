"""Audit reports on loaded, skipped and missing data."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from capcurve.functions.seasons import (
    Season,
    season_label_from_year,
    season_columns_for_date,
)
from capcurve.league import MIN_GAMES
from capcurve.operators.features import PLAYER_SEASON_KEY
from capcurve.operators.gamelogs import (
    GAME_COLUMNS,
    GAME_KEY,
    normalize_records,
    rejection_reason,
)
from capcurve.operators.rosters import RATED_SEASON
from capcurve.sources.bloom import filter_possible_matches

# Maps each raw table to its player id column and the crosswalk column it references.
PLAYER_ID_COLUMNS = {
    "raw_gamelogs": ("player_id", "nba_id"),
    "raw_players": ("player_id", "nba_id"),
    "raw_season_stats": ("bbref_id", "bref_id"),
    "raw_contracts": ("bbref_id", "bref_id"),
}


def audit_deliveries(records: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Count the records each daily load inserts and skips, by reason, assuming loads run in date order.

    Records are pre-aggregated by game and day, so the size of a window partition does not
    depend on the number of duplicates.
    """
    deliveries = records.groupBy(
        "player_id",
        "game_id",
        col("landed_at").cast("date").alias("load_date"),
        rejection_reason().isNull().alias("valid"),
    ).agg(count("*").alias("records"))
    first_day = F.min(when(col("valid"), col("load_date"))).over(
        Window.partitionBy("player_id", "game_id")
    )
    classified = (
        deliveries.withColumn("first_day", first_day)
        .join(crosswalk.select("nba_id"), col("player_id") == col("nba_id"), "left")
        .withColumn(
            "fate",
            when(~col("valid"), "invalid")
            .when(col("nba_id").isNull(), "orphan")
            .when(col("load_date") > col("first_day"), "already_present")
            .otherwise("new"),
        )
    )
    status = col("fate")
    record_count = col("records")
    return classified.groupBy("load_date").agg(
        F.sum(record_count).alias("staged"),
        count_if(status == "new").alias("inserted"),
        (F.sum(record_count) - count_if(status == "new")).alias("skipped"),
        F.sum(when(status == "invalid", record_count).otherwise(0)).alias("invalid"),
        F.sum(when(status == "orphan", record_count).otherwise(0)).alias("orphan"),
        F.sum(when(status == "already_present", record_count).otherwise(0)).alias(
            "already_present"
        ),
        F.sum(when(status == "new", record_count - 1).otherwise(0)).alias("duplicate"),
    )


def ignored_corrections(records: DataFrame, games: DataFrame) -> DataFrame:
    """Return one row per field that differs between a valid record and its stored row in ``games``."""
    fields = [name for name in GAME_COLUMNS if name not in GAME_KEY]
    valid_records = normalize_records(records)
    # Nearly every record is the source of its stored game, so its id and a hash are enough to rule it out.
    content_hash = xxhash64(*GAME_COLUMNS, *map(isnull, GAME_COLUMNS)).alias("content")
    stored_hashes = games.select(col("source_record").alias("record_id"), content_hash)
    unmatched = valid_records.select("record_id", content_hash).join(
        stored_hashes, ["record_id", "content"], "left_anti"
    )
    candidates = filter_possible_matches(
        valid_records, unmatched.select("record_id").checkpoint()
    )
    incoming = candidates.select(*GAME_KEY, "record_id", struct(*fields).alias("sent"))
    stored = filter_possible_matches(games, candidates.select(GAME_KEY)).select(
        *GAME_KEY,
        col("source_record").alias("stored_record_id"),
        struct(*fields).alias("stored")
    )
    # Compare whole rows first, so only the few corrected records are unpivoted.
    corrected = (
        incoming.join(stored, GAME_KEY).filter(col("sent") != col("stored")).distinct()
    )
    comparisons = (
        struct(
            lit(name).alias("field"),
            col("stored")[name].cast("string").alias("stored_value"),
            col("sent")[name].cast("string").alias("sent_value"),
        )
        for name in fields
    )
    return (
        corrected.select("*", inline(array(*comparisons)))
        .filter(~col("stored_value").eqNullSafe(col("sent_value")))
        .select(
            "record_id",
            "field",
            "game_id",
            "nba_id",
            "stored_record_id",
            "stored_value",
            "sent_value",
        )
    )


def count_player_references(
    tables: Mapping[str, DataFrame], crosswalk: DataFrame
) -> DataFrame:
    """Count rows per raw table and player id, flagging ids found in the crosswalk as ``known``."""

    def count_table_references(table_name: str) -> DataFrame:
        player_column, crosswalk_column = PLAYER_ID_COLUMNS[table_name]
        counts = tables[table_name].groupBy(col(player_column).alias("player")).count()
        return counts.join(
            crosswalk, col("player") == col(crosswalk_column), "left"
        ).select(
            lit(table_name).alias("table_name"),
            col("player").cast("string").alias("player_key"),
            col("count").alias("row_count"),
            col(crosswalk_column).isNotNull().alias("known"),
        )

    return reduce(DataFrame.unionByName, map(count_table_references, tables))


def audit_crosswalk_coverage(player_references: DataFrame) -> DataFrame:
    """Count the players and rows that match the crosswalk, per table in ``count_player_references``."""
    return player_references.groupBy("table_name").agg(
        count("*").alias("players"),
        count_if("known").alias("known_players"),
        F.sum("row_count").alias("row_count"),
        F.sum(when(col("known"), col("row_count")).otherwise(0)).alias("known_rows"),
    )


def audit_season_labels(games: DataFrame) -> DataFrame:
    """Derive the season columns for each game date and count the games with a mismatched season label."""
    counts = games.groupBy("game_date", "season").agg(count("*").alias("games"))
    season_columns = season_columns_for_date(col("game_date"))
    mislabelled_count = when(col("season") == col("current_season"), 0).otherwise(
        col("games")
    )
    return (
        counts.withColumns(season_columns)
        .groupBy("game_date", *season_columns)
        .agg(
            F.sum("games").alias("game_rows"),
            F.sum(mislabelled_count).alias("mislabelled_rows"),
        )
    )


def build_season_calendar(
    first: Season, last: Season, caps: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each season in the inclusive range with its salary cap and a row count for each named table."""
    years = caps.sparkSession.range(first.start_year, last.start_year + 1)
    calendar = years.select(
        season_label_from_year(col("id")).alias("season"),
        col("id").cast("int").alias("start_year"),
        (col("id") + 1).cast("int").alias("end_year"),
    ).join(caps, "season", "left")
    for name, df in tables.items():
        calendar = calendar.join(
            df.groupBy("season").agg(count("*").alias(name)), "season", "left"
        )
    return calendar.fillna(0, list(tables))


def audit_board_coverage(
    games: DataFrame,
    crosswalk: DataFrame,
    players: DataFrame,
    contracts: DataFrame,
    caps: DataFrame,
    min_games: int = MIN_GAMES,
) -> DataFrame:
    """Count, per season, the players with games who are on the board and those excluded, by reason."""
    outcomes = ("too_few_games", "no_contract", "not_listed", "on_board")
    outcome = (
        when(col("games") < min_games, "too_few_games")
        .when(col("salary").isNull(), "no_contract")
        .when(col("listed").isNull(), "not_listed")
        .otherwise("on_board")
    )
    return (
        games.groupBy(PLAYER_SEASON_KEY)
        .agg(count("*").alias("games"))
        .join(crosswalk, "nba_id")
        .join(players.select("nba_id", lit(True).alias("listed")), "nba_id", "left")
        .join(contracts, RATED_SEASON, "left")
        .withColumn("outcome", outcome)
        .groupBy("season")
        .agg(
            count("*").alias("players"),
            *(count_if(col("outcome") == name).alias(name) for name in outcomes)
        )
        .join(caps, "season", "left")
        .select(
            "season",
            "players",
            *outcomes,
            (coalesce("salary_cap", lit(0)) != 0).alias("has_cap")
        )
    )
