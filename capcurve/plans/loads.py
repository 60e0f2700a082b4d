"""Load jobs for the keyed tables. They insert only missing keys, so each is idempotent."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit, zeroifnull

from capcurve.errors import MissingInputError
from capcurve.functions.parsing import leading_date
from capcurve.functions.seasons import Season, is_through_season
from capcurve.operators import crosswalk, game_files, gamelogs, rosters
from capcurve.plans.warehouse import Warehouse
from capcurve.session import run_concurrently
from capcurve.sources.csv import write_csv
from capcurve.sources.files import Location
from capcurve.sources.json_arrays import array_parts, stored_in_small_groups
from capcurve.sources.landing import land_game_records, land_whole, read_landed
from capcurve.sources.scratch import temporary_folder
from capcurve.sources.tables import LoadCounts, Table

log = logging.getLogger(__name__)


def load_table(table: Table, df: DataFrame, staged_df: DataFrame) -> LoadCounts:
    """Insert the rows of ``df`` with new keys, and report their count alongside that of the source ``staged_df``."""
    actions = (staged_df.count, lambda: table.insert_absent(df).count_new())
    counts = LoadCounts(*run_concurrently(df.sparkSession, *actions))
    log.info("%s: %s", table.location.name, counts)
    return counts


def read_bindings(warehouse: Warehouse, responses_df: DataFrame) -> DataFrame:
    """Flatten knowledge-graph responses, and report those with malformed JSON or missing bindings."""
    parsed_df = crosswalk.parse_responses(responses_df).checkpoint()
    malformed_df = parsed_df.filter(col("bindings").isNull()).select("response_id")
    write_csv(malformed_df, warehouse.reports, "malformed_id_responses")
    return crosswalk.flatten_bindings(parsed_df)


def load_crosswalk(
    warehouse: Warehouse, known_ids_df: DataFrame, responses_df: DataFrame
) -> LoadCounts:
    """Seed the crosswalk from ``known_ids_df`` and insert the new ID pairs that keep it one-to-one.

    Also writes lookups in both directions, and a report of rejected pairs with the stored IDs they conflict with.
    """
    table = warehouse["ids"]
    _, pairs_df = run_concurrently(
        warehouse.spark,
        lambda: table.insert_absent(
            known_ids_df.join(table.read(), "bref_id", "left_anti")
        ),
        lambda: crosswalk.extract_distinct_pairs(
            read_bindings(warehouse, responses_df)
        ).checkpoint(),
    )
    counts = load_table(
        table, crosswalk.filter_one_to_one_pairs(pairs_df, table.read()), pairs_df
    )

    ids_df = table.read()
    rejected_df = (
        pairs_df.join(
            ids_df.withColumnRenamed("bref_id", "stored_bref_id"), "nba_id", "left"
        )
        .filter(~col("bref_id").eqNullSafe(col("stored_bref_id")))
        .join(ids_df.withColumnRenamed("nba_id", "stored_nba_id"), "bref_id", "left")
    )
    lookups_dir = warehouse.root / "lookups"
    run_concurrently(
        warehouse.spark,
        lambda: write_csv(rejected_df, warehouse.reports, "refused_id_pairs"),
        lambda: land_whole(
            ids_df.select("nba_id", "bref_id").toDF("key", "value"),
            lookups_dir,
            "by_nba_id",
        ),
        lambda: land_whole(
            ids_df.select("bref_id", "nba_id").toDF("key", "value"),
            lookups_dir,
            "by_bref_id",
        ),
    )
    return counts


def load_players(
    warehouse: Warehouse, raw_players_df: DataFrame, ids_df: DataFrame
) -> LoadCounts:
    """Write the league's player list to the landing zone and load the names of known players."""
    land_whole(raw_players_df, warehouse.landing, "players")
    landed_df = read_landed(warehouse.landing, "players", raw_players_df.schema)
    return load_table(
        warehouse["players"],
        rosters.select_known_players(landed_df, ids_df),
        raw_players_df,
    )


def land_teams(teams_df: DataFrame, landing_zone: Location) -> DataFrame:
    """Overwrite the league's team list in the landing zone and read it back."""
    land_whole(teams_df, landing_zone, "teams")
    return read_landed(landing_zone, "teams", teams_df.schema)


def load_ratings(
    warehouse: Warehouse, raw_stats_df: DataFrame, ids_df: DataFrame
) -> LoadCounts:
    """Load one row of season ratings per known player and season."""
    return load_table(
        warehouse["advanced_stats"],
        rosters.build_ratings_from_feed(raw_stats_df, ids_df),
        raw_stats_df,
    )


def read_contract_records(
    raw_contracts_df: DataFrame, seasons: Sequence[str] = (), required: bool = True
) -> DataFrame:
    """Return the selected contract records for the given seasons (all by default).

    If ``required``, raises ``MissingInputError`` when a season has no records under its label or end year.
    """
    records_df = rosters.select_contract_records(raw_contracts_df)
    if not seasons:
        return records_df
    records_df = records_df.filter(col("season").isin(*seasons))
    if required:
        missing_seasons = set(seasons) - {
            row.season for row in records_df.select("season").distinct().collect()
        }
        if missing_seasons:
            raise MissingInputError(
                f"no contract records for {', '.join(sorted(missing_seasons))}"
            )
    return records_df


def load_contracts(
    warehouse: Warehouse,
    raw_contracts_df: DataFrame,
    ids_df: DataFrame,
    seasons: Sequence[str] = (),
    required: bool = True,
) -> LoadCounts:
    """Load one salary per known player and season; see ``read_contract_records`` for the options."""
    records_df = read_contract_records(raw_contracts_df, seasons, required)
    return load_table(
        warehouse["contracts"],
        rosters.build_contracts_from_feed(records_df, ids_df),
        records_df,
    )


def load_caps(warehouse: Warehouse, caps_df: DataFrame) -> None:
    """Overwrite the salary cap table, since the league revises a cap before its season starts."""
    warehouse["salary_caps"].draft_replacement(caps_df).publish()


def quarantine_records(warehouse: Warehouse, records_df: DataFrame) -> None:
    """Quarantine game records that fail type conversion, with all their fields and a rejection reason."""
    warehouse["rejected_gamelogs"].insert_absent(
        gamelogs.get_rejected_records(records_df)
    )


def land_games(warehouse: Warehouse, records_df: DataFrame) -> int:
    """Land raw game records partitioned by date and return their count. Those without a date are quarantined."""
    game_date = leading_date(col("game_date"))
    total_count, dated_count = records_df.agg(count("*"), count(game_date)).first()
    if dated_count:
        land_game_records(records_df, warehouse.landing)
    if total_count > dated_count:
        log.warning(
            "%d game records have no readable date and were not landed",
            total_count - dated_count,
        )
        quarantine_records(warehouse, records_df.filter(game_date.isNull()))
    return dated_count


def load_games(
    warehouse: Warehouse,
    records_df: DataFrame,
    ids_df: DataFrame,
    game_date: date | None = None,
) -> LoadCounts:
    """Load new games for known players, optionally for a single date, and quarantine invalid records."""
    if game_date is not None:
        records_df = records_df.filter(leading_date(col("game_date")) == game_date)
    games_df = gamelogs.build_games_from_records(records_df, ids_df)
    counts, _ = run_concurrently(
        warehouse.spark,
        lambda: load_table(
            warehouse["gamelogs"].near(gamelogs.extract_game_keys(records_df)),
            games_df,
            records_df,
        ),
        lambda: quarantine_records(warehouse, records_df),
    )
    return counts


def validate_game_files(
    warehouse: Warehouse, files_df: DataFrame, scratch_dir: Location
) -> DataFrame:
    """Parse game files once and quarantine rejects with a reason. Return the records, staged in ``scratch_dir``."""
    is_fragment = isnotnull("split") if "split" in files_df.columns else lit(False)
    whole_files_df = parsed_df = file_status_df = game_files.parse_files(
        files_df.filter(~is_fragment)
    ).persist()
    try:
        if not files_df.filter(is_fragment).isEmpty():
            json_parts_df = array_parts(
                files_df.filter(is_fragment), scratch_dir / "chunks"
            )
            validated_parts_df = game_files.judge_parts(
                stored_in_small_groups(
                    game_files.parse_texts(json_parts_df), scratch_dir / "parts"
                )
            )
            parsed_df = whole_files_df.unionByName(
                validated_parts_df, allowMissingColumns=True
            )
            file_status_df = parsed_df.filter(zeroifnull("part_no") == 0)

        records_df, status = game_files.file_records(parsed_df), col("status")
        records_df.write.parquet((scratch_dir / "records").path)
        warehouse["refused_game_files"].insert_absent(
            file_status_df.filter(status.isin(*game_files.REFUSED_STATUSES))
        )
        if empty_count := file_status_df.filter(status == "empty").count():
            log.warning("skipped %d empty game files", empty_count)
    finally:
        whole_files_df.unpersist()
    records_df = warehouse.spark.read.schema(records_df.schema).parquet(
        (scratch_dir / "records").path
    )
    warehouse["rejected_file_records"].insert_absent(
        records_df.filter(col("reason").isNotNull())
    )
    return records_df


def load_game_files(
    warehouse: Warehouse,
    files_df: DataFrame,
    ids_df: DataFrame,
    last_season: Season | None = None,
) -> LoadCounts:
    """Load new games for known players from JSON game files, optionally only through ``last_season``."""
    with temporary_folder(warehouse.spark, "files") as scratch_dir:
        records_df = validate_game_files(warehouse, files_df, scratch_dir).filter(
            is_through_season(last_season, "season_year")
        )
        table = warehouse["gamelogs"].near(gamelogs.extract_game_keys(records_df))
        return load_table(
            table, game_files.games_from_files(records_df, ids_df), records_df
        )
