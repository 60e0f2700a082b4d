"""Queries that land, normalize and load raw records, and audit the records that were excluded."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from capcurve.functions.parsing import leading_date
from capcurve.functions.seasons import Season
from capcurve.league import FIRST_TRAINING_SEASON, MIN_GAMES
from capcurve.operators import audits, game_files, gamelogs, keys, rosters
from capcurve.operators.gamelogs import GAME_COLUMNS
from capcurve.plans import loads
from capcurve.plans.warehouse import RawLeague, Warehouse
from capcurve.queries.context import AS_OF, is_in_first_load
from capcurve.session import apply_session_defaults
from capcurve.sources.csv import read_csv, write_csv
from capcurve.sources.database import Database
from capcurve.sources.landing import read_game_records
from capcurve.sources.scratch import create_scratch_folder

_REFETCH_START_DATE = date(2025, 10, 1)


def land_raw_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the first load, a refetch and an empty batch by game date, then summarize each partition."""
    apply_session_defaults(spark)
    records = spark.read.parquet(f"{data_dir}/raw_gamelogs.parquet")
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    refetched_records = records.filter(
        leading_date(col("game_date")) >= _REFETCH_START_DATE
    )
    for batch in (
        records.filter(is_in_first_load()),
        refetched_records,
        records.limit(0),
    ):
        loads.land_games(warehouse, batch)
    return (
        read_game_records(warehouse.landing)
        .groupBy("partition_date")
        .agg(
            count("*").alias("records"),
            count_distinct("game_id").alias("games"),
            count_distinct("player_id").alias("players"),
            F.sum("pts").alias("pts"),
        )
    )


def land_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the team list twice and read it back; the second write overwrites the first."""
    apply_session_defaults(spark)
    teams = spark.read.parquet(f"{data_dir}/raw_teams.parquet")
    landing_zone = create_scratch_folder(spark, "landing")
    loads.land_teams(teams, landing_zone)
    return loads.land_teams(teams, landing_zone)


def check_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed game file can be loaded and which required fields are missing."""
    apply_session_defaults(spark)
    files = spark.read.parquet(f"{data_dir}/gamelog_files.parquet")
    return game_files.parse_files(files).drop("objects")


def scan_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, typed records from game files that pass validation; quarantine the rest with a reason."""
    apply_session_defaults(spark)
    files = spark.read.parquet(f"{data_dir}/gamelog_files.parquet")
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    records = loads.validate_game_files(
        warehouse, files, create_scratch_folder(spark, "files")
    )
    return game_files.typed_file_records(records)


def normalize_gamelogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated game records with parsed dates and minutes."""
    apply_session_defaults(spark)
    records = spark.read.parquet(f"{data_dir}/raw_gamelogs.parquet")
    return gamelogs.deduplicate_records(gamelogs.normalize_records(records))


def rejected_gamelogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine game records that fail type conversion and return them with their rejection reasons."""
    apply_session_defaults(spark)
    records = spark.read.parquet(f"{data_dir}/raw_gamelogs.parquet")
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    loads.quarantine_records(warehouse, records)
    return (
        warehouse["rejected_gamelogs"]
        .read()
        .select(
            "record_id",
            "game_id",
            "player_id",
            "season_year",
            "game_date",
            "min_text",
            "reason",
        )
    )


def load_gamelogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the game table, keeping the first valid record per known player and game."""
    apply_session_defaults(spark)
    records = spark.read.parquet(f"{data_dir}/raw_gamelogs.parquet")
    ids = spark.read.parquet(f"{data_dir}/player_ids.parquet")
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    loads.load_games(warehouse, records, ids)
    return warehouse.games.select(*GAME_COLUMNS)


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games that a full reload inserts into a table already containing the first load."""
    apply_session_defaults(spark)
    records = spark.read.parquet(f"{data_dir}/raw_gamelogs.parquet")
    ids = spark.read.parquet(f"{data_dir}/player_ids.parquet")
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    loads.load_games(warehouse, records.filter(is_in_first_load()), ids)
    reload_warehouse = warehouse.for_run("reload")
    loads.load_games(reload_warehouse, records, ids)
    return reload_warehouse["gamelogs"].written_by_run().select(*GAME_COLUMNS)


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrections from redelivered records that were not applied to the insert-only game table."""
    apply_session_defaults(spark)
    records = spark.read.parquet(f"{data_dir}/raw_gamelogs.parquet")
    ids = spark.read.parquet(f"{data_dir}/player_ids.parquet")
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    loads.load_games(warehouse, records, ids)
    return audits.ignored_corrections(records, warehouse.games)


def load_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the player list and load the names of players present in the crosswalk."""
    apply_session_defaults(spark)
    players = spark.read.parquet(f"{data_dir}/raw_players.parquet")
    ids = spark.read.parquet(f"{data_dir}/player_ids.parquet")
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    loads.load_players(warehouse, players, ids)
    return warehouse.players


def normalize_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map landed rating records to the ratings table's column names, without deduplicating or filtering."""
    apply_session_defaults(spark)
    stats = spark.read.parquet(f"{data_dir}/raw_season_stats.parquet")
    return rosters.normalize_ratings(stats)


def load_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row of season ratings per known player and season."""
    apply_session_defaults(spark)
    stats = spark.read.parquet(f"{data_dir}/raw_season_stats.parquet")
    ids = spark.read.parquet(f"{data_dir}/player_ids.parquet")
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    loads.load_ratings(warehouse, stats, ids)
    return warehouse.ratings


def scan_contract_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each season's contracts from its season-label partition, falling back to its end-year partition."""
    apply_session_defaults(spark)
    raw_contracts = spark.read.parquet(f"{data_dir}/raw_contracts.parquet")
    return loads.read_contract_records(raw_contracts)


def normalize_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the selected contract records that have a salary, keeping duplicates and unknown players."""
    return rosters.normalize_contracts(scan_contract_season(spark, data_dir))


def load_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one salary per known player and season from the contract feed."""
    apply_session_defaults(spark)
    raw_contracts = spark.read.parquet(f"{data_dir}/raw_contracts.parquet")
    ids = spark.read.parquet(f"{data_dir}/player_ids.parquet")
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    loads.load_contracts(warehouse, raw_contracts, ids)
    return warehouse.contracts


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted and skipped game records per delivery date, with skipped records broken down by reason."""
    apply_session_defaults(spark)
    records = spark.read.parquet(f"{data_dir}/raw_gamelogs.parquet")
    ids = spark.read.parquet(f"{data_dir}/player_ids.parquet")
    return audits.audit_deliveries(records, ids)


def unknown_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players each load drops because they have no crosswalk entry, with their row counts."""
    return _read_player_references(spark, data_dir).filter(~col("known")).drop("known")


def known_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report crosswalk coverage of the players and rows in each raw table."""
    return audits.audit_crosswalk_coverage(_read_player_references(spark, data_dir))


def attach_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games with both player IDs so that either can be used as a join key."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    games = league.games().join(league.ids, "nba_id")
    return games.select("game_id", "nba_id", "bref_id", "season", "game_date")


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the salary list by name and season, keeping the first row."""
    apply_session_defaults(spark)
    raw_salaries = spark.read.parquet(f"{data_dir}/raw_salaries.parquet")
    return keys.first_per_key(
        raw_salaries, ["player_name", "season_end_year"], ["line_id"]
    )


def assign_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive seasons from each game date and report games with a mismatched season label."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    return audits.audit_season_labels(league.games())


def season_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each season in the training window with its salary cap and row counts to expose missing data."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    tables_to_count = {
        "game_rows": league.games(),
        "stat_rows": league.ratings,
        "contract_rows": league.contracts,
    }
    next_season = Season.holding(AS_OF).shifted(1)
    return audits.build_season_calendar(
        Season.parse(FIRST_TRAINING_SEASON), next_season, league.caps, tables_to_count
    )


def csv_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salary list after a lossless round trip through CSV with a header row."""
    apply_session_defaults(spark)
    raw_salaries = spark.read.parquet(f"{data_dir}/raw_salaries.parquet")
    folder = create_scratch_folder(spark, "reports")
    write_csv(raw_salaries, folder, "salaries")
    return read_csv(folder, "salaries", raw_salaries.schema)


def jdbc_tables(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Write the season ratings over JDBC and read them back with the minimum-games filter pushed down."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    ratings = league.ratings
    database = Database.at(spark, url)
    # No rating column is uniformly distributed, so store a hash of the key to partition parallel reads.
    sharded = ratings.withColumn("shard", F.hash(*rosters.RATED_SEASON))
    database.replace_table(
        sharded, "advanced_stats", "bref_id VARCHAR(4000), season VARCHAR(4000)"
    )
    query = f'SELECT * FROM advanced_stats WHERE "games_played" >= {MIN_GAMES}'
    return database.read_query(query, split_on="shard").drop("shard")


def _read_player_references(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {
        name: spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in audits.PLAYER_ID_COLUMNS
    }
    return audits.count_player_references(
        tables, spark.read.parquet(f"{data_dir}/player_ids.parquet")
    )
