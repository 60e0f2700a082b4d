"""Entity resolution queries: the ID crosswalk and record linkage from salary-list names to players."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from capcurve.operators import crosswalk, linkage
from capcurve.operators.linkage import NameLinker
from capcurve.plans import loads, salaries
from capcurve.plans.warehouse import RawLeague, Warehouse
from capcurve.session import run_concurrently, apply_session_defaults
from capcurve.sources.csv import read_csv
from capcurve.sources.scratch import create_scratch_folder

_LINE_ORDER = ["line_id"]


def flatten_id_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the knowledge-graph responses to one row per entity, with its optional label and IDs."""
    apply_session_defaults(spark)
    responses = spark.read.parquet(f"{data_dir}/id_responses.parquet")
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    return loads.read_bindings(warehouse, responses)


def clean_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct valid ID pairs in the responses, with the number of pairs each ID appears in."""
    apply_session_defaults(spark)
    responses = spark.read.parquet(f"{data_dir}/id_responses.parquet")
    bindings = crosswalk.flatten_bindings(crosswalk.parse_responses(responses))
    return crosswalk.with_claim_counts(
        crosswalk.extract_distinct_pairs(bindings).checkpoint()
    )


def crosswalk_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group conflicting stored and incoming ID pairs into connected components to resolve together."""
    apply_session_defaults(spark)
    responses = spark.read.parquet(f"{data_dir}/id_responses.parquet")
    ids = spark.read.parquet(f"{data_dir}/player_ids.parquet")
    bindings = crosswalk.flatten_bindings(crosswalk.parse_responses(responses))
    return crosswalk.find_conflict_groups(
        crosswalk.extract_distinct_pairs(bindings), ids
    )


def load_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the crosswalk, adding the incoming pairs that preserve its one-to-one mapping."""
    apply_session_defaults(spark)
    ids = spark.read.parquet(f"{data_dir}/player_ids.parquet")
    responses = spark.read.parquet(f"{data_dir}/id_responses.parquet")
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    loads.load_crosswalk(warehouse, ids, responses)
    existing_ids = ids.select("nba_id", lit(False).alias("is_new"))
    return warehouse.ids.join(existing_ids, "nba_id", "left").fillna({"is_new": True})


def name_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index known players by normalized name, exposing names shared by multiple players."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    return linkage.name_index(linkage.player_keys(league.players, league.ids)).drop(
        "first_id"
    )


def fuzzy_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best fuzzy match that meets the score threshold for salary names with no exact match."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    return _build_linker(league, use_overrides=False).fuzzy_matches()


def fuzzy_best_match_any_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest known name and its similarity score (0-100) for each salary name with no exact match."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    return _build_linker(league, use_overrides=False).closest_matches()


def link_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each salary row to a player by override, exact match or fuzzy match, or queue it for review."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    return _link_salary_lines(warehouse, league).select(
        "line_id",
        "espn_name",
        "season",
        "salary",
        "bref_id",
        "match_method",
        "match_confidence",
        "reason",
    )


def salary_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export unmatched salary rows to CSV for manual review, with the reason and closest known name, if any."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    _link_salary_lines(warehouse, league, suggest=True)
    return read_csv(
        warehouse.reports,
        "salaries_unmatched",
        "line_id bigint, espn_name string, season string, salary bigint, team string, position string, "
        "reason string, suggested_key string, suggested_bref_ids string, score double",
    )


def link_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the salary rows matched by each method and those pending review."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    return _build_linker(league).report()


def review_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a likely match for each name in the review queue."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    return _build_linker(league).review_suggestions()


def merge_contract_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the contract feed and fill in missing player-seasons from the linked salary rows."""
    league = RawLeague(apply_session_defaults(spark), data_dir)
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    return load_all_contracts(warehouse, league)


def load_all_contracts(warehouse: Warehouse, league: RawLeague) -> DataFrame:
    """Load the contract feed and then the linked salary lists, and return the contracts table."""
    run_concurrently(
        warehouse.spark,
        lambda: loads.load_contracts(
            warehouse, league.raw["raw_contracts"], league.ids
        ),
        lambda: _link_salary_lines(warehouse, league),
    )
    salaries.load_matched_salaries(warehouse, league.ids, _LINE_ORDER)
    return warehouse.contracts


def _build_linker(league: RawLeague, use_overrides: bool = True) -> NameLinker:
    overrides = league.raw.optional("name_overrides") if use_overrides else None
    return NameLinker(league.raw["raw_salaries"], league.players, league.ids, overrides)


def _link_salary_lines(
    warehouse: Warehouse, league: RawLeague, suggest: bool = False
) -> DataFrame:
    raw_salaries = league.raw.checked("raw_salaries")
    overrides = league.raw.optional("name_overrides")
    return salaries.link_salaries(
        warehouse, league, raw_salaries, _LINE_ORDER, overrides, suggest=suggest
    )
