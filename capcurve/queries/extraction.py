"""Queries that extract records from scraped pages."""

from pyspark.sql import DataFrame, SparkSession

from capcurve.operators import pages as extract
from capcurve.plans import salaries, scraped
from capcurve.plans.warehouse import Warehouse
from capcurve.session import apply_session_defaults
from capcurve.sources.scratch import create_scratch_folder


def extract_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract season ratings from the stats pages, including tables inside HTML comments."""
    apply_session_defaults(spark)
    pages = spark.read.parquet(f"{data_dir}/scraped_pages.parquet")
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    [parsed] = scraped.parse_pages(warehouse, pages, extract.parse_stats_pages)
    return extract.rating_rows(extract.player_records(parsed))


def extract_stat_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every named cell from the stats pages and infer its type."""
    apply_session_defaults(spark)
    pages = spark.read.parquet(f"{data_dir}/scraped_pages.parquet")
    parsed = extract.parse_stats_pages(pages)
    return extract.typed_cells(extract.player_records(parsed))


def extract_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract players and their salaries from the contract pages."""
    apply_session_defaults(spark)
    pages = spark.read.parquet(f"{data_dir}/scraped_pages.parquet")
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    [parsed] = scraped.parse_pages(warehouse, pages, extract.parse_contract_pages)
    return extract.contract_rows(extract.player_records(parsed))


def extract_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each cell value and its column header from the team payroll tables."""
    apply_session_defaults(spark)
    pages = spark.read.parquet(f"{data_dir}/scraped_pages.parquet")
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    [parsed] = scraped.parse_pages(warehouse, pages, extract.parse_payroll_pages)
    return extract.payroll_cells(extract.payroll_records(parsed))


def extract_salary_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rank, name, position, team and salary from every page of the salary lists."""
    apply_session_defaults(spark)
    pages = spark.read.parquet(f"{data_dir}/scraped_pages.parquet")
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    parsed = salaries.parse_salary_lists(warehouse, pages)
    return extract.salary_lines(parsed).select(
        "page_id",
        "row_no",
        "season_end_year",
        "salary_rank",
        "player_name",
        "pos",
        "team",
        "salary",
    )


def union_salary_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the paginated salary lists into one CSV, deduplicated by name and season."""
    apply_session_defaults(spark)
    pages = spark.read.parquet(f"{data_dir}/scraped_pages.parquet")
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    return salaries.combine_salary_lists(warehouse, pages)


def page_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages of any type that produced no records and should be refetched."""
    apply_session_defaults(spark)
    pages = spark.read.parquet(f"{data_dir}/scraped_pages.parquet")
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    scraped.parse_pages(warehouse, pages, *extract.PARSERS)
    return warehouse["page_errors"].read().drop("unfinished")


def land_static_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land stats, contract and payroll pages as JSON by season and return counts per partition."""
    apply_session_defaults(spark)
    pages = spark.read.parquet(f"{data_dir}/scraped_pages.parquet")
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    return scraped.land_pages(warehouse, pages)
