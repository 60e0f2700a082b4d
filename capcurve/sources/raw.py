"""The raw input tables and their declared schemas."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from capcurve.errors import MissingInputError
from capcurve.league import BOX_SCORE_COUNTS
from capcurve.sources.files import Location

COUNT_COLUMNS_DDL = ", ".join(f"{name} int" for name in BOX_SCORE_COUNTS)

SCHEMAS = {
    "raw_gamelogs": (
        "record_id bigint, landed_at timestamp_ntz, game_id string, player_id bigint, "
        "season_year string, game_date string, team_id bigint, wl string, min_text string, "
        f"{COUNT_COLUMNS_DDL}, plus_minus double"
    ),
    "gamelog_files": "object_key string, json_text string",
    "player_ids": "nba_id bigint, bref_id string",
    "raw_players": (
        "player_id bigint, full_name string, first_name string, last_name string, "
        "is_active boolean"
    ),
    "id_responses": "response_id bigint, fetched_at timestamp_ntz, json_text string",
    "raw_season_stats": (
        "record_id bigint, season string, bbref_id string, pos string, team_abbr string, "
        "games int, mp int, ws double, ws_per_48 double, vorp double, bpm double"
    ),
    "raw_contracts": (
        "record_id bigint, season_key string, bbref_id string, team_abbr string, "
        "y1 string, y2 string"
    ),
    "raw_salaries": (
        "line_id bigint, season_end_year int, salary_rank int, player_name string, "
        "pos string, team string, salary bigint"
    ),
    "name_overrides": "line_id bigint, espn_name string, bref_id string",
    "scraped_pages": (
        "page_id bigint, page_kind string, season_end_year int, listing_id bigint, "
        "page_no int, fetched_at timestamp_ntz, url string, html string"
    ),
    "raw_teams": (
        "team_id bigint, full_name string, abbreviation string, nickname string, city string, "
        "year_founded int"
    ),
    "salary_caps": "season string, salary_cap bigint",
    "model_runs": (
        "run_id string, model_name string, model_version bigint, started_at timestamp_ntz, "
        "test_rmse double, training_rows bigint, intercept double, "
        "weights array<struct<feature: string, weight: double>>, "
        "knots array<struct<bpm: double, cap_pct: double>>"
    ),
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, value double",
}


def require_columns(
    df: DataFrame, required_columns: Iterable[str], dataset_name: str
) -> None:
    """Raise an error listing any required columns missing from ``df``, ignoring the case of its column names."""
    missing_columns = sorted(
        set(required_columns) - {name.lower() for name in df.columns}
    )
    if missing_columns:
        raise MissingInputError(
            f"{dataset_name} lacks required columns: {', '.join(missing_columns)}"
        )


@dataclass(frozen=True)
class RawTables:
    """A folder containing one Parquet file or folder, ``<name>.parquet``, per raw table."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._location(name).path)

    def optional(self, name: str) -> DataFrame | None:
        return self[name] if self._location(name).exists() else None

    def checked(
        self, name: str, required_columns: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a table for loading, after validating that its files have the required columns.

        A declared schema alone would read a missing column as nulls, and a load would then
        persist those permanently.
        """
        location = self._location(name)
        if not location.exists():
            raise MissingInputError(f"no {name} table at {location.path}")
        df = self[name]
        require_columns(
            self.spark.read.parquet(location.path), required_columns or df.columns, name
        )
        return df

    def _location(self, name: str) -> Location:
        return Location(self.spark, self.folder) / f"{name}.parquet"


def repartition_for_parsing(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition rows that are expensive to parse across all cores.

    HTML and JSON compress so well that one file split can take minutes to parse. Input
    that already has enough partitions is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= 2 * parallelism:
        return df
    return df.repartition(parallelism, partition_key)
