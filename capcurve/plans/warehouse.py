"""Warehouse layout: one directory holding the keyed tables, landing zone, reports, models and site data."""

import uuid
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from capcurve.league import PROJECTOR_MODEL, TREND_MODEL
from capcurve.models.projector import Projector
from capcurve.models.registry import (
    ModelRegistry,
    get_champion_runs,
    load_trend_curve,
    load_projector,
)
from capcurve.models.trend import TrendCurve
from capcurve.operators import rosters
from capcurve.operators.carried import total_field_names
from capcurve.operators.digests import DIGEST_TYPE
from capcurve.operators.features import (
    FEATURE_KEY,
    WINDOW_FRAMES,
    MEASURES,
    PLAYER_SEASON_KEY,
    SNAPSHOT_KEY,
    STATISTIC_COLUMNS,
    games_column,
)
from capcurve.operators.gamelogs import GAME_KEY, build_games_from_records
from capcurve.sources.files import Location, VersionedDocument
from capcurve.sources.raw import COUNT_COLUMNS_DDL, SCHEMAS, RawTables
from capcurve.sources.tables import SLOTS, TableSpec, Table

_CORES_PER_BUCKET = 8
_GAME_COUNT_COLUMNS = set(map(games_column, WINDOW_FRAMES))
_MODEL_INPUTS_DDL = (
    "".join(
        f"{name} {'int' if name in _GAME_COUNT_COLUMNS else 'double'}, "
        for name in STATISTIC_COLUMNS
    )
    + "prior_games_played int, prior_ws double, prior_ws_per_48 double, prior_vorp double, "
    + "prior_bpm double"
)
_PAST_TOTALS_DDL = ", ".join(
    f"`{name}`: bigint" for name in total_field_names(MEASURES)
)
_RECENT_GAME_DDL = ", ".join(
    ["game_date: date", "game_id: string", *(f"{name}: int" for name in MEASURES)]
)

TABLE_SPECS = {
    "ids": TableSpec(SCHEMAS["player_ids"], ["nba_id"]),
    "players": TableSpec(
        "nba_id bigint, first_name string, last_name string", ["nba_id"]
    ),
    "salary_caps": TableSpec(SCHEMAS["salary_caps"], ["season"]),
    "advanced_stats": TableSpec(
        "bref_id string, season string, games_played int, ws double, ws_per_48 double, "
        "vorp double, bpm double",
        rosters.RATED_SEASON,
    ),
    "contracts": TableSpec(
        "bref_id string, season string, salary bigint, source string",
        rosters.RATED_SEASON,
    ),
    "gamelogs": TableSpec(
        "game_id string, nba_id bigint, season string, game_date date, minutes_played int, "
        f"{COUNT_COLUMNS_DDL}, plus_minus int, source_file string, source_record bigint",
        GAME_KEY,
        by_season=True,
        dated_by="game_date",
        bucketed_by="nba_id",
    ),
    "rejected_gamelogs": TableSpec(
        f"{SCHEMAS['raw_gamelogs']}, reason string", ["record_id"]
    ),
    "refused_game_files": TableSpec(
        "object_key string, partition_date date, status string, records int, missing_fields string",
        ["object_key"],
    ),
    "rejected_file_records": TableSpec(
        "object_key string, record_no int, game_id string, player_id bigint, season_year string, "
        "game_date string, min_text string, reason string",
        ["object_key", "record_no"],
    ),
    "page_errors": TableSpec(
        "page_id bigint, page_kind string, season_end_year int, url string, reason string, unfinished boolean",
        ["page_id"],
    ),
    "feature_snapshots": TableSpec(
        "nba_id bigint, bref_id string, season string, milestone_n int, snapshot_date date, "
        f"{_MODEL_INPUTS_DDL}, label_games_played int, label_bpm double",
        SNAPSHOT_KEY,
        by_season=True,
    ),
    "inference_features": TableSpec(
        "nba_id bigint, bref_id string, season string, game_number int, game_id string, "
        f"snapshot_date date, {_MODEL_INPUTS_DDL}",
        FEATURE_KEY,
        by_season=True,
        dated_by="snapshot_date",
        bucketed_by="nba_id",
    ),
    "validated_features": TableSpec(
        f"nba_id bigint, season string, games_digest {DIGEST_TYPE}, features_digest {DIGEST_TYPE}",
        PLAYER_SEASON_KEY,
        by_season=True,
    ),
    "running_totals": TableSpec(
        f"nba_id bigint, season string, past struct<{_PAST_TOTALS_DDL}>, recent array<struct<{_RECENT_GAME_DDL}>>",
        PLAYER_SEASON_KEY,
        by_season=True,
        bucketed_by="nba_id",
    ),
    "predictions": TableSpec(
        "nba_id bigint, bref_id string, season string, game_number int, snapshot_date date, "
        "predicted_bpm double, trend_cap_pct double, salary bigint, cap_pct double, "
        "delta_from_trend double, model_version string",
        FEATURE_KEY,
        by_season=True,
        dated_by="snapshot_date",
        bucketed_by="nba_id",
    ),
    "board": TableSpec(
        "season string, nba_id bigint, bref_id string, name string, games_played int, "
        "snapshot_date date, predicted_bpm double, salary bigint, cap_pct double, "
        "trend_cap_pct double, delta_from_trend double",
        ["nba_id", "season"],
        by_season=True,
    ),
    "model_runs": TableSpec(f"{SCHEMAS['model_runs']}, folder string", ["run_id"]),
}


class League(Protocol):
    """Interface to the inputs other than games: cleaned player reference tables and the champion models."""

    ids: DataFrame
    players: DataFrame
    ratings: DataFrame
    contracts: DataFrame
    caps: DataFrame
    projector: Projector
    curve: TrendCurve


@dataclass(frozen=True)
class Warehouse:
    """A warehouse handle scoped to one run. It implements ``League`` by reading the stored tables.

    Large tables are written in ``player_buckets`` buckets, by default one per eight cluster cores.
    More buckets make late-arriving games cheaper to process and produce smaller files.
    """

    root: Location
    run_name: str = field(default_factory=lambda: f"run-{uuid.uuid4().hex}")
    player_buckets: int | None = None

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, player_buckets: int | None = None
    ) -> "Warehouse":
        return cls(Location(spark, path), player_buckets=player_buckets)

    def for_run(self, run_name: str) -> "Warehouse":
        """Return this warehouse scoped to a named run, whose attempts share row stamps and a journal."""
        return replace(self, run_name=run_name)

    def __getitem__(self, name: str) -> Table:
        num_buckets = (
            self.player_buckets
            or self.spark.sparkContext.defaultParallelism // _CORES_PER_BUCKET
        )
        return Table(
            self.root / "tables" / name,
            TABLE_SPECS[name],
            self.run_name,
            min(max(num_buckets, 1), SLOTS),
        )

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    @property
    def landing(self) -> Location:
        return self.root / "landing"

    @property
    def reports(self) -> Location:
        return self.root / "reports"

    @property
    def site(self) -> Location:
        return self.root / "site"

    @property
    def journal(self) -> VersionedDocument:
        """The record of this run's completed steps."""
        return VersionedDocument(self.root / "runs" / self.run_name)

    @property
    def registry(self) -> ModelRegistry:
        return ModelRegistry(self["model_runs"], self.root / "models")

    @property
    def games(self) -> DataFrame:
        return self["gamelogs"].read()

    @property
    def ids(self) -> DataFrame:
        return self["ids"].read()

    @property
    def players(self) -> DataFrame:
        return self["players"].read()

    @property
    def ratings(self) -> DataFrame:
        return self["advanced_stats"].read()

    @property
    def contracts(self) -> DataFrame:
        return self["contracts"].read()

    @property
    def caps(self) -> DataFrame:
        return self["salary_caps"].read()

    @property
    def projector(self) -> Projector:
        return self.registry.projector()

    @property
    def curve(self) -> TrendCurve:
        return self.registry.curve()


@dataclass(frozen=True)
class RawLeague:
    """A ``League`` derived directly from a directory of raw tables, for jobs that need no persisted state."""

    spark: SparkSession
    folder: str

    @property
    def raw(self) -> RawTables:
        return RawTables(self.spark, self.folder)

    def games(self, records_df: DataFrame | None = None) -> DataFrame:
        """Build games from ``records_df`` (the full feed by default). The result is lazily evaluated."""
        return build_games_from_records(
            self.raw["raw_gamelogs"] if records_df is None else records_df, self.ids
        )

    @cached_property
    def ids(self) -> DataFrame:
        return self.raw["player_ids"]

    @cached_property
    def players(self) -> DataFrame:
        return rosters.select_known_players(self.raw["raw_players"], self.ids)

    @cached_property
    def ratings(self) -> DataFrame:
        return rosters.build_ratings_from_feed(self.raw["raw_season_stats"], self.ids)

    @cached_property
    def contracts(self) -> DataFrame:
        records_df = rosters.select_contract_records(self.raw["raw_contracts"])
        return rosters.build_contracts_from_feed(records_df, self.ids)

    @cached_property
    def caps(self) -> DataFrame:
        return self.raw["salary_caps"]

    @cached_property
    def projector(self) -> Projector:
        return load_projector(self.spark, self._champions.get(PROJECTOR_MODEL))

    @cached_property
    def curve(self) -> TrendCurve:
        return load_trend_curve(self._champions.get(TREND_MODEL))

    @cached_property
    def _champions(self) -> dict:
        return get_champion_runs(self.raw["model_runs"])
