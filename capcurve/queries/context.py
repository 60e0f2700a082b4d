"""Shared dates, output feature columns and cleaned game logs for the built-in queries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from capcurve.league import ROLLING_WINDOW_SIZES
from capcurve.operators import features
from capcurve.operators.ordered import frame_prefix
from capcurve.plans.warehouse import RawLeague
from capcurve.sources.scratch import materialize

# Annual retraining date, which determines the train, validation and test seasons.
AS_OF = date(2026, 8, 1)

# Incremental queries run first on records that landed before this date, then on the full dataset.
FIRST_LOAD_DATE = date(2026, 2, 1)

# Feature queries return all season-to-date statistics, but only a subset for each rolling window.
_ROLLING_OUTPUT_STATS = ("games", "pts_pg", "pts_per_36", "fg_pct", "ts_pct")
_OUTPUT_COLUMNS = (
    "snapshot_date",
    *features.frame_statistic_names(None),
    *(
        frame_prefix(size) + name
        for size in ROLLING_WINDOW_SIZES
        for name in _ROLLING_OUTPUT_STATS
    ),
    *features.PRIOR_COLUMNS,
)
FEATURE_COLUMNS = ("nba_id", "bref_id", "season", "game_number", *_OUTPUT_COLUMNS)
SNAPSHOT_COLUMNS = (
    "nba_id",
    "bref_id",
    "season",
    "milestone_n",
    *_OUTPUT_COLUMNS,
    *features.LABEL_COLUMNS,
)


def is_in_first_load() -> Column:
    """Return a predicate matching game records that landed before ``FIRST_LOAD_DATE``."""
    return col("landed_at") < lit(FIRST_LOAD_DATE).cast("timestamp_ntz")


def materialize_games(
    league: RawLeague,
    records: DataFrame | None = None,
    columns: Sequence[str] = features.INPUT_COLUMNS,
) -> DataFrame:
    """Clean and materialize the games in ``records`` (default: all) for reuse across feature passes.

    The result is stored as Parquet so that each pass benefits from column pruning.
    """
    return materialize(league.games(records).select(*columns), "games")
