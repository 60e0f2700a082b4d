"""Training data for the projector: season splits and feature columns."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    count,
    count_if,
    lit,
    posexplode,
    when,
)

from capcurve.errors import MissingInputError
from capcurve.functions.seasons import Season
from capcurve.league import FIRST_TRAINING_SEASON
from capcurve.operators.features import PRIOR_COLUMNS, SNAPSHOT_KEY, STATISTIC_COLUMNS

# ``games_seen`` is excluded because it always equals the milestone.
FEATURES = (
    "milestone_n",
    *(name for name in STATISTIC_COLUMNS if name != "games_seen"),
    *PRIOR_COLUMNS,
)
HOLDOUT_SPLITS = ("validation", "test")


@dataclass(frozen=True)
class SeasonSplit:
    """A chronological split, so a model is always evaluated on seasons later than its training data."""

    train: tuple[str, ...]
    validation: str
    test: str

    @classmethod
    def as_of(
        cls, as_of_date: date, first_season: str = FIRST_TRAINING_SEASON
    ) -> "SeasonSplit":
        """Build a split that tests on the last completed season and validates on the one before it."""
        test = Season.last_completed(as_of_date)
        validation = test.shifted(-1)
        train_years = range(
            Season.parse(first_season).start_year, validation.start_year
        )
        if not train_years:
            raise MissingInputError(
                f"no season to train on from {first_season} as of {as_of_date}"
            )
        return cls(
            tuple(Season(year).label for year in train_years),
            validation.label,
            test.label,
        )

    def tag(self, snapshots_df: DataFrame) -> DataFrame:
        """Add a ``split`` column: ``train``, ``validation``, ``test`` or ``excluded``."""
        season = col("season")
        split = (
            when(season == self.test, "test")
            .when(season == self.validation, "validation")
            .when(
                array_contains(F.split(lit(" ".join(self.train)), " "), season), "train"
            )
            .otherwise("excluded")
        )
        return snapshots_df.withColumn("split", split)


def build_feature_matrix(snapshots_df: DataFrame, split: SeasonSplit) -> DataFrame:
    """Return the split, label and ``inputs`` array (in ``FEATURES`` order) for each non-excluded snapshot.

    Missing feature values are null.
    """
    feature_array = array(*FEATURES).cast("array<double>")
    return (
        split.tag(snapshots_df)
        .filter(col("split") != "excluded")
        .select(*SNAPSHOT_KEY, feature_array.alias("inputs"), "label_bpm", "split")
    )


def profile_feature_matrix(matrix_df: DataFrame) -> DataFrame:
    """Compute the row count, null count, min, max and mean absolute value per split and feature."""
    aggregations = {
        "row_count": count("*"),
        "missing": count_if(col("value").isNull()),
        "min_value": F.min("value"),
        "max_value": F.max("value"),
        "mean_abs_value": avg(F.abs("value")),
    }
    index = col("place")
    return (
        matrix_df.select("split", posexplode("inputs").alias("place", "value"))
        .groupBy("split", "place")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .select(
            "split",
            lit(list(FEATURES))[index].alias("feature"),
            (index + 1).alias("feature_no"),
            *aggregations,
        )
    )
