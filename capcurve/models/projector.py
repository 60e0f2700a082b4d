"""Models that predict full-season BPM from an in-season snapshot."""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import Protocol

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    sqrt,
    transform,
    var_pop,
)

from capcurve.errors import MissingInputError
from capcurve.functions.parsing import finite_or_null
from capcurve.models.dataset import FEATURES
from capcurve.operators.features import SNAPSHOT_KEY
from capcurve.sources.files import Location

# MLlib trees do not accept nulls. A sentinel below every real value lets them split on missingness.
MISSING_SENTINEL = -1e30

IMPORTANCE_SCHEMA = "feature string, importance double, importance_rank int"
LEARNING_CURVE_SCHEMA = "round_no int, validation_rows bigint, baseline_rmse double, validation_rmse double, is_best boolean"


class Projector(Protocol):
    version: int

    def project(self, snapshots_df: DataFrame) -> DataFrame:
        """Add a non-null ``predicted_bpm`` column. The input must have the columns in ``FEATURES``."""


def is_finite(number: float | None) -> bool:
    return number is not None and math.isfinite(number)


@dataclass(frozen=True)
class LinearProjector:
    """A linear model with an intercept. Missing or non-finite features are treated as zero."""

    version: int
    intercept: float
    weights: tuple[tuple[str, float], ...]

    @classmethod
    def from_run(cls, run: Row) -> "LinearProjector":
        """Build a projector from a registry row, ignoring invalid entries and unknown features."""
        weights = tuple(
            (entry.feature, entry.weight)
            for entry in run.weights or ()
            if entry and entry.feature in FEATURES and is_finite(entry.weight)
        )
        return cls(
            run.model_version,
            run.intercept if is_finite(run.intercept) else 0.0,
            weights,
        )

    def project(self, snapshots_df: DataFrame) -> DataFrame:
        terms = (
            weight * coalesce(finite_or_null(col(name)), lit(0.0))
            for name, weight in self.weights
        )
        return snapshots_df.withColumn(
            "predicted_bpm", sum(terms, lit(float(self.intercept)))
        )


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting with squared-error loss and no early stopping.

    MLlib samples rows within each partition, so the model depends on the partitioning. The partition
    count is derived from the row count alone, so the same data produces the same model on any cluster.
    """

    trees: int = 500
    depth: int = 4
    learning_rate: float = 0.05
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    seed: int = 42
    rows_per_partition: int = 100_000

    def partitions(self, row_count: int) -> int:
        """Return the partition count. Small tables use at most four, as task startup overhead dominates beyond that."""
        return max(
            min(4, math.ceil(row_count / 5000)),
            math.ceil(row_count / self.rows_per_partition),
        )


@dataclass(frozen=True)
class BoostedProjector:
    """A gradient-boosted tree model and its ordered feature names."""

    trees: GBTRegressionModel
    features: tuple[str, ...] = FEATURES
    version: int = 0

    @classmethod
    def fit(
        cls, train_df: DataFrame, settings: BoostingSettings = BoostingSettings()
    ) -> "BoostedProjector":
        """Train a model to predict ``label_bpm`` from a stored or checkpointed DataFrame of snapshots."""
        row_count = train_df.count()
        if row_count == 0:
            raise MissingInputError("there are no snapshots to train on")
        regressor = GBTRegressor(
            featuresCol="_inputs",
            labelCol="label_bpm",
            predictionCol="predicted_bpm",
            lossType="squared",
            maxIter=settings.trees,
            maxDepth=settings.depth,
            # MLlib fits each tree to the gradient of the squared error, which is twice the residual.
            stepSize=settings.learning_rate / 2,
            subsamplingRate=settings.row_sampling,
            featureSubsetStrategy=str(float(settings.feature_sampling)),
            seed=settings.seed,
        )
        partitioned_df = train_df.repartition(
            settings.partitions(row_count), *SNAPSHOT_KEY
        ).sortWithinPartitions(SNAPSHOT_KEY)
        return cls(
            regressor.fit(
                partitioned_df.select(
                    _assemble_feature_vector(FEATURES), "label_bpm"
                ).checkpoint()
            )
        )

    @classmethod
    def load(cls, folder: Location, version: int = 0) -> "BoostedProjector":
        features = tuple(folder.read_json("feature_columns.json"))
        return cls(GBTRegressionModel.load((folder / "model").path), features, version)

    def save(self, folder: Location) -> None:
        self.trees.save((folder / "model").path)
        folder.create_json("feature_columns.json", self.features)

    def project(self, snapshots_df: DataFrame) -> DataFrame:
        return self.trees.transform(
            snapshots_df.select("*", _assemble_feature_vector(self.features))
        ).drop("_inputs")

    def learning_curve(
        self, train_df: DataFrame, validation_df: DataFrame
    ) -> DataFrame:
        """Return the validation RMSE per boosting round, with the baseline RMSE of predicting the training mean.

        ``is_best`` flags the earliest round with the lowest RMSE. An empty validation set produces no rows.
        """
        residual = col("label_bpm") - train_df.agg(avg("label_bpm")).first()[0]
        row_count, baseline_rmse = validation_df.agg(
            count("*"), sqrt(avg(residual * residual))
        ).first()
        rmse_by_round = (
            list(map(math.sqrt, self._squared_errors(validation_df)))
            if row_count
            else []
        )
        best_index = min(
            range(len(rmse_by_round)), key=rmse_by_round.__getitem__, default=None
        )
        rows = [
            (i + 1, row_count, baseline_rmse, rmse, i == best_index)
            for i, rmse in enumerate(rmse_by_round)
        ]
        return train_df.sparkSession.createDataFrame(rows, LEARNING_CURVE_SCHEMA)

    def importances(self, train_df: DataFrame) -> DataFrame:
        """Rank features by their share of the total reduction in training MSE.

        MLlib's built-in importances count every tree's gain in full, although all trees after the first
        are scaled by the step size. Here each tree is weighted by its actual MSE reduction.
        """
        mse_by_round = [
            train_df.agg(var_pop("label_bpm")).first()[0],
            *self._squared_errors(train_df),
        ]
        mse_reduction = sum(
            max(before - after, 0) * tree.featureImportances.toArray()
            for (before, after), tree in zip(pairwise(mse_by_round), self.trees.trees)
        )
        feature_importances = zip(
            self.features, (mse_reduction / (mse_reduction.sum() or 1)).tolist()
        )
        ranked = sorted(feature_importances, key=lambda entry: (-entry[1], entry[0]))
        rows = [(*entry, rank) for rank, entry in enumerate(ranked, start=1)]
        return train_df.sparkSession.createDataFrame(rows, IMPORTANCE_SCHEMA)

    def _squared_errors(self, snapshots_df: DataFrame) -> list[float]:
        """Compute the MSE after each boosting round in a single pass."""
        return list(
            self.trees.evaluateEachIteration(
                snapshots_df.select(
                    _assemble_feature_vector(self.features), "label_bpm"
                ),
                "squared",
            )
        )


def _assemble_feature_vector(features: tuple[str, ...]) -> Column:
    values = array(*features).cast("array<double>")
    imputed = transform(
        values, lambda value: coalesce(finite_or_null(value), lit(MISSING_SENTINEL))
    )
    return array_to_vector(imputed).alias("_inputs")
