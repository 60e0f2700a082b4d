"""Registry of training runs and the promotion rules that select each model's champion version.

The registry grows by one row per training run, regardless of data size.
"""

import logging
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, when

from capcurve.errors import MissingInputError
from capcurve.league import PROJECTOR_MODEL, TREND_MODEL
from capcurve.models.projector import BoostedProjector, LinearProjector, Projector
from capcurve.models.trend import TrendCurve
from capcurve.sources.files import Location, VersionedDocument
from capcurve.sources.tables import Table

log = logging.getLogger(__name__)


def with_promotion_decisions(runs_df: DataFrame) -> DataFrame:
    """Add each run's promotion decision by applying the promotion rules in version order.

    A projector must have a strictly lower test RMSE than the champion. A trend model reflects the latest
    salaries, so it always replaces the previous one. A run with a missing metric is never promoted.
    """
    model_window = Window.partitionBy("model_name")
    prior_runs_window = model_window.orderBy("model_version").rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_trend = col("model_name") == TREND_MODEL
    metric = col("new_metric")
    is_promoted = col("promoted")
    run_metric = when(is_trend, col("training_rows").cast("double")).otherwise(
        nanvl("test_rmse", lit(None))
    )
    reason = (
        when(metric.isNull(), "missing metric")
        .when(is_trend, "annual calibration refresh")
        .when(col("champion_metric").isNull(), "no existing champion")
        .when(is_promoted, "test_rmse improved")
        .otherwise("test_rmse did not improve")
    )
    champion_version = F.max(when(is_promoted, col("model_version"))).over(model_window)
    return (
        runs_df.filter(col("model_name").isin(PROJECTOR_MODEL, TREND_MODEL))
        .withColumn("new_metric", run_metric)
        .withColumn(
            "champion_metric", when(~is_trend, F.min(metric).over(prior_runs_window))
        )
        .withColumn(
            "promoted", coalesce(metric < col("champion_metric"), metric.isNotNull())
        )
        .withColumns(
            {
                "reason": reason,
                "is_champion": col("model_version").eqNullSafe(champion_version),
            }
        )
    )


def get_champion_runs(runs_df: DataFrame) -> dict[str, Row]:
    """Return the champion run for each model that has one, keyed by model name."""
    return {
        run.model_name: run
        for run in with_promotion_decisions(runs_df)
        .filter(col("is_champion"))
        .collect()
    }


def load_projector(spark: SparkSession, run: Row | None) -> Projector:
    """Load a boosted projector from the run's folder, or a linear one from its weights if no folder is set."""
    if run is None:
        raise MissingInputError(f"no usable {PROJECTOR_MODEL} is registered")
    if folder := run.asDict().get("folder"):
        return BoostedProjector.load(Location(spark, folder), run.model_version)
    return LinearProjector.from_run(run)


def load_trend_curve(run: Row | None) -> TrendCurve:
    curve = TrendCurve.through((run and run.knots) or ())
    if not curve.knots:
        raise MissingInputError(f"no usable {TREND_MODEL} is registered")
    return curve


def load_all_projectors(runs_df: DataFrame) -> dict[str, Projector]:
    """Load all registered projectors, keyed by run id."""
    projector_runs = runs_df.filter(col("model_name") == PROJECTOR_MODEL).collect()
    return {
        run.run_id: load_projector(runs_df.sparkSession, run) for run in projector_runs
    }


@dataclass(frozen=True)
class ModelRegistry:
    """A registry backed by a runs table, a folder of model artifacts and a record of champion versions."""

    runs: Table
    root: Location

    def adopt(self, external_runs_df: DataFrame) -> None:
        """Import externally registered runs whose model parameters are stored inline in the row."""
        self.runs.insert_absent(external_runs_df.withColumn("folder", lit(None)))

    def new_folder(self, model_name: str) -> Location:
        """Return a unique folder for a run's model and reports. It is ignored until the run is registered."""
        return self.root / model_name / f"run-{uuid.uuid4().hex}"

    def register(self, model_name: str, folder: Location, **fields) -> int:
        """Register a completed run as the next version of its model and return that version."""
        model_runs_df = self.runs.read().filter(col("model_name") == model_name)
        run = {
            "run_id": folder.name,
            "model_name": model_name,
            "model_version": (model_runs_df.agg(F.max("model_version")).first()[0] or 0)
            + 1,
            "started_at": datetime.now(UTC).replace(tzinfo=None),
            "folder": folder.path,
        }
        new_run_df = self.root.spark.createDataFrame(
            [run | fields], self.runs.layout.columns
        )
        self.runs.insert_absent(new_run_df)
        return run["model_version"]

    def promote(self) -> DataFrame:
        """Update the champion versions according to the promotion rules and return all decisions."""
        decisions_df = with_promotion_decisions(self.runs.read())
        champion_or_unscored_runs = (
            decisions_df.filter(col("is_champion") | col("new_metric").isNull())
            .drop("weights", "knots")
            .collect()
        )
        for run in champion_or_unscored_runs:
            if not run.is_champion:
                log.error(
                    "%s version %s has no metric to judge it by",
                    run.model_name,
                    run.model_version,
                )
        self._marks.update(
            {
                run.model_name: run.model_version
                for run in champion_or_unscored_runs
                if run.is_champion
            }
        )
        return decisions_df

    def champions(self) -> dict[str, int]:
        return self._marks.latest()[1]

    def run(self, model_name: str, version: int | None = None) -> Row | None:
        """Return the run for the given model version, defaulting to the champion."""
        target_version = (
            self.champions().get(model_name) if version is None else version
        )
        model_runs_df = self.runs.read().filter(col("model_name") == model_name)
        return model_runs_df.filter(col("model_version") == target_version).first()

    def projector(self, version: int | None = None) -> Projector:
        return load_projector(self.root.spark, self.run(PROJECTOR_MODEL, version))

    def curve(self, version: int | None = None) -> TrendCurve:
        return load_trend_curve(self.run(TREND_MODEL, version))

    @property
    def _marks(self) -> VersionedDocument:
        return VersionedDocument(self.root / "champions")
