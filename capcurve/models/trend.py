"""The league's pay trend: a curve that maps BPM to share of the salary cap."""

import json
import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from statistics import fmean

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    element_at,
    from_json,
    greatest,
    least,
    lit,
    when,
)

from capcurve.errors import MissingInputError
from capcurve.models.isotonic import fit_isotonic_blocks
from capcurve.models.projector import is_finite

# The BPM range of the site's chart.
CHART_RANGE = (-15, 15)


def aggregate_by_bpm(calibration_df: DataFrame) -> DataFrame:
    """Return the row count and mean ``cap_pct`` per ``bpm``, the sufficient statistics for a least-squares fit."""
    return calibration_df.groupBy((col("bpm") + 0.0).alias("bpm")).agg(
        count("*").alias("row_count"), avg("cap_pct").alias("mean_cap_pct")
    )


@dataclass(frozen=True)
class TrendCurve:
    """A piecewise linear curve through ``(bpm, cap_pct)`` knots sorted by BPM, constant outside their range."""

    knots: tuple[tuple[float, float], ...]

    @classmethod
    def through(
        cls, points: Iterable[tuple[float | None, float | None] | None]
    ) -> "TrendCurve":
        """Build a curve from the finite points, averaging those with the same BPM."""
        cap_pcts_by_bpm = defaultdict(list)
        for point in points:
            if point and all(map(is_finite, point)):
                cap_pcts_by_bpm[point[0] + 0.0].append(point[1])
        return cls(
            tuple((bpm, fmean(cap_pcts_by_bpm[bpm])) for bpm in sorted(cap_pcts_by_bpm))
        )

    @classmethod
    def fit(cls, calibration_df: DataFrame) -> "TrendCurve":
        """Fit an isotonic regression of ``cap_pct`` on ``bpm``. An empty input produces a curve with no knots."""
        return cls.fit_pooled(aggregate_by_bpm(calibration_df).checkpoint())

    @classmethod
    def fit_pooled(cls, aggregated_df: DataFrame) -> "TrendCurve":
        """Fit a curve to the output of ``aggregate_by_bpm``. Pre-aggregating avoids skew from frequent BPM values."""
        blocks = fit_isotonic_blocks(
            aggregated_df, "bpm", "mean_cap_pct", "row_count"
        ).collect()
        return cls.through(
            (bpm, block.mean) for block in blocks for bpm in {block.low, block.high}
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``trend_cap_pct`` by evaluating the curve at ``predicted_bpm``, or ``bpm`` if that column is absent."""
        bpm_col = next(
            (name for name in ("predicted_bpm", "bpm") if name in df.columns), None
        )
        if bpm_col is None:
            raise MissingInputError("the trend needs a predicted_bpm or a bpm column")
        if not self.knots:
            return df.withColumn("trend_cap_pct", lit(None).cast("double"))

        (min_bpm, _), (max_bpm, _) = self.knots[0], self.knots[-1]
        clamped_bpm = least(greatest(bpm_col, lit(min_bpm)), lit(max_bpm)) + 0.0
        bucketizer = Bucketizer(
            splits=[-math.inf, *(bpm for bpm, _ in self.knots), math.inf],
            inputCol="_bpm",
            outputCol="_piece",
        )
        segments = from_json(lit(json.dumps(self._pieces())), "array<array<double>>")
        start_bpm, start_cap_pct, slope = (col("_line")[i] for i in range(3))
        interpolated = when(
            col(bpm_col).isNotNull(), start_cap_pct + slope * (col("_bpm") - start_bpm)
        )
        return (
            bucketizer.transform(df.withColumn("_bpm", clamped_bpm))
            .withColumn("_line", element_at(segments, col("_piece").cast("int")))
            .withColumn("trend_cap_pct", interpolated)
            .drop("_bpm", "_piece", "_line")
        )

    def sample(self, spark: SparkSession, min_bpm: float, max_bpm: float) -> DataFrame:
        """Evaluate the curve in steps of 0.1 BPM from ``floor(min_bpm)`` to ``ceil(max_bpm)``."""
        grid_df = spark.range(10 * math.floor(min_bpm), 10 * math.ceil(max_bpm) + 1)
        return self.apply(
            grid_df.select(col("id").alias("bpm_tenths"), (col("id") / 10).alias("bpm"))
        )

    def sample_fitted_range(self, spark: SparkSession) -> DataFrame:
        return self.sample(spark, self.knots[0][0], self.knots[-1][0])

    def _pieces(self) -> list[tuple[float, float, float]]:
        """Return ``(bpm, cap_pct, slope)`` for the segment starting at each knot."""
        slopes = [
            (y1 - y0) / (x1 - x0)
            for (x0, y0), (x1, y1) in zip(self.knots, self.knots[1:])
        ]
        return [(*knot, slope) for knot, slope in zip(self.knots, [*slopes, 0.0])]
