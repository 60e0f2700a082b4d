import numpy as np
import pytest
from pyspark.sql.functions import col, floor

from capcurve.models.isotonic import fit_isotonic_blocks
from capcurve.models.trend import TrendCurve
from tests.support import make_df, settings, values


def brute_force_isotonic_fit(ys: np.ndarray, weights: np.ndarray) -> list[float]:
    def weighted_mean(first: int, last: int) -> float:
        return (ys * weights)[first : last + 1].sum() / weights[first : last + 1].sum()

    means = [
        [weighted_mean(first, last) for last in range(first, len(ys))]
        for first in range(len(ys))
    ]
    return [
        max(min(means[first][i - first :]) for first in range(i + 1))
        for i in range(len(ys))
    ]


@pytest.mark.parametrize(
    "last_value",
    [3.0, -400.0],
    ids=["noisy rise", "a fall that pools across all ranges"],
)
def test_deep_merge_tree_matches_brute_force_fit(spark, last_value):
    rng = np.random.default_rng(0)
    ys = np.append(np.arange(119) / 40 + rng.normal(size=119), last_value)
    weights = rng.integers(1, 5, 120)
    points = make_df(
        spark,
        list(zip(range(120), ys.tolist(), weights.tolist())),
        "x long, y double, weight long",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        blocks = values(
            fit_isotonic_blocks(points, "x", "y", "weight", fan_in=2).checkpoint(),
            "low",
            "high",
            "mean",
        )
    fitted = [mean for low, high, mean in blocks for _ in range(int(high - low) + 1)]
    np.testing.assert_allclose(fitted, brute_force_isotonic_fit(ys, weights))


def test_fit_reduces_two_million_distinct_ratings_to_few_knots(spark):
    # Salary decreases within each of the 20 steps, so each step is pooled to its mean.
    cap_pct = floor(col("id") / 100_000) + 0.5 * (1 - col("id") % 100_000 / 99_999)
    curve = TrendCurve.fit(
        spark.range(2_000_000).select(col("id").alias("bpm"), cap_pct.alias("cap_pct"))
    )
    expected = [
        (100_000 * step + offset, step + 0.25)
        for step in range(20)
        for offset in (0, 99_999)
    ]
    np.testing.assert_allclose(curve.knots, expected, rtol=1e-9)
