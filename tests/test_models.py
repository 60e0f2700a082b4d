import json
import math
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from capcurve.errors import MissingInputError
from capcurve.models.dataset import FEATURES
from capcurve.models.projector import BoostedProjector, BoostingSettings
from capcurve.models.registry import load_trend_curve, with_promotion_decisions
from capcurve.models.trend import TrendCurve
from capcurve.queries import features_sql, modelling, modelling_sql
from tests.league import make_model_run
from tests.support import connect_duckdb, make_df, settings, values

# Each tree triggers several Spark jobs, so tests train a small ensemble against the same accuracy thresholds.
SMALL_MODEL_SETTINGS = BoostingSettings(trees=12)


def evaluate_curve(spark, curve: TrendCurve, bpm_values: list) -> list:
    df = make_df(spark, list(enumerate(bpm_values)), "n int, bpm double")
    return [cap_pct for _, cap_pct in values(curve.apply(df), "n", "trend_cap_pct")]


def test_trend_pools_adjacent_violators_interpolates_and_clamps(spark):
    curve = TrendCurve.fit(
        make_df(
            spark,
            [(-0.0, 1), (1, 2), (1, 6), (2, 1), (4, 7)],
            "bpm double, cap_pct double",
        )
    )
    assert evaluate_curve(spark, curve, [-5, -0.0, 0.5, 1.5, 3, 4, 9, None]) == [
        1,
        1,
        2,
        3,
        5,
        7,
        7,
        None,
    ]


def test_trend_matches_exact_isotonic_fit_across_partitions(spark):
    rng = random.Random(5)
    cap_pcts = [n / 150 + rng.gauss(0, 1) for n in range(300)]
    prefix_sums = np.cumsum([0, *cap_pcts])
    means = [
        (prefix_sums[start + 1 :] - prefix_sums[start]) / np.arange(1, 301 - start)
        for start in range(300)
    ]
    expected = [
        max(means[start][n - start :].min() for start in range(n + 1))
        for n in range(300)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        curve = TrendCurve.fit(
            make_df(spark, list(enumerate(cap_pcts)), "bpm double, cap_pct double")
        )
    assert evaluate_curve(spark, curve, list(range(300))) == pytest.approx(
        expected, abs=1e-12
    )


def test_trend_handles_single_knot_empty_and_missing_curves(spark):
    assert (
        evaluate_curve(spark, TrendCurve.through([(1.0, 0.2)]), [0, 1, 2]) == [0.2] * 3
    )
    assert evaluate_curve(
        spark, TrendCurve.fit(make_df(spark, [], "bpm double, cap_pct double")), [0]
    ) == [None]
    with pytest.raises(MissingInputError):
        load_trend_curve(None)


def test_trend_prefers_predicted_bpm_and_requires_bpm_column(spark):
    curve = TrendCurve.through([(0.0, 0.0), (1.0, 1.0)])
    df = make_df(spark, [(0.25, 0.75)], "predicted_bpm double, bpm double")
    assert curve.apply(df).first().trend_cap_pct == 0.25
    with pytest.raises(MissingInputError):
        curve.apply(df.toDF("a", "b"))


def test_invalid_weights_and_knots_are_ignored(league):
    assert (league.projector.version, league.projector.weights) == (
        2,
        (("pts_pg", 0.1), ("prior_bpm", 0.5)),
    )
    assert league.curve.knots == ((-2, 0.1), (4, 0.4))


def test_projector_promotion_requires_strictly_lower_rmse_than_champion(
    spark, warehouse, caplog
):
    rmse_values = [None, 1.7, 1.7, 1.6, 1.65, math.nan]
    runs = [
        make_model_run("bpm-projector", n, test_rmse=rmse)
        for n, rmse in enumerate(rmse_values)
    ]
    runs += [
        make_model_run("bpm-to-cap-trend", n, training_rows=row_count)
        for n, row_count in enumerate([9, 5, None])
    ]
    registry = warehouse.registry
    with pytest.raises(MissingInputError):
        registry.projector()
    registry.adopt(make_df(spark, runs, "model_runs"))
    promoted = [
        decision[-1] for decision in values(registry.promote(), "run_id", "promoted")
    ]
    assert promoted == [False, True, False, True, False, False, True, True, False]
    assert registry.champions() == {"bpm-projector": 3, "bpm-to-cap-trend": 1}
    assert registry.projector().version == 3
    assert caplog.text.count("has no metric") == 3
    assert (
        with_promotion_decisions(make_df(spark, runs[:1], "model_runs"))
        .first()
        .is_champion
        is False
    )


def test_projector_beats_mean_baseline_on_holdout_seasons(spark, medium):
    train_mean_sql = f"SELECT avg(label_bpm) FROM ({modelling_sql.CHRONOLOGICAL_SPLIT}) WHERE split = 'train'"
    [(mean,)] = connect_duckdb(medium).sql(train_mean_sql).fetchall()
    holdouts = (
        modelling.train_projector(spark, medium, SMALL_MODEL_SETTINGS)
        .toArrow()
        .to_pandas()
        .groupby("split")
    )
    assert set(holdouts.groups) == {"validation", "test"}
    for _, rows in holdouts:
        assert np.linalg.norm(
            rows.label_bpm - rows.predicted_bpm
        ) <= 0.85 * np.linalg.norm(rows.label_bpm - mean)


def test_feature_importances_match_explained_variance(spark):
    # Synthetic data with five independent binary features, one more than the depth of the first tree.
    coefs = dict(zip(FEATURES[1:], (5, 4, 3, 2, 1)))
    binary_features = {name: f"bit_get(id, {bit})" for bit, name in enumerate(coefs)}
    train_df = spark.range(320).selectExpr(
        "id AS nba_id",
        "'2020-21' AS season",
        *(f"{binary_features.get(name, 0)} AS {name}" for name in FEATURES),
        " + ".join(f"{coef}D * {binary_features[name]}" for name, coef in coefs.items())
        + " AS label_bpm",
    )
    projector = BoostedProjector.fit(
        train_df,
        BoostingSettings(6, learning_rate=0.3, row_sampling=1, feature_sampling=1),
    )
    importances = dict(values(projector.importances(train_df), "feature", "importance"))
    assert [importances[name] for name in coefs] == pytest.approx(
        [coef**2 / 55 for coef in coefs.values()], abs=1e-3
    )


def make_snapshots(spark, count: int, label, **feature_cols):
    columns = {name: feature_cols.get(name, lit(0)) for name in FEATURES}
    columns |= {"nba_id": col("id"), "season": lit("2020-21"), "label_bpm": label}
    return spark.range(count).withColumns(columns)


def test_subsequent_trees_add_residual_scaled_by_learning_rate(spark):
    # The first stump splits on the strong feature, leaving a residual of +/-0.5 from the weak one.
    strong_feature = col("id") % 2
    weak_feature = floor(col("id") / 2) % 2
    train_df = make_snapshots(
        spark,
        40,
        10.0 * strong_feature + weak_feature,
        pts_pg=strong_feature,
        reb_pg=weak_feature,
    )
    projector = BoostedProjector.fit(
        train_df, BoostingSettings(trees=2, depth=1, row_sampling=1, feature_sampling=1)
    )
    predictions = dict(
        values(projector.project(train_df), "label_bpm", "predicted_bpm")
    )
    assert predictions == pytest.approx({0: 0.475, 1: 0.525, 10: 10.475, 11: 10.525})

    # With the weak feature's effect inverted, the second tree increases the validation error.
    validation_df = train_df.withColumn(
        "label_bpm", 10.0 * strong_feature + 1 - weak_feature
    )
    first, second = projector.learning_curve(train_df, validation_df).collect()
    assert first == pytest.approx((1, 40, math.sqrt(25.25), 0.5, True))
    assert second == pytest.approx((2, 40, math.sqrt(25.25), 0.525, False))
    assert projector.learning_curve(train_df, train_df.limit(0)).isEmpty()


def test_training_is_deterministic_across_core_counts(spark, monkeypatch):
    noise = {name: F.hash("id", lit(name)) % 100 for name in FEATURES[1:6]}
    train_df = make_snapshots(
        spark, 12_000, sum(noise.values()) + F.hash("id") % 50.0, **noise
    ).checkpoint()

    def fit_and_predict(cores: int) -> list:
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        with settings(spark, {"spark.sql.shuffle.partitions": str(cores)}):
            projector = BoostedProjector.fit(
                train_df.repartition(cores),
                BoostingSettings(3, rows_per_partition=5000),
            )
        return [
            bpm for _, bpm in values(projector.project(train_df), "id", "predicted_bpm")
        ]

    np.testing.assert_allclose(
        fit_and_predict(1), fit_and_predict(7), rtol=1e-12, atol=1e-12
    )


def test_feature_importances_are_ranked_and_sum_to_one(spark, small):
    ranked = values(
        modelling.feature_importance(spark, small, SMALL_MODEL_SETTINGS),
        "importance_rank",
        "importance",
        "feature",
    )
    assert sorted(feature for *_, feature in ranked) == sorted(FEATURES)
    assert [
        rank for rank, *_ in sorted(ranked, key=lambda row: (-row[1], row[2]))
    ] == list(range(1, 66))
    assert sum(importance for _, importance, _ in ranked) == pytest.approx(1)


def test_new_models_score_every_game(spark, small, small_duck):
    scored = (
        modelling.score_with_new_models(spark, small, SMALL_MODEL_SETTINGS)
        .toArrow()
        .to_pandas()
    )
    bpm_values, cap_pcts = zip(
        *sorted(small_duck.sql(modelling_sql.FITTED_KNOTS).fetchall())
    )
    assert len(scored) == len(small_duck.sql(features_sql.NUMBER_GAMES).fetchall())
    assert np.isfinite(scored.predicted_bpm).all()
    np.testing.assert_allclose(
        scored.trend_cap_pct, np.interp(scored.predicted_bpm, bpm_values, cap_pcts)
    )
    np.testing.assert_allclose(
        scored.delta_from_trend, scored.cap_pct - scored.trend_cap_pct
    )
