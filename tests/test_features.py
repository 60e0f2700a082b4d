import pytest
from pyspark.sql.functions import expr

from capcurve.errors import ValidationError
from capcurve.operators import checks, features
from capcurve.operators.ordered import MAX_UNSPLIT_ROWS_CONF
from capcurve.queries import features as queries
from capcurve.queries import features_sql
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    make_game_record,
    settings,
    values,
)


@pytest.fixture(scope="module")
def games(league):
    return league.games().checkpoint()


@pytest.fixture(scope="module")
def all_features(league, games):
    return features.inference_features(games, league.ids, league.ratings).checkpoint()


@pytest.fixture(scope="module")
def snapshots(league, games):
    return features.build_training_snapshots(
        games, league.ids, league.ratings
    ).checkpoint()


def violations(report) -> dict:
    return dict(values(report.filter("NOT passed"), "check_name", "violations"))


def test_window_frames_are_row_based_and_rates_are_ratios_of_sums(spark, league):
    records = [
        make_game_record(n, fgm=int(n == 1), fga=1 if n == 1 else 9)
        for n in range(1, 42)
    ]
    game_stats = features.compute_game_statistics(
        league.games(make_df(spark, records, "raw_gamelogs")).checkpoint()
    )
    actual = values(
        game_stats, "game_number", "pts_pg", "roll15_pts_pg", "roll40_pts_pg", "fg_pct"
    )
    assert actual[1] == (2, 1.5, 1.5, 1.5, 0.1)
    assert actual[40][:4] == (41, 21, 34, 21.5)


def test_rates_are_null_for_zero_denominators_or_missing_values(all_features):
    inactive_player = all_features.filter("nba_id = 2")
    assert set(
        values(
            inactive_player,
            "minutes_pg",
            "pts_per_36",
            "roll15_ts_pct",
            "roll40_blk_pg",
        )
    ) == {(0, None, None, None)}


def test_priors_come_only_from_previous_season(all_features):
    priors = set(values(all_features, "nba_id", "season", "prior_games_played"))
    assert priors == {
        (1, "2025-26", 70),
        (1, "2026-27", 20),
        (2, "2025-26", None),
        (3, "2025-26", None),
    }


def test_snapshots_require_label_with_minimum_games(snapshots):
    assert values(snapshots, "nba_id", "milestone_n") == [(1, 5), (1, 10), (1, 15)]


def test_future_games_do_not_leak_into_features(league, games, all_features):
    pre_cutoff_features = features.inference_features(
        games.filter("game_date < '2025-11-18'"), league.ids, league.ratings
    )
    assert_same_rows(
        pre_cutoff_features, all_features.filter("snapshot_date < '2025-11-18'")
    )


def test_latest_features_match_full_computation(league, games, all_features):
    latest = features.build_latest_features(games, league.ids, league.ratings)
    assert_same_rows(
        latest, features.get_latest_per_player_season(all_features, "game_number")
    )


def test_latest_features_scan_games_twice(spark, league, games, tmp_path):
    games.write.parquet(str(tmp_path / "games"))
    latest = features.build_latest_features(
        spark.read.parquet(str(tmp_path / "games")), league.ids, league.ratings
    )
    scans = [
        line
        for line in get_executed_plan(latest).splitlines()
        if "FileScan" in line and "bref_id" not in line
    ]
    assert len(scans) == 2


def test_game_statistics_use_one_shuffle_one_sort_and_no_python_udfs(games):
    plan = get_executed_plan(features.compute_game_statistics(games))
    assert (plan.count("Exchange hashpartitioning"), plan.count("Sort [")) == (1, 1)
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["inference_features", "rolling_event_stats"])
def test_splitting_groups_into_blocks_preserves_results(spark, small, small_duck, name):
    with settings(
        spark, {MAX_UNSPLIT_ROWS_CONF: "1", "spark.sql.shuffle.partitions": "100"}
    ):
        assert_same_rows(
            getattr(queries, name)(spark, small),
            small_duck.sql(getattr(features_sql, name.upper())),
        )


def test_every_training_check_detects_violations(snapshots, games):
    # Inject one violation for each check.
    corruptions = {
        "label_games_played": "IF(milestone_n = 15, 12, label_games_played)",
        "label_bpm": "IF(milestone_n = 10, double('nan'), label_bpm)",
        "snapshot_date": "IF(milestone_n = 10, snapshot_date + 1, snapshot_date)",
        "games_seen": "CASE milestone_n WHEN 10 THEN 11 WHEN 15 THEN NULL ELSE games_seen END",
    }
    corrupt = snapshots.withColumns(
        {name: expr(sql) for name, sql in corruptions.items()}
    )
    report = checks.check_training_snapshots(
        corrupt.union(snapshots.filter("milestone_n = 5")), games
    )
    assert list(violations(report).values()) == [1] * 7
    with pytest.raises(ValidationError, match="duplicate_keys=1.*null_labels=1"):
        checks.enforce_checks(report, "the table")
    assert (
        values(
            checks.check_training_snapshots(snapshots.filter("false"), games),
            "violations",
        )
        == [0] * 7
    )


def test_every_feature_check_detects_violations(all_features, games):
    # Inject violations by shifting player 3's rows by one game.
    shifted = all_features.withColumn(
        "game_number", expr("game_number + int(nba_id = 3)")
    )
    corrupt = shifted.withColumn("games_seen", expr("IF(nba_id = 3, 0, games_seen)"))
    violation_counts = violations(checks.check_features(corrupt, games))
    assert violation_counts.pop("missing_gamelog_coverage") == 1
    assert list(violation_counts.values()) == [2] * 4
