"""Test reporting queries against hand-computed values, covering ties, nulls and empty tables."""

import math
from datetime import date, datetime

import pytest

from capcurve.queries import features, identities, loading, modelling, valuations
from tests.league import NAN, knots, make_model_run, make_league_tables, weights
from tests.support import make_game_record, values, write_raw_tables
from tests.test_loads import response


def make_rating(
    record_id: int,
    bref_id: str,
    bpm: float | None,
    games: int | None = 20,
    season: str = "2025-26",
) -> dict:
    return {
        "record_id": record_id,
        "season": season,
        "bbref_id": bref_id,
        "games": games,
        "bpm": bpm,
    }


def approx_rows(rows: list[tuple]) -> list:
    return [pytest.approx(row) for row in rows]


# Player n scores n points in each of 20 games and has a BPM of 6. The champion model predicts points minus 3,
# and the trend is constant at 20% of the cap. Twelve salaries are above the trend, one equals it and one is below.
SALARIES = {1: 90, **dict.fromkeys(range(2, 13), 30), 13: 20, 14: 5}
MODEL_RUNS = [
    make_model_run(
        "bpm-projector",
        1,
        test_rmse=1.0,
        intercept=-3.0,
        weights=weights(("pts_pg", 1.0)),
    ),
    make_model_run(
        "bpm-projector",
        2,
        test_rmse=1.0,
        intercept=-3.0,
        weights=weights(("roll15_pts_pg", 1.0)),
    ),
    make_model_run("bpm-projector", 3, intercept=5.0),
    make_model_run("bpm-to-cap-trend", 1, training_rows=1, knots=knots((0, 0.2))),
]


@pytest.fixture(scope="module")
def team(spark, tmp_path_factory) -> str:
    return write_raw_tables(
        spark,
        tmp_path_factory.mktemp("team"),
        raw_gamelogs=[
            make_game_record(100 * n + game, n, game, pts=n)
            for n in SALARIES
            for game in range(20)
        ],
        player_ids=[(n, f"p{n}") for n in SALARIES],
        raw_players=[(n, None, "Player", str(n)) for n in SALARIES],
        raw_season_stats=[
            *(make_rating(n, f"p{n}", 6.0) for n in SALARIES),
            make_rating(99, "p1", -4.0, season="2024-25"),
        ],
        raw_contracts=[
            (n, "2025-26", f"p{n}", None, str(salary)) for n, salary in SALARIES.items()
        ],
        salary_caps=[("2025-26", 100)],
        model_runs=MODEL_RUNS,
    ).folder


def test_load_audit_assigns_one_outcome_per_record(spark, tmp_path):
    monday = {"landed_at": datetime(2025, 11, 3, 23, 59)}
    tuesday = {"landed_at": datetime(2025, 11, 4)}
    records = [
        *[make_game_record(5, 1, 1, **monday)] * 2,
        make_game_record(6, 1, 2, min_text="DNP", **monday),
        make_game_record(7, 9, 1, min_text="DNP", **monday),
        make_game_record(8, 9, 1, **monday),
        make_game_record(1, 1, 1, **tuesday),
        make_game_record(9, 1, 2, **tuesday),
    ]
    audit = loading.load_audit(
        spark,
        write_raw_tables(
            spark, tmp_path, raw_gamelogs=records, player_ids=[(1, "a")]
        ).folder,
    )
    count_columns = (
        "staged",
        "inserted",
        "skipped",
        "invalid",
        "orphan",
        "already_present",
        "duplicate",
    )
    assert values(audit, "load_date", *count_columns) == [
        (date(2025, 11, 3), 5, 1, 4, 2, 1, 0, 1),
        (date(2025, 11, 4), 2, 1, 1, 0, 0, 1, 0),
    ]


def test_ignored_corrections_compare_parsed_values(spark, tmp_path):
    records = [
        make_game_record(1, 1, 1, min_text="34:12", blk=None),
        make_game_record(2, 1, 1, min_text="34.2", blk=None),
        *[
            make_game_record(
                3, 1, 1, min_text="34", blk=0, plus_minus=-2.5, game_date="2025-11-02"
            )
        ]
        * 2,
        make_game_record(4, 1, 1, min_text="DNP"),
        make_game_record(5, 9, 1),
        make_game_record(6, 9, 1, pts=50),
    ]
    folder = write_raw_tables(
        spark, tmp_path, raw_gamelogs=records, player_ids=[(1, "a")]
    ).folder
    corrections = loading.ignored_corrections(spark, folder)
    assert values(
        corrections,
        "record_id",
        "stored_record_id",
        "field",
        "stored_value",
        "sent_value",
    ) == [
        (3, 1, "blk", None, "0"),
        (3, 1, "game_date", "2025-11-01", "2025-11-02"),
        (3, 1, "plus_minus", "0", "-2"),
    ]


def test_unknown_player_counts_include_duplicate_and_invalid_rows(spark, tmp_path):
    raw = write_raw_tables(
        spark,
        tmp_path,
        player_ids=[(1, "a")],
        raw_gamelogs=[
            make_game_record(1, 1),
            *[make_game_record(2, 9)] * 2,
            make_game_record(3, 9, min_text="DNP"),
        ],
        raw_players=[(1,), (8,)],
        raw_season_stats=[make_rating(1, "a", None), make_rating(2, "A", None)],
    )
    assert values(
        loading.unknown_entities(spark, raw.folder),
        "table_name",
        "player_key",
        "row_count",
    ) == [
        ("raw_gamelogs", "9", 3),
        ("raw_players", "8", 1),
        ("raw_season_stats", "A", 1),
    ]


def test_season_calendar_includes_seasons_without_rows_or_salary_cap(spark, league):
    calendar = loading.season_calendar(spark, league.raw.folder)
    rows = values(
        calendar,
        "start_year",
        "season",
        "salary_cap",
        "game_rows",
        "stat_rows",
        "contract_rows",
    )
    assert [row[0] for row in rows] == list(range(rows[0][0], 2027))
    assert rows[-5:] == [
        (2022, "2022-23", None, 0, 0, 0),
        (2023, "2023-24", None, 0, 1, 0),
        (2024, "2024-25", 0, 0, 1, 0),
        (2025, "2025-26", 100, 25 + 22 + 3, 2, 2),
        (2026, "2026-27", None, 20, 0, 1),
    ]


def test_coverage_reports_first_exclusion_reason_and_accepts_twenty_games(
    spark, tmp_path
):
    games_played = {1: 20, 2: 19, 3: 20, 4: 20}
    raw = write_raw_tables(
        spark,
        tmp_path,
        raw_gamelogs=[
            make_game_record(100 * n + game, n, game)
            for n, games in games_played.items()
            for game in range(games)
        ],
        player_ids=[(n, f"p{n}") for n in games_played],
        raw_players=[(1,)],
        raw_contracts=[
            (1, "2026", "p1", None, "0"),
            (2, "2026", "p3", None, None),
            (3, "2026", "p4", None, "7"),
        ],
        salary_caps=[("2025-26", 0)],
    )
    coverage = valuations.valuation_coverage(spark, raw.folder)
    columns = (
        "players",
        "too_few_games",
        "no_contract",
        "not_listed",
        "on_board",
        "has_cap",
    )
    assert values(coverage, *columns) == [(4, 1, 1, 1, 1, False)]


def test_value_points_limit_to_top_300_players_despite_ties(spark, tmp_path):
    ratings = [make_rating(n, f"p{n}", 4.0 if n < 10 else 1.0) for n in range(310)]
    ratings += [
        make_rating(310, "p310", 9.0, games=19),
        make_rating(311, "p311", 9.0, games=None),
        make_rating(312, "p312", None),
    ]
    ratings += [
        make_rating(400, "p1", -5.0, season="2024-25"),
        make_rating(401, "p2", 1.0, season="2024-25"),
    ]
    raw = write_raw_tables(
        spark,
        tmp_path,
        raw_season_stats=ratings,
        player_ids=[(n, f"p{n}") for n in range(313)],
    )
    points = valuations.season_value_points(spark, raw.folder)
    assert values(points, *points.columns) == [
        ("2024-25", 2, 3, 0.1),
        ("2025-26", 300, 10 * 6 + 290 * 3, 31),
    ]


def test_fair_cap_shares_are_normalized_by_mean_team_points_and_floored_at_zero(
    spark, team
):
    team_points = (14 * 8 / 30 + 0) / 2
    actual = values(
        valuations.replacement_value(spark, team),
        "nba_id",
        "team_value_points",
        "delta_from_fair",
    )
    assert actual == approx_rows(
        [
            (n, team_points, salary / 100 - (n - 1) / team_points)
            for n, salary in SALARIES.items()
        ]
    )


def test_value_extremes_break_top_ten_ties_by_id_and_exclude_zero_delta(spark, team):
    extremes = values(
        valuations.value_extremes(spark, team),
        "side",
        "gap_rank",
        "nba_id",
        "delta_from_trend",
    )
    above_trend = [("above", n, n, 0.7 if n == 1 else 0.1) for n in range(1, 11)]
    assert extremes == approx_rows([*above_trend, ("below", 1, 14, -0.15)])


def test_holdout_comparison_requires_strictly_lower_rmse_and_includes_failed_runs(
    spark, team
):
    rmse = math.sqrt(sum((9 - n) ** 2 for n in SALARIES) / 14)
    comparison = modelling.compare_on_holdout(spark, team)
    assert values(
        comparison,
        "model_version",
        "row_count",
        "rmse",
        "is_champion",
        "beats_champion",
    ) == approx_rows(
        [
            (1, 42, rmse, True, False),
            (2, 42, rmse, False, False),
            (3, 42, 1, False, True),
        ]
    )


def test_ranked_residuals_break_ties_by_player_and_milestone(spark, team):
    ids_by_error_desc = [1, 2, 3, 4, 14, 5, 13, 6, 12, 7, 11, 8, 10, 9]
    ranked = values(
        modelling.ranked_residuals(spark, team),
        "error_rank",
        "nba_id",
        "milestone_n",
        "residual",
    )
    snapshots = [
        (n, milestone, 9 - n) for n in ids_by_error_desc for milestone in (5, 10, 15)
    ]
    assert ranked == [
        (rank, *snapshot) for rank, snapshot in enumerate(snapshots, start=1)
    ]


def test_feature_matrix_profile_counts_missing_values_separately(spark, team):
    profile = modelling.feature_matrix(spark, team)
    columns = (
        "feature_no",
        "row_count",
        "missing",
        "min_value",
        "max_value",
        "mean_abs_value",
    )
    stats_by_feature = {
        feature: tuple(row) for feature, *row in values(profile, "feature", *columns)
    }
    assert (len(stats_by_feature), set(values(profile, "split"))) == (65, {"test"})
    assert stats_by_feature["milestone_n"] == (1, 42, 0, 5, 15, 10)
    assert stats_by_feature["pts_pg"] == (3, 42, 0, 1, 14, 7.5)
    assert stats_by_feature["prior_vorp"] == (64, 42, 42, None, None, None)
    assert stats_by_feature["prior_bpm"] == (65, 42, 39, -4, -4, 4)


def test_rolling_event_means_reset_monthly_and_skip_invalid_values(spark, tmp_path):
    january = datetime(2024, 1, 31, 23)
    february = datetime(2024, 2, 1)
    events = [(n, january, 1, float(n)) for n in range(1, 17)]
    events += [(20, february, 1, NAN), (21, february, 1, 4.0), (21, february, 1, None)]
    events += [(22, None, 1, 9.0), (23, january, None, 9.0)]
    means = features.rolling_event_stats(
        spark, write_raw_tables(spark, tmp_path, events=events).folder
    )
    columns = (
        "period",
        "event_number",
        "roll15_events",
        "value_mean",
        "roll15_value_mean",
    )
    assert values(means, "event_id", *columns)[14:] == [
        (15, "2024-01", 15, 15, 8, 8),
        (16, "2024-01", 16, 15, 8.5, 9),
        (20, "2024-02", 1, 1, None, None),
        (21, "2024-02", 2, 2, 4, 4),
    ]


def test_transitive_crosswalk_conflicts_form_one_group(spark, tmp_path):
    payload = response(
        ("7", "b"),
        ("7", "c"),
        ("3", "c"),
        ("5", "b"),
        ("8", "d"),
        ("x", "d"),
        (None, "d"),
    )
    raw = write_raw_tables(
        spark,
        tmp_path,
        player_ids=[(5, "b"), (8, "d")],
        id_responses=[(1, None, payload)],
    )
    groups = identities.crosswalk_conflict_groups(spark, raw.folder)
    assert values(
        groups, "nba_id", "bref_id", "group_id", "group_pairs", "is_stored"
    ) == [
        (3, "c", 3, 4, False),
        (5, "b", 3, 4, True),
        (7, "b", 3, 4, False),
        (7, "c", 3, 4, False),
    ]


@pytest.mark.parametrize(
    "query",
    [
        loading.load_audit,
        loading.ignored_corrections,
        loading.unknown_entities,
        valuations.valuation_coverage,
        valuations.season_value_points,
        valuations.replacement_value,
        valuations.value_extremes,
        modelling.compare_on_holdout,
        modelling.ranked_residuals,
        modelling.feature_matrix,
        features.rolling_event_stats,
        identities.crosswalk_conflict_groups,
        identities.salary_review_queue,
    ],
)
def test_empty_tables_produce_empty_reports(spark, tmp_path, query):
    assert (
        query(
            spark,
            write_raw_tables(
                spark, tmp_path, model_runs=make_league_tables()["model_runs"]
            ).folder,
        ).collect()
        == []
    )


def test_season_calendar_has_zero_counts_for_empty_tables(spark, tmp_path):
    calendar = loading.season_calendar(spark, write_raw_tables(spark, tmp_path).folder)
    assert set(
        values(calendar, "salary_cap", "game_rows", "stat_rows", "contract_rows")
    ) == {(None, 0, 0, 0)}


@pytest.fixture(scope="module")
def straggler(spark, tmp_path_factory) -> str:
    """Write raw tables where game 9 of player 1's 11 arrives late (in March) and player 9 is not in the crosswalk."""
    late_arrival = {"landed_at": datetime(2026, 3, 1)}
    games = [
        make_game_record(game, 1, game, **(late_arrival if game == 9 else {}))
        for game in range(1, 12)
    ]
    games += [make_game_record(20, 9, 1), make_game_record(21, 9, -31)]
    return write_raw_tables(
        spark,
        tmp_path_factory.mktemp("straggler"),
        raw_gamelogs=games,
        player_ids=[(1, "p1")],
        raw_season_stats=[make_rating(1, "p1", 1.5), make_rating(2, "p9", 1.0)],
    ).folder


def test_late_arriving_game_leaves_last_game_number_pending_and_upserts_affected_rows(
    spark, straggler
):
    assert values(
        features.pending_rows(spark, straggler), "nba_id", "game_number", "game_id"
    ) == [(1, 11, "00011")]
    repaired = values(
        features.repair_late_games(spark, straggler), "game_number", "action", "pts_pg"
    )
    assert repaired == [(9, "update", 5), (10, "update", 5.5), (11, "insert", 6)]


def test_attaches_ids_and_returns_latest_snapshot_for_known_players(spark, straggler):
    assert (
        values(loading.attach_ids(spark, straggler), "nba_id", "bref_id")
        == [(1, "p1")] * 11
    )
    latest_df = features.latest_per_entity(spark, straggler)
    assert values(latest_df, "nba_id", "milestone_n", "pts_pg", "label_bpm") == [
        (1, 10, 5.5, 1.5)
    ]


def test_crosswalk_coverage_counts_players_and_rows(spark, straggler):
    coverage = loading.known_entities(spark, straggler)
    assert values(coverage, *coverage.columns) == [
        ("raw_gamelogs", 2, 1, 13, 11),
        ("raw_season_stats", 2, 1, 2, 1),
    ]


def test_seasons_roll_over_in_july_and_october(spark, tmp_path):
    days = ["2025-06-30", "2025-07-01", "2025-09-30", "2025-10-01"]
    games = [
        make_game_record(n, game_date=day, season_year="2024-25")
        for n, day in enumerate(days)
    ]
    seasons_df = loading.assign_seasons(
        spark,
        write_raw_tables(
            spark, tmp_path, raw_gamelogs=games, player_ids=[(1, "p1")]
        ).folder,
    )
    assert [row[1:] for row in values(seasons_df, *seasons_df.columns)] == [
        ("2024-25", "2025-26", "2023-24", 1, 0),
        *[("2024-25", "2025-26", "2024-25", 1, 0)] * 2,
        ("2025-26", "2026-27", "2024-25", 1, 1),
    ]
