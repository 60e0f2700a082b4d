"""A small synthetic league dataset with edge-case rows, for end-to-end job tests."""

from datetime import datetime

from tests.support import make_game_record

NAN = float("nan")


def make_model_run(name: str, version: int, **fields) -> dict:
    metadata = {
        "run_id": f"{name}-{version}",
        "model_name": name,
        "model_version": version,
    }
    return metadata | {"started_at": datetime(2025, 8, 1)} | fields


def weights(*entries) -> list:
    return [entry and dict(zip(("feature", "weight"), entry)) for entry in entries]


def knots(*points) -> list:
    return [point and dict(zip(("bpm", "cap_pct"), point)) for point in points]


def make_league_tables() -> dict[str, list]:
    """Build raw tables: player 1 is typical, 2 has missing data throughout, 3 has too few games and 9 is unmapped."""
    games = [make_game_record(100 + n, 1, n) for n in range(1, 26)]
    games += [
        make_game_record(200 + n, 2, n, blk=None, min_text="0", fga=0, fta=0)
        for n in range(1, 23)
    ]
    games += [make_game_record(300 + n, 3, n) for n in range(1, 4)]
    games += [
        make_game_record(400 + n, 1, 400 + n, season_year="2026-27")
        for n in range(1, 21)
    ]
    games += [
        make_game_record(500, 9, 1),
        make_game_record(501, 1, 30, min_text="DNP"),
        make_game_record(101, 1, 1),
    ]
    return {
        "raw_gamelogs": games,
        "player_ids": [(1, "a/one"), (2, "b/two"), (3, "c/three")],
        "raw_players": [
            (1, None, "Žarko", "Perić"),
            (2, None, None, "Nene"),
            (3, None, "Bo", "Ray"),
        ],
        "raw_season_stats": [
            (1, "2024-25", "a/one", None, None, 70, None, 5.0, 0.1, NAN, 2.0),
            (2, "2025-26", "a/one", None, None, 20, None, 5.0, 0.1, 1.0, -0.0),
            (3, "2023-24", "b/two", None, None, 70, None, 1.0, 0.1, 1.0, 1.0),
            (4, "2025-26", "b/two", None, None, 19, None, 1.0, 0.1, 1.0, 1.0),
            (5, "", "c/three", None, None, None, None, None, None, None, None),
        ],
        "raw_contracts": [
            (1, "2025-26", "a/one", None, "30"),
            (2, "2025-26", "b/two", None, "1"),
            (3, "2027", "a/one", None, "40"),
        ],
        "salary_caps": [("2024-25", 0), ("2025-26", 100)],
        "model_runs": [
            make_model_run("bpm-projector", 1, test_rmse=NAN),
            make_model_run(
                "bpm-projector",
                2,
                test_rmse=2.0,
                intercept=-1.0,
                weights=weights(
                    ("pts_pg", 0.1),
                    ("prior_bpm", 0.5),
                    ("games_seen", 9.0),
                    ("ts_pct", NAN),
                    None,
                ),
            ),
            make_model_run(
                "bpm-to-cap-trend",
                1,
                training_rows=9,
                knots=knots((4, 0.3), (-2, 0.1), (4, 0.5), (NAN, 1), None),
            ),
            make_model_run("another-model", 1, test_rmse=0.1),
        ],
    }
