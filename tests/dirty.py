"""A deliberately corrupted copy of the test tables. Only keys and required fields are left intact."""

import json
import random
from datetime import timedelta

from capcurve.league import BOX_SCORE_COUNTS
from capcurve.sources.raw import SCHEMAS
from tests.support import read_raw_rows

_EDGE_CASE_DOUBLES = [None, float("nan"), float("inf"), -float("inf"), 0.0, -0.0, 2.5]

# Table name -> (fraction of values to replace, candidate replacements by column).
_REPLACEMENTS = {
    "raw_gamelogs": (
        0.02,
        {
            "season_year": [
                "2025-26",
                "2020-99",
                "2000-01",
                "2025-26\n",
                " 2025-26",
                "２０２５-26",
                "",
            ],
            "game_date": [
                "2026-03-14",
                "2026-04-01x",
                "2024-02-30",
                "1500-01-01",
                "2026-3-14",
                "2026-03",
            ],
            "min_text": [
                None,
                "0",
                "0:90",
                "12.",
                "12:\n",
                "-1",
                "１２",
                "9999:99",
                "12345",
                "1:234",
            ],
            "game_id": ["", "7", "007", "é", "😀", "Ｚ"],
            "plus_minus": [*_EDGE_CASE_DOUBLES, 3e9],
            **dict.fromkeys(BOX_SCORE_COUNTS, [None, None, 0, -3]),
            "dreb": [2**31 - 1],
            "fg3a": [2**31 - 1],
        },
    ),
    "raw_season_stats": (
        0.05,
        {
            "season": ["", "2024-25 ", "2020-99", "1999-00"],
            "games": [None, -1, 19, 20],
            **dict.fromkeys(("ws", "ws_per_48", "vorp", "bpm"), _EDGE_CASE_DOUBLES),
        },
    ),
    "raw_contracts": (
        0.05,
        {
            "season_key": ["2000", "2020-99", "2026 ", "2026\n", ""],
            "y1": [None, " 007 ", "0", "1e6", "-5", "9" * 19, "5\n", "５"],
        },
    ),
    "salary_caps": (0.15, {"salary_cap": [0]}),
    "events": (
        0.05,
        {
            "event_id": [1, 2],
            "user_id": [None, 1],
            "ts": [None],
            "value": _EDGE_CASE_DOUBLES,
        },
    ),
}
_EDGE_CASE_FILE_VALUES = [None, float("nan"), 2.5, 1e12, "seven", True]


def make_dirty_tables(folder: str) -> dict[str, list[dict]]:
    rng = random.Random(11)
    tables = {name: read_raw_rows(folder, name) for name in SCHEMAS}
    tables["raw_gamelogs"] = _add_out_of_order_duplicates(tables["raw_gamelogs"], rng)
    for name, (fraction, replacements) in _REPLACEMENTS.items():
        for row in tables[name]:
            row.update(
                {
                    column: rng.choice(candidates)
                    for column, candidates in replacements.items()
                    if rng.random() < fraction
                }
            )
    tables["raw_gamelogs"] += rng.choices(tables["raw_gamelogs"], k=100)
    for file in tables["gamelog_files"]:
        file["json_text"] = _inject_edge_case_numbers(file["json_text"], rng)
    return tables


def _add_out_of_order_duplicates(records: list[dict], rng: random.Random) -> list[dict]:
    """Add duplicate game records that arrive months late but have a lower record ID than the original."""
    distinct = list({record["record_id"]: record for record in records}.values())
    late_duplicates = [
        record
        | {
            "record_id": n,
            "pts": 77,
            "landed_at": record["landed_at"] + timedelta(days=rng.randrange(900)),
        }
        for n, record in enumerate(rng.sample(distinct, len(distinct) // 10))
    ]
    return distinct + late_duplicates


def _inject_edge_case_numbers(json_text: str, rng: random.Random) -> str:
    try:
        records = json.loads(json_text)
    except ValueError:
        return json_text
    for record in records:
        for field in record:
            if field.lower() in ("min", *BOX_SCORE_COUNTS) and rng.random() < 0.05:
                record[field] = rng.choice(_EDGE_CASE_FILE_VALUES)
    return json.dumps(records)
