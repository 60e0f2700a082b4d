import json
from datetime import date

import pytest

from capcurve.errors import MissingInputError
from capcurve.operators import crosswalk, gamelogs
from capcurve.plans import loads
from capcurve.sources.csv import read_csv
from capcurve.sources.raw import RawTables
from capcurve.sources.tables import LoadCounts
from tests.support import (
    get_executed_plan,
    make_df,
    make_game_record,
    read_json_lines,
    values,
)


@pytest.fixture
def ids(spark):
    return make_df(spark, [(1, "a/one"), (2, "b/two")], "player_ids")


def response(*pairs) -> str:
    bindings = [
        {
            "item": {"value": "https://graph.example/Q1"},
            "NBAID": {"value": nba},
            "basketballRefID": {"value": bref},
        }
        for nba, bref in pairs
    ]
    return json.dumps({"results": {"bindings": bindings}})


def test_load_games_inserts_first_valid_record_of_known_player_once(
    spark, warehouse, ids
):
    records = [
        make_game_record(1, game=1, min_text="DNP"),
        make_game_record(2, game=1, pts=None),
        make_game_record(2, game=1, pts=None),
        make_game_record(3, game=1, pts=50),
        make_game_record(4, player_id=99),
        make_game_record(5, season_year="2025", game_date="TBD"),
    ]
    raw_df = make_df(spark, records, "raw_gamelogs")
    assert loads.load_games(warehouse, raw_df, ids) == LoadCounts(staged=6, inserted=1)
    assert loads.load_games(warehouse, raw_df, ids).skipped == 6
    assert values(warehouse.games, "source_record", "pts") == [(2, None)]
    assert values(warehouse["rejected_gamelogs"].read(), "record_id", "reason") == [
        (1, "minutes"),
        (5, "season"),
    ]


def test_load_games_filters_by_date(spark, warehouse, ids):
    raw_df = make_df(spark, [make_game_record(1), make_game_record(2)], "raw_gamelogs")
    loads.load_games(warehouse, raw_df, ids, date(2025, 11, 2))
    assert values(warehouse.games, "game_id") == ["00002"]


def test_column_matching_is_case_insensitive_and_reports_missing_columns(
    spark, tmp_path
):
    raw_df = make_df(spark, [make_game_record(1)], "raw_gamelogs")
    assert (
        gamelogs.normalize_records(raw_df.toDF(*map(str.upper, raw_df.columns)))
        .first()
        .pts
        == 1
    )
    with pytest.raises(MissingInputError, match="min_text, pts"):
        gamelogs.normalize_records(raw_df.drop("pts", "min_text"))
    raw_df.drop("pts").write.parquet(str(tmp_path / "raw_gamelogs.parquet"))
    with pytest.raises(MissingInputError, match="columns: pts"):
        RawTables(spark, str(tmp_path)).checked("raw_gamelogs")


def test_cleaning_prunes_columns_and_avoids_python_udfs(spark, small):
    raw = RawTables(spark, small)
    plan = get_executed_plan(
        gamelogs.build_games_from_records(
            raw["raw_gamelogs"], raw["player_ids"]
        ).select("season")
    )
    assert "pts" not in plan
    assert "Python" not in plan


def test_season_label_folder_takes_precedence_over_year_folder_even_if_invalid(
    spark, warehouse, ids
):
    records = [
        (1, "2026", "a/one", None, "100"),
        (2, "2025-26", "b/two", None, "two-way"),
        (3, "2000", "a/one", None, ""),
        (4, "2000", "a/one", None, " 300 "),
        (5, "2000", "a/one", None, "400"),
        (6, " 2001", "a/one", None, "500"),
    ]
    raw_df = make_df(spark, records, "raw_contracts")
    loads.load_contracts(warehouse, raw_df, ids)
    assert values(warehouse.contracts, "bref_id", "season", "salary") == [
        ("a/one", "1999-00", 300)
    ]
    with pytest.raises(MissingInputError, match="2000-01"):
        loads.load_contracts(warehouse, raw_df, ids, ["1999-00", "2000-01"])
    assert (
        loads.load_contracts(warehouse, raw_df, ids, ["2000-01"], required=False).staged
        == 0
    )


def test_malformed_responses_produce_no_bindings(spark):
    # Synthetic responses: all but the first are truncated, have trailing data or use a different schema.
    valid = response(("1", "a"), ("2", "b"))
    payloads = [
        valid,
        valid[:-1],
        valid[:-3],
        valid + "}",
        valid + ",null] junk",
        '{"results": 5}',
        "{}",
        "",
    ]
    responses = make_df(
        spark, [(n, None, text) for n, text in enumerate(payloads)], "id_responses"
    )
    bindings = crosswalk.flatten_bindings(crosswalk.parse_responses(responses))
    assert values(bindings, "response_id", "binding_no", "entity_id") == [
        (0, 1, "Q1"),
        (0, 2, "Q1"),
    ]


def test_read_bindings_isolates_invalid_bindings_and_reports_malformed_responses(
    spark, warehouse
):
    # Synthetic responses: elements and fields of the wrong type, plus one response with trailing data.
    [valid_binding] = json.loads(response(("1", "a")))["results"]["bindings"]
    cases = [
        [valid_binding, 7, valid_binding],
        [None, [valid_binding], valid_binding | {"item": 5, "itemLabel": [1]}],
        [],
        "none",
    ]
    payloads = [json.dumps({"results": {"bindings": bindings}}) for bindings in cases]
    responses = make_df(
        spark,
        [(n, None, text) for n, text in enumerate([*payloads, payloads[0] + " x"])],
        "id_responses",
    )
    assert values(
        loads.read_bindings(warehouse, responses),
        "response_id",
        "binding_no",
        "entity_id",
        "bref_id",
    ) == [
        (0, 1, "Q1", "a"),
        (0, 2, None, None),
        (0, 3, "Q1", "a"),
        (1, 1, None, None),
        (1, 2, None, None),
        (1, 3, None, "a"),
    ]
    assert values(
        read_csv(warehouse.reports, "malformed_id_responses", "response_id long"),
        "response_id",
    ) == [3, 4]


def test_load_crosswalk_enforces_one_to_one_mapping(spark, warehouse, ids):
    pairs = [
        ("1", "x"),
        ("3", "a/one"),
        ("3", "c"),
        (" 04 ", "d"),
        ("5.0", "d"),
        ("6", "f"),
        ("seven", "g"),
    ]
    responses = make_df(spark, [(1, None, response(*pairs))], "id_responses")
    assert [
        loads.load_crosswalk(warehouse, ids, responses).inserted for _ in range(2)
    ] == [2, 0]
    assert values(warehouse.ids, "nba_id", "bref_id") == [
        (1, "a/one"),
        (2, "b/two"),
        (4, "d"),
        (6, "f"),
    ]
    rejected_df = spark.read.csv(
        f"{warehouse.reports.path}/refused_id_pairs.csv", header=True
    )
    assert values(rejected_df, "nba_id") == ["1", "3", "3", "5"]
    assert {"key": "d", "value": 4} in read_json_lines(
        warehouse.root / "lookups" / "by_bref_id"
    )
