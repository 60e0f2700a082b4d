from datetime import date, timedelta

import pytest
from pyspark.sql.functions import array, col, when

from capcurve.errors import MissingInputError
from capcurve.functions import parsing, seasons
from capcurve.functions.seasons import Season
from capcurve.models.dataset import SeasonSplit
from tests.support import make_df, settings


def apply_to_inputs(spark, column_fn, inputs, data_type="string") -> dict:
    df = make_df(spark, list(enumerate(inputs)), f"n int, x {data_type}").repartition(1)
    results = df.select("n", column_fn(col("x"))).orderBy("n").collect()
    return {value: result[1] for value, result in zip(inputs, results)}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_valid_minutes_and_rejects_invalid_formats(spark, ansi):
    valid_cases = {
        None: 0,
        "": 0,
        "  ": 0,
        "34": 34,
        "34.9": 34,
        "34.": 34,
        " 12:30 ": 12,
        "13:30": 13,
    }
    valid_cases |= {"12:31": 13, "12:": 12, "0:90": 2, "9999:99": 10_001}
    invalid_cases = dict.fromkeys(
        ["DNP", "-3", "12345", "1:2:3", "12:345", ".5", "34\n", "\t34", "３４", "1e2"]
    )

    def parse_if_valid(text):
        return when(parsing.is_valid_minutes(text), parsing.parse_minutes(text))

    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            apply_to_inputs(spark, parse_if_valid, valid_cases | invalid_cases)
            == valid_cases | invalid_cases
        )


def test_leading_date_requires_valid_complete_date(spark):
    cases = {"2024-02-29T00:00:00": date(2024, 2, 29), "2024-03-01x": date(2024, 3, 1)}
    cases |= dict.fromkeys(
        ["2023-02-29", "2024-3-1", "2024", " 2024-03-01", "0000-01-01", "TBD", "", None]
    )
    assert apply_to_inputs(spark, parsing.leading_date, cases) == cases


def test_parses_dollar_amounts(spark):
    cases = {
        "$1,250,000": 1_250_000,
        "7": 7,
        "$1.5M": None,
        "": None,
        "$-5": None,
        "9" * 19: None,
    }
    assert apply_to_inputs(spark, parsing.dollars, cases) == cases


def test_nearest_int_rounds_half_to_even_and_returns_null_on_overflow(spark):
    cases = {
        0.5: 0,
        1.5: 2,
        -2.5: -2,
        2147483647.4: 2**31 - 1,
        2147483647.5: None,
        -1e300: None,
    }
    cases |= {float("nan"): None, float("inf"): None, None: None}
    assert apply_to_inputs(spark, parsing.nearest_int, cases, "double") == cases


def test_season_labels_handle_century_boundary(spark):
    assert apply_to_inputs(spark, seasons.previous_season, ["2000-01", "junk"]) == {
        "2000-01": "1999-00",
        "junk": None,
    }
    assert apply_to_inputs(spark, seasons.season_ending, [2000, 2020], "int") == {
        2000: "1999-00",
        2020: "2019-20",
    }


def test_season_columns_match_season_class_for_every_day_of_year(spark):
    days = [date(2025, 1, 1) + timedelta(days=n) for n in range(365)]
    actual = apply_to_inputs(
        spark,
        lambda day: array(*seasons.season_columns_for_date(day).values()),
        days,
        "date",
    )
    for day in days:
        current = Season.holding(day)
        assert actual[day] == [
            current.label,
            current.shifted(1).label,
            Season.last_completed(day).label,
        ]
    assert actual[date(2025, 9, 30)] == ["2024-25", "2025-26", "2024-25"]
    assert actual[date(2025, 10, 1)] == ["2025-26", "2026-27", "2024-25"]


def test_split_uses_last_completed_season_as_test_set():
    before, after = (
        SeasonSplit.as_of(day, "2021-22")
        for day in (date(2026, 6, 30), date(2026, 7, 1))
    )
    assert before == SeasonSplit(("2021-22", "2022-23"), "2023-24", "2024-25")
    assert after == SeasonSplit(("2021-22", "2022-23", "2023-24"), "2024-25", "2025-26")
    with pytest.raises(MissingInputError, match="no season to train on"):
        SeasonSplit.as_of(date(2026, 8, 1), "2024-25")
