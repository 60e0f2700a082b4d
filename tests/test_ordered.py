import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from capcurve.operators.ordered import (
    MAX_UNSPLIT_ROWS_CONF,
    Ordering,
    compute_final_totals,
    with_row_number,
    running_totals_for_first_rows,
    with_running_totals,
)
from tests.support import assert_same_rows, get_executed_plan, make_df, settings, values

ORDER = Ordering(group=("owner",), by=("day", "id"))
MEASURES, FRAMES = ("points", "amount"), (3, 20)
FORCE_SPLIT_CONF = {MAX_UNSPLIT_ROWS_CONF: "1"}
FINE_SPLIT_CONF = FORCE_SPLIT_CONF | {"spark.sql.shuffle.partitions": "100"}


def make_skewed_rows(row_count: int = 3000) -> list[dict]:
    """Generate skewed rows with long runs of nulls. One owner has half the rows, mostly on a single day."""
    rng = random.Random(7)
    return [
        {
            "owner": 0 if n % 2 else rng.randrange(1, 60),
            "day": rng.choice([5, 5, 5, rng.randrange(10), None]),
            "id": n,
            "points": None if n // 200 % 3 == 0 else rng.randrange(-5, 2**31),
            "amount": (
                rng.choice([None, rng.random(), rng.random()]) if n != 11 else 1e30
            ),
        }
        for n in range(row_count)
    ]


def compute_expected_totals(rows: list[dict]) -> list[dict]:
    result = []
    sorted_rows = sorted(
        rows, key=lambda row: (row["owner"], row["day"] is None, row["day"], row["id"])
    )
    for _, group in groupby(sorted_rows, key=lambda row: row["owner"]):
        seen = []
        for row in group:
            seen.append(row)
            totals = dict(row)
            for prefix, frame_rows in [
                ("", seen),
                *((f"roll{n}_", seen[-n:]) for n in FRAMES),
            ]:
                totals[f"{prefix}rows"] = len(frame_rows)
                for measure in MEASURES:
                    non_null_values = [
                        frame_row[measure]
                        for frame_row in frame_rows
                        if frame_row[measure] is not None
                    ]
                    totals[f"{prefix}sum_{measure}"] = (
                        sum(non_null_values) if non_null_values else None
                    )
                    totals[f"{prefix}n_{measure}"] = len(non_null_values)
            result.append(totals)
    return result


@pytest.fixture(scope="module")
def rows(spark):
    return make_df(
        spark,
        make_skewed_rows(),
        "owner int, day int, id int, points int, amount double",
    ).repartition(5)


@pytest.fixture(scope="module")
def expected():
    return compute_expected_totals(make_skewed_rows())


@pytest.mark.parametrize(
    "changes",
    [{}, FORCE_SPLIT_CONF, FINE_SPLIT_CONF],
    ids=["whole", "cut", "cut finely"],
)
def test_running_totals_match_reference_implementation(spark, rows, expected, changes):
    with settings(spark, changes):
        totals = with_running_totals(rows, ORDER, MEASURES, FRAMES)
    assert_same_rows(totals.select(*expected[0]), expected)


def test_skewed_group_is_split_across_partitions(spark, rows):
    with settings(
        spark,
        FORCE_SPLIT_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        numbered_df = with_row_number(rows, ORDER, "place").select(
            "owner", "place", spark_partition_id().alias("task")
        )
        partition_ids = [row.task for row in numbered_df.collect() if row.owner == 0]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2


@pytest.mark.parametrize("changes", [{}, FORCE_SPLIT_CONF], ids=["whole", "cut"])
def test_per_group_columns_are_inner_joined(spark, rows, changes):
    owners = make_df(spark, [(0, "hot"), (1, "cold")], "owner int, kind string")
    with settings(spark, changes):
        totals = with_running_totals(rows, ORDER, ["points"], FRAMES, per_group=owners)
    assert values(totals, "id", "kind") == values(
        rows.join(owners, "owner"), "id", "kind"
    )


def test_split_row_numbering_sorts_descending_keys_with_nulls_last(spark, rows):
    with settings(spark, FORCE_SPLIT_CONF):
        numbered_df = with_row_number(
            rows,
            Ordering(("owner",), ("amount", "id"), descending=("amount",)),
            "place",
        )
    expected_df = rows.selectExpr(
        "id",
        "row_number() OVER (PARTITION BY owner ORDER BY amount DESC NULLS LAST, id) place",
    )
    assert values(numbered_df, "id", "place") == values(expected_df, "id", "place")


def test_thousands_of_splits_use_three_broadcast_joins_and_no_array_columns(spark):
    permuted_df = spark.range(60_000).select(
        lit(0).alias("owner"), (col("id") * 7919 % 60_000).alias("id")
    )
    with settings(spark, FORCE_SPLIT_CONF | {"spark.sql.shuffle.partitions": "2000"}):
        input_df = permuted_df.withColumn("never_null", lit("x")).checkpoint()
        numbered_df = with_row_number(
            input_df, Ordering(("owner",), ("never_null", "id")), "place"
        )
    mismatched_df = numbered_df.filter(col("place") != col("id") + 1)
    plan = get_executed_plan(mismatched_df)
    assert mismatched_df.collect() == []
    assert plan.count("BroadcastHashJoin") == 2 * 3
    assert "NestedLoop" not in plan and "array" not in plan


def test_totals_for_first_rows_match_reference_and_limit_before_shuffle(rows, expected):
    totals = running_totals_for_first_rows(rows, ORDER, MEASURES, FRAMES, count=25)
    assert_same_rows(
        totals.select(*expected[0]), [row for row in expected if row["rows"] <= 25]
    )
    assert "25, Partial" in get_executed_plan(totals)


def test_final_totals_match_last_row_per_group(rows, expected):
    last_rows = list({row["owner"]: row for row in expected}.values())
    final_totals = compute_final_totals(rows, ORDER, MEASURES, FRAMES)
    assert_same_rows(
        final_totals,
        [{name: row[name] for name in final_totals.columns} for row in last_rows],
    )


def test_running_totals_are_empty_for_empty_input(rows):
    assert with_running_totals(rows.filter("false"), ORDER, MEASURES, FRAMES).isEmpty()
