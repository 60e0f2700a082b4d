import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import strategies as st
from capcurve.queries import identities
from tests import brute_force
from tests.support import assert_same_rows, make_df, read_raw_rows, values

keys = st.lists(st.text("abcł", min_size=1, max_size=5), min_size=1, max_size=4).map(
    " ".join
)


def make_random_key(rng: random.Random) -> str:
    lengths = [
        rng.choice([1, 2, 3, 5, 7, 9, 14])
        for _ in range(rng.choice([1, 2, 2, 2, 3, 4, 6, 12]))
    ]
    return " ".join(
        "".join(rng.choices("aeiouklmnrstvłж", k=length)) for length in lengths
    )


def perturb_key(key: str, rng: random.Random) -> str:
    """Randomly shuffle, drop, repeat or add words in the key, then introduce a few typos."""
    words = key.split()
    mutation = rng.randrange(6)
    if mutation < 3:
        rng.shuffle(words)
    words += {1: [make_random_key(rng).split()[0]], 2: [words[0]]}.get(mutation, [])
    chars = list(" ".join(words[1:] if mutation == 3 else words))
    for _ in range(rng.randrange(2 + len(chars) // rng.choice([6, 20]))):
        position = rng.randrange(len(chars) + 1)
        chars[position : position + rng.randrange(2)] = rng.choice(
            ["", "", " ", "a", "x"]
        )
    return " ".join("".join(chars).split()) or key


def make_name_key_df(spark, name_keys):
    return make_df(spark, list(zip(name_keys)), "name_key string")


def test_name_index_matches_brute_force(spark, medium):
    expected = [
        (key, len(ids), ",".join(ids))
        for key, ids in sorted(brute_force.name_index(medium).items())
    ]
    assert (
        values(identities.name_index(spark, medium), "name_key", "players", "bref_ids")
        == expected
    )


def test_review_queue_lists_unmatched_records_with_best_fuzzy_candidate(
    spark, small, caplog
):
    index = brute_force.name_index(small)
    best_matches = {
        row.name_key: row
        for row in identities.fuzzy_best_match_any_length(spark, small).collect()
    }
    expected = []
    for record in read_raw_rows(small, "raw_salaries"):
        reason = brute_force.link(small, record["player_name"])["reason"]
        suggested_match = (None, None, None)
        if reason == "fuzzy_low":
            _, key, score, *_ = best_matches[
                brute_force.normalize_name_key(record["player_name"])
            ]
            reason = f"fuzzy_low:{int(score)}->{key}"
            suggested_match = (key, ",".join(index[key]), score)
        if reason:
            salary_fields = (
                record["player_name"],
                brute_force.season_from_end_year(record["season_end_year"]),
                record["salary"],
            )
            expected.append(
                (
                    record["line_id"],
                    *salary_fields,
                    record["team"],
                    record["pos"],
                    reason,
                    *suggested_match,
                )
            )
    with caplog.at_level("INFO", "capcurve"):
        queue = identities.salary_review_queue(spark, small)
    assert values(queue, *queue.columns) == sorted(expected)
    assert f"{len(expected)} salary lines unmatched" in caplog.text


def test_linked_records_and_report_match_brute_force(spark, small):
    expected = [
        {
            "line_id": record["line_id"],
            "espn_name": record["player_name"],
            "season": brute_force.season_from_end_year(record["season_end_year"]),
            "salary": record["salary"],
            **brute_force.link(small, record["player_name"]),
        }
        for record in read_raw_rows(small, "raw_salaries")
    ]
    assert_same_rows(identities.link_records(spark, small), expected)

    methods = (
        record["match_method"] or record["reason"].split(":")[0] for record in expected
    )
    counts = Counter(
        "fuzzy_X" if method[-1].isdigit() else method for method in methods
    )
    match_rate = sum(record["reason"] is None for record in expected) / len(expected)
    assert values(
        identities.link_report(spark, small),
        "outcome",
        "row_count",
        "share",
        "match_rate",
    ) == [
        (outcome, count, count / len(expected), match_rate)
        for outcome, count in sorted(counts.items())
    ]
