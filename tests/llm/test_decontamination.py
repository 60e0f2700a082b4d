import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from capcurve.llm import decontamination
from capcurve.llm.decontamination import (
    BENCHMARK_CONTAMINATION_SQL,
    benchmark_contamination,
    find_contamination,
    winnow,
)
from capcurve.llm.words import WHITESPACE_BYTES, split_words
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_text,
    run_sql,
    write_tables,
)
from tests.support import assert_same_rows, make_df, values


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    window_index = {}
    for item_id, item_text in items:
        words = tokenize(item_text)
        for start in range(max(len(words) - 9, bool(words))):
            window_index.setdefault(tuple(words[start : start + 10]), set()).add(
                "" if item_id is None else str(item_id)
            )
    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for size in set(map(len, window_index)):
        for start in range(len(words) - size + 1):
            if item_ids := window_index.get(tuple(words[start : start + size])):
                matched_positions.update(range(start, start + size))
                matched_item_ids |= item_ids
    return len(words), len(matched_positions), sorted(matched_item_ids)


def test_winnowing_covers_every_window_at_expected_density():
    starts, _ = winnow(
        split_words(pa.array([generate_text(1, 5000)]), WHITESPACE_BYTES),
        gram=5,
        window=10,
    )
    assert max(starts[1:] - starts[:-1]) <= 6
    assert len(starts) / 5000 == pytest.approx(2 / 7, abs=0.02)


@pytest.mark.parametrize("gram", [3, 7, 10])
def test_matches_brute_force_search(spark, gram):
    # With a two-word vocabulary, nearly every short n-gram repeats and hash ties are common.
    rng = random.Random(gram)
    items = [
        (i, " ".join(rng.choices("ab", k=length)))
        for i, length in enumerate([6, 8, 9, 10, 11, 14, 30] * 2)
    ]
    items += [
        (20, "Zed"),
        (20, "É-x"),
        (None, "x"),
        (21, None),
        (22, "?"),
        (23, "a " * 40),
        items[3],
    ]
    texts = [" ".join(rng.choices("abAB", k=rng.randint(0, 60))) for _ in range(150)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "zED", "É x", "é x"]),
        (None, "zed"),
        (None, "no"),
        (0, "zed"),
        (0, "zed"),
    ]

    documents = make_df(spark, rows, TEXTS_SCHEMA).withColumns(
        {"n_hit": lit("clash"), "item_id": lit(1)}
    )
    result = find_contamination(
        documents, make_df(spark, items, BENCHMARK_SCHEMA), gram=gram
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    ]
    assert sorted(map(tuple, result.collect()), key=str) == sorted(expected, key=str)


def test_detects_ten_word_overlap_at_end_of_long_text_and_ignores_nine_word_overlap(
    spark, tmp_path
):
    item = generate_text(5, 30, "br").split()
    documents = [(1, f"{LONG_TEXT} {', '.join(item[3:13])}"), (2, " ".join(item[3:12]))]
    folder = write_tables(
        tmp_path,
        documents=documents,
        benchmark=[(9, " ".join(item)), (10, " ".join(item[:13]))],
    )
    assert values(
        benchmark_contamination(spark, folder),
        "doc_id",
        "n_hit",
        "n_items",
        "items_sha256",
    ) == [
        (1, 10, 2, hashlib.sha256(b"10,9").hexdigest()),
        (2, 0, 0, hashlib.sha256(b"").hexdigest()),
    ]


def test_instruction_shared_by_many_items_is_matched_once(spark):
    instruction = generate_text(1, 13, "eu")
    items = make_df(
        spark,
        [(i, f"{instruction} {generate_text(i, 12, 'br')}") for i in range(1000)],
        BENCHMARK_SCHEMA,
    )
    documents = make_df(
        spark,
        [
            (i, f"{generate_text(i, 9)} {instruction} {generate_text(-i, 9)}")
            for i in range(2000)
        ],
        TEXTS_SCHEMA,
    )
    result = find_contamination(documents, items)
    assert values(
        result.groupBy("n_hit", F.size("item_ids").alias("n")).count(),
        "n_hit",
        "n",
        "count",
    ) == [(13, 1000, 2000)]


def test_short_item_does_not_affect_winnowing_of_long_items(spark, monkeypatch):
    calls, original = [], decontamination._winnowed
    monkeypatch.setattr(
        decontamination,
        "_winnowed",
        lambda *args: calls.append(args[1]) or original(*args),
    )
    texts = [(1, generate_text(1, 7)), (2, generate_text(2, 30))]
    result = find_contamination(
        make_df(spark, texts, TEXTS_SCHEMA), make_df(spark, texts, BENCHMARK_SCHEMA)
    )
    assert values(result, "n_hit") == [7, 30]
    assert calls == [{10: 7, 7: 7}] * 2


def test_handles_empty_tables(spark, tmp_path):
    no_items = benchmark_contamination(
        spark, write_tables(tmp_path / "a", documents=[(1, "two words")])
    )
    assert values(no_items, "n_words", "contaminated") == [(2, False)]
    assert (
        benchmark_contamination(
            spark, write_tables(tmp_path / "b", benchmark=[(1, "item")])
        ).collect()
        == []
    )


def test_matches_reference_sql(spark, medium):
    assert_same_rows(
        benchmark_contamination(spark, medium),
        run_sql(medium, BENCHMARK_CONTAMINATION_SQL),
    )
