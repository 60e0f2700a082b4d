import math
import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from capcurve.llm.quality import (
    WORD_AND_REPEAT_COUNTS_SQL,
    LineModel,
    _expected_counts,
    assess_quality,
    fit_line_model,
    quality_verdicts,
    build_spliced_examples,
    viterbi,
)
from tests.llm.corpus import (
    LABELS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_text,
    run_sql,
    write_tables,
)
from tests.support import assert_same_rows, make_df, read_raw_rows


def total_score(labels, scores, transitions) -> float:
    return np.dot(labels, scores) + sum(
        transitions[int(a)][int(b)] for a, b in pairwise(labels)
    )


@pytest.mark.parametrize("n_lines", [1, 2, 7])
def test_viterbi_matches_brute_force(n_lines):
    rng = np.random.default_rng(n_lines)
    for _ in range(50):
        scores, transitions = (
            rng.normal(size=n_lines).tolist(),
            rng.normal(size=(2, 2)).tolist(),
        )
        best_labels = max(
            product([False, True], repeat=n_lines),
            key=lambda labels: total_score(labels, scores, transitions),
        )
        assert viterbi(scores, transitions) == list(best_labels)
    assert viterbi([0.0] * n_lines, [[0, 0], [0, 0]]) == [True] * n_lines


def test_forward_backward_matches_brute_force_expected_counts():
    rng = np.random.default_rng(0)
    model = LineModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.random((1, 6, 3))
    line_features = features[0, :4]
    weighted_counts = np.zeros(7)
    total_weight = 0
    for labels in product([0, 1], repeat=4):
        weight = np.exp(
            total_score(labels, line_features @ model.weights, model.transitions)
        )
        transition_counts = np.bincount(
            [2 * a + b for a, b in pairwise(labels)], minlength=4
        )
        weighted_counts = weighted_counts + weight * np.concatenate(
            [np.dot(labels, line_features), transition_counts]
        )
        total_weight = total_weight + weight
    assert _expected_counts(model, features, np.arange(6)[None] < 4) == pytest.approx(
        weighted_counts / total_weight
    )


def test_counts_match_reference_sql(spark, small, tmp_path):
    rng = random.Random(1)
    fragments = ["a", "A", "é😀", "#|", " ", " ", "\n", "\r\n", "\t", "\u00a0"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(200)
    ] + EDGE_CASE_TEXTS
    texts += [row["text"] for row in read_raw_rows(small, "documents")]
    folder = write_tables(tmp_path, documents=list(enumerate(texts)))
    counts = quality_verdicts(spark, folder).drop("kept", "content_share")
    assert_same_rows(counts, run_sql(folder, WORD_AND_REPEAT_COUNTS_SQL))


def test_classifies_held_out_documents_and_mixed_content_lines(spark, medium):
    documents, labels = (
        spark.read.parquet(f"{medium}/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    model = fit_line_model(
        build_spliced_examples(documents, labels.filter(~is_held_out))
    )
    predictions = (
        assess_quality(documents.filter(is_held_out), model)
        .join(labels, "doc_id")
        .filter(col("n_words") >= 50)
    )
    assert (
        predictions.agg(
            avg((col("kept") == (col("quality") == 1)).cast("int"))
        ).first()[0]
        >= 0.98
    )

    def make_menu(seed: int) -> str:
        return " | ".join(generate_text(seed, 20).split())

    mostly_prose = "\n".join(
        [
            make_menu(1),
            make_menu(2),
            generate_text(3, 150),
            make_menu(4),
            "© 2026 All rights reserved",
        ]
    )
    mostly_menus = "\n".join([*map(make_menu, range(5, 12)), generate_text(3, 75)])
    with_header_footer = "\n".join(
        [
            generate_text(13, 12),
            generate_text(14, 60, line_words=60),
            generate_text(13, 12),
        ]
    )
    mixed_documents = make_df(
        spark,
        list(enumerate([mostly_prose, mostly_menus, with_header_footer])),
        TEXTS_SCHEMA,
    )
    prose_row, menus_row, header_footer_row = assess_quality(
        mixed_documents, model
    ).collect()
    assert header_footer_row.is_content[1] and header_footer_row.kept
    assert (prose_row.is_content, prose_row.kept) == (
        [False] * 2 + [True] * 6 + [False] * 2,
        True,
    )
    assert (menus_row.is_content, menus_row.base_failed, menus_row.kept) == (
        [False] * 7 + [True] * 3,
        False,
        False,
    )


def test_line_labels_can_override_prior(spark):
    rows = [
        (f"{generate_text(i, 20).upper()}\n{generate_text(-i, 20)}", [True, False])
        for i in range(1, 100)
    ]
    rows += [
        (f"{generate_text(i, 20)}\n{generate_text(-i, 20).upper()}", [False, True])
        for i in range(1, 100)
    ]
    rows += [(None, [True]), ("a", None), ("a", [None]), ("a\nb", [True])]
    model = fit_line_model(
        make_df(spark, rows, "text string, is_content array<boolean>")
    )
    predictions = assess_quality(
        make_df(
            spark,
            [(1, generate_text(500, 20).upper()), (2, generate_text(500, 20))],
            TEXTS_SCHEMA,
        ),
        model,
    )
    assert [row.is_content for row in predictions.collect()] == [[True], [False]]


@pytest.mark.parametrize(("limit", "is_content"), [(30, True), (math.inf, False)])
def test_notice_is_boilerplate_only_within_word_limit(spark, limit, is_content):
    def make_text_with_notice(seed: int, n_words: int) -> str:
        return f"{generate_text(seed, 50)}\n{generate_text(-seed, n_words, line_words=n_words)} All rights reserved."

    documents = make_df(
        spark,
        [(i, make_text_with_notice(i, 28 + i)) for i in range(1, 60)],
        TEXTS_SCHEMA,
    )
    examples = build_spliced_examples(
        documents,
        make_df(spark, [(i, 1, 0) for i in range(60)], LABELS_SCHEMA),
        max_notice_words=limit,
    )
    labeled_lines = (
        pair
        for row in examples.collect()
        for pair in zip(row.text.split("\n"), row.is_content)
    )
    assert {label for line, label in labeled_lines if line.endswith("reserved.")} == {
        is_content
    }

    model = fit_line_model(examples, max_notice_words=limit)
    predictions = assess_quality(
        make_df(spark, [(0, make_text_with_notice(99, 200))], TEXTS_SCHEMA), model
    )
    assert predictions.first().is_content == [True, True, is_content]


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 49)),
        *[(99, generate_text(1, 50))] * 2,
        (100, LONG_TEXT),
    ]
    labels = [(i, i % 2, 0) for i in range(len(EDGE_CASE_TEXTS))] + [
        (None, 1, 0),
        (99, None, 0),
        (99, 1, 0),
        (100, 1, 0),
    ]
    folder = write_tables(tmp_path / "odd", documents=rows, labels=labels)
    documents = spark.read.parquet(f"{folder}/documents.parquet").withColumns(
        {"kept": lit(1), "n_words": lit("")}
    )
    model = fit_line_model(
        build_spliced_examples(
            documents, spark.read.parquet(f"{folder}/labels.parquet")
        )
    )
    predictions = assess_quality(documents, model).collect()
    assert [row.kept for row in predictions] == [False] * (len(EDGE_CASE_TEXTS) + 1) + [
        True
    ] * 3
    assert (
        predictions[0].n_words,
        predictions[0].content_share,
        predictions[-1].n_words,
    ) == (0, 0, 150_000)
    assert quality_verdicts(spark, write_tables(tmp_path / "empty")).collect() == []
