from collections import Counter

from pyspark.sql.functions import col, lit

import corpus_pipeline
from capcurve.llm.pieces import decode_pieces, load_vocabulary
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_text,
    write_tables,
)
from tests.support import make_df, values

CLEAN_DOCUMENTS = [
    (i, generate_text(i, 120, lang), lang, "web", 1)
    for i, lang in enumerate([*SYLLABLES] * 15)
]
BENCHMARK_ITEM = generate_text(700, 20)
# Dummy password, used only for testing.
LEAKED_SECRET = "password=open.sesame.42"


def test_each_stage_drops_or_modifies_only_expected_rows(spark, tmp_path):
    injected_rows = [
        (100, "12345 ???", "ka"),
        (101, CLEAN_DOCUMENTS[0][1], "ka"),
        (102, f"{CLEAN_DOCUMENTS[1][1]} achung", "br"),
        (103, f"{generate_text(701, 60)} {BENCHMARK_ITEM}", "ka"),
        (104, f"{generate_text(702, 60)} {LEAKED_SECRET}", "ka"),
        (105, generate_text(703, 60, "eu"), None),
    ]
    folder = write_tables(
        tmp_path / "input",
        documents=CLEAN_DOCUMENTS + injected_rows,
        benchmark=[(1, BENCHMARK_ITEM)],
    )
    result = corpus_pipeline.run(spark, folder, str(tmp_path / "output"))

    first_retained_ids = {
        "language_id": 101,
        "near_dedup": 103,
        "decontamination": 104,
        "secret_scan": 104,
    }
    for name, first_retained_id in first_retained_ids.items():
        stage_output = spark.read.parquet(str(tmp_path / "output" / name))
        assert stage_output.dtypes == make_df(spark, [], DOCUMENTS_SCHEMA).dtypes
        assert values(stage_output, "doc_id") == [
            *range(len(CLEAN_DOCUMENTS)),
            *range(first_retained_id, 106),
        ]

    redacted = f"{generate_text(702, 60)} [SECRET]"
    decoded = result.withColumn("text", decode_pieces(col("ids"), load_vocabulary()))
    assert values(decoded, *corpus_pipeline.COLUMNS) == [
        *CLEAN_DOCUMENTS,
        (104, redacted, "ka", None, len(redacted)),
        (105, injected_rows[-1][1], "eu", None, None),
    ]


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    folder = write_tables(tmp_path, benchmark=[(1, BENCHMARK_ITEM)])
    rows = [(200 + i, text) for i, text in enumerate([*EDGE_CASE_TEXTS[:3], LONG_TEXT])]
    duplicate = (300, *CLEAN_DOCUMENTS[1][1:])
    rows += [
        duplicate,
        *CLEAN_DOCUMENTS,
        CLEAN_DOCUMENTS[0],
        (None, generate_text(704, 40)),
        (None, BENCHMARK_ITEM),
    ]
    conflicting_columns = {
        name: lit("clash")
        for name in ("key", "kept", "lang_pred", "secrets", "ids", "n_hit")
    }
    docs = make_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(conflicting_columns)

    results = {
        name: stage(spark, docs, folder) for name, stage in corpus_pipeline.STAGES
    }
    decoded = results.pop("piece_encoding").select(
        "doc_id", decode_pieces(col("ids"), load_vocabulary())
    )
    assert Counter(map(tuple, decoded.collect())) == Counter(
        (row[0], row[1] or "") for row in rows
    )
    removed = {
        "language_id": rows[:3],
        "near_dedup": [CLEAN_DOCUMENTS[0], duplicate],
        "decontamination": [(None, BENCHMARK_ITEM)],
    }
    for name, stage_output in results.items():
        row_counts = Counter(
            tuple(row[:2]) for row in [*stage_output.collect(), *removed.get(name, [])]
        )
        assert row_counts == Counter(row[:2] for row in rows), name


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
