import re
import zlib

import pytest
import zstandard
from pyspark.sql.functions import col, lit

from capcurve.llm.language import (
    MAX_LANGUAGES,
    fit_dictionaries,
    identify_language,
    language_predictions,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    TEXTS_SCHEMA,
    generate_text,
    write_tables,
)
from tests.support import make_df, read_raw_rows, values

LABELLED_DOCUMENTS = [
    (i, generate_text(i, 80, lang), lang)
    for i, lang in enumerate([*SYLLABLES, "ka"] * 30)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    edge_cases = [(None, text, "ka") for text in EDGE_CASE_TEXTS] + [
        (1, "unlabelled", None),
        (2, "123", "digits"),
        LABELLED_DOCUMENTS[0],
    ]
    return fit_dictionaries(
        make_df(spark, LABELLED_DOCUMENTS + edge_cases, DOCUMENTS_SCHEMA),
        dictionary_bytes=8192,
    )


def test_dictionaries_are_size_limited_and_ordered_by_language_frequency(dictionaries):
    assert list(dictionaries) == ["ka", "br", "eu"]
    assert all(7000 < len(content) <= 8192 for content in dictionaries.values())


def test_held_out_accuracy_on_sample_documents(spark, medium):
    labels = {row["doc_id"]: row["lang"] for row in read_raw_rows(medium, "documents")}
    held_out = language_predictions(spark, medium).filter(col("held_out")).collect()
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in held_out)
        >= 0.98 * len(held_out)
        > 0
    )
    assert sum(row.rejected for row in held_out) <= 0.02 * len(held_out)
    assert all(0 <= row.score <= 1 for row in held_out)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    relabelled = [
        (i, text, "hidden" if zlib.crc32(str(i).encode()) % 4 == 2 else lang)
        for i, text, lang in LABELLED_DOCUMENTS
    ]
    predictions = language_predictions(
        spark, write_tables(tmp_path, documents=relabelled)
    )
    assert values(predictions, "doc_id", "lang_pred") == [
        (i, lang) for i, _, lang in LABELLED_DOCUMENTS
    ]


def test_margin_threshold_rejects_mixed_and_unknown_languages(spark, dictionaries):
    mixed = " ".join(
        map(
            " ".join,
            zip(
                generate_text(900, 300, "br").split(),
                generate_text(900, 300, "eu").split(),
            ),
        )
    )
    rows = [
        (1, generate_text(900, 300, "eu")),
        (2, mixed),
        (3, "Съешь же ещё этих мягких французских булок"),
    ]
    monolingual, mixed, unknown = identify_language(
        make_df(spark, rows, TEXTS_SCHEMA), dictionaries, min_margin=0.1
    ).collect()
    assert (monolingual.lang_rejected, mixed.lang_rejected, unknown.lang_rejected) == (
        False,
        True,
        True,
    )
    assert (monolingual.lang_pred, unknown.lang_pred, unknown.lang_score) == (
        "eu",
        "ka",
        0,
    )


def test_handles_edge_case_rows(spark, dictionaries, tmp_path):
    # The long text's dominant language appears only after a long prefix in another language.
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, generate_text(901, 30, "br"))] * 2,
        (99, f"{generate_text(902, 3000, 'eu')} {LONG_TEXT}"),
    ]
    documents = make_df(spark, rows, TEXTS_SCHEMA).withColumns(
        {"lang_pred": lit(1), "lang_score": lit("clash")}
    )
    predictions = identify_language(documents, dictionaries).collect()
    for row in predictions:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert row.lang_pred != "und" or (row.lang_rejected and row.lang_score == 0)
    assert [(row.lang_pred, row.lang_rejected) for row in predictions[-3:]] == [
        ("br", False),
        ("br", False),
        ("ka", False),
    ]

    assert language_predictions(spark, write_tables(tmp_path / "empty")).collect() == []
    unlabelled = language_predictions(
        spark, write_tables(tmp_path / "unlabelled", documents=[(1, "words")])
    )
    assert values(unlabelled, "lang_pred", "score", "rejected") == [("und", 0, True)]


def test_predictions_match_reference_implementation(spark, dictionaries):
    def get_compressed_size(text: str, content: bytes) -> int:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        words = " ".join(re.findall(r"\w+", text.lower()))
        dictionary.precompute_compress(compression_params=params)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
        return len(compressor.compress(f" {words} ".encode() + bytes(64)))

    max_dict_size = max(map(len, dictionaries.values()))
    params = zstandard.ZstdCompressionParameters.from_level(
        6, source_size=4096, dict_size=max_dict_size, min_match=4
    )
    cases = [
        (seed, primary, secondary)
        for seed in range(900, 910)
        for primary in SYLLABLES
        for secondary in SYLLABLES
    ]
    texts = [
        f"{generate_text(seed, 60, primary)} {generate_text(seed, 10, secondary)}"
        for seed, primary, secondary in cases
    ]
    predictions = identify_language(
        make_df(spark, list(enumerate(texts)), TEXTS_SCHEMA), dictionaries
    ).collect()
    for row in predictions:
        sizes = {
            lang: get_compressed_size(row.text, content)
            for lang, content in dictionaries.items()
        }
        smallest, second_smallest, _ = sorted(sizes.values())
        assert (row.lang_pred, row.lang_margin) == (
            min(sizes, key=sizes.get),
            1 - smallest / second_smallest,
        )


def test_fit_dictionaries_raises_on_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than"):
        fit_dictionaries(
            spark.range(MAX_LANGUAGES + 1).selectExpr(
                "string(id) AS lang", "'words' AS text"
            )
        )
