"""Compression-based language identification.

Each language gets a zstandard raw-content dictionary of its most frequent words. A text is compressed
with every dictionary, and the one with the smallest output determines its language. If the margin
over the second best is too small, the text is rejected as mixed or unknown.

Spark builds the dictionaries from a bounded sample; prediction is one pass without a shuffle.
"""

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_distinct,
    crc32,
    create_map,
    desc,
    explode,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Compress in chunks, since back-references within a long text soon outperform any dictionary.
CHUNK_BYTES = 2048
# Zstandard stores a chunk uncompressed if the savings are too small, making every dictionary tie. This
# padding compresses to almost nothing and makes compression worthwhile even for a single word.
_PADDING = bytes(64)

_WORD_PATTERN = r"[^\x00-\x60\x7B-\x7F]+"
_NON_LETTER_BYTES = bytes(code for code in range(128) if not chr(code).isalpha())


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the ids from training."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2

    dictionaries = fit_dictionaries(documents.filter(~held_out))
    return identify_language(documents, dictionaries).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
        col("lang_margin").alias("margin"),
        col("lang_rejected").alias("rejected"),
    )


def fit_dictionaries(
    train_df: DataFrame, texts_per_language: int = 1000, dictionary_bytes: int = 1 << 16
) -> dict[str, bytes]:
    """Build a compression dictionary per language in ``train_df`` (text, lang), most frequent language first.

    Each holds the words with the highest document frequency in a hash-based sample of up to
    ``texts_per_language`` full texts. Rows with a null text or language are ignored, and duplicate
    texts count once. Empty input gives no dictionaries. Raises ``ValueError`` if ``lang`` has more than
    ``MAX_LANGUAGES`` distinct values, since such a column is unlikely to hold language labels.
    """
    labelled = (
        train_df.select("lang", "text").dropna().withColumn("draw", xxhash64("text"))
    )
    text_counts = labelled.groupBy("lang").agg(count_distinct("draw").alias("n_texts"))
    languages = text_counts.orderBy(desc("n_texts"), "lang").take(MAX_LANGUAGES + 1)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, and every text is compressed once for each"
        )
    if not languages:
        return {}

    # Downsample each language map-side to roughly the sample size before ranking.
    n_texts = create_map(*(lit(value) for language in languages for value in language))[
        col("lang")
    ]
    sample = (
        labelled.filter(pmod("draw", n_texts) < texts_per_language)
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("place") <= texts_per_language)
    )
    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "word")
    vocabulary = (
        sample.select(
            "lang",
            explode(
                array_distinct(regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0))
            ),
        )
        .groupBy("lang", col("col").alias("word"))
        .count()
        .filter(octet_length("word") < CHUNK_BYTES)
        .withColumn("filled", F.sum(octet_length("word") + 1).over(frequency_window))
        .filter(col("filled") < dictionary_bytes)
    )
    # Put the most frequent words last, where match offsets are cheapest to encode.
    sorted_words = sort_array(collect_list(struct("filled", "word")), asc=False)["word"]
    content_by_lang = dict(
        vocabulary.groupBy("lang").agg(array_join(sorted_words, " ")).collect()
    )
    return {
        row.lang: f" {content_by_lang[row.lang]} ".encode()
        for row in languages
        if row.lang in content_by_lang
    }


def identify_language(
    documents: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add four prediction columns computed from the full ``text``, replacing any with the same names.

    - lang_pred      the language that compresses it best; ties go to the first in ``dictionaries``
    - lang_margin    the fraction of bytes saved relative to the second-best result, which may be
                     the baseline of compressing without a dictionary
    - lang_score     the margin as a confidence from 0 to 1, equal to 0.5 at a margin of 0.01
    - lang_rejected  whether the margin is below ``min_margin``

    If the text is null or has no letters, or there are no dictionaries, the row is labelled ``und``
    with score 0 and rejected. No other column is read, so ids may be null, duplicate rows get
    identical results, and empty input gives empty output.
    """
    languages = list(dictionaries)
    non_letters_to_spaces = bytes.maketrans(
        _NON_LETTER_BYTES, b" " * len(_NON_LETTER_BYTES)
    )

    @arrow_udf("lang string, margin double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Use lazy matching. The fastest levels skip matches, and the slowest reduce the margin between languages.
        params = zstandard.ZstdCompressionParameters.from_level(
            6,
            source_size=2 * CHUNK_BYTES,
            dict_size=max(map(len, dictionaries.values()), default=0),
            min_match=4,
        )
        compressors = []
        for content in dictionaries.values():
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=params
                )
            )
        compressors.append(zstandard.ZstdCompressor(compression_params=params))

        def classify(text: str | None) -> tuple[str | None, float]:
            if not languages or not any(map(str.isalpha, text or "")):
                return None, 0.0
            normalised = b" ".join(
                [
                    b"",
                    *text.lower().encode().translate(non_letters_to_spaces).split(),
                    b"",
                ]
            )
            chunks = [
                normalised[start : start + CHUNK_BYTES] + _PADDING
                for start in range(0, len(normalised), CHUNK_BYTES)
            ]
            sizes = [
                sum(len(compressor.compress(chunk)) for chunk in chunks)
                for compressor in compressors
            ]
            best_index = sizes.index(min(sizes[:-1]))
            best_size = sizes.pop(best_index)
            return languages[best_index], max(0.0, 1 - best_size / min(sizes))

        prediction_type = pa.struct({"lang": pa.string(), "margin": pa.float64()})
        for texts in batches:
            yield pa.array([classify(text.as_py()) for text in texts], prediction_type)

    # Mark the UDF nondeterministic to prevent filter pushdown on the prediction, which would compress each text twice.
    prediction = col("lang_pred")
    return documents.withColumn(
        "lang_pred", predict_language.asNondeterministic()("text")
    ).withColumns(
        {
            "lang_pred": coalesce(prediction.lang, lit(UNDETERMINED)),
            "lang_margin": prediction.margin,
            "lang_score": prediction.margin / (prediction.margin + 0.01),
            "lang_rejected": prediction.lang.isNull()
            | (prediction.margin < min_margin),
        }
    )
