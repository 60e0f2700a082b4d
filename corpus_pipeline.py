"""Convert raw documents to token ids: identify languages, deduplicate, decontaminate, redact and encode.

Each stage consumes the previous stage's output. Results are written as Parquet to shared storage
and read back, so losing an executor requires recomputing at most part of one stage.

All stages but the last return the columns of ``documents`` and drop any others. All columns are
nullable, and empty input produces empty output. Only the language stage removes null and empty
texts, and only deduplication removes duplicate rows; the other stages process rows independently.
Texts are never truncated, and tie-breaking is documented by each operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, length, size, struct, when, xxhash64

from capcurve.llm.decontamination import find_contamination
from capcurve.llm.language import fit_dictionaries, identify_language
from capcurve.llm.near_duplicates import group_near_duplicates
from capcurve.llm.pieces import encode_pieces, load_vocabulary
from capcurve.llm.secret_scan import (
    find_secrets,
    fit_markov_models,
    generate_labelled_samples,
    redact,
)
from capcurve.sources.scratch import create_scratch_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MAX_BROADCAST_IDS = 2_000_000


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, and set ``lang`` to the prediction for the rest.

    The model is fitted on rows with a language label. If there are none, every document is rejected.
    """
    predictions_df = identify_language(docs.select(COLUMNS), fit_dictionaries(docs))
    return (
        predictions_df.filter(~col("lang_rejected"))
        .withColumn("lang", col("lang_pred"))
        .select(COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates (80% similarity on five-word shingles), keeping the smallest id in each group.

    Exact duplicate rows are kept once. Rows with a null id are excluded from near-duplicate matching.
    """
    duplicate_ids_df = (
        group_near_duplicates(docs).filter(~col("kept")).select("doc_id").checkpoint()
    )
    if duplicate_ids_df.count() <= MAX_BROADCAST_IDS:
        duplicate_ids_df = broadcast(duplicate_ids_df)
    deduplicated_df = docs.select(COLUMNS).join(duplicate_ids_df, "doc_id", "left_anti")
    # Duplicate rows imply duplicate ids, and ids are far cheaper to shuffle than texts.
    has_unique_ids = docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty()
    return deduplicated_df if has_unique_ids else deduplicated_df.distinct()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    benchmark_df = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    # Include the text hash in the key so that rows with duplicate or null ids are evaluated independently.
    keyed_df = docs.select(
        *COLUMNS, struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")
    )
    matches_df = find_contamination(
        keyed_df.select(col("key").alias("doc_id"), "text"), benchmark_df
    )
    contaminated_keys_df = (
        matches_df.filter(col("n_hit") > 0)
        .select(col("doc_id").alias("key"))
        .checkpoint()
    )
    if contaminated_keys_df.count() <= MAX_BROADCAST_IDS:
        contaminated_keys_df = broadcast(contaminated_keys_df)
    return keyed_df.join(contaminated_keys_df, "key", "left_anti").select(COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, keeping the document. Documents without secrets are unchanged."""
    scanned_df = find_secrets(
        docs.select(COLUMNS), fit_markov_models(generate_labelled_samples(docs))
    )
    return (
        scanned_df.withColumn("text", redact(col("text"), col("secrets")))
        .withColumn(
            "n_chars",
            when(size("secrets") > 0, length("text")).otherwise(col("n_chars")),
        )
        .select(COLUMNS)
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, plus three alternative segmentations for subword regularisation."""
    encoded_df = encode_pieces(docs.select(COLUMNS), load_vocabulary(), n_best=4)
    return encoded_df.withColumn("n_pieces", size("ids").cast("long")).drop("text")


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("piece_encoding", encode_documents),
]


def run(
    spark: SparkSession, sf_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage writes to a new subfolder of ``output_folder``, which defaults to a scratch
    folder under ``spark.checkpoint.dir`` that is deleted when the application exits.
    """
    folder = output_folder or create_scratch_folder(spark, "corpus").path
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
