"""Toxicity scores from a factorization machine over hashed terms (Rendle, 2010).

    logit = bias + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j

``x_i`` indicates whether hashed term ``i`` occurs in the text. The factors ``v`` model pairwise
interactions that the linear weights miss, such as an insult occurring with the name of a group.

Terms are feature-hashed into a fixed number of buckets. Spark hashes the texts of a bounded sample, the
driver fits the model to their sparse rows, and scoring is one pass over the corpus without a shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, crc32, pmod, when, xxhash64

from capcurve.llm.words import (
    NON_ALPHANUMERIC_BYTES,
    to_list_array,
    iter_batch_slices,
    split_words,
)

HASH_BITS = 24
# Word prefixes of these lengths are also terms, so that the model generalises across word forms.
STEM_BYTES = (4, 6)
TOXICITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class FactorizationMachine:
    buckets: (
        np.ndarray
    )  # hash buckets with at least one non-zero parameter, sorted ascending
    bias: float
    weights: np.ndarray
    factors: np.ndarray  # one row per bucket


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train with a quarter of the ids held out, then score every document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2

    model = fit_toxicity(documents, labels.filter(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 10_000,
    rank: int = 8,
    steps: int = 800,
) -> FactorizationMachine:
    """Fit a factorization machine to ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Training uses the full texts of at most ``examples_per_class`` documents from each class,
    sampled by a hash of the id. Each of their terms can get a weight and factors.
    ``rank`` is the number of factors per term; 0 gives a linear model.

    Rows with a null id or label are ignored. Rows sharing an id are deduplicated to one example with
    the maximum text, labelled toxic if any of its labels is. Unless both classes have examples, the
    model predicts a constant: the smoothed fraction of toxic examples, or 0.1 with no examples at all.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    class_sizes = dict(doc_labels.groupBy("toxic").count().collect())
    # Downsample first, so that each task does not send a full sample to the task applying the limit.
    class_size = when(col("toxic"), class_sizes.get(True, 1)).otherwise(
        class_sizes.get(False, 1)
    )
    doc_labels = doc_labels.filter(
        pmod(xxhash64("doc_id"), class_size) < examples_per_class
    )
    toxic_ids = (
        doc_labels.filter(col("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(examples_per_class)
    )
    clean_ids = (
        doc_labels.filter(~col("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(examples_per_class)
    )

    @arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        chunks = []
        for batch_slice in iter_batch_slices(texts):
            text_indices, buckets = _hash_terms(texts[batch_slice])
            chunks.append(
                to_list_array(
                    buckets,
                    np.bincount(text_indices, minlength=len(texts[batch_slice])),
                )
            )
        return pa.concat_arrays(chunks)

    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(toxic_ids.unionByName(clean_ids)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .select("doc_id", "toxic", extract_features("text").alias("terms"))
        .toArrow()
    )
    is_toxic = examples["toxic"].to_numpy().astype(bool)
    n_toxic = int(is_toxic.sum())
    n_clean = int((~is_toxic).sum())
    if not n_toxic or not n_clean:
        bias = math.log((n_toxic + 0.1) / (n_clean + 0.9))
        return FactorizationMachine(
            np.empty(0, np.int32), bias, np.empty(0), np.empty((0, rank))
        )

    order = pc.sort_indices(examples["doc_id"]).to_numpy()
    rows = [examples["terms"][i].values.to_numpy() for i in order]
    is_toxic = is_toxic[order]
    buckets, doc_freqs = _count_document_frequencies(rows, is_toxic)
    bucket_to_index = np.zeros(1 << HASH_BITS, np.int32)
    bucket_to_index[buckets] = np.arange(len(buckets))
    bias, weights, factors = _train_adagrad(
        [bucket_to_index[row] for row in rows], is_toxic, doc_freqs, rank, steps
    )

    # The classes were sampled at different rates, so correct the bias to the class prior of all labels.
    bias += math.log(class_sizes[True] / n_toxic) - math.log(
        class_sizes[False] / n_clean
    )
    is_nonzero = (weights != 0) | factors.any(axis=1)
    return FactorizationMachine(
        buckets[is_nonzero],
        bias,
        weights[is_nonzero].astype(float),
        factors[is_nonzero].astype(float),
    )


def score_toxicity(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add or replace a ``toxicity`` column with scores from 0 to 1.

    A score depends only on the full ``text``, so duplicate rows score the same and ids may be null. Texts
    with the same terms tie exactly, regardless of term order and frequency. A null or empty text has no
    terms and is scored by the bias alone. An empty input returns no rows.
    """

    @arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        logits = np.full(len(texts), model.bias)
        # The pairwise interaction term is 0.5 * (square of the factors' sum - sum of their squares).
        unary_scores = model.weights - 0.5 * (model.factors**2).sum(axis=1)
        for batch_slice in iter_batch_slices(texts):
            text_indices, buckets = _hash_terms(texts[batch_slice])
            in_model = _isin_sorted(buckets, model.buckets)
            text_indices = text_indices[in_model]
            term_indices = np.searchsorted(model.buckets, buckets[in_model])
            n_texts = batch_slice.stop - batch_slice.start
            logits[batch_slice] += np.bincount(
                text_indices, unary_scores[term_indices], n_texts
            )
            for factor in model.factors.T:
                logits[batch_slice] += (
                    0.5 * np.bincount(text_indices, factor[term_indices], n_texts) ** 2
                )
        return pa.array(0.5 + 0.5 * np.tanh(logits / 2))

    return documents.withColumn("toxicity", predict_toxicity("text"))


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash lower-cased words and stems, returning the sorted, distinct (text index, bucket) pairs as two arrays."""
    lowered, pair_keys = pc.utf8_lower(texts), []
    for stem_bytes in (None, *STEM_BYTES):
        words = split_words(lowered, NON_ALPHANUMERIC_BYTES, stem_bytes)
        pair_keys.append(
            words.owners << HASH_BITS
            | (words.hashes >> 64 - HASH_BITS).astype(np.int64)
        )
    pair_keys = np.sort(np.concatenate(pair_keys))
    pair_keys = pair_keys[np.diff(pair_keys, prepend=-1) != 0]
    return pair_keys >> HASH_BITS, (pair_keys & (1 << HASH_BITS) - 1).astype(np.int32)


def _isin_sorted(buckets: np.ndarray, sorted_buckets: np.ndarray) -> np.ndarray:
    return (
        np.append(sorted_buckets, -1)[np.searchsorted(sorted_buckets, buckets)]
        == buckets
    )


def _count_document_frequencies(
    rows: list[np.ndarray], is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed buckets and their document frequencies per class (clean, toxic)."""
    is_used = np.zeros(1 << HASH_BITS, bool)
    for row in rows:
        is_used[row] = True
    buckets = np.flatnonzero(is_used).astype(np.int32)
    doc_freqs = []
    for label in (False, True):
        counts = np.zeros(1 << HASH_BITS, np.int32)
        for i in np.flatnonzero(is_toxic == label):
            counts[rows[i]] += 1
        doc_freqs.append(counts[buckets])
    return buckets, np.array(doc_freqs, np.float32)


def _compute_term_values(
    doc_freqs: np.ndarray,
    is_toxic: np.ndarray,
    llr_threshold: float = 12,
    doc_fraction_threshold: float = 0.01,
) -> np.ndarray:
    """Compute each term's feature value for training.

    The value grows with the term's class association, so predictive terms avoid most of the penalty that
    zeroes the rest. Among a million terms many associations are spurious, so the value is shrunk unless the
    log-likelihood ratio reaches ``llr_threshold`` or at least ``doc_fraction_threshold`` of examples have the term.
    """
    (clean_freqs, toxic_freqs), total_freqs, toxic_rate = (
        doc_freqs,
        doc_freqs.sum(axis=0),
        float(is_toxic.mean()),
    )
    log_ratios = np.log(toxic_freqs / toxic_rate + 2) - np.log(
        clean_freqs / (1 - toxic_rate) + 2
    )
    llr = sum(
        observed * np.log(observed.clip(1) / (total_freqs * prior))
        for observed, prior in zip(doc_freqs, (1 - toxic_rate, toxic_rate))
    )
    confidence = np.maximum(
        (llr / llr_threshold) ** 2,
        total_freqs / (doc_fraction_threshold * len(is_toxic)),
    ).clip(max=1)
    return confidence * (np.abs(log_ratios) * (total_freqs > 1)).clip(0.25, 4)


def _train_adagrad(
    rows: list[np.ndarray],
    is_toxic: np.ndarray,
    doc_freqs: np.ndarray,
    rank: int,
    steps: int,
    batch_size: int = 128,
    weight_lr: float = 0.2,
    factor_lr: float = 0.1,
    dropout: float = 0.3,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Minimise log loss with AdaGrad, using an L1 penalty on weights and group lasso on each term's factors.

    Dropout on each example's terms teaches the model that one insult is enough, even if the examples
    contain several. Regularisation is lazy: a step updates only the terms in its batch, applying the
    penalty accumulated since their last update.
    """
    rng = np.random.default_rng(0)
    penalty = 0.03 / math.sqrt(len(is_toxic))
    bias = math.log(is_toxic.mean() / (1 - is_toxic.mean()))
    term_values = _compute_term_values(doc_freqs, is_toxic)
    weights, last_update_step = np.zeros((2, len(term_values)), np.float32)
    # Initialise rare terms with small factors: a long text has thousands, whose random interactions would dominate its score.
    init_stddevs = 0.05 * np.sqrt(10 * doc_freqs.sum(axis=0) / len(is_toxic)).clip(
        max=1
    )
    factors = rng.standard_normal((rank, len(term_values)), np.float32) * init_stddevs
    bias_sq_grad_sum = 0.01
    weight_sq_grad_sum = np.full_like(weights, 0.01)
    factor_sq_grad_sum = np.full_like(weights, 0.01)

    def apply_lazy_penalty(
        terms: np.ndarray, step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        w = weights[terms]
        v = factors.take(terms, axis=1)
        last_step = last_update_step[terms]
        shrinkage = (
            (step - last_step)
            * (penalty * weight_lr)
            / np.sqrt(weight_sq_grad_sum[terms])
        )
        w = np.sign(w) * np.maximum(np.abs(w) - shrinkage, 0)
        # All-zero factors have zero gradient, so their penalty starts only after a warm-up.
        shrinkage = (
            (step - last_step.clip(steps // 4)).clip(0)
            * (penalty * factor_lr)
            / np.sqrt(factor_sq_grad_sum[terms])
        )
        last_update_step[terms] = step
        return w, v * np.maximum(
            1 - shrinkage / np.maximum(np.linalg.norm(v, axis=0), 1e-12), 0
        )

    for step in range(steps):
        batch = rng.integers(len(is_toxic), size=batch_size)
        row_indices = np.repeat(np.arange(batch_size), [len(rows[i]) for i in batch])
        keep_mask = rng.random(len(row_indices)) >= dropout
        terms, term_indices = np.unique(
            np.concatenate([rows[i] for i in batch])[keep_mask], return_inverse=True
        )
        row_indices, x, (w, v) = (
            row_indices[keep_mask],
            term_values[terms],
            apply_lazy_penalty(terms, step),
        )

        factor_sums = [
            np.bincount(row_indices, factor[term_indices], batch_size)
            for factor in v * x
        ]
        unary_scores = x * (w - 0.5 * x * (v**2).sum(axis=0))
        logits = (
            bias
            + np.bincount(row_indices, unary_scores[term_indices], batch_size)
            + sum(0.5 * total**2 for total in factor_sums)
        )
        errors = (0.5 + 0.5 * np.tanh(logits / 2) - is_toxic[batch]) / batch_size

        bias_grad = float(errors.sum())
        grads = x * np.array(
            [
                np.bincount(term_indices, (errors * total)[row_indices])
                for total in (1, *factor_sums)
            ],
            np.float32,
        )
        weight_grads = grads[0]
        factor_grads = grads[1:] - grads[0] * x * v
        bias_sq_grad_sum += bias_grad**2
        weight_sq_grad_sum[terms] += weight_grads**2
        factor_sq_grad_sum[terms] += (factor_grads**2).sum(axis=0)

        bias -= weight_lr * bias_grad / math.sqrt(bias_sq_grad_sum)
        weights[terms] = w - weight_lr * weight_grads / np.sqrt(
            weight_sq_grad_sum[terms]
        )
        factors[:, terms] = v - factor_lr * factor_grads / np.sqrt(
            factor_sq_grad_sum[terms]
        )
    w, v = apply_lazy_penalty(np.arange(len(term_values)), steps)
    return bias, w * term_values, (v * term_values).T
