import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from capcurve.llm import near_duplicates as module
from capcurve.llm.near_duplicates import (
    NEAR_DUPLICATES_SQL,
    group_near_duplicates,
    near_duplicates,
    superminhash,
)
from capcurve.llm.words import GOLDEN_RATIO, splitmix64_mix
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_text,
    run_sql,
    write_tables,
)
from tests.support import assert_same_rows, make_df, values


def brute_force_near_duplicates(rows: list[tuple], size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, bool(words)))
        }
    component = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            min_root, max_root = sorted((component[a], component[b]))
            component = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in component.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), component[doc_id], component[doc_id] == doc_id)
        for doc_id in sorted(shingles)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_superminhash_early_stopping_matches_full_permutations():
    size, rng = 16, np.random.default_rng(0)
    sets = [rng.integers(0, 2**64, count, np.uint64) for count in (1, 2, 5, 0, 40, 300)]
    for elements, signature in zip(sets, superminhash(sets, size)):
        expected = [2**64 - 1] * size
        for element in elements:
            permutation = list(range(size))
            hashes = splitmix64_mix(
                element + np.arange(1, size + 1, dtype=np.uint64) * GOLDEN_RATIO
            ).tolist()
            for rank, hash_value in enumerate(hashes):
                swap_index = rank + (hash_value % 2**24 * (size - rank) >> 24)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                expected[permutation[rank]] = min(
                    expected[permutation[rank]], rank << 40 | hash_value >> 24
                )
        assert signature.tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(0, 2**64, (1000, 60), np.uint64)
    estimates = (
        superminhash(list(unions[:, :45]), 128)
        == superminhash(list(unions[:, 15:]), 128)
    ).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.005
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


def test_sparse_clusters_and_chains_match_brute_force_with_small_blocks(spark):
    rng = random.Random(3)
    texts = [
        apply_random_edits(generate_text(1, 150), rng.randrange(7), rng)
        for _ in range(150)
    ]
    chain = [generate_text(2, 100)]
    while len(chain) < 60:
        chain.append(apply_random_edits(chain[-1], 2, rng))
    texts += chain + [
        f"{generate_text(3, 60)} {generate_text(100 + i, rng.randrange(3, 30))}"
        for i in range(80)
    ]
    # Boundary cases: similarity exactly at the threshold, just below it, and texts shorter than a shingle.
    words = [f"w{i}" for i in range(104)]
    texts += [
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
        "A b",
        "a\tB\n",
        "a b c",
        "É",
        "é",
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        f"{generate_text(4, 9000)} {LONG_TEXT}",
        LONG_TEXT[:300_000],
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))

    groups = group_near_duplicates(
        make_df(spark, rows, TEXTS_SCHEMA), block_documents=8
    )
    assert values(
        groups, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_near_duplicates(rows, 5)


@pytest.fixture
def visits(monkeypatch):
    """Record the number of candidate documents sent for comparison in each verification pass."""
    counts, original_verify = [], module._verify

    def verify_spy(candidates, *args):
        counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(module, "_verify", verify_spy)
    return counts


@pytest.mark.parametrize(("n_lookalikes", "most_visits"), [(0, 0), (1000, 500)])
def test_verification_cost_is_linear_for_large_cluster_and_near_misses(
    spark, visits, n_lookalikes, most_visits
):
    rng = random.Random(4)
    original = generate_text(1, 200)
    texts = [apply_random_edits(original, 1, rng) for _ in range(1000)]
    texts += [f"{original} {generate_text(2 + i, 60)}" for i in range(n_lookalikes)]
    groups = group_near_duplicates(
        make_df(spark, list(enumerate(texts)), TEXTS_SCHEMA), block_documents=50
    )
    assert values(groups, "component_id") == [0] * 1000 + list(range(1000, len(texts)))
    assert visits[0] < 1.05 * len(texts) and sum(visits[1:]) <= most_visits


def make_near_duplicate_clusters(
    n_clusters: int, n_texts: int, rng: random.Random
) -> list[str]:
    """Generate near-duplicates round-robin from originals that share 170 of their 200 words."""
    originals = [
        f"{generate_text(1, 170)} {generate_text(2 + cluster, 30)}"
        for cluster in range(n_clusters)
    ]
    return [
        apply_random_edits(originals[i % n_clusters], 1, rng) for i in range(n_texts)
    ]


def test_verification_cost_is_linear_for_two_similar_clusters(spark, visits):
    totals = []
    for n_texts in (500, 2000):
        texts = make_near_duplicate_clusters(2, n_texts, random.Random(5))
        # Embed text from both clusters in longer documents so that neither cluster has exclusive shingles.
        texts += [
            f"{texts[i % 2]} {generate_text(9 + i % 2, 55)} end{i}" for i in range(4)
        ]
        groups = group_near_duplicates(
            make_df(spark, list(enumerate(texts)), TEXTS_SCHEMA), block_documents=50
        )
        expected = [0, 1] * (n_texts // 2) + [n_texts, n_texts + 1] * 2
        assert values(groups, "doc_id", "component_id") == list(enumerate(expected))
        totals.append(sum(visits) - sum(totals))
    assert totals[0] < 3 * 500 and totals[1] < 4.4 * totals[0]


def test_single_lsh_bucket_preserves_cross_cluster_edges(spark, monkeypatch, visits):
    monkeypatch.setattr(
        module,
        "superminhash",
        lambda sets, size: np.zeros((len(sets), size), np.uint64),
    )
    rng = random.Random(6)
    texts = make_near_duplicate_clusters(3, 180, rng) + make_near_duplicate_clusters(
        40, 120, rng
    )
    # Add one document to each of two clusters; this pair forms the only edge between them.
    prefix = generate_text(1, 170)
    first = generate_text(2, 30).split()
    second = generate_text(3, 30).split()
    texts += [
        " ".join([prefix, *suffix[:16], generate_text(99, 20)])
        for suffix in (first, second)
    ]
    texts += [apply_random_edits(texts[i], 3, rng) for i in range(30)]
    rows = list(enumerate(texts))

    groups = group_near_duplicates(
        make_df(spark, rows, TEXTS_SCHEMA), bands=1, block_documents=10
    )
    expected = brute_force_near_duplicates(rows, 5)
    assert values(groups, "doc_id", "n_shingles", "component_id", "kept") == expected
    assert [component for _, _, component, _ in expected[:3]] == [0, 0, 2]
    assert len(visits) == 4 and visits[-1] > 0


def test_handles_null_ids_duplicate_ids_and_empty_input(spark, tmp_path):
    first = generate_text(1, 20)
    second = generate_text(2, 30)
    rows = [
        (None, first),
        (None, second),
        (5, first),
        (5, first),
        (5, second),
        (3, second),
        (9, first),
        (7, None),
    ]
    documents = make_df(spark, rows, TEXTS_SCHEMA).withColumns(
        {name: lit("clash") for name in ("kept", "buckets", "a")}
    )
    assert values(
        group_near_duplicates(documents), "doc_id", "n_shingles", "component_id", "kept"
    ) == [
        (None, 26, None, True),
        (3, 26, 3, True),
        (5, 26, 3, False),
        (7, 0, 7, True),
        (9, 16, 3, False),
    ]
    assert near_duplicates(spark, write_tables(tmp_path)).collect() == []


def test_matches_reference_sql(spark, medium):
    assert_same_rows(
        near_duplicates(spark, medium), run_sql(medium, NEAR_DUPLICATES_SQL)
    )
