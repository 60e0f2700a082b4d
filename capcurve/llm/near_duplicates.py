"""Group near-duplicates using SuperMinHash (Ertl, 2017), LSH banding, exact verification and union-find.

1. Compute one sketch per text. Documents with identical shingle sets are deduplicated: each gets an
   edge to the one with the smallest id, and only that representative is processed further.
2. Documents that match on a band of the signature share an LSH bucket and become candidates.
3. Assign each candidate to one block, keyed by the most central document in any of its buckets (its
   centre). Oversized neighbourhoods are salted into several blocks, with the centre replicated to each.
   A block verifies its candidates on their full sets and returns a spanning forest, never all pairs.
4. If a bucket still has different groups in different blocks, compare those blocks pairwise, so that
   every candidate pair is covered. Oversized buckets are first pruned of documents with too many
   unique shingles to match any other, such as different texts that share one passage.
5. An oversized bucket is *fragmented* if groups other than its main one span many blocks. If any exists,
   compare one representative per group with its bucket's leader before comparing blocks. This merges
   the groups that salting split up. A document is then compared with a large group only if the group
   as a whole contains enough of its shingles. The bound is exact, so no possible match is skipped.
6. Merge the forests into connected components by star contraction.

No task holds more than two blocks. Work is linear for close copies, texts that only share a template,
and groups that only resemble each other, regardless of their size. A document is compared with all of
a large group's blocks only if it passes that bound but has not yet matched any of the group's members.
"""

from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from capcurve.llm.words import (
    GOLDEN_RATIO,
    WHITESPACE_BYTES,
    to_list_array,
    splitmix64_mix,
    iter_batch_slices,
    split_words,
)
from capcurve.operators.components import find_connected_components
from capcurve.session import apply_session_defaults
from capcurve.sources.scratch import materialize

MAX_BROADCAST_IDS = 2_000_000
# Up to this many blocks per bucket, comparing them is cheaper than checking which comparisons can be skipped.
FEW_BLOCKS = 4
_UNFILLED = np.iinfo(np.uint64).max


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the documents whose sets of four-word shingles have a Jaccard similarity of 0.8 or more."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return group_near_duplicates(documents, shingle_words=4)


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = 40,
    band_rows: int = 6,
    block_documents: int = 1024,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Return one row of doc_id, n_shingles, component_id and kept per id in ``documents`` (doc_id, text).

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle counts as
    one shingle. Two documents share an edge if their Jaccard similarity is at least ``percent`` percent.
    With the default bands, the false negative rate is 5 in a million at 80% and 6 in a billion at 85%.
    component_id is the smallest id in the connected component, and that document is marked as kept.
    The block sizes bound memory per task and do not affect the result.

    Ids are integers. Texts are never truncated; null or blank texts have no shingles and match nothing.
    Rows that share an id count as one document, which can match through any of its texts and reports
    the size of its largest set. Rows with a null id produce one row that is kept and has a null
    component_id. Other columns are ignored, and empty input produces empty output.
    """
    apply_session_defaults(documents.sparkSession)
    texts = documents.select("doc_id", "text")

    @arrow_udf("n_shingles long, digest binary, buckets array<long>")
    def sketch_texts(batch: pa.Array) -> pa.Array:
        sketches = []
        for batch_slice in iter_batch_slices(batch):
            sets = compute_shingle_sets(batch[batch_slice], shingle_words)
            signatures = superminhash(sets, bands * band_rows)
            slot_seeds = np.arange(bands * band_rows, dtype=np.uint64) * GOLDEN_RATIO
            buckets = (
                splitmix64_mix(signatures + slot_seeds)
                .reshape(-1, band_rows)
                .sum(axis=1)
                .view(np.int64)
            )
            columns = {
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                "buckets": to_list_array(buckets, np.full(len(sets), bands)),
            }
            sketches.append(pa.record_batch(columns).to_struct_array())
        return pa.concat_arrays(sketches)

    # Checkpoint each aggregate before joining it back. Adaptive query execution can split a skewed
    # join only if both sides come directly from a shuffle.
    sketches = (
        texts.select("doc_id", sketch_texts("text").alias("sketch"))
        .select("doc_id", "sketch.*")
        .checkpoint()
    )
    eligible = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    unique_docs = (
        eligible.groupBy("digest", "n_shingles", "buckets")
        .agg(F.min("doc_id").alias("doc_id"))
        .checkpoint()
    )
    exact_edges = eligible.select("digest", col("doc_id").alias("a")).join(
        unique_docs.select("digest", col("doc_id").alias("b")), "digest"
    )

    assignments, centre_replicas = _assign_blocks(
        unique_docs, block_documents, block_shingles
    )
    comparison_rows = assignments.unionByName(centre_replicas).withColumns(
        {"meeting": col("block"), "group": col("doc_id"), "origin": col("doc_id")}
    )
    block_edges = _verify(comparison_rows, texts, shingle_words, percent)

    grouped = assignments.join(block_edges, col("doc_id") == col("a"), "left")
    grouped = grouped.select(
        *assignments.columns, coalesce("b", "doc_id").alias("group")
    ).checkpoint()
    members = grouped.withColumn("bucket", explode("buckets"))
    cross_block_edges = _find_cross_block_edges(
        members, texts, shingle_words, percent, block_documents
    )

    roots = find_connected_components(
        exact_edges.drop("digest")
        .unionByName(block_edges)
        .unionByName(cross_block_edges)
    )
    return (
        sketches.groupBy("doc_id")
        .agg(F.max("n_shingles").alias("n_shingles"))
        .join(roots, col("doc_id") == col("node"), "left")
        .select(
            "doc_id",
            "n_shingles",
            coalesce("root", "doc_id").alias("component_id"),
            col("root").isNull().alias("kept"),
        )
    )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    words = split_words(pc.ascii_lower(texts), WHITESPACE_BYTES)
    starts_shingle = (words.remaining >= shingle_words) | (words.positions == 0)
    end_offsets = np.cumsum(
        np.bincount(words.owners[starts_shingle], minlength=len(texts))
    )
    sets = []
    for shingles in np.split(
        words.runs(shingle_words)[starts_shingle], end_offsets[:-1]
    ):
        shingles.sort()
        is_first_occurrence = np.ones(len(shingles), bool)
        is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
        sets.append(shingles[is_first_occurrence])
    return sets


def superminhash(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Compute a SuperMinHash signature of ``size`` slots for each set.

    Each element generates a permutation of the slots, seeded by its hash. Its value for the slot at
    rank j is j plus a random fraction, and each slot stores the minimum value. Since an element uses
    each rank only once, the slots are negatively correlated, which lowers the estimate's variance.

    All permutations advance together, one step at a time. A set stops early once all its slots are
    filled, because later ranks only produce larger values; a large set stops after the first step.
    """
    signatures = np.full((len(sets), size), _UNFILLED)
    elements = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    for rank, seed in enumerate(np.arange(1, size + 1, dtype=np.uint64) * GOLDEN_RATIO):
        random_bits = splitmix64_mix(elements + seed)
        swap_indices = rank + ((random_bits & 0xFFFFFF) * (size - rank) >> 24).astype(
            np.int64
        )
        slots = swap_indices if rank == 0 else permutations[rows, swap_indices]
        np.minimum.at(
            signatures.reshape(-1),
            set_indices * size + slots,
            random_bits >> 24 | rank << 40,
        )

        is_active = (signatures.max(axis=1) == _UNFILLED)[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        swap_indices = swap_indices[is_active]
        if not len(elements):
            break
        if rank == 0:
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size)), (len(elements), 1)
            )
            rows = np.arange(len(elements))
        else:
            rows = rows[is_active]
        permutations[rows, swap_indices] = permutations[rows, rank]
    return signatures


def _assign_blocks(
    unique_docs: DataFrame, block_documents: int, block_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return each candidate's block assignment, and replicas of each centre for its neighbourhood's other blocks.

    Both DataFrames have doc_id, block, the ``buckets`` that the document shares with any other, and
    its ``centrality``: the total size of those buckets.
    """
    memberships = unique_docs.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = (
        memberships.groupBy("bucket").count().filter(col("count") > 1).checkpoint()
    )
    candidates = (
        memberships.join(shared_buckets, "bucket")
        .groupBy("doc_id")
        .agg(
            collect_set("bucket").alias("buckets"),
            F.sum("count").alias("centrality"),
            F.max("n_shingles").alias("n_shingles"),
        )
        .checkpoint()
    )

    members = candidates.select(
        "doc_id", "centrality", "n_shingles", explode("buckets").alias("bucket")
    )
    leaders = (
        members.groupBy("bucket")
        .agg(F.max(struct("centrality", "doc_id")).alias("leader"))
        .checkpoint()
    )
    doc_centres = (
        members.join(leaders, "bucket")
        .groupBy("doc_id", "centrality", "n_shingles")
        .agg(
            collect_list("bucket").alias("buckets"),
            F.max("leader")["doc_id"].alias("centre"),
        )
        .checkpoint()
    )
    n_blocks = ceil(
        greatest(count("*") / block_documents, F.sum("n_shingles") / block_shingles)
    )
    block_counts = (
        doc_centres.groupBy("centre").agg(n_blocks.alias("n_blocks")).checkpoint()
    )

    output_cols = [
        "doc_id",
        "centrality",
        "buckets",
        xxhash64("centre", "salt").alias("block"),
    ]
    assignments = (
        doc_centres.join(block_counts, "centre")
        .withColumn("salt", pmod(xxhash64("doc_id"), "n_blocks"))
        .select(*output_cols)
        .checkpoint()
    )
    centre_replicas = (
        candidates.join(block_counts, col("doc_id") == col("centre"))
        .withColumn("salt", explode(sequence(lit(0), col("n_blocks") - 1)))
        .select(*output_cols)
        .join(assignments, ["doc_id", "block"], "left_anti")
    )
    return assignments, centre_replicas


def _find_cross_block_edges(
    members: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    percent: int,
    block_documents: int,
) -> DataFrame:
    """Return the edges between groups whose ``members`` share a bucket but not a block."""
    skew_threshold = 2 * block_documents
    members = _prune_unmatchable_members(
        _find_unresolved_members(members), texts, shingle_words, percent, skew_threshold
    )
    fragmented = (
        members.filter((col("n_members") > skew_threshold) & col("stray"))
        .groupBy("bucket")
        .agg(count_distinct("block").alias("n_blocks"))
        .filter(col("n_blocks") > FEW_BLOCKS)
        .checkpoint()
    )
    if fragmented.isEmpty():
        return _verify(
            _route_cross_block_comparisons(_assign_sides_by_main_group(members)),
            texts,
            shingle_words,
            percent,
        )

    # Process fragmented buckets first. Once the large groups are merged, the other buckets contain few groups.
    edges = []
    for how in ("left_semi", "left_anti"):
        edges.append(
            _verify(
                _route_to_group_leaders(members.join(fragmented, "bucket", how)),
                texts,
                shingle_words,
                percent,
            )
        )
        merged = members.join(
            find_connected_components(edges[-1]), col("group") == col("node"), "left"
        )
        members = _find_unresolved_members(
            merged.withColumn("group", coalesce("root", "group"))
        )

    members = _prune_unmatchable_members(
        members, texts, shingle_words, percent, skew_threshold
    )
    sides = _assign_sides_by_large_group(
        members,
        _compute_member_shingles(members, texts, shingle_words),
        percent,
        block_documents,
    )
    return reduce(
        DataFrame.union,
        edges,
        _verify(_route_cross_block_comparisons(sides), texts, shingle_words, percent),
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of each ``bucket`` that spans multiple blocks and multiple groups.

    ``main`` is the group of the bucket's most central member. ``stray`` flags members of any other group.
    """
    members = members.select("bucket", "doc_id", "centrality", "block", "group")
    unresolved = (
        members.groupBy("bucket")
        .agg(
            count("*").alias("n_members"),
            F.max(struct("centrality", "group"))["group"].alias("main"),
            (
                (F.min("block") < F.max("block")) & (F.min("group") < F.max("group"))
            ).alias("unsettled"),
        )
        .filter(col("unsettled"))
        .checkpoint()
    )
    return materialize(
        members.join(unresolved, "bucket").withColumn(
            "stray", col("group") != col("main")
        ),
        "members",
    )


def _compute_member_shingles(
    members: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Return doc_id, group, the shingle ``set`` and its ``size`` for each text of ``members``."""

    @arrow_udf("array<long>")
    def hash_shingles(batch: pa.Array) -> pa.Array:
        sets = [
            hashes
            for batch_slice in iter_batch_slices(batch)
            for hashes in compute_shingle_sets(batch[batch_slice], shingle_words)
        ]
        return to_list_array(
            np.concatenate(sets).view(np.int64),
            np.array([len(hashes) for hashes in sets]),
        )

    member_texts = texts.join(members.select("doc_id", "group").distinct(), "doc_id")
    sets = member_texts.select(
        "doc_id", "group", hash_shingles("text").alias("set")
    ).checkpoint()
    return sets.withColumn("size", F.size("set").cast("long"))


def _prune_unmatchable_members(
    members: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    percent: int,
    skew_threshold: int,
) -> DataFrame:
    """Drop members that cannot match another group from buckets with more than ``skew_threshold`` members.

    A shingle unique to one group cannot be in a cross-group intersection. The remaining shingles give
    an upper bound on a document's overlap, and the bucket's smallest set requires the least overlap.
    """
    skewed_members = members.filter(col("n_members") > skew_threshold)
    if skewed_members.isEmpty():
        return members

    sets = _compute_member_shingles(skewed_members, texts, shingle_words)
    exploded = sets.select("doc_id", "group", "size", explode("set").alias("shingle"))
    common = (
        exploded.groupBy("shingle")
        .agg((F.min("group") < F.max("group")).alias("common"))
        .filter("common")
        .checkpoint()
    )
    size = col("size")
    max_overlap = col("shareable")
    candidates = (
        exploded.join(common, "shingle")
        .groupBy("doc_id")
        .agg(F.min(size).alias("size"), count("*").alias("shareable"))
        .filter(100 * max_overlap >= percent * size)
        .join(skewed_members, "doc_id")
        .checkpoint()
    )
    min_sizes = (
        candidates.groupBy("bucket").agg(F.min(size).alias("easiest")).checkpoint()
    )
    matchable = candidates.join(min_sizes, "bucket").filter(
        _can_meet_threshold(percent)
    )
    return materialize(
        members.filter(col("n_members") <= skew_threshold).unionByName(
            matchable.select(members.columns)
        ),
        "members",
    )


def _can_meet_threshold(percent: int) -> Column:
    """Check whether a set of ``size`` shingles can reach the Jaccard threshold.

    ``shareable`` is the upper bound on its overlap, and ``easiest`` is the minimum size of the other set.
    """
    return (100 + percent) * col("shareable") >= percent * (
        col("size") + col("easiest")
    )


def _route_to_group_leaders(members: DataFrame) -> DataFrame:
    """Pair each bucket's most central member with that of every other group in the bucket, batched by block."""
    representatives = members.groupBy("bucket", "group").agg(
        F.max(
            struct("centrality", "doc_id", "group", col("block").alias("origin"))
        ).alias("envoy")
    )
    representatives = representatives.drop("group").checkpoint()
    leaders = (
        representatives.groupBy("bucket")
        .agg(F.max("envoy").alias("leader"))
        .checkpoint()
    )
    comparison_key = xxhash64("leader.doc_id", "envoy.origin").alias("meeting")
    return (
        representatives.join(leaders, "bucket")
        .filter(col("envoy.origin") != col("leader.origin"))
        .select("bucket", comparison_key, inline(array("envoy", "leader")))
        .groupBy("doc_id", "centrality", "group", "origin", "meeting")
        .agg(collect_set("bucket").alias("buckets"))
    )


def _assign_sides_by_main_group(members: DataFrame) -> DataFrame:
    """Give each bucket's main group its own ``side``. Other members are compared with it and with each other."""
    targets = array_distinct(array(lit(None), when(col("stray"), col("main"))))
    return members.withColumn("side", when(~col("stray"), col("main"))).withColumn(
        "seeks", explode(targets)
    )


def _assign_sides_by_large_group(
    members: DataFrame, sets: DataFrame, percent: int, block_documents: int
) -> DataFrame:
    """Give each group larger than a block its own ``side``, targeted only by documents that could match a member.

    A document's overlap with the union of a group's shingles is an upper bound on its overlap with any member.
    """
    large_groups = (
        sets.groupBy(col("group").alias("side"))
        .agg(count("*").alias("n_texts"), F.min("size").alias("easiest"))
        .filter(col("n_texts") > block_documents)
        .checkpoint()
    )
    is_same_group = col("group") == col("side")
    shingle = explode("set").alias("shingle")
    group_shingles = (
        sets.join(large_groups, is_same_group)
        .select("side", "easiest", shingle)
        .distinct()
        .checkpoint()
    )
    candidate_targets = (
        sets.select("doc_id", "group", "size", shingle)
        .join(group_shingles, "shingle")
        .filter(~is_same_group)
        .groupBy("doc_id", col("side").alias("seeks"), "easiest")
        .agg(F.min("size").alias("size"), count("*").alias("shareable"))
        .filter(_can_meet_threshold(percent))
        .select("doc_id", "seeks")
    )
    with_side = members.join(large_groups.select("side"), is_same_group, "left")
    return (
        with_side.join(candidate_targets, "doc_id")
        .unionByName(with_side, allowMissingColumns=True)
        .checkpoint()
    )


def _route_cross_block_comparisons(members: DataFrame) -> DataFrame:
    """Pair a document with each other block where, in a shared bucket, a side it targets also targets its side.

    ``members`` has one row per member and target side (``seeks``). A ``side`` is either one group, whose
    members need not be compared with each other, or null for all remaining groups combined.
    """
    target_blocks = members.selectExpr(
        "bucket", "block AS host", "struct(seeks AS side, side AS seeks) AS pairing"
    )
    comparison_key = xxhash64(least("block", "host"), greatest("block", "host"))
    return (
        members.withColumn("pairing", struct("side", "seeks"))
        .join(target_blocks.distinct().checkpoint(), ["bucket", "pairing"])
        .filter(col("block") != col("host"))
        .groupBy(
            "doc_id",
            "centrality",
            "group",
            col("block").alias("origin"),
            comparison_key.alias("meeting"),
        )
        .agg(collect_set("bucket").alias("buckets"))
    )


def _verify(
    visits: DataFrame, texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity and return edges from each merged group ``a`` to its root ``b``.

    ``visits`` assigns documents to comparison batches, keyed by ``meeting``. Documents in the same
    ``group`` are known to be connected, and those with the same ``origin`` have already been compared.
    """
    visits = visits.select(
        "meeting", "doc_id", "centrality", "group", "origin", "buckets"
    ).checkpoint()
    if visits.count() <= MAX_BROADCAST_IDS:
        texts = texts.join(broadcast(visits.select("doc_id")), "doc_id", "left_semi")

    def find_edges(table: pa.Table) -> pa.Table:
        table = table.sort_by([("centrality", "descending"), ("doc_id", "descending")])
        batch = table["text"].combine_chunks()
        sets = [
            shingles
            for batch_slice in iter_batch_slices(batch)
            for shingles in compute_shingle_sets(batch[batch_slice], shingle_words)
        ]
        groups = table["group"].to_pylist()
        roots = _union_similar(
            sets,
            table["buckets"].to_pylist(),
            groups,
            table["origin"].to_pylist(),
            percent,
        )
        edges = {
            group: groups[root]
            for group, root in zip(groups, roots)
            if group != groups[root]
        }
        return pa.table(
            {
                "a": pa.array(edges.keys(), pa.int64()),
                "b": pa.array(edges.values(), pa.int64()),
            }
        )

    return (
        texts.join(visits, "doc_id")
        .groupBy("meeting")
        .applyInArrow(find_edges, "a long, b long")
        .checkpoint()
    )


def _union_similar(
    sets: list[np.ndarray],
    buckets: list[list[int]],
    groups: list[int],
    origins: list[int],
    percent: int,
) -> list[int]:
    """Run union-find on one comparison batch and return the lowest index in each document's component.

    Sets of documents are stored as bitmasks, so a whole component is skipped once one member has matched.
    """
    sizes = [len(shingles) for shingles in sets]
    _, shingle_ids, doc_frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    # A shingle that occurs in only one document of the batch cannot be in an intersection.
    max_overlaps = [
        np.count_nonzero(doc_frequencies[shingles] > 1) for shingles in sets
    ]
    in_current_set = np.zeros(len(doc_frequencies), bool)
    parents = list(range(len(sets)))
    component_masks = [1 << document for document in parents]

    def find(document: int) -> int:
        while parents[document] != document:
            parents[document] = parents[parents[document]]
            document = parents[document]
        return document

    def union(left: int, right: int) -> int:
        root, other_root = sorted((find(left), find(right)))
        parents[other_root] = root
        component_masks[root] |= component_masks[other_root]
        return component_masks[root]

    bucket_masks = defaultdict(int)
    origin_masks = defaultdict(int)
    first_by_group = {}
    for current, shingles in enumerate(sets):
        pending = 0
        for bucket in buckets[current]:
            pending |= bucket_masks[bucket]
            bucket_masks[bucket] |= 1 << current
        pending &= ~origin_masks[origins[current]] & ~union(
            current, first_by_group.setdefault(groups[current], current)
        )
        origin_masks[origins[current]] |= 1 << current

        in_current_set[shingles] = True
        while pending:
            candidate = (pending & -pending).bit_length() - 1
            pending &= pending - 1
            # Minimum intersection size for a Jaccard similarity of ``percent``, rounded up.
            min_overlap = -(
                -percent * (sizes[current] + sizes[candidate]) // (100 + percent)
            )
            if min(max_overlaps[current], max_overlaps[candidate]) >= min_overlap > 0:
                if np.count_nonzero(in_current_set[sets[candidate]]) >= min_overlap:
                    pending &= ~union(current, candidate)
        in_current_set[shingles] = False
    return [find(document) for document in range(len(sets))]


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 3, 1) + 1)]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n_shingles + y.n_shingles - shared)
), reach AS (
    SELECT doc_id, doc_id AS other FROM sizes UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""
