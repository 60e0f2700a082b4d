"""Build a Merkle manifest of a corpus: a root hash that covers every row, and a short inclusion proof per row.

Each source has a Merkle tree over its documents. A top-level tree (``crown``) combines the sources'
subroots. Nodes store no parent or child pointers. Instead, each stores the half-open range of leaf
ranks that it covers, [``low``, ``high``). A node's parent is the node one level up whose range contains
its own, and its siblings are the children in the rest of the parent's range.

The range join is bucketed by rank, with each bucket a few nodes wide at that level. Proofs propagate
down from the root one level at a time, which avoids skewed join keys regardless of source size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    sequence,
    sha2,
    some,
    sort_array,
    struct,
    when,
)

from capcurve.llm.ranks import with_global_rank
from capcurve.session import apply_session_defaults
from capcurve.sources.files import Location

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16
_SUMMARY_FILE = "manifest.json"
_PARENTS_PER_BUCKET = 4
_CHILDREN_SCHEMA = "array<struct<low: long, high: long, digest: string>>"
_PROOF_SCHEMA = "array<struct<before: array<string>, after: array<string>>>"


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. Both lists hold one DataFrame per level, leaves first. ``root`` is None for an empty corpus."""

    root: str | None
    fields: Sequence[str]
    fan_out: int
    source_levels: list[DataFrame]
    crown_levels: list[DataFrame]

    def sources(self) -> DataFrame:
        """Return n_documents and subroot for each source, to quickly locate differences between manifests."""
        source_range = col("covers")
        return self.crown_levels[0].select(
            "covers.source",
            (source_range.high - source_range.low).alias("n_documents"),
            col("digest").alias("subroot"),
        )


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    string_cols = (col(name).cast("string") for name in fields)
    prefixed_cols = (
        concat(octet_length(text).cast("string"), lit(":"), text)
        for text in string_cols
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in prefixed_cols)), 256)


def write_manifest(
    documents: DataFrame,
    folder: str,
    fields: Sequence[str] = FIELDS,
    fan_out: int = FAN_OUT,
) -> Manifest:
    """Build the manifest of ``documents`` and write it to ``folder``, which must not already contain one.

    Each source's leaves are sorted by doc_id. Every ``fan_out`` consecutive nodes, including a final
    partial group, get a parent that is the SHA-256 of their hex digests, until one node remains.
    Subroots are sorted bytewise by source and combined into the root in the same way. The summary
    file is written last and serves as the completion marker.

    Every row is a leaf, including duplicates. Null sources and ids sort first, and ties on id are
    broken by digest, so the result is independent of input order. Null and empty fields hash
    differently, and texts are never truncated. Columns other than ``fields`` are ignored.
    """
    if fan_out < 2:
        raise ValueError("a node needs room for at least two children")
    location = Location(apply_session_defaults(documents.sparkSession), folder)
    hashed = documents.select("doc_id", "source", leaf_digest(fields).alias("digest"))
    ranked = with_global_rank(hashed, ["source", "doc_id", "digest"], "low").withColumn(
        "high", col("low") + 1
    )
    source_ranges = (
        ranked.groupBy("source")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .checkpoint()
    )
    n_sources, max_leaves = source_ranges.agg(
        count("*"), F.max(col("high") - col("low"))
    ).first()

    trees = source_ranges.select(struct("source", "low", "high").alias("tree"))
    leaves = ranked.join(trees, col("source").eqNullSafe(col("tree.source"))).drop(
        "source"
    )
    source_levels = _write_tree_levels(
        leaves, max_leaves or 0, fan_out, location / "sources"
    )

    roots_by_level = (
        nodes.filter(_is_tree_root()).select(
            col("tree").alias("covers"), lit(level).alias("level"), "digest"
        )
        for level, nodes in enumerate(source_levels)
    )
    crown_range = struct(
        lit(0).cast("long").alias("low"), lit(n_sources).cast("long").alias("high")
    )
    subroots = with_global_rank(
        reduce(DataFrame.union, roots_by_level), ["covers.low"], "low"
    )
    subroots = subroots.withColumns({"high": col("low") + 1, "tree": crown_range})
    crown_levels = _write_tree_levels(subroots, n_sources, fan_out, location / "crown")

    root = crown_levels[-1].first().digest if n_sources else None
    heights = {"sources": len(source_levels), "crown": len(crown_levels)}
    location.create_json(
        _SUMMARY_FILE,
        {"root": root, "fields": list(fields), "fan_out": fan_out, "levels": heights},
    )
    return Manifest(root, fields, fan_out, source_levels, crown_levels)


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Read the manifest that ``write_manifest`` wrote to ``folder``."""
    summary = Location(apply_session_defaults(spark), folder).read_json(_SUMMARY_FILE)
    source_levels, crown_levels = (
        [
            spark.read.parquet(f"{folder}/{subdir}/level-{level}")
            for level in range(summary["levels"][subdir])
        ]
        for subdir in ("sources", "crown")
    )
    return Manifest(
        summary["root"],
        summary["fields"],
        summary["fan_out"],
        source_levels,
        crown_levels,
    )


def build_inclusion_proofs(manifest: Manifest) -> DataFrame:
    """Return doc_id, source, leaf, subroot, root and the ``proof`` for ``compute_root_from_proof``, per leaf.

    A proof has one step per level, with the digests of the siblings ``before`` and ``after`` the path.
    """
    return _attach_proofs(manifest, manifest.source_levels[0])


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from a leaf digest and its proof. Return null if either is null."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(
            concat(concat_ws("", step.before), digest, concat_ws("", step.after)), 256
        ),
    )


def verify_documents(documents: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify ``documents`` against a manifest, adding three columns to the ``build_inclusion_proofs`` output.

    ``folded_root`` is the root recomputed from the current row and its leaf's proof, and ``verified``
    is true if it equals the manifest root. ``status`` is one of:

    - intact   at least one row has the leaf's digest; duplicates of that row are ignored
    - changed  no row has the digest, but a row absent from the manifest has the leaf's doc_id
               (null-safe); the smallest such digest is used to recompute the root
    - missing  neither of the above; ``folded_root`` is null
    - added    any other row absent from the manifest; of the proof columns, only doc_id and root are set

    If the manifest is empty, every row is added. If ``documents`` is empty, every leaf is missing.
    Nulls, long texts and other columns are handled as in ``write_manifest``.
    """
    leaves = manifest.source_levels[0]
    in_manifest = col("listed")
    unmatched = (
        leaves.select("doc_id", "digest", lit(True).alias("listed"))
        .union(documents.select("doc_id", leaf_digest(manifest.fields), lit(False)))
        .groupBy("doc_id", "digest")
        .agg(some(in_manifest).alias("listed"), some(~in_manifest).alias("present"))
        .filter(in_manifest != col("present"))
        .checkpoint()
    )
    replacements = (
        unmatched.groupBy(col("doc_id").alias("lost_id"))
        .agg(
            F.min(when(~in_manifest, col("digest"))).alias("successor"),
            some(in_manifest).alias("lost"),
        )
        .filter(col("lost"))
        .checkpoint()
    )
    unmatched_leaves = unmatched.filter(in_manifest).join(
        replacements, col("doc_id").eqNullSafe(col("lost_id"))
    )
    status = (
        when(isnull("lost"), "intact")
        .when(isnull("successor"), "missing")
        .otherwise("changed")
    )
    classified = leaves.join(
        unmatched_leaves.select("digest", "successor", "lost"), "digest", "left"
    ).withColumns(
        {
            "current": when(col("lost"), col("successor")).otherwise(col("digest")),
            "status": status,
        }
    )
    leaf_results = (
        _attach_proofs(manifest, classified, "current", "status")
        .withColumn(
            "folded_root", compute_root_from_proof(col("current"), col("proof"))
        )
        .withColumn("verified", col("folded_root").eqNullSafe(col("root")))
        .drop("current")
    )
    added = unmatched.filter(~in_manifest).join(
        replacements, col("digest") == col("successor"), "left_anti"
    )
    result_cols = {
        "root": lit(manifest.root).cast("string"),
        "verified": lit(False),
        "status": lit("added"),
    }
    return leaf_results.unionByName(
        added.select("doc_id").withColumns(result_cols), allowMissingColumns=True
    )


def _is_tree_root() -> Column:
    return (col("low") == col("tree.low")) & (col("high") == col("tree.high"))


def _write_tree_levels(
    leaves: DataFrame, max_leaves: int, fan_out: int, folder: Location
) -> list[DataFrame]:
    """Write the leaves and each level above them until the largest tree, of ``max_leaves`` leaves, has a single root."""
    levels, nodes = [], leaves
    while True:
        path = (folder / f"level-{len(levels)}").path
        nodes.write.parquet(path)
        levels.append(folder.spark.read.schema(nodes.schema).parquet(path))
        if fan_out ** (len(levels) - 1) >= max_leaves:
            return levels
        nodes = (
            levels[-1]
            .filter(~_is_tree_root())
            .groupBy(
                "tree",
                expr(f"(low - tree.low) div {fan_out ** len(levels)}").alias("run"),
            )
            .agg(
                F.min("low").alias("low"),
                F.max("high").alias("high"),
                sort_array(collect_list(struct("low", "high", "digest"))).alias(
                    "children"
                ),
            )
            .withColumn("digest", sha2(concat_ws("", "children.digest"), 256))
            .drop("run")
        )


def _attach_proofs(
    manifest: Manifest, leaves: DataFrame, *extra_cols: str
) -> DataFrame:
    """Propagate proofs down the top-level tree to the subroots, then to ``leaves``, retaining ``extra_cols``."""
    levels = manifest.crown_levels
    root_node = levels[-1].withColumns(
        {"level": lit(len(levels) - 1), "proof": array().cast(_PROOF_SCHEMA)}
    )
    subroots = _propagate_proofs(levels, root_node, manifest.fan_out).select(
        "covers.low", "covers.high", "level", "proof"
    )
    return _propagate_proofs(
        [leaves, *manifest.source_levels[1:]], subroots.checkpoint(), manifest.fan_out
    ).select(
        "doc_id",
        "tree.source",
        col("digest").alias("leaf"),
        col("top").alias("subroot"),
        lit(manifest.root).cast("string").alias("root"),
        "proof",
        *extra_cols,
    )


def _propagate_proofs(
    levels: list[DataFrame], roots: DataFrame, fan_out: int
) -> DataFrame:
    """Return each leaf with its ``proof`` and its tree's root digest (``top``).

    ``roots`` holds each tree's rank range, the ``level`` of its root, and the ``proof`` from that root upward.
    """
    parent = col("parent")
    low = col("low")
    high = col("high")
    siblings = struct(
        F.filter(parent.children, lambda child: child.high <= low).digest.alias(
            "before"
        ),
        F.filter(parent.children, lambda child: child.low >= high).digest.alias(
            "after"
        ),
    )
    proof = when(parent.children.isNull(), parent.proof).otherwise(
        concat(array(siblings), parent.proof)
    )
    # A root has no parent, so its row in ``roots`` acts as a placeholder parent with null children.
    placeholder_cols = {
        "top": lit(None).cast("string"),
        "children": lit(None).cast(_CHILDREN_SCHEMA),
    }

    nodes_with_proofs = None
    for level, nodes in reversed(list(enumerate(levels))):
        parents = (
            roots.filter(col("level") == level)
            .select("low", "high", "proof")
            .withColumns(placeholder_cols)
        )
        if nodes_with_proofs is not None:
            parents = parents.union(nodes_with_proofs.select(parents.columns))
        bucket_width = _PARENTS_PER_BUCKET * fan_out ** (level + 1)
        bucket = expr(f"low div {bucket_width}")
        bucket_range = sequence(bucket, expr(f"(high - 1) div {bucket_width}"))
        bucketed = parents.select(
            struct(*parents.columns).alias("parent"),
            explode(bucket_range).alias("bucket"),
        )
        joined = nodes.join(
            bucketed,
            (bucket == col("bucket")) & (parent.low <= low) & (high <= parent.high),
        )
        nodes_with_proofs = joined.withColumns(
            {"proof": proof, "top": coalesce(parent.top, "digest")}
        )
    return nodes_with_proofs.drop("parent", "bucket")
