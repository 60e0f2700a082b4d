"""The crosswalk between a player's numeric ``nba_id`` and string ``bref_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    lit,
    posexplode_outer,
    regexp_extract,
    substring_index,
)

from capcurve.functions.parsing import parse_json_strict, parse_digits
from capcurve.operators.components import find_connected_components
from capcurve.operators.keys import first_per_key
from capcurve.sources.raw import repartition_for_parsing

ID_PAIR_COLUMNS = ["nba_id", "bref_id"]
_SOURCE_ORDER = ["response_id", "binding_no"]
# Parse bindings as strings first, so a type mismatch in one does not invalidate the others.
_RESPONSE_SCHEMA = "struct<results: struct<bindings: array<string>>>"
_BINDING_SCHEMA = """struct<
    item: struct<value: string>,
    itemLabel: struct<value: string>,
    basketballRefID: struct<value: string>,
    NBAID: struct<value: string>>"""


def parse_responses(responses: DataFrame) -> DataFrame:
    """Extract each knowledge-graph response's ``bindings`` array, or null if it is missing or the JSON is malformed."""
    payload = parse_json_strict(col("json_text"), _RESPONSE_SCHEMA)
    return repartition_for_parsing(responses, "response_id").select(
        "response_id", payload["results"]["bindings"].alias("bindings")
    )


def flatten_bindings(parsed_responses: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per binding, with its optional label and ids as strings."""
    return (
        parsed_responses.select(
            "response_id", posexplode_outer("bindings").alias("place", "element")
        )
        .filter(col("place").isNotNull())
        .withColumn("binding", from_json("element", _BINDING_SCHEMA))
        .select(
            "response_id",
            (col("place") + 1).alias("binding_no"),
            substring_index("binding.item.value", "/", -1).alias("entity_id"),
            col("binding.itemLabel.value").alias("name"),
            col("binding.basketballRefID.value").alias("bref_id"),
            col("binding.NBAID.value").alias("nba_id_text"),
        )
    )


def extract_distinct_pairs(bindings: DataFrame) -> DataFrame:
    """Return the distinct pairs with both ids present, keeping the first occurrence of each."""
    integer_part = regexp_extract("nba_id_text", r"\A *([0-9]+)(\.[0-9]*)? *\z", 1)
    pairs = bindings.select(
        parse_digits(integer_part).alias("nba_id"), "bref_id", *_SOURCE_ORDER
    )
    return first_per_key(
        pairs.dropna(subset=ID_PAIR_COLUMNS), ID_PAIR_COLUMNS, _SOURCE_ORDER
    )


def with_claim_counts(pairs: DataFrame) -> DataFrame:
    """Add the number of pairs that share each of the two ids. Both counts are 1 for a pair without conflicts."""
    result = pairs
    for id_column, count_column in zip(
        ID_PAIR_COLUMNS, ("bref_ids_of_player", "players_of_bref_id")
    ):
        id_counts = pairs.groupBy(col(id_column).alias("claimed")).agg(
            count("*").alias(count_column)
        )
        result = result.join(id_counts, col(id_column).eqNullSafe(col("claimed"))).drop(
            "claimed"
        )
    return result


def filter_one_to_one_pairs(pairs: DataFrame, stored_pairs: DataFrame) -> DataFrame:
    """Return the pairs that keep the crosswalk one-to-one. Stored or earlier pairs take precedence for an id."""
    for id_column in ID_PAIR_COLUMNS:
        pairs = first_per_key(pairs, [id_column], _SOURCE_ORDER).join(
            stored_pairs, id_column, "left_anti"
        )
    return pairs.select(ID_PAIR_COLUMNS)


def find_conflict_groups(pairs: DataFrame, stored_pairs: DataFrame) -> DataFrame:
    """Group incoming and stored pairs that conflict, directly or transitively.

    ``group_id`` is the group's smallest ``nba_id``. Pairs without conflicts are excluded.
    """
    all_pairs = (
        stored_pairs.select(*ID_PAIR_COLUMNS, lit(True).alias("is_stored"))
        .unionByName(pairs.select(*ID_PAIR_COLUMNS, lit(False).alias("is_stored")))
        .groupBy(ID_PAIR_COLUMNS)
        .agg(F.max("is_stored").alias("is_stored"))
        .checkpoint()
    )
    # Link all nba_ids that share a bref_id to the smallest one, which connects them without an all-pairs join.
    min_ids = all_pairs.groupBy(col("bref_id").alias("claimed")).agg(
        F.min("nba_id").alias("b")
    )
    edges = all_pairs.join(min_ids, col("bref_id").eqNullSafe(col("claimed"))).select(
        col("nba_id").alias("a"), "b"
    )
    grouped = all_pairs.join(
        find_connected_components(edges), col("nba_id") == col("node"), "left"
    ).withColumn("group_id", coalesce("root", "nba_id"))
    group_sizes = grouped.groupBy(col("group_id").alias("sized")).agg(
        count("*").alias("group_pairs")
    )
    conflicts = grouped.join(
        group_sizes.filter(col("group_pairs") > 1),
        col("group_id").eqNullSafe(col("sized")),
    )
    return conflicts.select(*ID_PAIR_COLUMNS, "group_id", "group_pairs", "is_stored")
