"""A Bloom filter that prunes rows with no matching join key during the scan, before any shuffle.

Each key sets a few bits of one 64-bit word (Putze, Sanders and Singler, 2007). The filter is a table
of the non-zero words, so building it is an aggregation and probing it is a broadcast join.
"""

from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Upper bound on the broadcast row count. Five million keys give a false positive rate of about 1%.
DEFAULT_NUM_WORDS = 1 << 20
_BITS_PER_KEY = 5


def filter_possible_matches(
    df: DataFrame, keys_df: DataFrame, words: int = DEFAULT_NUM_WORDS
) -> DataFrame:
    """Return the rows of ``df`` that match ``keys_df`` on its columns, plus a few false positives.

    Rows with the same key pass or fail together. With far more keys than ``words``, all rows pass.
    """
    return _apply_bloom_filter(df, keys_df, words, passing=True)


def filter_definite_non_matches(
    df: DataFrame, keys_df: DataFrame, words: int = DEFAULT_NUM_WORDS
) -> DataFrame:
    """Return exactly the rows that ``filter_possible_matches`` drops."""
    return _apply_bloom_filter(df, keys_df, words, passing=False)


def split_by_bloom_filters(
    df: DataFrame, *key_dfs: DataFrame, words: int = DEFAULT_NUM_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that definitely match none of ``key_dfs`` and the rest. Each result costs one scan."""
    flagged_df = df.withColumn("_doubtful", lit(False))
    for keys_df in key_dfs:
        joined_df, might_match = _join_bloom_filter(flagged_df, keys_df, words, "left")
        flagged_df = joined_df.select(
            *df.columns, (col("_doubtful") | might_match).alias("_doubtful")
        )
    return flagged_df.filter(~col("_doubtful")).drop("_doubtful"), flagged_df.filter(
        "_doubtful"
    ).drop("_doubtful")


def _apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, words: int, passing: bool
) -> DataFrame:
    joined_df, might_match = _join_bloom_filter(
        df, keys_df, words, "inner" if passing else "left"
    )
    return joined_df.filter(might_match if passing else ~might_match).drop(
        "_word", "_mask", "_bits"
    )


def _join_bloom_filter(
    df: DataFrame, keys_df: DataFrame, words: int, how: str
) -> tuple[DataFrame, Column]:
    """Join each row to its Bloom filter word, and return the result with the membership predicate."""
    probe_columns = _build_probe_columns(tuple(keys_df.columns), words)
    mask = col("_mask")
    # Equal numbers only produce the same hash if they have the same type.
    cast_keys_df = keys_df.select(
        *(col(name).cast(dtype) for name, dtype in df.select(keys_df.columns).dtypes)
    )
    bloom_df = (
        cast_keys_df.withColumns(probe_columns)
        .groupBy("_word")
        .agg(bit_or(mask).alias("_bits"))
    )
    joined_df = df.withColumns(probe_columns).join(broadcast(bloom_df), "_word", how)
    return joined_df, col("_bits").bitwiseAND(mask).eqNullSafe(mask)


@cache
def _build_probe_columns(columns: tuple[str, ...], words: int) -> dict[str, Column]:
    key_hash = xxhash64(*columns)
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    return {
        "_word": pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(words)),
        "_mask": mask,
    }
