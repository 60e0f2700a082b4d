"""Order-independent, mergeable digests of groups of rows.

A digest holds the row count and the sums of the high and low halves of the rows' 64-bit hashes. Partial
aggregation needs no sort and shuffles only one row per group and task. To update a group's digest
incrementally, merge it with the digest of the new rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    isnull,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

DIGEST_TYPE = "struct<count: bigint, high: bigint, low: bigint>"
_DIGEST_FIELDS = ("count", "high", "low")


def digest(*columns: str) -> Column:
    """Return an aggregate checksum that detects inserted rows, deleted rows and updates to ``columns``."""
    # xxhash64 skips nulls, so include null flags to distinguish which column is null.
    row_hash = xxhash64(*columns, *map(isnull, columns))
    # Both halves are signed, so their sums stay centred on zero as the row count grows.
    high = shiftright(row_hash, 32)
    low = shiftright(shiftleft(row_hash, 32), 32)
    return struct(
        count("*").alias("count"), F.sum(high).alias("high"), F.sum(low).alias("low")
    )


def merge_digests(left: Column, right: Column) -> Column:
    """Combine the digests of two sets of rows, treating null as the empty set."""
    return struct(
        *(
            (zeroifnull(left[name]) + zeroifnull(right[name])).alias(name)
            for name in _DIGEST_FIELDS
        )
    )
