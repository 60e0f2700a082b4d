"""Global row numbering that avoids a single-partition sort and skew from duplicate sort keys."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from capcurve.sources.scratch import get_checkpoint_folder


def with_global_rank(
    df: DataFrame, order_by: Sequence[str], rank_col: str
) -> DataFrame:
    """Add a zero-based global row number, sorted by ``order_by`` ascending, nulls first. Ties keep input order.

    ``df`` is evaluated once. The result is checkpointed, so row numbers are stable after executor loss.
    """
    get_checkpoint_folder(df.sparkSession)
    # The input row id breaks ties, which lets range partitioning split a hot key across partitions.
    indexed = df.withColumn(rank_col, monotonically_increasing_id()).checkpoint()
    position = struct(
        spark_partition_id().alias("part"),
        monotonically_increasing_id().alias("serial"),
    )
    ordered = indexed.repartitionByRange(*order_by, rank_col).sortWithinPartitions(
        *order_by, rank_col
    )
    with_position = ordered.withColumn(rank_col, position).checkpoint()

    partition_id = col(rank_col)["part"]
    row_id = col(rank_col)["serial"]
    partition_stats = sorted(
        with_position.groupBy(partition_id).agg(F.min(row_id), count("*")).collect()
    )
    offsets = np.zeros(partition_stats[-1][0] + 1 if partition_stats else 1, np.int64)
    rows_before = 0
    for partition, min_row_id, n_rows in partition_stats:
        offsets[partition] = rows_before - min_row_id
        rows_before += n_rows
    return with_position.withColumn(rank_col, row_id + get(lit(offsets), partition_id))
