"""Distributed isotonic regression using the pool adjacent violators algorithm (PAVA) and a tree merge.

Points pooled within a range are also pooled in the global fit. Each task therefore fits its own range
partition and emits only its blocks. Executors then merge and refit adjacent ranges until one remains.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, spark_partition_id

from capcurve.functions.udfs import register_pickle_by_value
from capcurve.session import get_shuffle_partitions

register_pickle_by_value(__name__)

MERGE_FAN_IN = 32
_BLOCK_SCHEMA = "run double, low double, high double, mean double, weight double"
_BLOCK_COLUMNS = ("run", "low", "high", "mean", "weight")


def fit_isotonic_blocks(
    points_df: DataFrame,
    x_col: str,
    y_col: str,
    weight_col: str,
    fan_in: int = MERGE_FAN_IN,
) -> DataFrame:
    """Return the exact non-decreasing least-squares fit as blocks with value ``mean`` for x in [``low``, ``high``].

    ``points_df`` must have distinct, finite x values and positive weights. It is read twice, so materialise it first.
    """
    initial_blocks_df = points_df.select(
        *(
            col(name).cast("double").alias(alias)
            for name, alias in zip(
                (x_col, x_col, y_col, weight_col), _BLOCK_COLUMNS[1:]
            )
        )
    )
    sorted_df = initial_blocks_df.repartitionByRange("low").sortWithinPartitions("low")
    blocks_df = sorted_df.select(
        spark_partition_id().cast("double").alias("run"), "*"
    ).mapInArrow(_pool_adjacent_violators, _BLOCK_SCHEMA)
    n_runs = get_shuffle_partitions(points_df.sparkSession)
    while n_runs > 1:
        n_runs = math.ceil(n_runs / fan_in)
        merged_runs_df = blocks_df.withColumn(
            "run", floor(col("run") / fan_in).cast("double")
        ).repartition(n_runs, "run")
        blocks_df = merged_runs_df.sortWithinPartitions("low").mapInArrow(
            _pool_adjacent_violators, _BLOCK_SCHEMA
        )
    return blocks_df.drop("run")


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply PAVA to each run of sorted blocks in one pass, holding only a stack of blocks with increasing means."""
    stack: list[tuple] = []
    for batch in batches:
        for run_id, low, high, mean, weight in zip(
            *(column.to_numpy().tolist() for column in batch.columns)
        ):
            while stack and stack[-1][0] == run_id and stack[-1][3] >= mean:
                _, low, _, prev_mean, prev_weight = stack.pop()
                weight += prev_weight
                mean += (prev_mean - mean) * prev_weight / weight
            stack.append((run_id, low, high, mean, weight))
    if stack:
        yield pa.record_batch(dict(zip(_BLOCK_COLUMNS, zip(*stack))))
