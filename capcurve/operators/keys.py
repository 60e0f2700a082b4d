"""Skew-tolerant deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def first_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key according to ``order_by``, regardless of input partitioning.

    Spark applies the limit in every map task before the shuffle, so a hot key shuffles only one row per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy(*order_by)
    )
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
