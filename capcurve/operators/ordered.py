"""Row numbers, running totals and rolling totals within ordered groups of any size.

A window function sorts each group in a single task, so group sizes are checked first for skew.
A group larger than a task's share of the rows is split into blocks at sampled boundaries, and each
block is prefixed with lookback rows: a summary row that aggregates the earlier rows, then copies of
the preceding rows that a rolling frame needs. An ordinary window over each block then gives exact results.

Totals are named by frame: ``rows``, ``sum_<measure>`` and ``n_<measure>`` are cumulative from the
start of the group, and the same names prefixed ``roll<N>_`` cover the last N rows. ``n_`` counts
non-null values, and a sum with no such values is null.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc_nulls_first,
    desc_nulls_last,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from capcurve.session import get_shuffle_partitions

# Groups up to this many rows are never split: the lookback overhead would outweigh the gain.
MAX_UNSPLIT_ROWS_CONF = "spark.capcurve.uncutGroupRows"
_DEFAULT_MAX_UNSPLIT_ROWS = 50_000
_BLOCKS_PER_TASK = 4
_SAMPLES_PER_BLOCK = 16
# Branching factor of the range tree used to assign rows to blocks.
_FAN_OUT = 32
# Rows per task when totals are written directly: enough to avoid small files, few enough to sort in memory.
_FEWEST_FILED_ROWS = 20_000
_MOST_FILED_ROWS = 400_000

_SUMMARY, _COPY, _OWN = range(3)


@dataclass(frozen=True)
class Ordering:
    """Group keys and sort order. ``by`` must be unique within a group; nulls sort last."""

    group: tuple[str, ...]
    by: tuple[str, ...]
    descending: tuple[str, ...] = ()

    def window(self, backwards: bool = False) -> WindowSpec:
        if backwards:
            sort_exprs = (
                asc_nulls_first(c) if c in self.descending else desc_nulls_first(c)
                for c in self.by
            )
        else:
            sort_exprs = (
                desc_nulls_last(c) if c in self.descending else asc_nulls_last(c)
                for c in self.by
            )
        return Window.partitionBy(*self.group).orderBy(*sort_exprs)

    def follows(self, other: Column) -> Column:
        """Return whether the current row sorts after the ``by`` values in the struct ``other``."""
        condition = lit(False)
        for name in reversed(self.by):
            value, other_value = col(name), other[name]
            comparison = (
                value < other_value if name in self.descending else value > other_value
            )
            sorts_after = other_value.isNotNull() & (value.isNull() | comparison)
            condition = when(value.eqNullSafe(other_value), condition).otherwise(
                sorts_after
            )
        return condition


@dataclass(frozen=True)
class GroupSizes:
    """Row counts overall and for the largest group. They affect the query plan, never the result."""

    total: int
    largest: int

    @classmethod
    def of(cls, counts_df: DataFrame) -> "GroupSizes":
        """Compute the sizes from a DataFrame with one ``count`` row per group."""
        total, largest = counts_df.agg(F.sum("count"), F.max("count")).first()
        return cls(total or 0, largest or 0)


def frame_prefix(frame_size: int | None) -> str:
    """Return the column prefix for a rolling frame of ``frame_size`` rows; the cumulative frame has none."""
    return f"roll{frame_size}_" if frame_size else ""


def with_row_number(
    df: DataFrame, ordering: Ordering, output_col: str, sizes: GroupSizes | None = None
) -> DataFrame:
    """Add a bigint column that numbers each group's rows consecutively from 1."""
    return with_running_totals(df, ordering, sizes=sizes).withColumnRenamed(
        "rows", output_col
    )


def with_running_totals(
    df: DataFrame,
    ordering: Ordering,
    measures: Sequence[str] = (),
    frames: Sequence[int] = (),
    per_group: DataFrame | None = None,
    sizes: GroupSizes | None = None,
    partition_expr: Column | None = None,
) -> DataFrame:
    """Add cumulative totals within each group, plus rolling totals for each size in ``frames``.

    ``per_group`` has one row for each group to keep. Its columns are joined per block,
    so the wide result is not shuffled again. Passing ``sizes`` skips the scan that
    computes them. ``df`` is read more than once and should be stored or checkpointed.

    ``partition_expr`` is an expression over the group columns. Each task gets only a few of its values,
    so the result can be written partitioned by it without a shuffle.
    """
    group_cols = list(ordering.group)
    lookback = max(frames, default=1) - 1
    sizes = sizes or GroupSizes.of(df.groupBy(group_cols).count())

    def compute_totals(
        window_ordering: Ordering, input_df: DataFrame, header_df: DataFrame | None
    ) -> DataFrame:
        if partition_expr is None:
            totals_df = _compute_window_totals(
                input_df, window_ordering, measures, frames
            )
            return (
                totals_df
                if header_df is None
                else totals_df.join(header_df, list(window_ordering.group))
            )
        output_ordering = replace(
            window_ordering, group=("_file", *window_ordering.group)
        )
        usable_cores = min(
            df.sparkSession.sparkContext.defaultParallelism,
            sizes.total // _FEWEST_FILED_ROWS,
        )
        num_partitions = max(sizes.total // _MOST_FILED_ROWS + 1, usable_cores)
        # Union the header rows with the data, since a join would add another shuffle.
        combined_df = (
            input_df
            if header_df is None
            else _union_group_headers(input_df, header_df, window_ordering.group)
        )
        partitioned_df = combined_df.withColumn(
            "_file", partition_expr
        ).repartitionByRange(num_partitions, *output_ordering.group)
        joined_df = (
            partitioned_df
            if header_df is None
            else _propagate_group_headers(partitioned_df, output_ordering.group)
        )
        return _compute_window_totals(
            joined_df, output_ordering, measures, frames
        ).drop("_file")

    boundaries_df = _compute_block_boundaries(df, ordering, lookback, sizes)
    if boundaries_df is None:
        return compute_totals(ordering, df, per_group)

    block_ordering = Ordering(
        (*group_cols, "_block"), ("_role", *ordering.by), ordering.descending
    )
    with_lookback_df = _add_lookback_rows(
        _assign_blocks(df, ordering, boundaries_df), ordering, measures, lookback
    )
    per_block_df = None
    if per_group is not None:
        block_ids_df = boundaries_df.select(*group_cols, col("_cut").alias("_block"))
        per_block_df = per_group.join(
            broadcast(block_ids_df), group_cols, "left"
        ).fillna({"_block": 0})
    return (
        compute_totals(block_ordering, with_lookback_df, per_block_df)
        .filter(col("_role") == _OWN)
        .drop("_block", "_role", "_past")
    )


def running_totals_for_first_rows(
    df: DataFrame,
    ordering: Ordering,
    measures: Sequence[str],
    frames: Sequence[int],
    count: int,
) -> DataFrame:
    """Compute the result of ``with_running_totals`` for each group's first ``count`` rows, in a single pass.

    Later rows cannot affect these, and Spark drops them before the shuffle.
    """
    first_rows_df = df.withColumn(
        "_place", row_number().over(ordering.window())
    ).filter(col("_place") <= count)
    return _compute_window_totals(
        first_rows_df.drop("_place"), ordering, measures, frames
    )


def compute_final_totals(
    df: DataFrame,
    ordering: Ordering,
    measures: Sequence[str],
    frames: Sequence[int],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the totals and sort columns of each group's last row, without computing totals for earlier rows.

    ``extra_aggs`` are evaluated over the rows in the longest frame.
    """
    row_num = col("_place")
    cumulative_aggs = [F.count("*").alias("rows")]
    for measure in measures:
        cumulative_aggs += [
            F.sum(measure).alias(f"sum_{measure}"),
            F.count(measure).alias(f"n_{measure}"),
        ]

    rolling_aggs = [
        F.max(when(row_num == 1, col(name))).alias(name) for name in ordering.by
    ]
    for frame_size in frames:
        prefix = frame_prefix(frame_size)
        in_frame = row_num <= frame_size
        rolling_aggs.append(count_if(in_frame).alias(f"{prefix}rows"))
        for measure in measures:
            value = when(in_frame, col(measure))
            rolling_aggs += [
                F.sum(value).alias(f"{prefix}sum_{measure}"),
                F.count(value).alias(f"{prefix}n_{measure}"),
            ]

    return (
        df.withColumn("_place", row_number().over(ordering.window(backwards=True)))
        .filter(row_num <= max(frames, default=1))
        .groupBy(*ordering.group)
        .agg(*rolling_aggs, *extra_aggs)
        .join(df.groupBy(*ordering.group).agg(*cumulative_aggs), list(ordering.group))
    )


def _union_group_headers(
    df: DataFrame, per_group: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Union ``df`` with ``per_group`` rows packed into a ``_head`` struct. As in a join, null keys never match."""
    value_cols = [name for name in per_group.columns if name not in group_cols]
    header_df = per_group.dropna(subset=list(group_cols)).select(
        *group_cols, struct(lit(True).alias("_is_head"), *value_cols)
    )
    return df.unionByName(
        header_df.toDF(*group_cols, "_head"), allowMissingColumns=True
    )


def _propagate_group_headers(
    combined_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Copy the headers from ``_union_group_headers`` onto their groups' rows, as a partition-local join."""
    with_headers_df = combined_df.withColumn(
        "_heads", collect_list("_head").over(Window.partitionBy(*group_cols))
    )
    return (
        with_headers_df.filter(isnull("_head"))
        .select("*", inline("_heads"))
        .drop("_head", "_heads", "_is_head")
    )


def _compute_window_totals(
    df: DataFrame, ordering: Ordering, measures: Sequence[str], frames: Sequence[int]
) -> DataFrame:
    """Compute all totals with a single sort. A summary row contributes the counts stored in its ``_past``."""
    integral_measures = tuple(
        measure
        for measure in measures
        if isinstance(df.schema[measure].dataType, IntegralType)
    )
    cumulative_exprs, rolling_exprs, null_if_empty_exprs = _build_total_columns(
        ordering,
        tuple(measures),
        integral_measures,
        tuple(frames),
        "_past" in df.columns,
    )
    return (
        df.withColumns(cumulative_exprs)
        .withColumns(rolling_exprs)
        .withColumns(null_if_empty_exprs)
    )


# Cached because a streaming query would otherwise rebuild hundreds of expressions for every micro-batch.
@cache
def _build_total_columns(
    ordering: Ordering,
    measures: tuple[str, ...],
    whole: tuple[str, ...],
    frames: tuple[int, ...],
    led_in: bool,
) -> tuple[dict[str, Column], dict[str, Column], dict[str, Column]]:
    window = ordering.window()
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def count_non_null(name: str, value: Column) -> Column:
        return (
            F.sum(coalesce(f"_past.{name}", value.isNotNull().cast("int")))
            if led_in
            else F.count(value)
        )

    cumulative_exprs = {"rows": count_non_null("rows", lit(1)).over(cumulative_window)}
    for measure in measures:
        cumulative_exprs[f"sum_{measure}"] = F.sum(measure).over(cumulative_window)
        cumulative_exprs[f"n_{measure}"] = count_non_null(
            f"n_{measure}", col(measure)
        ).over(cumulative_window)

    def subtract_lagged(total_col: str, frame_size: int) -> Column:
        return col(total_col) - coalesce(
            lag(total_col, frame_size).over(window), lit(0)
        )

    rolling_exprs, null_if_empty_exprs = {}, {}
    for frame_size in frames:
        prefix = frame_prefix(frame_size)
        rolling_exprs[f"{prefix}rows"] = least("rows", lit(frame_size))
        for measure in measures:
            sum_col = f"{prefix}sum_{measure}"
            count_col = f"{prefix}n_{measure}"
            rolling_exprs[count_col] = subtract_lagged(f"n_{measure}", frame_size)
            # Spark re-aggregates a sliding frame for every row. Subtracting running sums
            # is O(1) per row, but is exact only for integers.
            if measure in whole:
                rolling_exprs[sum_col] = subtract_lagged(f"sum_{measure}", frame_size)
                null_if_empty_exprs[sum_col] = when(col(count_col) > 0, col(sum_col))
            else:
                rolling_exprs[sum_col] = F.sum(measure).over(
                    window.rowsBetween(1 - frame_size, Window.currentRow)
                )
    return cumulative_exprs, rolling_exprs, null_if_empty_exprs


def _compute_block_boundaries(
    df: DataFrame, ordering: Ordering, lookback: int, sizes: GroupSizes
) -> DataFrame | None:
    """Return one row per block of each large group, with its number ``_cut`` and exclusive lower bound ``_after``.

    ``_up_to_<level>`` is the inclusive upper bound of the ``_FAN_OUT ** level`` blocks starting at this one.
    Returns None if every group fits in one task. There are about ``_BLOCKS_PER_TASK`` boundaries per shuffle
    partition regardless of table size, which bounds the sample, the collected boundaries and their broadcasts.
    Every block except a group's last has more than ``lookback`` rows.
    """
    spark = df.sparkSession
    max_unsplit_rows = int(
        spark.conf.get(MAX_UNSPLIT_ROWS_CONF, str(_DEFAULT_MAX_UNSPLIT_ROWS))
    )
    rows_per_task = max(sizes.total // get_shuffle_partitions(spark), max_unsplit_rows)
    if sizes.largest <= rows_per_task:
        return None

    stride = max(_SAMPLES_PER_BLOCK, lookback + 1)
    sample_modulus = max(1, rows_per_task // (_BLOCKS_PER_TASK * stride))
    num_levels = max(
        1, math.ceil(math.log(sizes.largest / (sample_modulus * stride), _FAN_OUT))
    )
    key_cols = [*ordering.group, *ordering.by]
    row_num = col("_place")
    block_window = Window.partitionBy(*ordering.group).orderBy("_cut")
    # Arrow can hold a null struct only if its fields are nullable.
    sort_key = struct(*ordering.by).cast(df.select(*ordering.by).schema.toNullable())
    boundaries_df = (
        df.select(key_cols)
        .filter(pmod(xxhash64(*key_cols), lit(sample_modulus)) == 0)
        .withColumn("_place", row_number().over(ordering.window()))
        # The sample just before the first boundary represents block 0, which has no lower bound.
        .filter((row_num % stride == 0) | (row_num == stride - 1))
        .select(
            *ordering.group,
            (row_num / stride).cast("int").alias("_cut"),
            when(row_num >= stride, sort_key).alias("_after"),
        )
        .withColumns(
            {
                f"_up_to_{level}": lead("_after", _FAN_OUT**level).over(block_window)
                for level in range(num_levels)
            }
        )
    )
    return spark.createDataFrame(boundaries_df.toArrow(), boundaries_df.schema)


def _assign_blocks(
    df: DataFrame, ordering: Ordering, boundaries_df: DataFrame
) -> DataFrame:
    """Add each row's ``_block``, which is null for groups that are not split.

    Each tree level is an equi-join on the parent range, so a row is compared with only a few ranges
    per level and retains no boundary columns, however many boundaries there are.
    """
    lower_bound = col("_after")
    upper_bound = col("_up_to")
    range_conditions = [
        *(col(name) == col(f"_{name}") for name in ordering.group),
        lower_bound.isNull() | ordering.follows(lower_bound),
        upper_bound.isNull() | ~ordering.follows(upper_bound),
    ]
    assigned_df = df
    for level in reversed(
        range(sum(name.startswith("_up_to_") for name in boundaries_df.columns))
    ):
        ranges_df = boundaries_df.filter(col("_cut") % _FAN_OUT**level == 0).select(
            *(col(name).alias(f"_{name}") for name in ordering.group),
            (col("_cut") - col("_cut") % _FAN_OUT ** (level + 1)).alias("_parent"),
            "_cut",
            "_after",
            col(f"_up_to_{level}").alias("_up_to"),
        )
        parent_conditions = (
            [] if assigned_df is df else [col("_block") == col("_parent")]
        )
        assigned_df = assigned_df.join(
            broadcast(ranges_df), parent_conditions + range_conditions, "left"
        )
        assigned_df = assigned_df.select(*df.columns, col("_cut").alias("_block"))
    return assigned_df


def _add_lookback_rows(
    assigned_df: DataFrame, ordering: Ordering, measures: Sequence[str], lookback: int
) -> DataFrame:
    """Add a summary row and copies of the preceding ``lookback`` rows to each block."""
    block_ordering = Ordering(
        (*ordering.group, "_block"), ordering.by, ordering.descending
    )
    in_lookback = (
        row_number().over(block_ordering.window(backwards=True)) <= lookback
        if lookback
        else lit(False)
    )
    carryover_df = assigned_df.filter(col("_block").isNotNull()).select(
        *ordering.group,
        *ordering.by,
        *(measure for measure in measures if measure not in ordering.by),
        (col("_block") + 1).alias("_next"),
        in_lookback.alias("_copied"),
    )
    copies_df = (
        carryover_df.filter(col("_copied"))
        .drop("_copied")
        .withColumnRenamed("_next", "_block")
    )

    # A summary row aggregates all earlier rows except those copied into its block.
    count_aggs = {"rows": F.count("*")} | {
        f"n_{measure}": F.count(measure) for measure in measures
    }
    summary_aggs = count_aggs | {measure: F.sum(measure) for measure in measures}
    cumulative_window = Window.partitionBy(*ordering.group).orderBy("_block")
    summaries_df = (
        carryover_df.groupBy(
            *ordering.group, (col("_next") + col("_copied").cast("int")).alias("_block")
        )
        .agg(*(agg_expr.alias(name) for name, agg_expr in summary_aggs.items()))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in summary_aggs}
        )
        .select(
            *ordering.group, "_block", *measures, struct(*count_aggs).alias("_past")
        )
    )
    return (
        assigned_df.fillna({"_block": 0})
        .withColumn("_role", lit(_OWN))
        .unionByName(
            copies_df.withColumn("_role", lit(_COPY)), allowMissingColumns=True
        )
        .unionByName(
            summaries_df.withColumn("_role", lit(_SUMMARY)), allowMissingColumns=True
        )
    )
