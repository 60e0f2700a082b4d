"""Fixed-size state per group for updating running and rolling totals without rereading the group's history.

The state holds the group's ``recent`` rows, enough to cover the longest lookback, and the totals of all
earlier rows in ``past``. The recent rows plus any new ones give correct rolling totals for the new rows, and
``add_prior_totals`` extends the running totals back to the group's first row. Measures must be integers.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array, struct, when

from capcurve.operators.ordered import Ordering, compute_final_totals, frame_prefix


def total_field_names(measures: Sequence[str]) -> list[str]:
    """Return the field names of the ``past`` struct."""
    return [
        "rows",
        *(f"{prefix}_{measure}" for measure in measures for prefix in ("sum", "n")),
    ]


def add_prior_totals(totals: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add each row's ``past`` to its running totals. A null ``past`` means the group has no earlier rows."""
    return totals.withColumns(_combined_totals(tuple(measures)))


def compute_carryover_state(
    df: DataFrame,
    prior_totals: DataFrame,
    ordering: Ordering,
    measures: Sequence[str],
    keep: int,
) -> DataFrame:
    """Compute each group's state from ``prior_totals`` and the later rows in ``df``. The ordering must be ascending."""
    recent_rows = sort_array(collect_list(struct(*ordering.by, *measures))).alias(
        "recent"
    )
    final_totals = compute_final_totals(
        df, ordering, measures, [keep], recent_rows
    ).join(prior_totals, list(ordering.group))
    past_fields = (
        f"coalesce(`{name}`, 0) - coalesce({frame_prefix(keep)}{name}, 0) AS `{name}`"
        for name in total_field_names(measures)
    )
    past_expr = f"struct({', '.join(past_fields)}) AS past"
    return add_prior_totals(final_totals, measures).selectExpr(
        *ordering.group, past_expr, "recent"
    )


@cache
def _combined_totals(measures: tuple[str, ...]) -> dict[str, Column]:
    combined = {
        name: expr(f"coalesce(`{name}`, 0) + coalesce(past.`{name}`, 0)")
        for name in total_field_names(measures)
    }
    return combined | {
        f"sum_{name}": when(combined[f"n_{name}"] > 0, combined[f"sum_{name}"])
        for name in measures
    }
