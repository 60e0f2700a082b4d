"""Jobs that score games with the champion models and maintain the predictions table."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from capcurve.functions.seasons import in_seasons
from capcurve.models.projector import Projector
from capcurve.models.trend import TrendCurve
from capcurve.operators.features import FEATURE_KEY
from capcurve.operators.valuation import build_predictions, add_pay_columns
from capcurve.plans.export import export_site
from capcurve.plans.feature_tables import extend_features
from capcurve.plans.warehouse import League, Warehouse
from capcurve.sources.files import Location
from capcurve.sources.tables import LoadCounts

log = logging.getLogger(__name__)


def value_features(
    features: DataFrame,
    league: League,
    projector: Projector | None = None,
    curve: TrendCurve | None = None,
) -> DataFrame:
    """Build predictions for feature rows, using the league's champion models by default."""
    models = (projector or league.projector, curve or league.curve)
    return build_predictions(features, *models, league.contracts, league.caps)


def score_pending(
    warehouse: Warehouse,
    league: League,
    features: DataFrame,
    projector: Projector | None = None,
    curve: TrendCurve | None = None,
    seasons: Sequence[str] = (),
) -> LoadCounts:
    """Score the stored feature rows that have no prediction yet, across all seasons by default.

    A stored prediction is what the site showed at the time, so a new model does not rescore it.
    """
    features = features.filter(in_seasons(seasons))
    table = warehouse["predictions"].narrowed(in_seasons(seasons))
    # Find the earliest pending date from the keys alone, so older wide rows are never read.
    scored_keys_df = table.read().select(*FEATURE_KEY, lit(True).alias("scored"))
    snapshot_date = col("snapshot_date")
    date_aggs = F.min(when(isnull("scored"), snapshot_date)), F.max(
        when(col("scored"), snapshot_date)
    )
    staged_count, first_pending_date, last_scored_date = (
        features.join(scored_keys_df, FEATURE_KEY, "left")
        .agg(count("*"), *date_aggs)
        .first()
    )

    counts = LoadCounts(staged_count, 0)
    if first_pending_date is not None:
        if last_scored_date is None or last_scored_date < first_pending_date:
            # In a typical daily run every row from that date on is pending, so skip rereading stored keys.
            table = table.in_slots(frozenset())
        score = partial(value_features, league=league, projector=projector, curve=curve)
        insert_result = table.insert_absent(
            features.filter(col("snapshot_date") >= first_pending_date), complete=score
        )
        counts = LoadCounts(staged_count, insert_result.count_new())
    log.info("predictions: %s", counts)
    return counts


def backfill_predictions(
    warehouse: Warehouse,
    seasons: Sequence[str] = (),
    output_dir: Location | None = None,
) -> LoadCounts:
    """Backfill features and predictions for stored games (all seasons by default), then export the site data."""
    extend_features(warehouse, warehouse, warehouse.games, seasons)
    counts = score_pending(
        warehouse, warehouse, warehouse["inference_features"].read(), seasons=seasons
    )
    export_site(warehouse, seasons, output_dir)
    return counts


def backfill_late_contracts(
    warehouse: Warehouse, output_dir: Location | None = None
) -> int:
    """Backfill pay columns on predictions whose contract arrived late, and return the updated row count.

    Projections are not recomputed. The affected seasons are exported before the upsert is published,
    so a retry after an interruption finds the same rows and exports them too.
    """
    table = warehouse["predictions"]
    missing_salary_df = table.read().filter(col("salary").isNull())
    draft = table.draft_upsert(
        add_pay_columns(missing_salary_df, warehouse.contracts, warehouse.caps).filter(
            col("salary").isNotNull()
        )
    )
    updated_counts = dict(draft.new_rows().groupBy("season").count().collect())
    if updated_counts:
        export_site(
            warehouse, sorted(updated_counts), output_dir, predictions=draft.read()
        )
        draft.publish()
    log.info("predictions: repaired %d rows", sum(updated_counts.values()))
    return sum(updated_counts.values())
