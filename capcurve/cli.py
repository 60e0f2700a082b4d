"""Command-line interface: ``python -m capcurve <job> --warehouse <folder> ...``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from capcurve.errors import JobError
from capcurve.operators.audits import ignored_corrections
from capcurve.operators.gamelogs import REQUIRED_COLUMNS
from capcurve.plans import (
    bootstrap,
    daily,
    export,
    late_games,
    loads,
    salaries,
    scoring,
    scraped,
    training,
)
from capcurve.plans.warehouse import TABLE_SPECS, Warehouse
from capcurve.session import build_session
from capcurve.sources.csv import write_csv
from capcurve.sources.files import Location
from capcurve.sources.landing import read_game_files
from capcurve.sources.raw import RawTables
from capcurve.streaming.games import (
    BATCH_BYTES,
    GameStream,
    read_inbox,
    read_json_inbox,
)

log = logging.getLogger("capcurve")

_STREAMS = {
    "games": GameStream,
    "features": GameStream.with_features,
    "predictions": GameStream.with_predictions,
    "board": GameStream.with_board,
}


def initial_load(warehouse: Warehouse, raw: RawTables) -> None:
    """Populate a new warehouse and build its training table."""
    bootstrap.initial_load(raw, warehouse)
    bootstrap.prepare_scoring(raw, warehouse)


def backfill(
    warehouse: Warehouse, raw: RawTables, end_season: str | None, stages: Sequence[str]
) -> None:
    """Backfill historical seasons from scraped pages and game files."""
    bootstrap.historical_backfill(raw, warehouse, end_season, stages)


def load_games(warehouse: Warehouse, raw: RawTables, game_date: date | None) -> None:
    """Load the game feed, optionally for a single date."""
    loads.load_games(
        warehouse,
        raw.checked("raw_gamelogs", REQUIRED_COLUMNS),
        warehouse.ids,
        game_date,
    )


def load_files(warehouse: Warehouse, inbox: Location, game_date: date | None) -> None:
    """Load a folder of JSON game files, optionally for a single date."""
    loads.load_game_files(warehouse, read_game_files(inbox, game_date), warehouse.ids)


def land_pages(warehouse: Warehouse, raw: RawTables) -> None:
    """Write stats, contract and payroll pages to the landing zone as JSON by season."""
    scraped.land_pages(warehouse, raw.checked("scraped_pages")).show(100)


def land_teams(warehouse: Warehouse, raw: RawTables) -> None:
    """Write the team list to the landing zone as JSON, overwriting the previous copy."""
    loads.land_teams(raw.checked("raw_teams"), warehouse.landing)


def link_salaries(warehouse: Warehouse, raw: RawTables) -> None:
    """Match salaries to players, queue unmatched rows with suggestions, and fill gaps in the contracts."""
    salaries_df = raw.checked("raw_salaries")
    overrides_df = raw.optional("name_overrides")
    salaries.link_salaries(warehouse, warehouse, salaries_df, ["line_id"], overrides_df)
    salaries.load_matched_salaries(warehouse, warehouse.ids, ["line_id"])


def retrain(warehouse: Warehouse, raw: RawTables, run_date: date) -> None:
    """Retrain both models and promote those that pass validation."""
    training.annual_retrain(warehouse, raw.checked("scraped_pages"), run_date).show(
        truncate=False
    )


def score(
    warehouse: Warehouse, seasons: Sequence[str], output: Location | None
) -> None:
    """Backfill features and predictions for stored games, and export the site."""
    scoring.backfill_predictions(warehouse, seasons, output)


def refresh(
    warehouse: Warehouse,
    raw: RawTables,
    run_date: date,
    since: date | None,
    output: Location | None,
) -> None:
    """Run the daily job, catching up on any missed dates first."""
    gamelogs_df = raw.checked("raw_gamelogs", REQUIRED_COLUMNS)
    for summary in daily.catch_up(
        warehouse, gamelogs_df, since or run_date, run_date, output
    ):
        log.info("%s", summary)


def repair(warehouse: Warehouse) -> None:
    """Recompute features and predictions made stale by late-arriving games."""
    log.info(
        "rewrote %d feature rows", late_games.repair_stale_rows(warehouse, warehouse)
    )


def repair_contracts(warehouse: Warehouse, output: Location | None) -> None:
    """Backfill salaries for predictions with late-arriving contracts, and export the affected seasons."""
    scoring.backfill_late_contracts(warehouse, output)


def audit_corrections(warehouse: Warehouse, raw: RawTables) -> None:
    """Report corrections in the game feed that were not applied to the game table."""
    corrections_df = ignored_corrections(
        raw.checked("raw_gamelogs", REQUIRED_COLUMNS), warehouse.games
    )
    write_csv(corrections_df, warehouse.reports, "ignored_corrections")


def export_site(
    warehouse: Warehouse, seasons: Sequence[str], output: Location | None
) -> None:
    """Publish each season's players, history and curve documents."""
    export.export_site(warehouse, seasons, output)


def stream(
    warehouse: Warehouse,
    inbox: Location,
    json_files: bool,
    keep: str,
    every: str | None,
    batch_bytes: int,
) -> None:
    """Stream incoming files into the game table and update the selected derived table."""
    if json_files:
        stream_df = read_json_inbox(warehouse.spark, inbox.path, batch_bytes)
    else:
        stream_df = read_inbox(warehouse.spark, "raw_gamelogs", inbox.path, batch_bytes)
    _STREAMS[keep](warehouse, warehouse).start(
        stream_df, inbox.name, every
    ).awaitTermination()


def compact(warehouse: Warehouse) -> None:
    """Fully compact each monthly partition of every table. Other jobs only compact partially."""
    for name in TABLE_SPECS:
        warehouse[name].compact()


_OPTIONS = {
    "warehouse": dict(
        required=True, help="folder of the stored tables, models and reports"
    ),
    "player_buckets": dict(
        type=int,
        help="buckets of the large tables' new rows (default: one per eight cores)",
    ),
    "raw": dict(required=True, help="folder of the raw Parquet tables"),
    "inbox": dict(required=True, help="folder in which game files land"),
    "output": dict(help="folder for the site's documents (default: in the warehouse)"),
    "run_date": dict(
        type=date.fromisoformat, required=True, help="the day of the run, YYYY-MM-DD"
    ),
    "since": dict(type=date.fromisoformat, help="the first run date that was missed"),
    "game_date": dict(type=date.fromisoformat, help="only the games of this day"),
    "seasons": dict(
        nargs="*", default=(), help="labels such as 2025-26 (default: all)"
    ),
    "end_season": dict(help="the last season to take from pages and files"),
    "stages": dict(
        nargs="+", choices=bootstrap.BACKFILL_STAGES, default=bootstrap.BACKFILL_STAGES
    ),
    "json_files": dict(
        action="store_true", help="the inbox gets JSON arrays, not Parquet records"
    ),
    "keep": dict(
        choices=_STREAMS,
        default="predictions",
        help="the most derived table to keep current",
    ),
    "every": dict(
        help="keep running at an interval such as '5 minutes' (default: drain and end)"
    ),
    "batch_bytes": dict(
        type=int,
        default=BATCH_BYTES,
        help="about how much of a backlog one batch takes",
    ),
}
_JOB_ARGUMENTS = {
    initial_load: ("raw",),
    backfill: ("raw", "end_season", "stages"),
    load_games: ("raw", "game_date"),
    load_files: ("inbox", "game_date"),
    land_pages: ("raw",),
    land_teams: ("raw",),
    link_salaries: ("raw",),
    retrain: ("raw", "run_date"),
    score: ("seasons", "output"),
    refresh: ("raw", "run_date", "since", "output"),
    repair: (),
    repair_contracts: ("output",),
    audit_corrections: ("raw",),
    export_site: ("seasons", "output"),
    stream: ("inbox", "json_files", "keep", "every", "batch_bytes"),
    compact: (),
}
_PATH_ARGUMENT_TYPES = {"raw": RawTables, "inbox": Location, "output": Location}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    parser = argparse.ArgumentParser(
        prog="capcurve", description="Player valuation jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, arg_names in _JOB_ARGUMENTS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in ("warehouse", *arg_names, "player_buckets"):
            subparser.add_argument(f"--{name.replace('_', '-')}", **_OPTIONS[name])
    options = vars(parser.parse_args(argv))
    job = options.pop("job")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"capcurve {job.__name__}")
    options["warehouse"] = Warehouse.at(
        spark, options["warehouse"], options.pop("player_buckets")
    )
    for name, path_type in _PATH_ARGUMENT_TYPES.items():
        if options.get(name) is not None:
            options[name] = path_type(spark, options[name])
    try:
        job(**options)
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0
