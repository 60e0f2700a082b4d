"""Shared test helpers for comparing results and building small synthetic inputs."""

import gzip
import json
import os
import uuid
from collections.abc import Callable
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from capcurve.league import BOX_SCORE_COUNTS
from capcurve.sources.files import Location
from capcurve.sources.raw import SCHEMAS, RawTables


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_raw_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each raw table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def assert_same_rows(actual, expected) -> None:
    """Assert that two results are equal within floating-point tolerance, ignoring row order."""
    actual, expected = _to_flat_table(actual), _to_flat_table(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_column = actual[name]
        expected_column = expected[name].cast(actual[name].type)
        if name in float_columns:
            assert actual_column.is_null().equals(
                expected_column.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_column.to_numpy(),
                expected_column.to_numpy(),
                1e-9,
                1e-12,
                err_msg=name,
            )
        else:
            assert actual_column.equals(expected_column), f"values differ in {name}"


def _to_flat_table(result) -> pa.Table:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    table = (
        pa.Table.from_pylist(result) if isinstance(result, list) else pa.table(result)
    )
    while any(pa.types.is_struct(field.type) for field in table.schema):
        table = table.flatten()
    return table


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Fields omitted from a dict are null."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a DDL string or the name of a raw table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_raw_tables(spark: SparkSession, folder: Path, **tables: list) -> RawTables:
    """Write all raw tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return RawTables(spark, str(folder))


def values(df: DataFrame, *columns: str) -> list:
    """Collect the selected columns as sorted tuples, or as sorted values for a single column."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def parse_strict_json(text: bytes):
    def reject_constant(constant: str):
        raise AssertionError(f"{constant} is not JSON")

    return json.loads(text, parse_constant=reject_constant)


def read_json_lines(folder: Location) -> list[dict]:
    """Read all records from the plain or gzipped JSON Lines part files under ``folder``."""
    files = sorted(Path(folder.path).rglob("part-*.json*"))
    texts = (
        (
            gzip.decompress(file.read_bytes())
            if file.suffix == ".gz"
            else file.read_bytes()
        )
        for file in files
    )
    return [parse_strict_json(line) for text in texts for line in text.splitlines()]


def make_game_record(
    record_id: int, player_id: int = 1, game: int | None = None, **fields
) -> dict:
    """Build a valid raw game record for the 2025-26 season, dated ``game`` days after 2025-10-31."""
    game = record_id if game is None else game
    return {
        "record_id": record_id,
        "landed_at": datetime(2025, 11, 1) + timedelta(days=game),
        "game_id": f"{game:05d}",
        "player_id": player_id,
        "season_year": "2025-26",
        "game_date": str(date(2025, 10, 31) + timedelta(days=game)),
        "min_text": "30",
        **dict.fromkeys(BOX_SCORE_COUNTS, 2),
        "pts": game,
        "plus_minus": 0.0,
        **fields,
    }


def make_game_file_record(**fields) -> dict:
    """Build a valid record for a JSON game file, with mixed-case field names."""
    metadata = {
        "GAME_ID": "007",
        "Player_Id": 1,
        "season_year": "2018-19",
        "GAME_DATE": "2018-10-21T00:00:00",
    }
    return (
        metadata
        | {
            "MIN": "12:31",
            **{name.upper(): 1 for name in BOX_SCORE_COUNTS},
            "PLUS_MINUS": None,
        }
        | fields
    )


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle write bytes across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).shuffleWriteBytes()
        for stage in stages
        if tracker.getStageInfo(stage)
    )
