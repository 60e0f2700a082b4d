import pytest
from pyspark.sql import SparkSession
from capcurve.plans.warehouse import RawLeague, Warehouse
from capcurve.session import apply_session_defaults
from tests.league import make_league_tables
from tests.support import data_dir, connect_duckdb, write_raw_tables


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Limit the JIT to C1: with many short tests, optimising compilation costs more than it saves.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    session = apply_session_defaults(builder.getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_duck(small):
    return connect_duckdb(small)


@pytest.fixture(scope="session")
def league(spark, tmp_path_factory):
    return RawLeague(
        spark,
        write_raw_tables(
            spark, tmp_path_factory.mktemp("league"), **make_league_tables()
        ).folder,
    )
