import random

from pyspark.sql.functions import col, count, countDistinct, lit

from capcurve.operators.components import find_connected_components
from capcurve.operators.crosswalk import with_claim_counts
from capcurve.operators.gamelogs import deduplicate_games
from capcurve.operators.keys import first_per_key
from tests.support import get_executed_plan, make_df, settings, values

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def make_skewed_facts(spark):
    return spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 5 > 0, 0, id) AS nba_id"
    )


def test_first_per_key_returns_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        [("a", 2, 7), ("a", 1, None), (None, 4, 1), (None, 3, 2)],
        "key string, n int, x int",
    )
    assert values(first_per_key(df.repartition(3), ["key"], ["n"]), "n", "x") == [
        (1, None),
        (3, 2),
    ]


def test_skew_join_splits_hot_key_in_aggregate_self_join(spark):
    pairs = make_skewed_facts(spark).withColumn("bref_id", col("id").cast("string"))
    with settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in get_executed_plan(with_claim_counts(pairs))


def test_deduplicates_before_join_shuffle(spark):
    game_columns = {
        "game_id": lit("1"),
        "source_file": lit(""),
        "source_record": col("id"),
    }
    with settings(spark, LARGE_TABLE_CONF):
        games = deduplicate_games(
            make_skewed_facts(spark).withColumns(game_columns),
            spark.range(100).toDF("nba_id"),
        )
        assert "1, Partial" in get_executed_plan(games)
    assert values(games, "nba_id") == list(range(0, 100, 5))


def test_finds_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(10, 60)),
        (1, 2),
        (2, 3),
        (3, 1),
        (7, 7),
    ]
    roots = find_connected_components(make_df(spark, edges, "a long, b long"))
    sizes = roots.groupBy("root").agg(
        count("*").alias("rows"), countDistinct("node").alias("nodes")
    )
    assert values(sizes, "root", "rows", "nodes") == [
        (1, 2, 2),
        (10, 50, 50),
        (1000, 199, 199),
    ]
