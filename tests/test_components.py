from pyspark.sql.functions import col

from capcurve.operators.components import find_connected_components
from tests.support import values


def test_long_chains_converge_without_inflating_plan_size_estimate(spark):
    edges = (
        spark.range(20_000)
        .filter(col("id") != 14_999)
        .selectExpr("id + 1 AS a", "id AS b")
    )
    roots = find_connected_components(edges)
    expected = [
        (node, 15_000 * (node > 15_000)) for node in range(1, 20_001) if node != 15_000
    ]
    assert values(roots, "node", "root") == expected
    assert roots._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 20


def test_ignores_self_loops_and_null_endpoints(spark):
    assert find_connected_components(
        spark.createDataFrame([("x", "x"), ("x", None)], "a string, b string")
    ).isEmpty()
