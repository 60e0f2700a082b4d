"""Connected components by alternating star contractions.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The number of iterations is logarithmic in the length of the longest path, and no iteration
collects all of a node's neighbours in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from capcurve.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges between columns ``a`` and ``b``.

    The root is the component's smallest node and has no row of its own.
    """
    endpoints = greatest("a", "b").alias("node"), least("a", "b").alias("root")
    links = materialize(
        edges.filter(col("a") != col("b")).select(*endpoints).distinct(), "links"
    )
    while not _is_star_forest(links):
        # Large-star step: redirect each edge to the smallest neighbour of its target.
        links = links.join(
            _min_neighbours(links), col("root").eqNullSafe(col("owner")), "left"
        )
        links = links.select("node", coalesce("smallest", "root").alias("root"))

        # Small-star step: connect each node and all of its targets to the smallest target.
        source_node = when(col("root") == col("smallest"), col("node")).otherwise(
            col("root")
        )
        links = links.join(
            _min_neighbours(links), col("node").eqNullSafe(col("owner")), "left"
        )
        links = materialize(
            links.select(
                source_node.alias("node"), col("smallest").alias("root")
            ).distinct(),
            "links",
        )
    return links


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy(col("node").alias("owner")).agg(
        F.min("root").alias("smallest")
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has an outgoing edge."""
    endpoints = links.unpivot([], ["node", "root"], "end", "id")
    degrees = endpoints.groupBy("id").agg(
        count_if(col("end") == "node").alias("outgoing"), count("*").alias("links")
    )
    return degrees.filter((col("outgoing") > 0) & (col("links") > 1)).isEmpty()
