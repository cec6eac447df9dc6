"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.sources.storage import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node with an edge.

    ``edges`` has two columns of one type, in either direction; edges with a null
    end and loops are ignored. Each step links every node's larger neighbours to
    its smallest one and then does the same for smaller neighbours, so components
    become stars in a number of steps that grows with the logarithm of their size.
    """
    a, b = (F.col(name) for name in edges.columns)
    links = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = reliable_checkpoint(links.filter((a != b)).distinct())
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("high").alias("low"), F.col("low").alias("high")))
        least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        larger = both.filter("low > high").join(least, F.col("high") == F.col("node"))
        raised = larger.select(F.col("low").alias("high"), F.col("least").alias("low"))
        root = raised.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        others = raised.join(root, F.col("high") == F.col("node")).filter("low != least")
        links = reliable_checkpoint(
            others.select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(root.toDF("high", "low"))
            .distinct()
        )
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("low").alias("node")).distinct()
    return links.toDF("node", "component").unionByName(roots.select("node", F.col("node").alias("component")))


def _state(links: DataFrame) -> tuple[int, int]:
    """Number and digest of the links, equal for equal sets."""
    found = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
    return tuple(found)
