"""Connected components of a large graph, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.materialize import materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(high, low))")).first())


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b`` (longs): the root is the component's smallest node.

    Every round first hooks each node's larger neighbours to its smallest one
    and then its smaller neighbours likewise, until nothing changes.  The
    smallest neighbours are written as tables of their own, so that a join on a
    node with very many links can be split.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                        .distinct())
    state = _state(links)
    while state[0]:
        ends = links.select(F.col("low").alias("node"), F.col("high").alias("to")).unionByName(
            links.select(F.col("high").alias("node"), F.col("low").alias("to")))
        smallest = materialize(ends.groupBy("node").agg(F.min("to").alias("to"))
                               .select(F.col("node").alias("low"), F.least("node", "to").alias("root")))
        hooked = materialize(links.join(smallest, "low").select("high", F.col("root").alias("low")).distinct())
        lowest = materialize(hooked.groupBy("high").agg(F.min("low").alias("root")))
        links = materialize(
            hooked.join(lowest, "high").where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
            .unionByName(lowest.select("high", F.col("root").alias("low"))).distinct())
        before, state = state, _state(links)
        if state == before:
            break
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
