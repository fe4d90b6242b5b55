"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.corpus import settled


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for every node of ``links`` (columns ``a`` and ``b``).

    ``component_id`` is the smallest id of the component. Alternating star
    steps hang each node under the smallest neighbour it knows until nothing
    changes, which takes about log(nodes) rounds. Each round keeps at most one
    link per earlier link, so a node with very many links costs no more than
    those links. Links with a null end and links to oneself are ignored.
    """
    links = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a <> b and a is not null and b is not null").distinct())
    state = None
    while True:
        # minima are settled first: a join can then split a node with very many links
        both = links.union(links.select("b", "a"))
        least = settled(both.groupBy("a").agg(F.min("b").alias("m"))
                        .select("a", F.least("a", "m").alias("m")))
        hung = settled(both.where("b > a").join(least, "a")
                       .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = settled(hung.groupBy("a").agg(F.min("b").alias("m")))
        ends = F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
        links = settled(hung.join(least, "a").select(F.explode(ends).alias("l"))
                        .select("l.*").where("a <> b").distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")) \
        .union(roots.select("b", "b"))
