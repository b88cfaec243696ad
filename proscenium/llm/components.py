"""Connected components of a link table, by rounds of large-star and small-star.

Each round replaces the links of a node by links to the smallest node it
knows, so a chain or a hub with any share of the links contracts in about
log(n) rounds. Minima are grouped before they are joined back, so a hub is
reduced on the map side and its join partition can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from proscenium.session import checkpointed


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """One star step over links (a, b) with a > b; links to the smallest neighbour."""
    if larger:
        around = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select("a", "b")
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = around.join(least, "a")
    if larger:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = moved.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node reachable.

    Links may repeat, point either way, name a node twice or hold nulls
    (ignored). Nodes are of any type that Spark can order. An empty table gives
    an empty table.
    """
    now = checkpointed(
        links.where("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    mark = None
    for _ in range(max_rounds):
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen[0] == 0 or seen == mark:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        mark = seen
        now = checkpointed(_star(_star(now, larger=True), larger=False))
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
