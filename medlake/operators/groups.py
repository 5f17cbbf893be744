"""Groups of records that are connected by links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.session import stored


def connected(links: DataFrame) -> DataFrame:
    """Group the ends of links ``a``, ``b`` (long): one row per ``node`` with the ``group``'s smallest node.

    Every round each node moves to the neighbour that comes first in an order
    drawn anew by hashing, and links are redrawn between the nodes that remain.
    At least a constant share of nodes disappears per round on average, so the
    number of rounds grows with the logarithm of the longest chain.  Rounds only
    join and aggregate; a node with very many links is a skewed join key, which
    adaptive execution splits.  Null ends are ignored.
    """
    links = links.where("a is not null and b is not null")
    edges = stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "links")
    place = stored(edges.select(F.col("a").alias("node")).union(edges.select("b"))
                   .union(links.where("a = b").select("a")).distinct()
                   .select("node", F.col("node").alias("now")), "nodes")
    turn = 0
    while not edges.isEmpty():
        turn += 1
        first = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), F.col(c).alias("to"))
        both = edges.select("a", "b").union(edges.select("b", "a"))
        moves = stored(both.groupBy("a").agg(F.min(first("b")).alias("next"))
                       .select(F.col("a").alias("was"), F.least("next", first("a"))["to"].alias("to")), "moves")
        left, right = moves.select(F.col("was").alias("a"), F.col("to").alias("a2")), \
            moves.select(F.col("was").alias("b"), F.col("to").alias("b2"))
        place = stored(place.join(moves, F.col("now") == F.col("was"), "left")
                       .select("node", F.coalesce("to", "now").alias("now")), "nodes")
        edges = stored(edges.join(left, "a").join(right, "b").where("a2 != b2")
                       .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct(), "links")
    smallest = place.groupBy("now").agg(F.min("node").alias("group"))
    return place.join(smallest, "now").select("node", "group")
