"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import checkpoint_dir

#: A node with more than one in so many links has very many.
SHARES = 5000


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node can reach.

    `links` has two integer columns, the ends of each link; direction, repeats
    and links of a node to itself do not matter. Nodes without a link to another
    give no row. Every round first hangs each node's larger neighbours below its
    smallest one, then its smaller neighbours, until only stars remain. Rounds
    grow with the logarithm of the longest chain. Links stay in Spark and are
    checkpointed after each round. The smallest neighbours of the few nodes with very
    many links are copied to all tasks, so that no task gets all links of such a node.
    """
    checkpoint_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    stars = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .where("node != component")
        .distinct()
        .checkpoint()
    )
    state = _digest(stars)
    while state[0]:
        both = stars.union(stars.select("component", "node"))
        hung = _with_least(both, state[0]).where("component > node")
        hung = hung.select(F.col("component").alias("node"), F.least("node", "least").alias("component"))
        rest = _with_least(hung, state[0])
        stars = (
            rest.where("component != least")
            .select(F.col("component").alias("node"), F.col("least").alias("component"))
            .union(rest.select("node", "least"))
            .distinct()
            .checkpoint()
        )
        before, state = state, _digest(stars)
        if state == before:
            break
    return stars


def _with_least(links: DataFrame, count: int) -> DataFrame:
    """(node, component, least): each link with the smallest component of its node.

    `count` is the number of links, or half of it. At most 2 * SHARES nodes have over a
    share of them; only these are broadcast.
    """
    least = links.groupBy("node").agg(F.min("component").alias("least"), F.count(F.lit(1)).alias("n"))
    many = F.broadcast(least.where(F.col("n") > count // SHARES).select("node", "least"))
    few = least.where(F.col("n") <= count // SHARES).select("node", "least")
    return links.join(many, "node").union(links.join(many, "node", "left_anti").join(few, "node"))


def _digest(stars: DataFrame) -> tuple:
    digest = F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))
    return tuple(stars.agg(F.count(F.lit(1)), digest).first())
