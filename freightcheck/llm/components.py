"""Connected components: of a table of links with Spark, and of a block of links with numpy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightcheck.llm.storage import stored


class Groups:
    """Groups of the numbers 0..n-1 that merge as links arrive; every group is named by its smallest member."""

    def __init__(self, n: int):
        self.names = np.arange(n)

    def merge(self, members: np.ndarray) -> None:
        names = self.names[members]
        low = names.min()
        others = names[names != low]
        if len(others):
            self.names[np.isin(self.names, np.unique(others))] = low

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """A link from each member to the name of its group: as few links as keep the groups together."""
        members = np.flatnonzero(self.names != np.arange(len(self.names)))
        return members, self.names[members]


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has long columns ``a`` and ``b``, in any direction, repeats
    allowed; links with a null end are ignored. Returns ``node, component``
    for every node with a link to another one. Each round joins every node's
    neighbours to its smallest neighbour, first the larger ones, then the
    smaller ones, until the links are stars around the smallest nodes. The
    rounds are few, as paths shorten by a factor each time, and each is cut off
    by a stored table.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("p"))
                   .distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.union(edges.select("p", "v")).toDF("u", "w")
        low = both.groupBy("u").agg(F.least(F.min("w"), F.col("u")).alias("m"))
        large = both.join(low, "u").where("w > u").select(F.col("w").alias("v"), F.col("m").alias("p")).distinct()
        low = large.groupBy("v").agg(F.min("p").alias("m"))
        small = large.join(low, "v").select(F.when(F.col("p") == F.col("m"), F.col("v")).otherwise(F.col("p"))
                                            .alias("v"), F.col("m").alias("p")).union(low.select("v", "m"))
        edges = stored(small.distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("v").alias("node"), F.col("p").alias("component"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("v", "p")), F.min("v"), F.max("p")).first())
