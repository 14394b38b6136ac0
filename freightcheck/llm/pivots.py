"""Near-duplicate vectors through an index of pivot permutations.

A vector is described by its nearest reference points (pivots), nearest first.
Inverted lists hold the vectors of each pivot; two vectors of a list that share
enough pivots are candidates, and their cosine is then computed. Long lists are
cut into blocks that are compared two at a time, so no task holds a whole list.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightcheck.llm.components import Groups, connected
from freightcheck.llm.storage import stored

BLOCK = 2048
APART = 0.7
MOST_PIVOTS = 4096
EARLIER = 100


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, nearest: int = 8, shared: int = 2) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``threshold``.

    Reads ``vec_id``, ``embedding`` and ``label``. The index is fitted on a
    sample of ``4 * sqrt(n)`` distinct vectors, between 64 and 4096; every
    vector is indexed by its ``nearest`` pivots, and candidates share at least
    ``shared`` of them. No link below the threshold is returned; a link can be
    missed only if its vectors share fewer pivots.

    Returns one row per input row: ``vec_id, n_links, component_id``. Equal
    vectors are compared once and counted as often as they occur. Vectors that
    are null, zero or hold null or non-finite numbers, and rows without label
    or ``vec_id``, have no links and are their own component. Vectors of
    different lengths aren't compared. Rows that share a ``vec_id`` count as
    one member of a group. An empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    usable = rows.where("""vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL
        AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))
        AND exists(embedding, x -> x <> 0)""")
    distinct = stored(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("lead"),
                                                               F.count("*").alias("copies")), "vectors")
    found = stored(_links(_indexed(distinct, nearest), threshold, shared), "vector-links")
    groups = connected(found.select(F.col("lead").alias("a"), F.col("to").alias("b")))
    counts = found.groupBy("lead").agg(F.sum("n").alias("n"))
    named = (distinct.join(counts, "lead", "left").join(groups, F.col("lead") == F.col("node"), "left")
             .select(F.col("label").alias("l"), F.col("embedding").alias("e"),
                     (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "lead").alias("component_id")))
    same = (F.col("label") == F.col("l")) & (F.col("embedding") == F.col("e")) & F.col("vec_id").isNotNull()
    return rows.join(named, same, "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                                                 F.coalesce("component_id", "vec_id").alias("component_id"))


def unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spread(points: np.ndarray) -> np.ndarray:
    """The points without those close to an earlier one; else a large group of copies would hold many pivots."""
    kept = np.empty_like(points)
    n = 0
    for point in points:
        if not (kept[:n] @ point > APART).any():
            kept[n] = point
            n += 1
    return kept[:n]


def _indexed(distinct: DataFrame, nearest: int) -> DataFrame:
    """Adds ``pivots``, the numbers of each vector's nearest pivots of its own length, nearest first."""
    n = min(MOST_PIVOTS, max(64, math.ceil(4 * math.sqrt(distinct.count()))))
    sample = distinct.select("embedding").orderBy(F.xxhash64("lead"), "lead").limit(n).toPandas()["embedding"]
    pivots, first = {}, 0
    for size, own in sample.groupby(sample.map(len)):
        pivots[size] = (first, spread(unit(own)))
        first += len(own)

    def run(batches):
        for batch in batches:
            for size, own in batch.groupby(batch["embedding"].map(len)):
                if size in pivots:
                    start, points = pivots[size]
                    order = np.argsort(-(unit(own["embedding"]) @ points.T), axis=1, kind="stable")[:, :nearest]
                    yield own.assign(pivots=list((order + start).astype(np.int32)))
                else:
                    yield own.assign(pivots=[np.array([-1], np.int32)] * len(own))

    kind = dict(distinct.dtypes)
    return distinct.mapInPandas(run, f"label {kind['label']}, embedding {kind['embedding']}, lead long, copies long, "
                                     "pivots array<int>")


def _links(indexed: DataFrame, threshold: float, shared: int) -> DataFrame:
    """``lead, n, to``: links ``n`` of a vector found in a pair of blocks, and a member of its group there."""
    lists = stored(indexed, "pivot-index").withColumn("size", F.size("embedding"))
    entries = lists.withColumn("pivot", F.explode("pivots"))
    key = ["label", "size", "pivot"]
    blocks = entries.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("m"))
    dealt = (entries.join(blocks.where("m > 1").drop("m"), key)
             .withColumn("own", F.expr("int(pmod(xxhash64(lead), blocks))"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .withColumn("x", F.least("own", "other")).withColumn("y", F.greatest("own", "other")))

    def compare(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pivot, x, y = keys[2:]
        rows = rows.sort_values("lead", ignore_index=True)
        one = np.flatnonzero(rows["own"] == x)
        two = np.flatnonzero(rows["own"] == y)
        points, near = unit(rows["embedding"]), np.stack(rows["pivots"].to_numpy())
        names, near = np.unique(near, return_inverse=True)
        near = near.reshape(len(rows), -1)
        # A pair is counted in the list of its first common pivot only.
        weights = np.where(names < pivot, EARLIER, 1).astype(np.uint16)
        copies, found, groups = rows["copies"].to_numpy(), np.zeros(len(rows), np.int64), Groups(len(rows))
        need = min(shared, near.shape[1])
        has = np.zeros((len(names), len(two)), np.uint16)
        for k in range(near.shape[1]):
            has[near[two, k], np.arange(len(two))] = weights[near[two, k]]
        for i in one:
            common = has[near[i]].sum(axis=0)
            picked = two[(common >= need) & (common < EARLIER)]
            picked = picked[picked > i] if x == y else picked
            linked = picked[points[picked] @ points[i] >= threshold]
            if len(linked):
                found[i] += copies[linked].sum()
                found[linked] += copies[i]
                groups.merge(np.append(linked, i))
        some = np.flatnonzero(found)
        lead = rows["lead"].to_numpy()
        return pd.DataFrame({"lead": lead[some], "n": found[some], "to": lead[groups.names[some]]})

    return (dealt.select(*key, "x", "y", "own", "lead", "copies", "embedding", "pivots")
            .groupBy(*key, "x", "y").applyInPandas(compare, "lead long, n long, to long"))
