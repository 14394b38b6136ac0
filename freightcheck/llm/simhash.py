"""Near-duplicate documents by the distance of their SimHash fingerprints.

The comparison is exact: every two fingerprints that could lie within the
radius are compared. Distinct fingerprints are sorted by their bit counts and
cut into tiles; a pair of tiles is skipped when the bit counts of the words or
of their four quarters differ by more than the radius, and the others are
compared with numpy's exclusive or and bit count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightcheck.llm.components import Groups, connected
from freightcheck.llm.storage import stored

TILE = 16384
STRIP = 16
SEED = 42
LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, width: int) -> int:
    """64-bit SimHash of the ``width``-word shingles of a text, as a signed number.

    ASCII letters are lower-cased and words end at ASCII white space. A text of
    fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in zip(
        starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())]), ">u8").astype("<u8")
    counts = bit_counts(hashes)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def bit_counts(values: np.ndarray) -> np.ndarray:
    """How many of the 64-bit values have each bit set.

    Eight bits of a value are added at a time, one in each byte, over runs of
    255 values, which a byte can just count.
    """
    runs = np.zeros((-(-len(values) // 255), 255), "<u8")
    runs.reshape(-1)[:len(values)] = values
    counts = np.empty(64, np.int64)
    for k in range(8):
        sums = ((runs >> np.uint64(k)) & LANES).sum(axis=1, dtype="<u8")
        counts[k::8] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0)
    return counts


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """``doc_id, code`` for every row of ``docs``; ``code`` is the fingerprint as a long."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "code": np.array([fingerprint(t, width) for t in batch["text"]], np.int64)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, code long")


def near_duplicates(docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits, directly or through others.

    Reads ``doc_id`` and ``text`` of ``docs``; other columns are ignored.
    Returns one row per input row: ``doc_id, code, component_id``, the last
    being the smallest ``doc_id`` that links can reach. Null and empty texts
    have fingerprint 0 and link like any other. Repeated rows stay repeated. A
    row without ``doc_id`` gets the group of its fingerprint, null if no
    document with an id is in it. An empty table gives an empty result.
    """
    codes = stored(fingerprints(docs, width), "fingerprints")
    leads = codes.groupBy("code").agg(F.min("doc_id").alias("lead"))
    groups = connected(links_within(leads.where("lead IS NOT NULL"), radius))
    named = leads.join(groups, F.col("lead") == F.col("node"), "left")
    named = named.select(F.col("code").alias("key"), F.coalesce("component", "lead").alias("component_id"))
    return codes.join(named, F.col("code") == F.col("key")).select("doc_id", "code", "component_id")


def links_within(codes: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect the leads of distinct codes within ``radius`` bits of each other.

    ``codes`` has long columns ``code`` (distinct) and ``lead``. Of the links
    inside a pair of tiles only as many are returned as keep its groups
    together, so a large group of copies gives no more links than it has rows.
    """
    tiles = stored(_tiles(codes), "tiles")
    pairs = _tile_pairs(tiles, radius)
    n = max(1, tiles.count())
    left = tiles.select(F.col("tile").alias("x"), F.col("codes").alias("codes_x"), F.col("leads").alias("leads_x"))
    right = tiles.select(F.col("tile").alias("y"), F.col("codes").alias("codes_y"), F.col("leads").alias("leads_y"))
    both = pairs.join(left, "x").repartition(n, "y").join(right, "y")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                a, b = _compare(np.frombuffer(row.codes_x, "<u8"), np.frombuffer(row.codes_y, "<u8"), radius)
                ids = np.concatenate((np.frombuffer(row.leads_x, "<i8"), np.frombuffer(row.leads_y, "<i8")))
                yield pd.DataFrame({"a": ids[a], "b": ids[b]})

    return both.select("codes_x", "leads_x", "codes_y", "leads_y").mapInPandas(run, "a long, b long")


def _quarters(code: str = "code") -> list:
    return [F.expr(f"bit_count(shiftright({code}, {16 * k}) & 65535)") for k in range(4)]


def _tiles(codes: DataFrame) -> DataFrame:
    """Codes sorted by bit count and cut into tiles: packed codes and leads, and the range of each bit count."""
    n = codes.count()
    counts = codes.select("code", "lead", F.expr("bit_count(code)").alias("c"),
                          *[q.alias(f"q{k}") for k, q in enumerate(_quarters())])
    order = ["c", "q0", "q1", "q2", "code"]
    dealt = counts.repartitionByRange(-(-n // TILE) or 1, *order).sortWithinPartitions(*order)
    names = ["c", "q0", "q1", "q2", "q3"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        tile, rest = TaskContext.get().partitionId() << 32, None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch])
            while len(rest) >= TILE:
                yield pack(tile, rest[:TILE])
                tile, rest = tile + 1, rest[TILE:]
        if rest is not None and len(rest):
            yield pack(tile, rest)

    def pack(tile: int, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"tile": [tile], "low": [rows[names].min().tolist()], "high": [rows[names].max().tolist()],
                             "codes": [rows["code"].to_numpy("<i8").tobytes()],
                             "leads": [rows["lead"].to_numpy("<i8").tobytes()]})

    return dealt.mapInPandas(run, "tile long, low array<int>, high array<int>, codes binary, leads binary")


def _tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Pairs ``x, y`` of tiles whose bit counts come within the radius, each pair once."""
    x = tiles.select(F.col("tile").alias("x"), F.col("low").alias("low_x"), F.col("high").alias("high_x"),
                     F.explode(F.expr("sequence(low[0], high[0])")).alias("c"))
    y = tiles.select(F.col("tile").alias("y"), F.col("low").alias("low_y"), F.col("high").alias("high_y"),
                     F.explode(F.expr(f"sequence(low[0] - {radius}, high[0] + {radius})")).alias("c"))
    gaps = " + ".join(f"greatest(low_x[{k}] - high_y[{k}], low_y[{k}] - high_x[{k}], 0)" for k in range(1, 5))
    pairs = x.join(y, "c").where(f"x <= y AND {gaps} <= {radius}").select("x", "y").distinct()
    # Swapping every other pair deals the pairs of a tile out to many tasks.
    return pairs.select(F.expr("if(xxhash64(x, y) % 2 = 0, x, y)").alias("x"),
                        F.expr("if(xxhash64(x, y) % 2 = 0, y, x)").alias("y"))


def _compare(x: np.ndarray, y: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``radius`` bits between two sorted tiles, as places in their concatenation."""
    groups = Groups(len(x) + len(y))
    count_x, count_y = np.bitwise_count(x).astype(int), np.bitwise_count(y).astype(int)
    room, bits = np.empty((STRIP, len(y)), "<u8"), np.empty((STRIP, len(y)), np.uint8)
    for i in range(0, len(x), STRIP):
        strip, counts = x[i:i + STRIP], count_x[i:i + STRIP]
        lo, hi = np.searchsorted(count_y, (counts[0] - radius, counts[-1] + radius + 1))
        if lo == hi:
            continue
        differ = np.bitwise_xor(strip[:, None], y[None, lo:hi], out=room[:len(strip), :hi - lo])
        near = np.bitwise_count(differ, out=bits[:len(strip), :hi - lo]) <= radius
        for k in np.flatnonzero(near.any(axis=1)):
            groups.merge(np.append(len(x) + lo + np.flatnonzero(near[k]), i + k))
    return groups.links()
