"""Pack documents into training sequences of a fixed length with almost no empty space.

Only how many pieces have each length matters for the packing, so the search
runs on that count, which has at most one row for each length however many
documents there are. Its result says how many sequences are filled in which
way; pieces then take the places by their number among those of their length.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightcheck.llm.storage import stored
from freightcheck.llm.tokenizing import encoder

#: Ids that a task hands on at a time.
OUTPUT_BYTES = 4 << 20
#: Fillings that a step of the search looks at.
LEAVES = 40
#: A way to fill a sequence, as uses of each length, and how many sequences are filled so.
Filling = tuple[dict[int, int], int]


def pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of each document with ``end_id`` after them, cut only where they exceed ``capacity``.

    Returns ``doc_id, piece, start, length, ids``; ``ids`` holds little-endian
    32-bit numbers. A null or empty text is the end id alone.
    """
    end, columns = np.array([end_id], "<u4").tobytes(), ["doc_id", "piece", "start", "length", "ids"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows, size = [], 0
            for doc_id, ids in zip(batch["doc_id"], encode(batch["text"])):
                ids += end
                size += len(ids)
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(part) // 4, part))
                if size >= OUTPUT_BYTES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        run, "doc_id long, piece int, start long, length long, ids binary")


def pack(items: DataFrame, capacity: int) -> DataFrame:
    """Give each row of ``items`` a place in a sequence: adds ``sequence_id`` and ``offset``.

    ``items`` has a ``length`` from 1 to ``capacity``; its other columns are
    kept, but may not be named ``shard``, ``nth``, ``before``, ``sequence_id``
    or ``offset``. Sequences are filled from offset 0 without gaps. Repeated
    rows get places of their own; an empty table gives an empty result.
    """
    kept = stored(items.withColumn("shard", F.spark_partition_id()), "pieces")
    counts = kept.groupBy("length", "shard").agg(F.count("*").alias("n"))
    totals = counts.groupBy("length").agg(F.sum("n")).collect()
    places = _places(fill({int(size): int(n) for size, n in totals}, capacity))

    # A number for each piece among those of its length: first inside its
    # shard, then after the shards before it, so a common length stays split.
    earlier = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "shard").orderBy(F.lit(0))
    numbered = kept.withColumn("nth", F.row_number().over(inside) - 1).join(before, ["length", "shard"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        size, number = size.to_numpy(), number.to_numpy()
        sequence, offset = np.empty(len(size), np.int64), np.empty(len(size), np.int64)
        for length in np.unique(size):
            own = size == length
            first, sequences, offsets, uses = places[length]
            k = np.searchsorted(first, number[own], side="right") - 1
            row, column = np.divmod(number[own] - first[k], uses[k])
            sequence[own], offset[own] = sequences[k] + row, offsets[k] + column * length
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = numbered.withColumn("place", place("length", F.col("nth") + F.col("before")))
    return placed.select(*items.columns, "place.sequence_id", "place.offset")


def _places(fillings: list[Filling]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length: from which number on its pieces go to which first sequence and offset, and uses of each."""
    places: dict[int, list[tuple[int, int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for uses, times in fillings:
        offset = 0
        for size, n in uses.items():
            places.setdefault(size, []).append((taken.get(size, 0), sequence, offset, n))
            taken[size] = taken.get(size, 0) + n * times
            offset += n * size
        sequence += times
    return {size: tuple(np.array(rows, np.int64).T) for size, rows in places.items()}


def fill(counts: dict[int, int], capacity: int, effort: int = 20_000) -> list[Filling]:
    """Fill as few sequences as possible with ``counts[length]`` pieces of each length.

    Branch and bound over whole sequences: each step takes the largest piece
    left and tries the undominated fillings around it, least waste first, in as
    many sequences as the counts allow. A branch ends when its waste leaves no
    way to beat the best packing so far, which starts as the best-fit one. The
    search stops at the lower bound or after ``effort`` steps.
    """
    total = sum(size * n for size, n in counts.items())
    least = -(-total // capacity)
    best = _descend(counts, capacity, 1)
    used = sum(times for _, times in best)
    stock, steps, waste = _Stock(counts), 0, 0
    path: list[tuple[Filling, int, list[dict[int, int]]]] = []
    options: list[dict[int, int]] | None = None
    while used > least and steps < effort:
        steps += 1
        if options is None and not stock.sizes:
            best, options = [filling for filling, _, _ in path], []
            used = sum(times for _, times in best)
        elif options is None:
            options = stock.fillings(capacity, LEAVES)
        if options:
            uses = options.pop(0)
            times = stock.take(uses)
            lost = times * (capacity - sum(size * n for size, n in uses.items()))
            path.append(((uses, times), lost, options))
            waste += lost
            options = None if waste <= (used - 1) * capacity - total else []
        elif path:
            (uses, times), lost, options = path.pop()
            stock.put(uses, times)
            waste -= lost
        else:
            break
    return best


def _descend(counts: dict[int, int], capacity: int, leaves: int) -> list[Filling]:
    stock, found = _Stock(counts), []
    while stock.sizes:
        uses = stock.fillings(capacity, leaves)[0]
        found.append((uses, stock.take(uses)))
    return found


class _Stock:
    """Pieces that are left, by length."""

    def __init__(self, counts: dict[int, int]):
        self.left = {size: n for size, n in counts.items() if n}
        self.sizes = sorted(self.left)

    def take(self, uses: dict[int, int]) -> int:
        """Take pieces for as many sequences filled by ``uses`` as there are; returns how many."""
        times = min(self.left[size] // n for size, n in uses.items())
        self.put(uses, -times)
        return times

    def put(self, uses: dict[int, int], times: int) -> None:
        for size, n in uses.items():
            before = self.left.get(size, 0)
            self.left[size] = before + n * times
            if not before:
                self.sizes.insert(bisect_left(self.sizes, size), size)
            elif not self.left[size]:
                del self.sizes[bisect_left(self.sizes, size)]

    def fillings(self, capacity: int, leaves: int) -> list[dict[int, int]]:
        """Undominated ways to fill a sequence around the largest piece, least waste first.

        A filling is dominated if one of its pieces could give way to a larger
        one. At most ``leaves`` are looked at, those of large pieces first; the
        first is the best-fit one.
        """
        largest = self.sizes[-1]
        found: list[tuple[int, dict[int, int]]] = []
        looked = 0

        def spare(size: int, uses: dict[int, int]) -> int:
            return self.left[size] - uses.get(size, 0)

        def extend(room: int, top: int, uses: dict[int, int]) -> None:
            nonlocal looked
            top = bisect_right(self.sizes, room, 0, top)
            while top and not spare(self.sizes[top - 1], uses):
                top -= 1
            if not top:
                looked += 1
                if not any(spare(y, uses) for x in uses for y in
                           self.sizes[bisect_right(self.sizes, x):bisect_right(self.sizes, x + room)]):
                    found.append((room, uses))
                return
            for k in range(top - 1, -1, -1):
                size = self.sizes[k]
                for n in range(min(spare(size, uses), room // size), 0, -1):
                    if looked >= leaves:
                        return
                    extend(room - n * size, k, uses | {size: uses.get(size, 0) + n})

        extend(capacity - largest, len(self.sizes), {largest: 1})
        return [uses for _, uses in sorted(found, key=lambda x: x[0])]
