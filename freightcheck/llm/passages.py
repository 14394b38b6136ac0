"""Find passages that several documents share, and cut the later copies.

Every run of words is identified by the smallest hash of its five-word
shingles; frequent shingles come last, so documents that share only a common
line don't meet. All long runs around one smallest hash form a compact window, which
the Cartesian tree over the hashes gives directly; a document has few of them.
Where the windows of enough hash functions overlap, the passage is compared
shingle by shingle with the documents before it that share enough of the hashes:
first the last one, then ever more of them, until one matches or none is left.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightcheck.llm.storage import stored

WIDTH = 5
HASHES = 5
ENOUGH = 2
#: A shingle is frequent if so many among so many documents have it, and so many at least; only its first bits are looked at.
FREQUENT, AMONG, SLOT_BITS = 3, 40_000, 25
#: Shingles are counted in parts of so many bits.
PART_BITS = 16
#: Bits that tell which documents or hashes a join needs.
MARK_BITS = 24
#: Windows that a task hands on at a time.
WINDOW_ROWS = 50_000
#: Shingles that a task counts at a time.
COUNTED = 1_000_000
#: Shingles that a task hands on at a time.
OUTPUT_BYTES = 4 << 20
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
BASE = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(BASE), -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def word_places(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after it; words end at ASCII white space."""
    space = np.concatenate(([True], SPACE[np.frombuffer(data, np.uint8)], [True]))
    return np.flatnonzero(space[:-1] & ~space[1:]), np.flatnonzero(~space[:-1] & space[1:])


def shingles(data: bytes) -> np.ndarray:
    """64-bit hash of the five words from each word on; no hash for texts of fewer words."""
    starts, ends = word_places(data)
    n = len(starts) - WIDTH + 1
    if n < 1:
        return np.empty(0, np.uint64)
    # A word's hash is a difference of running sums, moved back to place 0.
    powers = np.full(len(data) + 1, BASE)
    backs = np.full(len(data) + 1, BACK)
    powers[0] = backs[0] = 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((np.frombuffer(data, np.uint8) + np.uint64(1)) * np.cumprod(powers)[:-1], out=sums[1:])
    words = _mixed((sums[ends] - sums[starts]) * np.cumprod(backs)[starts])
    total = np.zeros(n, np.uint64)
    for k in range(WIDTH):
        total = total * BASE + words[k:n + k]
    return _mixed(total)


def compact_windows(values: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of at least ``least`` values around each smallest one: its place, and the first and last place.

    These are the nodes of the Cartesian tree over ``values`` with so many
    values below them. Such a node is the smallest of some run of ``least``
    values, so only those are looked at, and its neighbours in the tree are
    among them too.
    """
    n = len(values)
    if n < least:
        return (np.empty(0, np.int64),) * 3
    # Smallest value of each run, from minima to and from the borders of blocks.
    blocks = np.full(-(-n // least) * least, np.uint64(2**64 - 1))
    blocks[:n] = values
    blocks = blocks.reshape(-1, least)
    up = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    low = np.minimum(down[:n - least + 1], up[least - 1:n])
    runs = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
    centers = np.unique(runs + values[runs[:, None] + np.arange(least)].argmin(axis=1))
    keys, places = values[centers].tolist(), centers.tolist()
    first, last, open_nodes = [0] * len(keys), [n - 1] * len(keys), []
    for i, key in enumerate(keys):
        while open_nodes and keys[open_nodes[-1]] > key:
            last[open_nodes.pop()] = places[i] - 1
        first[i] = places[open_nodes[-1]] + 1 if open_nodes else 0
        open_nodes.append(i)
    first, last = np.array(first), np.array(last)
    some = last - first + 1 >= least
    return centers[some], first[some], last[some]


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace").lower()


WINDOWS = "key long, doc_id long, f int, at int, first int, last int"


def frequent_slots(docs: DataFrame) -> np.ndarray:
    """Which first bits of shingles are frequent in ``docs``, counted once for each document.

    The order of shingles depends on it, alike in all documents. If a passage is
    frequent as a whole, a copy with a changed word can be missed, as the new
    shingles come first there; equal copies are found.
    """
    least = max(FREQUENT, docs.count() * FREQUENT / AMONG)
    size = 1 << PART_BITS

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n = [], 0
        for batch in batches:
            for text in batch["text"]:
                found.append(np.unique((shingles(_bytes(text)) >> np.uint64(64 - SLOT_BITS)).astype(np.uint32)))
                n += len(found[-1])
                if n >= COUNTED:
                    yield by_part(found)
                    found, n = [], 0
        if found:
            yield by_part(found)

    def by_part(found: list[np.ndarray]) -> pd.DataFrame:
        slots = np.sort(np.concatenate(found))
        parts, first = np.unique(slots >> np.uint32(PART_BITS), return_index=True)
        return pd.DataFrame({"part": parts.astype(np.int32),
                             "places": [x.astype(np.uint16).tobytes() for x in np.split(slots, first[1:])][:len(parts)]})

    def frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, counts = None, np.zeros(size, np.int64)
        for batch in batches:
            for row in batch.itertuples():
                if row.part != part:
                    if part is not None:
                        yield bits(part, counts)
                    part, counts = row.part, np.zeros(size, np.int64)
                counts += np.bincount(np.frombuffer(row.places, np.uint16), minlength=size)
        if part is not None:
            yield bits(part, counts)

    def bits(part: int, counts: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"part": [part], "bits": [np.packbits(counts >= least, bitorder="little").tobytes()]})

    # Two bytes for each shingle of a document are shuffled, and a task holds the counts of one part at a time.
    found = (docs.select("text").mapInPandas(places, "part int, places binary").repartition("part")
             .sortWithinPartitions("part").mapInPandas(frequent, "part int, bits binary"))
    slots = np.zeros((1 << SLOT_BITS - PART_BITS, size // 8), np.uint8)
    for part, marked in found.collect():
        slots[part] = np.frombuffer(marked, np.uint8)
    return slots.reshape(-1)


def windows(docs: DataFrame, least_words: int) -> DataFrame:
    """Compact windows of all documents: hash and its function ``f``, place of the hash, first and last shingle."""
    frequent = frequent_slots(docs)
    seeds = _mixed(np.arange(1, HASHES + 1, dtype=np.uint64) * BASE)
    least = least_words - WIDTH + 1

    def table(parts: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(["key", "doc_id", "f", "at", "first", "last"], map(np.concatenate, zip(*parts)))))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, size = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                own = shingles(_bytes(text))
                if len(own) < least:
                    continue
                slots = own >> np.uint64(64 - SLOT_BITS)
                last_ones = (frequent[slots >> np.uint64(3)].astype(np.uint64) >> (slots & np.uint64(7))) << np.uint64(63)
                for f, seed in enumerate(seeds):
                    values = (_mixed(own ^ seed) >> np.uint64(1)) | last_ones
                    at, first, last = compact_windows(values, least)
                    parts.append((values[at].view(np.int64), np.full(len(at), doc_id), np.full(len(at), f), at, first, last))
                    size += len(at)
                if size >= WINDOW_ROWS:
                    yield table(parts)
                    parts, size = [], 0
            if parts:
                yield table(parts)

    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return rows.mapInPandas(run, WINDOWS)


def _shared(found: DataFrame) -> DataFrame:
    """Windows whose key several documents have, and the number ``nth`` of their document among those."""
    same = Window.partitionBy("key")
    return (found.withColumns({"nth": F.dense_rank().over(same.orderBy("doc_id")),
                               "least_id": F.min("doc_id").over(same), "most_id": F.max("doc_id").over(same)})
            .where("least_id < most_id").drop("least_id", "most_id"))


def _supported(shared: DataFrame, least: int) -> DataFrame:
    """Windows with an earlier document, where those of enough hash functions overlap."""
    along = Window.partitionBy("doc_id").orderBy("first", "last", "f", "at")
    before = F.max("last").over(along.rowsBetween(Window.unboundedPreceding, -1))
    return (shared.where("nth > 1")
            .withColumn("starts", F.coalesce(F.col("first") > before - least // 2, F.lit(True)).cast("int"))
            .withColumn("place", F.sum("starts").over(along.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("functions", F.expr("bit_or(shiftleft(1, f))").over(Window.partitionBy("doc_id", "place")))
            .where(F.bit_count("functions") >= ENOUGH).select("doc_id", "first", "last", "at", "key", "nth"))


def _likely(rows: DataFrame, column: str, wanted: DataFrame, wanted_column: str) -> DataFrame:
    """``rows`` without most of those whose ``column`` (or columns) isn't in ``wanted``, to shuffle fewer of them for a join.

    Values are marked in a table of bits, which has the same size for any input.
    """
    def slot(c: str) -> str:
        return f"shiftrightunsigned(xxhash64({c}), {64 - MARK_BITS})"

    marks = wanted.groupBy(F.expr(f"{slot(wanted_column)} DIV 64").alias("mark_at")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast({slot(wanted_column)} % 64 AS int)))").alias("marks"))
    return (rows.join(F.broadcast(marks), F.expr(f"{slot(column)} DIV 64 = mark_at"))
            .where(f"getbit(marks, cast({slot(column)} % 64 AS int)) = 1").select(rows.columns))


def _pairs(left: DataFrame, shared: DataFrame, near: int, far: int) -> DataFrame:
    """Each document with those from ``near`` to ``far`` places before it under a key, and where their windows lie."""
    tried = left.where(f"nth > {near}").withColumn(
        "nth", F.explode(F.expr(f"sequence(greatest(nth - {far}, 1), nth - {near})")))
    # The first round needs most windows, later ones few.
    sources = (shared if near == 1 else _likely(shared, "key, nth", tried, "key, nth")).select(
        "key", "nth", F.col("doc_id").alias("source"), F.col("first").alias("source_first"), F.col("last").alias("source_last"))
    return tried.join(sources, ["key", "nth"]).groupBy("doc_id", "source").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.min("source_first").alias("source_first"), F.max("source_last").alias("source_last"))


def _agreeing(pairs: DataFrame, shared: DataFrame) -> DataFrame:
    """``pairs`` that have at least ``ENOUGH`` hashes in common, numbered.

    The more documents there are, the more of them share a single hash by
    chance; their texts needn't be shuffled.
    """
    ids = pairs.select(F.explode(F.array("doc_id", "source")).alias("id"))
    keys = (_likely(shared.select("doc_id", F.hash("key").alias("key")), "doc_id", ids, "id")
            .groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("key").alias("keys")))
    return (pairs.join(keys.select(F.col("id").alias("doc_id"), F.col("keys").alias("own_keys")), "doc_id")
            .join(keys.select(F.col("id").alias("source"), F.col("keys").alias("source_keys")), "source")
            .where(F.size(F.array_intersect("own_keys", "source_keys")) >= ENOUGH)
            .select(*pairs.columns, F.monotonically_increasing_id().alias("pair")))


def _untried(pairs: DataFrame, before: list[DataFrame]) -> DataFrame:
    """``pairs`` without those whose places were compared ``before``, under another hash."""
    if not before:
        return pairs
    places = ["first", "last", "source_first", "source_last"]
    old = functools.reduce(DataFrame.unionByName, before).select("doc_id", "source", *[F.col(c).alias(f"old_{c}") for c in places])
    inside = F.expr("first >= old_first AND last <= old_last AND source_first >= old_source_first AND source_last <= old_source_last")
    return pairs.alias("p").join(old.alias("o"), (F.col("p.doc_id") == F.col("o.doc_id"))
                                 & (F.col("p.source") == F.col("o.source")) & inside, "left_anti")


def _unmatched(left: DataFrame, found: DataFrame, far: int) -> DataFrame:
    """Windows whose hash is in no passage found, and that have documents more than ``far`` places before them."""
    spans = found.groupBy(F.col("doc_id").alias("found_id")).agg(
        F.collect_set(F.struct("first_word", "end_word")).alias("spans"))
    inside = F.expr(f"exists(spans, s -> at >= s.first_word AND at <= s.end_word - {WIDTH})")
    return (left.where(f"nth > {far} + 1").join(spans, F.col("doc_id") == F.col("found_id"), "left")
            .where(~F.coalesce(inside, F.lit(False))).select(left.columns))


def repeated(docs: DataFrame, least_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of ``least_words`` words or more that an earlier document has too.

    Reads ``doc_id`` and ``text``. Documents are in the order of their ids, and
    each passage is reported with the last earlier document that has it. Two
    passages match if the sets of their five-word shingles have a Jaccard
    similarity of at least ``similarity``; case is ignored for A-Z.

    Returns one row per passage: ``doc_id, first_word, end_word`` (not
    included) ``, source_doc_id, source_first_word, source_end_word,
    similarity``. Passages of a document may overlap if they come from several
    sources. Null, empty and short texts have no passages; rows without
    ``doc_id`` are left out, and rows that share one count as one document,
    read from any of them.
    """
    least = least_words - WIDTH + 1
    shared = stored(_shared(windows(docs, least_words)), "passage-windows")
    left = stored(_supported(shared, least), "passage-places")
    near, far, parts, compared = 1, 1, [], []
    while not parts or not left.isEmpty():
        tried = stored(_untried(_pairs(left, shared, near, far), compared), "passage-tries")
        compared.append(stored(_agreeing(tried, shared), "passage-pairs"))
        parts.append(stored(_compared(docs, compared[-1], least, similarity), "passages"))
        left = stored(_unmatched(left, parts[-1], far), "passage-places")
        near, far = far + 1, 2 * far + 1
    return functools.reduce(DataFrame.unionByName, parts)


def _compared(docs: DataFrame, pairs: DataFrame, least: int, similarity: float) -> DataFrame:
    """Passages that match in the given places of ``pairs`` of documents."""
    place = "named_struct('pair', pair, 'side', {}, 'first', {}, 'last', {})"
    wanted = (pairs.select(F.col("doc_id").alias("id"), F.expr(place.format(0, "first", "last")).alias("part"))
              .union(pairs.select("source", F.expr(place.format(1, "source_first", "source_last"))))
              .groupBy("id").agg(F.collect_list("part").alias("parts")))

    def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["pair", "side", "doc_id", "first", "own"]
        for batch in batches:
            rows, size = [], 0
            for doc_id, text, *parts in batch.itertuples(index=False):
                own = shingles(_bytes(text)).astype(np.uint32)
                for pair, side, first, last in zip(*parts):
                    rows.append((pair, side, doc_id, first, own[first:last + 1].tobytes()))
                    size += len(rows[-1][-1])
                    if size >= OUTPUT_BYTES:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns)

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = None
        for batch in batches:
            rows = []
            for row in batch.itertuples():
                if row.side == 0:
                    left = row
                elif left is not None and left.pair == row.pair:
                    own, other = (np.frombuffer(x.own, np.uint32) for x in (left, row))
                    rows += [(left.doc_id, left.first + a, left.first + b + WIDTH, row.doc_id, row.first + c,
                              row.first + d + WIDTH, score) for a, b, c, d, score in matches(own, other, least, similarity)]
                    left = None
            yield pd.DataFrame(rows, columns=["doc_id", "first_word", "end_word", "source_doc_id", "source_first_word",
                                              "source_end_word", "similarity"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ids = pairs.select(F.explode(F.array("doc_id", "source")).alias("id"))
    parts = _likely(texts, "doc_id", ids, "id").join(wanted, F.col("doc_id") == F.col("id")).select(
        "id", "text", "parts.pair", "parts.side", "parts.first", "parts.last").mapInPandas(
        slices, "pair long, side int, doc_id long, first int, own binary")
    return parts.repartition("pair").sortWithinPartitions("pair", "side").mapInPandas(
        verify, "doc_id long, first_word int, end_word int, source_doc_id long, source_first_word int, "
                "source_end_word int, similarity double")


def matches(own: np.ndarray, other: np.ndarray, least: int, similarity: float) -> list[tuple]:
    """Runs of ``own`` that ``other`` has too: first and last place in both, and the similarity.

    Runs are joined over the shingles that one or two changed words spoil. If
    the joined run isn't similar enough, its parts are tried one by one.
    """
    if not len(other):
        return []
    order = np.argsort(other, kind="stable")
    at = np.minimum(np.searchsorted(other[order], own), len(other) - 1)
    where = order[at]
    same = np.flatnonzero(other[where] == own)
    found = []

    def add(run: np.ndarray) -> bool:
        a, b = run[0], run[-1]
        if b - a + 1 < least:
            return False
        left = np.unique(own[a:b + 1])
        for c, d in places(left, where[run], b - a + 1):
            right = np.unique(other[c:d + 1])
            common = len(np.intersect1d(left, right, assume_unique=True))
            score = common / (len(left) + len(right) - common)
            if score >= similarity:
                found.append((int(a), int(b), int(c), int(d), score))
                return True
        return False

    def places(left: np.ndarray, first: np.ndarray, n: int) -> Iterator[tuple[int, int]]:
        yield first.min(), first.max()
        # A phrase that also stands elsewhere stretches that range, so look where most of the run is close together.
        known = np.flatnonzero(np.isin(other, left))
        if len(known) < similarity * len(left):
            return
        for length in (n, int(n * (1 + 1 / similarity) / 2), int(n / similarity)):
            ends = np.searchsorted(known, known + length)
            best = int((ends - np.arange(len(known))).argmax())
            yield known[best], known[ends[best] - 1]

    for run in np.split(same, np.flatnonzero(np.diff(same) > 2 * WIDTH) + 1) if len(same) else []:
        if not add(run):
            for part in np.split(run, np.flatnonzero(np.diff(run) > 1) + 1):
                n = len(part)
                if n >= least and not add(part):
                    # Shingles that occur more than once hide where an equal part is.
                    for c in np.flatnonzero(other == own[part[0]]):
                        if np.array_equal(other[c:c + n], own[part]):
                            found.append((int(part[0]), int(part[-1]), int(c), int(c) + n - 1, 1.0))
                            break
    return found


def cut(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the words of their ``passages``; all columns stay, ``text`` and ``n_chars`` follow the cut.

    Documents without a passage are unchanged and don't go through Python; those
    of which nothing but white space is left are dropped.
    """
    spans = passages.groupBy(F.col("doc_id").alias("cut_id")).agg(
        F.collect_set(F.struct("first_word", "end_word")).alias("cut_spans"))

    @F.pandas_udf("string")
    def without(texts: pd.Series, firsts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _without(t, zip(first, end))
                          for t, first, end in zip(texts, firsts, ends)], dtype=object)

    joined = docs.alias("d").join(spans.alias("c"), F.col("d.doc_id") == F.col("c.cut_id"), "left")
    cut_docs = joined.select(F.struct("d.*").alias("d"), F.col("c.cut_id").isNull().alias("whole"),
                             without(F.when(F.col("c.cut_id").isNotNull(), F.col("d.text")), "c.cut_spans.first_word",
                                     "c.cut_spans.end_word").alias("left"))
    changed = {"text": F.when(F.col("whole"), F.col("d.text")).otherwise(F.col("left"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("whole"), F.col("d.n_chars")).otherwise(F.length("left")).cast(
            docs.schema["n_chars"].dataType)
    return (cut_docs.where("whole OR left RLIKE '\\\\S'")
            .select(*[changed.get(c, F.col(f"d.`{c}`")).alias(c) for c in docs.columns]))


def _without(text: str, spans: Iterable[tuple[int, int]]) -> str:
    data = text.encode("utf-8", "replace")
    starts, ends = word_places(data)
    keep = np.ones(len(data), bool)
    for first, end in spans:
        if first < len(starts):
            keep[starts[first]:ends[min(end, len(ends)) - 1]] = False
    return np.frombuffer(data, np.uint8)[keep].tobytes().decode("utf-8", "replace").strip()
