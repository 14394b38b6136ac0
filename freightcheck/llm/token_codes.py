"""Token files in which any token can be read without decoding its neighbours.

An id is split into bytes, the lowest first. Level 0 of a file holds the first
byte of every id, level 1 the second byte of those ids that have one, and so
on. A bitmap on each level marks the ids that continue, and a directory with
the number of marks before every 512 ids tells where they continue.

File layout, all numbers little-endian: the magic bytes ``TOKC``, the number of
levels (32 bits), then for each level its length (64 bits), and for each level
in turn its bytes, its bitmap (to a whole number of bytes) and its directory
(64 bits an entry).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightcheck.llm.storage import new_folder, open_files, stored
from freightcheck.llm.tokenizing import encoder

MAGIC = b"TOKC"
BLOCK = 512
#: Ids a file holds before the next one is begun, and ids read at a time.
FILE_IDS = 8_000_000
READ_IDS = 1_000_000


def encode(ids: np.ndarray) -> bytes:
    """The content of a token file with these ids."""
    levels, rest = [], ids.astype("<u4")
    while len(rest) or not levels:
        more = rest > 255
        marks = np.add.reduceat(more, np.arange(0, len(rest), BLOCK), dtype="<i8") if len(rest) else np.empty(0, "<i8")
        levels.append((rest.astype(np.uint8).tobytes(), np.packbits(more, bitorder="little").tobytes(),
                       (np.cumsum(marks) - marks).astype("<i8").tobytes()))
        rest = rest[more] >> 8
    head = MAGIC + np.array([len(levels)], "<u4").tobytes() + np.array([len(x[0]) for x in levels], "<i8").tobytes()
    return head + b"".join(part for level in levels for part in level)


class TokenFile:
    """Random access to the ids of an open token file; ``read(offset, size)`` gives its bytes."""

    def __init__(self, read):
        self.read = read
        head = read(0, 8)
        if head[:4] != MAGIC:
            raise ValueError("not a token file")
        self.sizes = np.frombuffer(read(8, 8 * int.from_bytes(head[4:], "little")), "<i8").tolist()
        self.starts, at = [], 8 + 8 * len(self.sizes)
        for n in self.sizes:
            self.starts.append((at, at + n, at + n + -(-n // 8)))
            at += n + -(-n // 8) + 8 * -(-n // BLOCK)

    def __len__(self) -> int:
        return self.sizes[0]

    def ids(self, first: int, end: int) -> np.ndarray:
        """Ids ``first`` to ``end`` (not included), from the bytes of just these ids."""
        found = np.zeros(end - first, "<u4")
        where = np.arange(len(found))
        for level, (chunks, bitmap, directory) in enumerate(self.starts):
            if end <= first:
                break
            found[where] |= np.frombuffer(self.read(chunks + first, end - first), np.uint8).astype("<u4") << (8 * level)
            block = first // BLOCK
            low = block * BLOCK
            bits = np.unpackbits(np.frombuffer(self.read(bitmap + low // 8, -(-end // 8) - low // 8), np.uint8),
                                 bitorder="little")
            more = bits[first - low:end - low].astype(bool)
            before = int.from_bytes(self.read(directory + 8 * block, 8), "little") + int(bits[:first - low].sum())
            where, first, end = where[more], before, before + int(more.sum())
        return found


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write the ids of all documents to token files in ascending ``doc_id`` order.

    Each document is followed by ``end_id``; a null or empty text is that id
    alone. Returns the directory, one row per document: ``doc_id, start`` (ids
    of all documents before it), ``file, first`` (its place in the file) and
    ``n_tokens``. Documents without an id come first, repeated rows stay. A
    file left by a lost task is not in the directory. An empty table writes no
    file.
    """
    folder = new_folder(docs.sparkSession, "tokens")
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        encode_texts, part = encoder(tokenizer).encode, TaskContext.get().partitionId()
        files, path = open_files(folder)
        files.create_dir(path, recursive=True)
        rows, texts, size, k = [], [], 0, 0

        def flush() -> pd.DataFrame:
            name = f"{part:06d}-{k:04d}-{uuid.uuid4().hex}.tokens"
            with files.open_output_stream(f"{path}/{name}") as out:
                out.write(encode(np.frombuffer(b"".join(texts), "<u4")))
            return pd.DataFrame(rows, columns=["doc_id", "first", "n_tokens"]).assign(
                part=part, k=k, file=f"{folder}/{name}")

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], encode_texts(batch["text"])):
                ids += end
                rows.append((doc_id, size, len(ids) // 4))
                texts.append(ids)
                size += len(ids) // 4
                if size >= FILE_IDS:
                    yield flush()
                    rows, texts, size, k = [], [], 0, k + 1
        if rows:
            yield flush()

    dealt = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = stored(dealt.mapInPandas(run, "doc_id long, first long, n_tokens long, part int, k int, file string"),
                     "token-directory")
    # One row for each file, so this order needs no more than a small task.
    files = written.groupBy("part", "k", "file").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part", "k").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select(F.col("file").alias("name"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (written.join(before, F.col("file") == F.col("name"))
            .select("doc_id", (F.col("before") + F.col("first")).alias("start"), "file", "first", "n_tokens"))


def read_tokens(directory: DataFrame) -> DataFrame:
    """``doc_id, start, ids`` of the documents in ``directory``, all or some; ``ids`` holds 32-bit numbers."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, rows in batch.groupby("file"):
                files, path = open_files(name)
                with files.open_input_file(path) as source:
                    tokens = TokenFile(lambda offset, size: source.read_at(size, offset))
                    # Documents that follow each other are read at once.
                    ends = rows["first"] + rows["n_tokens"]
                    run_of = ((rows["first"] != ends.shift()).cumsum().astype(str) + "/"
                              + (rows["n_tokens"].cumsum() // READ_IDS).astype(str))
                    for _, own in rows.groupby(run_of, sort=False):
                        first = own["first"].iloc[0]
                        ids = tokens.ids(first, first + own["n_tokens"].sum())
                        cuts = np.cumsum(own["n_tokens"].to_numpy())[:-1]
                        yield own[["doc_id", "start"]].assign(ids=[x.tobytes() for x in np.split(ids, cuts)])

    # Directory rows are small but stand for large reads, so their number doesn't tell how many tasks are needed.
    tasks = (directory.agg(F.sum("n_tokens")).first()[0] or 0) // FILE_IDS + 1
    dealt = directory.repartitionByRange(tasks, "file", "first").sortWithinPartitions("file", "first")
    return dealt.mapInPandas(run, "doc_id long, start long, ids binary")
