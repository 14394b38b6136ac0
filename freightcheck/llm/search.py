"""Rank documents for search texts by their words, with exact whole-number scores.

Search texts are taken in blocks of a bounded vocabulary. Of each document only
the words of the block are kept, as a short stored vector. Scores are then
products of two dense tiles: the weights of the search texts over a part of
their vocabulary, and the impacts of those words in some documents. The tiles
are multiplied as doubles, which is exact, as each product sums to less than
2**53; the sums of several parts are added as whole numbers.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightcheck.llm.storage import stored

#: Distinct words of the search texts that are looked up in one pass over the documents.
BLOCK_WORDS = 200_000
#: Columns of a vocabulary tile, search texts of a tile, and documents of a tile.
COLUMNS, TEXTS, DOCUMENTS = 4096, 256, 1024
#: Scale of impacts, and the largest sum that a double holds exactly.
SCALE, EXACT = 1_000_000, 2**53
#: Words are runs of digits, letters and all characters beyond ASCII; A-Z count as a-z.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())

Tile = tuple[np.ndarray, np.ndarray, np.ndarray]


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(PLAIN).split()


def search(docs: DataFrame, items: DataFrame, top: int = 10, length_share: int = 75) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each row of ``items``.

    Reads ``doc_id, text`` of ``docs`` and ``item_id, text`` of ``items``; other
    columns are ignored. A score sums, over the words of the search text with
    repeats, a weight that falls with the share of documents holding the word,
    times an impact that rises with its occurrences and falls with the length
    of the document; ``length_share`` percent of the length counts. All
    documents count for these statistics.

    Returns ``item_id, rank, doc_id, score``, rank from 1. Equal scores are in
    the order of ``doc_id``. Null and empty texts have no words and are never
    found. Rows without ``doc_id`` are left out of everything; repeated rows are
    documents, or search texts, of their own. An empty table gives an empty
    result.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    listed = stored(items.select(F.monotonically_increasing_id().alias("item"), "item_id", "text"), "search-texts")
    found = [_best(docs, block, top, length_share) for block in _blocks(listed)]
    if not found:
        return listed.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                             F.lit(0).cast("long").alias("score")).where("false")
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
    ranked = functools.reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return (ranked.where(F.col("rank") <= top).join(listed.select("item", "item_id"), "item")
            .select("item_id", "rank", "doc_id", "score"))


def _blocks(listed: DataFrame) -> Iterator[dict[int, Counter]]:
    """Words of some search texts at a time; a block ends when it has enough distinct words."""
    block: dict[int, Counter] = {}
    known: set[bytes] = set()
    for row in listed.select("item", "text").toLocalIterator():
        words = Counter(terms(row["text"]))
        if block and len(known | words.keys()) > BLOCK_WORDS:
            yield block
            block, known = {}, set()
        if words:
            block[row["item"]] = words
            known |= words.keys()
    if block:
        yield block


def _best(docs: DataFrame, block: dict[int, Counter], top: int, length_share: int) -> DataFrame:
    """The best documents of every task for each text of ``block``: ``item, doc_id, score``."""
    numbers = {word: i for i, word in enumerate(sorted(set().union(*block.values())))}
    vectors = stored(_vectors(docs, numbers), "search-vectors")
    n_docs, n_words = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(numbers), np.int64)
    for term, n in _holding(vectors, len(numbers)).toLocalIterator():
        holding[term] = n
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()]
    names, tiles = list(block), []
    for first in range(0, len(names), TEXTS):
        texts = [{numbers[w]: k * weights[numbers[w]] for w, k in block[i].items()} for i in names[first:first + TEXTS]]
        tiles.append((np.array(names[first:first + TEXTS]), vocabulary_tiles(texts)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.zeros((len(own), top), np.int64), np.zeros((len(own), top), np.int64)) for own, _ in tiles]
        for batch in batches:
            for at in range(0, len(batch), DOCUMENTS):
                part = batch[at:at + DOCUMENTS]
                ids = part["doc_id"].to_numpy()
                columns = np.repeat(np.arange(len(part)), part["terms"].map(len) // 4)
                words, times = (np.frombuffer(b"".join(part[c]), "<i4").astype(np.int64) for c in ("terms", "times"))
                size = 100 - length_share + length_share * part["n"].to_numpy() * n_docs // max(n_words, 1)
                impact = 1000 * SCALE * times // (1000 * times + 8 * size[columns])
                for (_, parts), kept in zip(tiles, best):
                    keep_best(scores(parts, words, columns, impact, len(part)), ids, kept)
        for (own, _), (ids, values) in zip(tiles, best):
            row, k = np.nonzero(values)
            yield pd.DataFrame({"item": own[row], "doc_id": ids[row, k], "score": values[row, k]})

    return vectors.where("octet_length(terms) > 0").mapInPandas(run, "item long, doc_id long, score long")


def _vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Words of each document, and which of the numbered words it has how often, as packed 32-bit numbers."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = terms(text)
                known = np.fromiter(map(numbers.get, words, repeat(-1)), np.int32, len(words))
                known, times = np.unique(known[known >= 0], return_counts=True)
                rows.append((doc_id, len(words), known.astype("<i4").tobytes(), times.astype("<i4").tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "times"])

    return docs.mapInPandas(run, "doc_id long, n long, terms binary, times binary")


def _holding(vectors: DataFrame, n_terms: int) -> DataFrame:
    """How many documents hold each word."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(n_terms, np.int64)
        for batch in batches:
            counts += np.bincount(np.frombuffer(b"".join(batch["terms"]), "<i4"), minlength=n_terms)
        some = np.flatnonzero(counts)
        yield pd.DataFrame({"term": some, "n": counts[some]})

    return vectors.select("terms").mapInPandas(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def vocabulary_tiles(texts: list[dict[int, int]], columns: int = COLUMNS) -> list[Tile]:
    """Cut the weights of some search texts into tiles: words, the first column of each, and weights by text and column.

    No text's weights in a tile sum to more than keeps its scores below
    ``EXACT``. A word of a greater weight has several columns, in several tiles.
    """
    most = (EXACT - 1) // SCALE
    tiles, left = [], [dict(t) for t in texts]
    while words := sorted(set().union(*left)):
        room, taken = [most] * len(texts), words[:columns]
        table = np.zeros((len(texts), len(taken)))
        for row, own in enumerate(left):
            for column, word in enumerate(taken):
                if word in own:
                    part = min(own[word], room[row])
                    room[row] -= part
                    table[row, column] = part
                    own[word] -= part
                    if not own[word]:
                        del own[word]
        tiles.append((np.array(taken), np.arange(len(taken)), table))
    return tiles


def scores(tiles: list[Tile], words: np.ndarray, documents: np.ndarray, impact: np.ndarray, n: int) -> np.ndarray:
    """Score of each text in each of ``n`` documents, whose words and impacts are listed with their document."""
    total = np.zeros((len(tiles[0][2]) if tiles else 0, n), np.int64)
    for own, columns, weights in tiles:
        at = np.minimum(np.searchsorted(own, words), len(own) - 1)
        some = own[at] == words
        dense = np.zeros((len(own), n))
        dense[columns[at[some]], documents[some]] = impact[some]
        total += (weights @ dense).astype(np.int64)
    return total


def keep_best(values: np.ndarray, ids: np.ndarray, best: tuple[np.ndarray, np.ndarray]) -> None:
    """Put the documents of a tile among the ``best`` so far, ids and scores by text; of equal ones the smaller ids stay."""
    best_ids, best_values = best
    near = values >= np.maximum(best_values[:, -1:], 1)
    for row in np.flatnonzero(near.any(axis=1)):
        own = np.concatenate((best_ids[row][best_values[row] > 0], ids[near[row]]))
        score = np.concatenate((best_values[row][best_values[row] > 0], values[row][near[row]]))
        order = np.lexsort((own, -score))[:best_ids.shape[1]]
        best_ids[row, :len(order)], best_values[row, :len(order)] = own[order], score[order]
