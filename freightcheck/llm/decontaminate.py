"""Find benchmark passages in documents, with DataFrame operations only.

A passage occurs where all words of a window of a benchmark item stand in a
document in the same order. So it is enough to look for the rarest word of each
window: its occurrences are joined to the windows, those too close to an end of
the document are left out, and the words around the others are compared.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightcheck.llm.storage import stored

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Up to so many distinct words, about 100 MB, are sent to all executors, which drop other words as they
#: read a document; with more, every word takes part in the shuffled joins that follow. Results are the same.
MOST_WORDS = 1_000_000


def words(text: str) -> Column:
    """Words of a text column: runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), "")


def contaminated(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """Count the words of each document that lie in a passage of a benchmark item.

    Reads ``doc_id, text`` of ``docs`` and ``item_id, text`` of ``items``. A
    passage is a window of ``width`` consecutive words of an item, or the whole
    item if it has fewer. Returns one row per document row: ``doc_id, n_words,
    n_hit`` (words inside any passage) and ``item_ids``, the items with a
    passage in it, sorted as strings. Null and empty texts have no words; items
    without an id count for ``n_hit`` only. With no items, nothing is hit.
    """
    windows = _windows(items, width)
    texts = docs.select("doc_id", words("text").alias("words"))
    tokens = stored(_rarest(texts, windows), "benchmark-windows")
    # A number for each row keeps repeated rows apart.
    every = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").alias("n_words"), "words")
    found = _only(every.select("*", F.posexplode("words").alias("at", "word")), tokens.select("token"))
    # The words from width - 1 before to width - 1 after an occurrence hold every window around it.
    first = F.greatest(F.col("at") - (width - 1), F.lit(0))
    found = found.select("row", "doc_id", "n_words", "word", "at", first.alias("from"),
                         F.slice("words", first + 1, F.col("at") - first + width).alias("near"))
    here = "at - place - from"
    hits = (found.join(tokens, F.col("word") == F.col("token"))
            .where(f"at >= place AND at - place + size(window) <= n_words AND {here} >= 0")
            .where(f"slice(near, int({here}) + 1, size(window)) = window")
            .select("row", "doc_id", "n_words", F.expr("at - place").alias("first"),
                    F.expr("at - place + size(window) - 1").alias("last"), "items"))
    return _per_document(every.drop("words"), hits)


def _per_document(every: DataFrame, hits: DataFrame) -> DataFrame:
    none = every.select("*", F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"),
                        F.lit(None).cast("array<string>").alias("items"))
    spans = F.collect_set(F.when(F.col("first").isNotNull(), F.struct("first", "last")))
    grouped = none.unionByName(hits).groupBy("row", "doc_id", "n_words").agg(
        spans.alias("spans"), F.collect_set("items").alias("items"))
    return grouped.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"),
        F.expr("size(array_distinct(flatten(transform(spans, s -> sequence(s.first, s.last)))))").cast("long")
        .alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("item_ids"))


def _windows(items: DataFrame, width: int) -> DataFrame:
    """Distinct windows and the items that have them."""
    listed = items.select(F.col("item_id").cast("string").alias("item_id"), words("text").alias("words"))
    cut = F.expr(f"""if(size(words) > {width}, transform(sequence(1, size(words) - {width - 1}),
                     i -> slice(words, i, {width})), array(words))""")
    return (listed.where("size(words) > 0").select("item_id", F.explode(cut).alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("items")))


def _only(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows whose ``word`` is in the one-column table ``wanted``; all rows if that is too large to send around."""
    distinct = wanted.toDF("wanted").distinct()
    if distinct.count() > MOST_WORDS:
        return rows
    return rows.join(F.broadcast(distinct), F.col("word") == F.col("wanted"), "left_semi")


def _rarest(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Adds the rarest word of each window in the documents, ``token``, and its ``place`` in the window."""
    windows = stored(windows, "benchmark-windows")
    listed = windows.select("window", "items", F.posexplode("window").alias("place", "token"))
    counts = (_only(texts.select(F.explode("words").alias("word")), listed.select("token"))
              .groupBy("word").agg(F.count("*").alias("n")))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "token"))
    return (listed.join(counts, F.col("token") == F.col("word"), "left").groupBy("window")
            .agg(rarest.alias("r"), F.first("items").alias("items"))
            .select("window", "items", "r.place", "r.token"))
