"""Languages of documents that may mix several.

Each language has a model of its letter trigrams. For a document,
expectation-maximisation finds the shares of the languages under which its
trigrams are likeliest. Languages are then left out as long as the likelihood
loses less than a penalty for each, so a share has to be earned.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BITS = 16
PRIOR = 0.05
ROUNDS = 15


@functools.cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def trigrams(text: str) -> np.ndarray:
    """Hashed trigrams of a text: letters in lower case, with one space for all that stands between words."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    codes = np.where(_letters()[codes], codes, 0).astype("<u4")
    codes = codes[(codes > 0) | np.append(True, codes[:-1] > 0)]
    mixed = codes[:-2] * np.uint32(2654435761) ^ codes[1:-1] * np.uint32(2246822519) ^ codes[2:] * np.uint32(3266489917)
    return (mixed * np.uint32(668265263)) >> np.uint32(32 - BITS)


def train(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Trigram probabilities of each language, from all rows of ``labelled`` with a ``text`` and a ``lang``.

    Tasks add up their own counts, and the driver gets one table of ``2**16``
    numbers for each language.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                own = counts.setdefault(lang, np.zeros(1 << BITS, np.int64))
                own += np.bincount(trigrams(text), minlength=1 << BITS)
        for lang, own in counts.items():
            some = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "gram": some, "n": own[some]})

    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    found = rows.mapInPandas(run, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    models = {}
    for lang, own in found.toPandas().groupby("lang"):
        counts = np.full(1 << BITS, PRIOR)
        counts[own["gram"]] += own["n"]
        models[str(lang)] = counts / counts.sum()
    return models


def mixture(counts: np.ndarray, odds: np.ndarray, penalty: float) -> np.ndarray:
    """Share of each language; ``odds[i, l]`` is the probability of the i-th trigram in language ``l``."""
    n = counts.sum()
    logs = counts @ np.log(odds)
    best = int(logs.argmax())
    cost = penalty * np.log(n + 1)
    chosen, shares, found = [best], np.eye(odds.shape[1])[best], logs[best] - cost
    some = np.arange(odds.shape[1])
    while len(some) > 1:
        own = odds[:, some]
        weights = np.full(len(some), 1 / len(some))
        for _ in range(ROUNDS):
            each = own * weights
            total = each.sum(axis=1)
            weights = (counts / total) @ each / n
        likely = counts @ np.log(own @ weights)
        if likely - cost * len(some) > found:
            found = likely - cost * len(some)
            shares = np.zeros(odds.shape[1])
            shares[some] = weights
        elif likely - cost * 2 <= found:
            break  # no smaller set can be likelier than this one
        some = np.delete(some, weights.argmin())
    return shares


def identify(docs: DataFrame, models: dict[str, np.ndarray], penalty: float = 5.0) -> DataFrame:
    """The languages of every text, from the whole text.

    Adds to ``docs`` the columns ``lang_pred``, the language with the largest
    share, ``score``, its share from 0 to 1, and ``languages``, a map of the
    shares of all languages found. Columns of ``docs`` with these names are
    replaced. A text that is null or has no letter is ``und`` with score 0, and
    so is every text if there are no models. ``penalty`` times the logarithm of
    the text's length is what each language has to add to the log-likelihood.
    """
    names = sorted(models)
    table = np.stack([models[k] for k in names], axis=1) if names else np.empty((0, 0))

    @F.pandas_udf("lang_pred string, score double, languages map<string, double>")
    def run(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            if not names or text is None or not any(map(str.isalpha, text)):
                rows.append((UNKNOWN, 0.0, {}))
                continue
            counts = np.bincount(trigrams(text), minlength=1 << BITS)
            some = np.flatnonzero(counts)
            shares = mixture(counts[some].astype(float), table[some], penalty)
            best = int(shares.argmax())
            rows.append((names[best], min(1.0, float(shares[best])), {names[k]: float(shares[k])
                                                                      for k in np.flatnonzero(shares)}))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "languages"])

    found = docs.withColumn("languages", run("text"))
    return found.withColumns({"lang_pred": F.col("languages.lang_pred"), "score": F.col("languages.score"),
                              "languages": F.col("languages.languages")})
