"""Score texts for toxicity with a support vector machine on a subsequence string kernel.

Two sentences are alike if they share many sequences of five characters; one
other character may stand in between, at a lower weight, so an insult with an
inserted letter stays close to the plain one. Symbols inside words are left out
first. Landmark sentences approximate the kernel (Nyström). As the kernel is an
inner product of sequence counts, the trained machine folds into one weight for
each sequence, and a text of any length is scored in one pass.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 16
#: Places of the later characters of a sequence after the first, and its weight.
PATTERNS = [((1, 2, 3, 4), 1.0), ((2, 3, 4, 5), 0.6), ((1, 3, 4, 5), 0.6), ((1, 2, 4, 5), 0.6), ((1, 2, 3, 5), 0.6)]
FACTORS = np.array([2246822519, 3266489917, 374761393, 2654435769], np.uint32)
ENDS = np.array([ord(c) for c in ".!?\n"], np.uint32)
#: A longer sentence is scored in windows of this length, so that a single insult isn't lost in it.
LONGEST = 60
#: Characters from one window to the next; what is no longer than the rest of a window lies whole in one.
STRIDE = 15
#: Values of the hash by which documents are sampled.
PLACES = 1 << 40


@dataclass(frozen=True)
class Model:
    """Weight of every hashed sequence, and slope and offset of the probability."""

    weights: np.ndarray
    slope: float
    offset: float


@functools.cache
def _kept() -> np.ndarray:
    return np.array([chr(c).isalnum() or chr(c).isspace() or chr(c) in ".!?" for c in range(0x110000)])


def characters(text: str) -> np.ndarray:
    """Lower-case letters, digits, white space and sentence ends of a text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    return codes[_kept()[codes]]


def sequences(codes: np.ndarray) -> list[np.ndarray]:
    """Hashed sequences that start at each character, one array for each pattern."""
    n, padded, found = len(codes), np.append(codes, np.zeros(5, "<u4")), []
    for places, _ in PATTERNS:
        mixed = codes * np.uint32(2654435761)
        for at, factor in zip(places, FACTORS):
            mixed = (mixed ^ padded[at:at + n] * factor) * np.uint32(668265263)
        found.append(mixed >> np.uint32(32 - BITS))
    return found


def windows(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character of each window and the one after it: whole sentences, and overlapping parts of long ones."""
    starts = np.append(0, np.flatnonzero(np.isin(codes[:-1], ENDS)) + 1)
    stops = np.append(starts[1:], len(codes))
    parts = 1 + -(-np.maximum(stops - starts - LONGEST, 0) // STRIDE)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts, stops = np.repeat(starts, parts), np.repeat(stops, parts)
    ends = np.minimum(starts + nth * STRIDE + LONGEST, stops)
    return np.maximum(ends - LONGEST, starts), ends


def window_scores(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    each = np.zeros(len(codes), np.float32)
    for found, (_, weight) in zip(sequences(codes), PATTERNS):
        each += np.float32(weight) * weights[found]
    sums = np.append(0, np.cumsum(each, dtype=np.float64))
    first, end = windows(codes)
    return (sums[end] - sums[first]) / np.sqrt(end - first)


def top_score(text: str | None, weights: np.ndarray) -> float:
    codes = characters(text or "")
    return window_scores(codes, weights).max() if len(codes) else -math.inf


def train(docs: DataFrame, labels: DataFrame, sample: int = 1000, landmarks: int = 320, seed: int = 7) -> Model:
    """Fit the machine on the sentences of at most ``sample`` texts of each label.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``doc_id`` and ``toxic`` (1 or
    0) of ``labels``. The sample takes the documents whose ids have the smallest
    hashes, so it doesn't depend on the order of rows; repeated ids count once.
    Labels are those of whole texts. So the sentence of a toxic text whose
    sequences set toxic texts apart the most is taken for toxic, and any
    sentence of the other texts for harmless. Without texts of both labels
    every text gets score 0.
    """
    texts = _sampled(docs, labels, sample).toPandas()
    picked = [texts[texts["toxic"] == k] for k in (0, 1)]
    clean, toxic = ([c for c in map(characters, own["text"]) if len(c)] for own in picked)
    if not clean or not toxic:
        return Model(np.zeros(1 << BITS, np.float32), 0.0, -math.inf)
    rng = np.random.default_rng(seed)
    apart = _contrast(toxic, clean)
    positive = []
    for codes in toxic:
        best = int(window_scores(codes, apart).argmax())
        first, end = windows(codes)
        positive.append(codes[first[best]:end[best]])
    negative = []
    for codes in clean:
        first, end = windows(codes)
        negative += [codes[first[i]:end[i]] for i in rng.permutation(len(first))[:6]]
    weights = _machine(positive, negative, landmarks, rng).astype(np.float32)
    tops = np.array([window_scores(codes, weights).max() for codes in (*clean, *toxic)])
    return Model(weights, *_probability(tops, np.repeat([0.0, 1.0], [len(clean), len(toxic)])))


def _sampled(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """``text`` and ``toxic`` of at most ``sample`` documents of each label; only these texts are moved."""
    known = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    filled = docs.where("length(text) > 0 AND doc_id IS NOT NULL")
    keys = (filled.select("doc_id").distinct().join(known, "doc_id")
            .withColumn("place", F.expr(f"pmod(xxhash64(doc_id), {PLACES}L)")))
    sizes = {row["toxic"]: row["n"] for row in keys.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    # The bound lets through a few more than needed, so few keys are sorted however many there are.
    parts = [keys.where((F.col("toxic") == k) & (F.col("place") <= PLACES * min(1.0, 1.3 * sample / n)))
             .orderBy("place", "doc_id").limit(sample) for k, n in sizes.items()]
    if not parts:
        return docs.select("text", F.lit(0).alias("toxic")).limit(0)
    chosen = functools.reduce(DataFrame.unionByName, parts).select("doc_id", "toxic")
    return (filled.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id").agg(F.max("text").alias("text"), F.max("toxic").alias("toxic")).orderBy("doc_id"))


def _contrast(toxic: list[np.ndarray], clean: list[np.ndarray]) -> np.ndarray:
    """How much likelier each sequence is in a toxic text, as a logarithm, 0 if it isn't or is rare."""
    counts = []
    for texts in (toxic, clean):
        own = np.zeros(1 << BITS)
        for codes in texts:
            own[np.unique(np.concatenate(sequences(codes)))] += 1
        counts.append(own)
    ratio = np.log((counts[0] + 0.5) / (len(toxic) + 1)) - np.log((counts[1] + 0.5) / (len(clean) + 1))
    return (np.maximum(ratio, 0) * (counts[0] >= 3)).astype(np.float32)


def _machine(positive: list[np.ndarray], negative: list[np.ndarray], landmarks: int,
             rng: np.random.Generator) -> np.ndarray:
    """Weights of the sequences, from a linear machine on the kernel values to landmark sentences."""
    marks = [own[i] for own in (positive, negative) for i in rng.permutation(len(own))[:landmarks // 2]]
    table = np.stack([_counts(s) for s in marks], axis=1)
    values, vectors = np.linalg.eigh((table.T @ table).astype(float))
    some = values > 1e-6 * values[-1]
    project = vectors[:, some] / np.sqrt(values[some])
    rows = np.stack([_kernel(s, table) for s in (*positive, *negative)]) @ project
    rows = np.column_stack((rows, np.ones(len(rows))))
    sizes = [len(positive), len(negative)]
    found = _squared_hinge(rows, np.repeat([1.0, -1.0], sizes), np.repeat(sum(sizes) / 2 / np.array(sizes), sizes))
    return table @ (project @ found[:-1])


def _counts(sentence: np.ndarray) -> np.ndarray:
    own = np.zeros(1 << BITS, np.float32)
    for found, (_, weight) in zip(sequences(sentence), PATTERNS):
        np.add.at(own, found, np.float32(weight))
    return own / np.float32(math.sqrt(len(sentence)))


def _kernel(sentence: np.ndarray, table: np.ndarray) -> np.ndarray:
    total = sum(np.float32(weight) * table[found].sum(axis=0) for found, (_, weight)
                in zip(sequences(sentence), PATTERNS))
    return total / math.sqrt(len(sentence))


def _squared_hinge(rows: np.ndarray, signs: np.ndarray, costs: np.ndarray, keep: float = 1.0) -> np.ndarray:
    """Newton steps on the primal of a support vector machine with squared hinge loss."""
    found = np.zeros(rows.shape[1])
    for _ in range(30):
        wrong = signs * (rows @ found) < 1
        own = rows[wrong] * costs[wrong, None]
        new = np.linalg.solve(own.T @ rows[wrong] + keep * np.eye(len(found)), own.T @ signs[wrong])
        if np.allclose(new, found, atol=1e-6):
            break
        found = new
    return found


def _probability(tops: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from a text's highest sentence score to its label."""
    scale = tops.std() or 1.0
    rows, found = np.column_stack((tops / scale, np.ones(len(tops)))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ found, -30, 30)))
        steep = rows * (p * (1 - p))[:, None]
        found += np.linalg.solve(steep.T @ rows + 0.01 * np.eye(2), rows.T @ (labels - p) - 0.01 * found)
    return float(found[0] / scale), float(found[1])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Adds ``score`` to ``docs``: the probability, from 0 to 1, that a text is toxic.

    It follows from the highest-scoring sentence of the whole text. A column
    named ``score`` is replaced. Null and empty texts, and those without a
    letter, digit or sentence end, score 0.
    """
    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        tops = np.array([top_score(t, model.weights) for t in texts], float)
        some = np.isfinite(tops) & np.isfinite(model.offset)
        line = np.where(some, tops, 0) * model.slope + (model.offset if some.any() else 0)
        return pd.Series(np.where(some, 1 / (1 + np.exp(-np.clip(line, -30, 30))), 0.0))

    return docs.withColumn("score", run("text"))
