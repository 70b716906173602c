"""Judge document quality with supervised subword embeddings.

A document is the average of learned vectors of its features: words, pairs of neighbouring words and
the character sequences of 3 to 5 bytes inside words, word edges included, all hashed into a fixed
number of buckets. A softmax layer turns the average into the probability of label 1. Vectors and layer
are trained together by stochastic gradient descent in numpy, on a bounded sample of labelled
documents. Both are linear, so a trained model boils down to one number per bucket, and scoring a
text is a mean over its features: the whole text counts, whatever its length.

Defined results: NULL, empty and blank texts have no features and get the score of the label shares
alone; labels that are NULL or belong to no document are ignored; without labels every score is 0.5;
repeated rows get equal scores; an empty table gives no scores. Input columns named like an added
one are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 17
DIMENSIONS = 8
TRAINING_DOCUMENTS = 3000
EPOCHS = 4
LEAST_STEPS = 8_000
LEARNING_RATE = 0.3
BLOCK_BYTES = 1 << 20

# Odd multipliers, one per kind of feature: words, pairs, and sequences of 3, 4 and 5 bytes.
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)
_POWERS = np.cumprod(np.full(BLOCK_BYTES + 2, _MULTIPLIERS[0]))
_INVERSES = np.cumprod(np.full(BLOCK_BYTES + 2, np.uint64(pow(int(_MULTIPLIERS[0]), -1, 1 << 64))))


def _bucket(hashes: np.ndarray, kind: int) -> np.ndarray:
    return (((hashes + np.uint64(1)) * _MULTIPLIERS[kind]) >> np.uint64(47)).astype(np.int32)


def _block_features(raw: bytes) -> np.ndarray:
    b = np.frombuffer(b" " + raw + b" ", np.uint8)
    space = (b == 32) | ((b >= 9) & (b <= 13))
    b = np.where(space, np.uint64(32), b)
    found = []
    grams = b[:-1] | (b[1:] << np.uint64(8))
    inside = np.ones(len(grams), bool)
    for size in (3, 4, 5):
        # Only the outer bytes may be white space: they mark where a word begins or ends.
        grams = grams[:-1] | (b[size - 1 :] << np.uint64(8 * (size - 1)))
        inside = inside[:-1] & ~space[size - 2 : -1]
        found.append(_bucket(grams[inside], size - 1))
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    sums = np.cumsum(b * _POWERS[: len(b)])
    words = (sums[ends - 1] - sums[starts - 1]) * _INVERSES[starts]
    words ^= words >> np.uint64(29)
    found.append(_bucket(words, 0))
    # The difference of neighbours is a pair's hash; a word said twice gives the same pair, whatever the word.
    found.append(_bucket(words[1:] - words[:-1], 1))
    return np.concatenate(found)


def text_features(text: str | None) -> np.ndarray:
    """Bucket of every feature; texts are read in blocks that end between words."""
    raw = text.encode("utf-8", "replace") if text else b""
    found, at = [np.zeros(0, np.int32)], 0
    while at < len(raw):
        end = at + BLOCK_BYTES
        if end < len(raw):
            cut = max(raw.rfind(b" ", at, end), raw.rfind(b"\n", at, end))
            end = cut + 1 if cut > at else end
        found.append(_block_features(raw[at:end]))
        at = end
    return np.concatenate(found)


def _feature_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, label in zip(batch["text"], batch["label"], strict=True):
            buckets, counts = np.unique(text_features(text), return_counts=True)
            rows.append((buckets.astype(np.int32).tobytes(), counts.astype(np.int32).tobytes(), int(label)))
        yield pd.DataFrame(rows, columns=["buckets", "counts", "label"])


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 5) -> tuple[np.ndarray, float]:
    """``(weight per bucket, bias)`` of label 1 against label 0."""
    labels = np.array([label for *_, label in rows], float)
    if len(rows) == 0:
        return np.zeros(BUCKETS, np.float32), 0.0
    share = (labels.sum() + 0.5) / (len(rows) + 1)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.log([1 - share, share]).astype(np.float32)
    # Few documents are seen more often.
    epochs = max(EPOCHS, -(-LEAST_STEPS // len(rows)))
    steps, done = epochs * len(rows), 0
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            buckets, counts, label = rows[i]
            done += 1
            if not len(buckets):
                continue
            weights = (counts / counts.sum()).astype(np.float32)
            hidden = weights @ vectors[buckets]
            odds = np.exp((z := hidden @ layer + bias) - z.max())
            error = odds / odds.sum()
            error[label] -= 1
            rate = np.float32(LEARNING_RATE * (1 - done / (steps + 1)))
            # Gradients of an average reach each vector by its share; scaled up so that rare features learn too.
            vectors[buckets] -= np.outer(np.minimum(np.float32(1), weights * np.float32(len(buckets))), rate * (layer @ error))
            layer -= rate * np.outer(hidden, error)
    return (vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def _fit_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = sorted(row for batch in batches for row in batch.itertuples(index=False, name=None))
    weights, bias = fit([(np.frombuffer(b, np.int32), np.frombuffer(c, np.int32), label) for b, c, label in rows])
    yield pd.DataFrame({"weights": [weights.tobytes()], "bias": [bias]})


def train(documents: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> tuple[np.ndarray, float]:
    """Fit on up to ``training_documents`` labelled texts, chosen by a hash of their IDs.

    documents: ``(doc_id, text)``; labels: ``(doc_id, label)`` with labels 0 and 1.
    """
    chosen = labels.where("label IN (0, 1)").orderBy(F.xxhash64("doc_id"), "label").limit(training_documents)
    # At most training_documents short rows, so every task can hold them.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    features = texts.mapInPandas(_feature_counts, "buckets binary, counts binary, label int")
    # One task fits them, and only the model comes back.
    fitted = features.repartition(1).mapInPandas(_fit_all, "weights binary, bias double").collect()
    return (np.frombuffer(fitted[0].weights, np.float32), fitted[0].bias) if fitted else fit([])


def score_quality(documents: DataFrame, model: tuple[np.ndarray, float], text: str = "text", score: str = "score") -> DataFrame:
    """The documents with the probability of label 1."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        weights, bias = shared.value
        margins = np.array([weights[f].mean(dtype=float) if len(f := text_features(t)) else 0.0 for t in texts])
        return pd.Series(1 / (1 + np.exp(-(margins + bias))))

    return documents.withColumn(score, scored(F.col(text)))
