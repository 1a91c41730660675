"""A quality classifier: logistic regression on hashed word n-grams.

The weights are learnt with follow-the-regularised-leader updates, one text at
a time, and a text's score is the sparse dot product of its n-gram shares with
the weights.
"""

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readership.llm.shared import WordNumbers, runs_of

#: Labelled texts that a model is fitted on at most, and passes over them.
SAMPLE, PASSES = 4_000, 3
#: Weights in a model, as a power of two.
WEIGHT_BITS = 18
#: Learning rate, its damping, and the two regularisation strengths.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 0.01, 0.01

_TOKEN = re.compile(r"[^\W\d_]+|\d+|(?:[^\w\s]|_)+")


class TokenNumbers(WordNumbers):
    """Numbers for words; all words in capitals are alike, and so are all numbers."""

    def __missing__(self, word: str) -> int:
        like = "\0capitals" if len(word) > 1 and word.isupper() else "\0digits" if word.isdigit() else word.lower()
        number = super().__missing__(like.encode())
        self[word] = number
        return number


def features(text: str | None, numbers: TokenNumbers) -> tuple[np.ndarray, np.ndarray]:
    """The weights that a text's one- and two-word runs fall on, and their shares, of length 1.

    A word that repeats one of the two before it makes the same pair whatever the word.
    """
    words = numbers.of(_TOKEN.findall(text or ""))
    pairs = runs_of(words, 2)
    pairs[words[1:] == words[:-1]] = 1
    pairs[1:][words[2:] == words[:-2]] = 1
    runs = np.concatenate([words, pairs, np.zeros(1, np.uint64)])
    places, count = np.unique((runs >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64), return_counts=True)
    shares = np.sqrt(count)
    return places, shares / np.linalg.norm(shares)


def chance(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def learn(texts: list[str | None], labels: np.ndarray) -> np.ndarray:
    """Weights after ``PASSES`` passes over the texts in the order given."""
    gradient, squares = np.zeros(1 << WEIGHT_BITS), np.zeros(1 << WEIGHT_BITS)

    def weights(total: np.ndarray, square: np.ndarray) -> np.ndarray:
        shrunk = np.sign(total) * np.maximum(np.abs(total) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(square)) / ALPHA + L2)

    numbers = TokenNumbers()
    rows = [features(text, numbers) for text in texts]
    for _ in range(PASSES):
        for (places, shares), label in zip(rows, labels, strict=True):
            current = weights(gradient[places], squares[places])
            slope = (chance(current @ shares) - label) * shares
            more = squares[places] + slope**2
            gradient[places] += slope - (np.sqrt(more) - np.sqrt(squares[places])) / ALPHA * current
            squares[places] = more
    return weights(gradient, squares).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """A model that tells label 1 from label 0, from at most ``sample`` labelled texts.

    ``docs`` has doc_id and text, ``labels`` has doc_id and label.  The sample
    is the rows with the smallest hash of their doc_id, so it is the same in
    every run and doesn't depend on the order of rows.  Null labels don't
    count.  Without any labelled text all weights are 0 and every score is 0.5.
    """
    chosen = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", F.col("label").cast("double"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        if len(rows):
            weights = learn(rows["text"].to_pylist(), rows["label"].to_numpy())
            yield pa.RecordBatch.from_pydict({"weights": pa.array([weights.tobytes()], pa.binary())})

    ordered = texts.select("text", "label", F.xxhash64("doc_id").alias("place"), "doc_id").repartition(1)
    ordered = ordered.sortWithinPartitions("place", "doc_id", "label", "text")
    model = ordered.select("text", "label").mapInArrow(train, "weights binary").collect()
    return np.frombuffer(model[0]["weights"], np.float32) if model else np.zeros(1 << WEIGHT_BITS, np.float32)


def score(text: Column, model: np.ndarray) -> Column:
    """How likely label 1 is for a text, from 0 to 1.  A null text counts as empty."""

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        numbers = TokenNumbers()
        for texts in batches:
            found = (features(text, numbers) for text in texts)
            yield pd.Series([float(chance(model[places] @ shares)) for places, shares in found], dtype="float64")

    return of(text)
