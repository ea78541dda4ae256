"""Quality classifier on learned subword embeddings.

Every word and every run of three to five bytes within a word (its edges included) hashes
to a row of an embedding table; a word that repeats the one before it has a row of its own.  A text is the average of its rows, and a softmax
layer on top gives the probability of each label.  Both are trained with numpy by
stochastic gradient descent on a bounded sample of labelled texts.

The output is linear in the average, so a trained model boils down to one number per
hash bucket.  That table, 1 MB whatever the corpus, goes to the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.labelled import Sample, held_out, sample
from curbside.llm.words import KEEP, Words, eight_bytes, encode, slices
from curbside.sources.tables import read_table

BUCKET_BITS = 18
DIMENSIONS = 8
EPOCHS = 4
LEARNING_RATE = 0.2
#: Texts of either label to fit on, at most.
TRAINING_TEXTS = 500
#: From this probability of label 1 on, a text counts as good.
GOOD = 0.3

_SPREAD = np.random.default_rng(7).integers(1, 1 << 63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = np.uint64(64 - BUCKET_BITS)
_REPEATED = 0


def features(encoded: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bucket, text number) of each feature of a slice of texts."""
    words = Words([b" " + text + b" " for text in encoded])
    data, inside = eight_bytes(words.data), words.inside
    text = np.repeat(np.arange(len(encoded), dtype=np.int32), np.diff(words.bounds))
    whole = inside[1:]  # no space between the first and the last byte of the run
    for size in (3, 4, 5):
        if size > 3:
            whole = whole[:-1] & inside[size - 2:]
        at = np.flatnonzero(whole[:len(inside) - size + 1])
        yield ((data[at] & KEEP[size]) * _SPREAD[size] >> _SHIFT).astype(np.int32), text[at]
    bucket = (words.hashes >> _SHIFT).astype(np.int32)
    of = words.text_of()
    again = (words.hashes[1:] == words.hashes[:-1]) & (of[1:] == of[:-1])
    bucket[1:][again] = _REPEATED
    yield bucket, of


def average(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and the share of its features in each.

    Words weigh as much as the runs of bytes, of which there are many more.
    """
    total = np.zeros(1 << BUCKET_BITS, np.float32)
    for bucket, _ in features([encode(text)]):
        if len(bucket):
            total += np.bincount(bucket, minlength=len(total)) / np.float32(4 * len(bucket))
    found = np.flatnonzero(total)
    return found.astype(np.int32), total[found]


def train(data: Sample, seed: int = 1) -> tuple[np.ndarray, float]:
    """(log odds of label 1 per bucket, added log odds) of the fitted model.

    With fewer than two labels to learn from, every text gets the labels' base rate.
    """
    size = 1 << BUCKET_BITS
    if len(set(data.labels)) < 2:
        return np.zeros(size, np.float32), float(np.log(data.base_rate / (1 - data.base_rate)))
    rng = np.random.default_rng(seed)
    rows = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (size, DIMENSIONS)).astype(np.float32)
    seen = np.full(size, 1e-8, np.float32)
    out, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    texts = [average(text) for text in data.texts]
    for epoch in range(EPOCHS):
        rate = LEARNING_RATE * (1 - epoch / EPOCHS)
        for i in rng.permutation(len(texts)):
            found, share = texts[i]
            hidden = share @ rows[found]
            scores = out @ hidden + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[data.labels[i]] -= 1
            back = error @ out
            out -= rate * np.outer(error, hidden)
            bias -= rate * error
            # Steps scaled by each row's past gradients, since shares differ by orders of size.
            seen[found] += share ** 2 * float(back @ back)
            rows[found] -= np.outer(rate * share / np.sqrt(seen[found]), back)
    return rows @ (out[1] - out[0]), float(bias[1] - bias[0] + data.shift)


def scorer(spark: SparkSession, model: tuple[np.ndarray, float]):
    """A column function: text to the probability of label 1."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        table, added = shared.value
        odds = np.full(len(texts), added)
        for first, encoded in slices(texts):
            for bucket, text in features(encoded):
                total = np.bincount(text, table[bucket], len(encoded))
                odds[first:first + len(encoded)] += total / np.maximum(
                    4 * np.bincount(text, minlength=len(encoded)), 1)
        return pa.array(1 / (1 + np.exp(-odds)))

    return score


def quality_scorer(docs: DataFrame, labels: DataFrame, trained_on: Column):
    """Fit on the labelled ``trained_on`` rows and return the column function."""
    return scorer(docs.sparkSession, train(sample(docs, labels, "quality", trained_on, TRAINING_TEXTS)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document.

    One fifth of the ids is held out from training.  Null and empty texts score by the
    labels' base rate alone; repeated rows are scored alike, each on its own.
    """
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    score = quality_scorer(docs, labels, ~held_out(labels["doc_id"], 5, 0))
    return (docs.select("doc_id", held_out(docs["doc_id"], 5, 0).alias("held_out"),
                        score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))
