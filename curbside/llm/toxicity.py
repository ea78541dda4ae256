"""Toxicity of texts whose insults may be disguised.

A disguised word is read as the output of a noisy channel: letters became look-alike
digits and signs ("1d10t"), were set apart ("i d i o t") or repeated ("idiooot").  Each
symbol of such a word has a few letters it may stand for, or none when it is filler.  A
Viterbi search finds the likeliest reading under a character trigram model counted over
all documents.  The restored text is then scored by the words and word beginnings that
labelled toxic texts have more often than others.

Words with one possible reading, nearly all of them, are their own restoration.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.labelled import Sample, held_out, sample
from curbside.llm.words import KEEP, Words, eight_bytes, encode, mix, slices
from curbside.sources.tables import read_table

#: Letters a symbol may stand for in a disguised word.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b",
    "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t",
}
#: Log probability that a symbol is filler, that a letter is doubled, and of any other step.
FILLER, DOUBLED = math.log(1e-4), math.log(0.02)
#: Codes of the character model: 0 is a word's edge, 1 to 26 the letters, 27 the rest.
CODES = 28
_CODE = np.full(256, 27, np.uint8)
_CODE[[9, 10, 11, 12, 13, 32]] = 0
for _letter in range(26):
    _CODE[97 + _letter] = _CODE[65 + _letter] = _letter + 1

_DISGUISED = re.compile(
    r"(?<![^\s(\"'])(?:"
    r"(?=(?:[0-9@$!|+][ .*_-])*[A-Za-z])(?:[A-Za-z0-9@$!|+][ .*_-]){3,}[A-Za-z0-9@$](?![A-Za-z0-9])"  # set apart
    r"|(?=[a-zA-Z]*[0-9@$!|+]+[a-zA-Z]|[a-zA-Z]+[0-9@$+])[A-Za-z0-9@$!|+]*[A-Za-z0-9@$]"  # look-alikes among letters
    r"|(?=[a-zA-Z]*([a-zA-Z])\1\1)[A-Za-z]+"  # repeated
    r"|(?:([A-Za-z])\2){3,}(?![A-Za-z])"  # doubled throughout
    r")")

_LETTER, _LOOKALIKE, _ENDING, _GAP = (np.isin(np.arange(256), list(chars)) for chars in (
    b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", "".join(LOOKALIKES).encode(), b"0123456789@$+", b" .*_-"))

FEATURE_BITS = 20
#: Labelled texts of either label to fit on, at most.
TRAINING_TEXTS = 1500
#: Words and word beginnings that get a weight, at most: those which set toxic texts apart most
#: clearly.  More would find rarer insults, and take chance differences of the sample for some.
FEATURES = 512
#: From this probability on, a text counts as toxic.
TOXIC = 0.3
_SHIFT = np.uint64(64 - FEATURE_BITS)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CODES ** 3, np.int64)
    for batch in batches:
        for _, encoded in slices(batch.column(0)):
            code = _CODE[np.frombuffer(b"  " + b"  ".join(encoded) + b" ", np.uint8)].astype(np.int32)
            total += np.bincount((code[:-2] * CODES + code[1:-1]) * CODES + code[2:], minlength=len(total))
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["gram", "n"])


def character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log probability of each character after two others, over all texts.

    The driver gets one count for each of at most 28 ** 3 trigrams.
    """
    counts = np.full(CODES ** 3, 0.1)
    for gram, n in (docs.select(docs[text_col]).mapInArrow(_count_trigrams, "gram long, n long")
                    .groupBy("gram").agg(F.sum("n")).collect()):
        counts[gram] += n
    counts = counts.reshape(CODES, CODES, CODES)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def decode(word: str, model: list) -> str:
    """The likeliest plain reading of a disguised word, in lower case.

    States are the last two letters read.  A repeated symbol may add nothing, at no
    cost from its third occurrence on; a separator always adds nothing.  A reading is held
    as its last letter and the reading before, so time grows with the length alone.
    """
    best: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    before, run = "", 0
    for symbol in word.lower():
        if symbol in " .*_-":
            continue
        run = run + 1 if symbol == before else 1
        before = symbol
        letters = LOOKALIKES.get(symbol, symbol)
        following: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        skip = 0.0 if run > 2 else DOUBLED if run == 2 else FILLER if symbol in LOOKALIKES else None
        for (a, b), (score, read) in best.items():
            steps = [] if skip is None else [((a, b), score + skip, read)]
            if run < 3:
                for letter in letters:
                    c = ord(letter) - 96 if "a" <= letter <= "z" else 27
                    steps.append(((b, c), score + model[a][b][c], (read, letter)))
            for state, value, text in steps:
                if state not in following or value > following[state][0]:
                    following[state] = (value, text)
        best = following
    (a, b), (_, read) = max(best.items(), key=lambda found: found[1][0] + model[found[0][0]][found[0][1]][0])
    letters = []
    while read:
        read, letter = read
        letters.append(letter)
    return "".join(reversed(letters))


def may_be_disguised(encoded: list[bytes]) -> np.ndarray:
    """Whether each text has anything that the pattern of disguised words could match."""
    data = np.frombuffer(b"".join(encoded) + b"\n" * 5, np.uint8)
    letter, gap = _LETTER[data], _GAP[data]
    symbol = letter | _LOOKALIKE[data]
    twice = letter[:-1] & (data[:-1] | 32 == data[1:] | 32)
    found = _LOOKALIKE[data[:-5]] & letter[1:-4] | letter[:-5] & _ENDING[data[1:-4]]
    found |= twice[:-4] & twice[1:-3] | twice[:-4] & twice[2:-2] & twice[4:]
    found |= symbol[:-5] & gap[1:-4] & symbol[2:-3] & gap[3:-2] & symbol[4:-1]
    return np.diff(np.concatenate([[0], np.cumsum(found)])[
        np.cumsum([0, *map(len, encoded)])]) > 0


class Restorer:
    """Restores texts, remembering the readings of recent words."""

    def __init__(self, model: np.ndarray, remembered: int = 200_000):
        self.model, self.remembered, self.known = model.tolist(), remembered, {}

    def _read(self, match: re.Match) -> str:
        word = match.group()
        if len(word) > 100:
            return decode(word, self.model)
        if word not in self.known:
            if len(self.known) >= self.remembered:
                self.known.clear()
            self.known[word] = decode(word, self.model)
        return self.known[word]

    def __call__(self, encoded: list[bytes]) -> list[bytes]:
        """The slice of texts with disguised words replaced by their readings."""
        return [encode(_DISGUISED.sub(self._read, text.decode())) if odd else text
                for text, odd in zip(encoded, may_be_disguised(encoded))]


_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def features(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hashed feature, text number) of each word and word beginning of 3 to 7 bytes."""
    words = Words([text.translate(_LETTERS) for text in encoded])
    of, lengths = words.text_of().astype(np.int32), words.ends - words.starts
    data = eight_bytes(words.data)[words.starts]
    found, texts = [words.hashes >> _SHIFT], [of]
    for size in range(3, 8):
        long = lengths > size
        found.append(mix((data[long] & KEEP[size]) + np.uint64(size)) >> _SHIFT)
        texts.append(of[long])
    return np.concatenate(found).astype(np.int32), np.concatenate(texts)


def present(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text number, feature) pairs of a slice."""
    found, text = features(encoded)
    pairs = np.unique((text.astype(np.int64) << FEATURE_BITS) + found)
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def train(data: Sample, restore: Restorer) -> tuple[np.ndarray, float]:
    """(weight per feature, added log odds) of a logistic model of features present.

    Only features that toxic texts have far more often than chance get a weight.
    """
    size = 1 << FEATURE_BITS
    labels = np.array(data.labels, np.float64)
    if len(set(data.labels)) < 2:
        return np.zeros(size, np.float32), float(np.log(data.base_rate / (1 - data.base_rate)))
    texts, found = [], []
    for first, encoded in slices(data.texts):
        text, feature = present(restore(encoded))
        texts.append(text + first)
        found.append(feature)
    text, feature = np.concatenate(texts), np.concatenate(found)
    toxic = np.bincount(feature, labels[text], size)
    clean = np.bincount(feature, 1 - labels[text], size)
    share = labels.mean()
    above = (toxic - share * (toxic + clean)) / np.sqrt(share * (1 - share) * (toxic + clean) + 1e-9)
    above[(toxic < 3) | (toxic < 4 * clean * share / (1 - share))] = 0
    chosen = np.argsort(-above, kind="stable")[:FEATURES]
    chosen = chosen[above[chosen] > 2]
    column = np.full(size, -1)
    column[chosen] = np.arange(len(chosen))
    kept = column[feature] >= 0
    table = np.zeros((len(labels), len(chosen)), np.float32)
    table[text[kept], column[feature[kept]]] = 1
    weights, bias = np.zeros(len(chosen), np.float32), 0.0
    scale = 1 / (1 + table.sum(axis=1).mean())
    for _ in range(300):
        error = (1 / (1 + np.exp(-(table @ weights + bias))) - labels).astype(np.float32)
        weights = np.maximum(weights - np.float32(8 * scale) * (
            error @ table / len(labels) + np.float32(1e-4) * weights), 0)
        bias -= 8 * scale * error.mean()
    out = np.zeros(size, np.float32)
    out[chosen] = weights
    return out, float(bias + data.shift)


def toxicity_scorer(docs: DataFrame, labels: DataFrame, trained_on: Column):
    """Fit the character model on all documents and the word weights on a sample of the
    labelled ``trained_on`` rows; return a column function from text to a probability.

    At most ``TRAINING_TEXTS`` texts of either label are read, and at most ``FEATURES``
    features weighed.  Without labels every text scores a half.
    """
    channel = character_model(docs)
    model = train(sample(docs, labels, "toxic", trained_on, TRAINING_TEXTS), Restorer(channel))
    shared = docs.sparkSession.sparkContext.broadcast((channel, *model))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        channel, weights, added = shared.value
        restore = Restorer(channel)
        for texts in batches:
            odds = np.full(len(texts), added)
            for first, encoded in slices(texts.tolist()):
                feature, text = features(restore(encoded))
                heavy = weights[feature] > 0
                pairs = np.unique((text[heavy].astype(np.int64) << FEATURE_BITS) + feature[heavy])
                odds[first:first + len(encoded)] += np.bincount(
                    pairs >> FEATURE_BITS, weights[pairs & ((1 << FEATURE_BITS) - 1)], len(encoded))
            yield pd.Series(1 / (1 + np.exp(-odds)))

    return score


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document.

    One fourth of the ids is held out from training.  Null and empty texts score by the
    model's base rate alone; repeated rows are scored alike, each on its own.
    """
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    score = toxicity_scorer(docs, labels, ~held_out(labels["doc_id"], 4, 2))
    return (docs.select("doc_id", held_out(docs["doc_id"], 4, 2).alias("held_out"),
                        score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))
