"""Removes passages of 50 words or more that an earlier document already has.

1. Among the short runs of words in each window of 50, the one with the least hash is the
   window's anchor.  Equal windows have equal anchors, so only windows around anchors that
   two documents share can be repeated; most text has none.
2. Those windows are hashed, and the first document of each is found by a partial aggregate.
3. Words covered by a window that an earlier document has go.

A passage in a third of all documents is summed up where it is read, and its rows are
spread over the join by the many windows it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.words import Words, encode, slices, windows
from curbside.session import run_folder, write_table
from curbside.sources.tables import read_table

WINDOW = 50
ANCHOR = 10
_SPAN = WINDOW - ANCHOR + 1


def _slide(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``size`` values."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[:len(values) - (size - width)], values[size - width:]) if size > width else values


def anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(word number, hash) of every anchor in a slice of texts."""
    of = words.text_of()
    if len(of) < WINDOW:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    runs = windows(words.hashes, ANCHOR)
    least = _slide(runs, _SPAN, np.minimum)
    least[of[:len(least)] != of[WINDOW - 1:]] = 0  # windows across two texts
    edge = np.zeros(_SPAN - 1, np.uint64)
    at = np.flatnonzero((runs == _slide(np.concatenate([edge, least, edge]), _SPAN, np.maximum)) & (runs > 0))
    return at, runs[at]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, encoded in slices(batch.column(2)):
            words = Words(encoded)
            at, found = anchors(words)
            text = words.text_of()[at]
            rows = pa.array(text + first)
            yield pa.RecordBatch.from_arrays([
                pa.array(found.view(np.int64)), batch.column(0).take(rows), batch.column(1).take(rows),
                pa.array((at - words.first[text]).astype(np.int32))], names=["anchor", "doc_id", "text_hash", "place"])


def _covered(places: np.ndarray, before: int, after: int, size: int) -> np.ndarray:
    """Numbers below ``size`` from ``before`` ahead of a place up to ``after`` behind it."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, np.clip(places - before, 0, size), 1)
    np.add.at(steps, np.clip(places + after + 1, 0, size), -1)
    return np.flatnonzero(np.cumsum(steps[:-1]) > 0)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, places in enumerate(batch.column(3).to_pylist()):
            if not places:
                continue
            hashes = windows(Words([encode(batch.column(2)[i].as_py())]).hashes, WINDOW)
            starts = _covered(np.array(places), _SPAN - 1, 0, len(hashes))
            yield pa.RecordBatch.from_arrays([
                pa.array(hashes[starts].view(np.int64)), pa.repeat(batch.column(0)[i], len(starts)),
                pa.repeat(batch.column(1)[i], len(starts)), pa.array(starts.astype(np.int32))],
                names=["window", "doc_id", "text_hash", "place"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = batch.column(2).to_pylist()
        for first, encoded in slices(batch.column(1)):
            total, removed, kept = [], [], []
            for text, places in zip(encoded, starts[first:first + len(encoded)]):
                words = text.split()  # on the same white space as everywhere
                total.append(len(words))
                if places:
                    stays = np.ones(len(words), bool)
                    stays[_covered(np.array(places), 0, WINDOW - 1, len(words))] = False
                    words = [words[k] for k in np.flatnonzero(stays)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(encoded)), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document (doc_id, n_words, n_removed, kept), ``kept`` its remaining words.

    Windows are judged on the input, by ids: rows with the same id do not count as earlier
    than each other, and those without an id neither lose words nor make others lose any.
    Null texts have no words.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), F.xxhash64(docs[text_col]).alias("text_hash"),
                        docs[text_col].alias("text"))
    document = ["doc_id", "text_hash"]
    found = texts.mapInArrow(_anchors, "anchor long, doc_id long, text_hash long, place int")
    shared = found.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where(
        "first < last").select("anchor")
    places = write_table(found.join(shared, "anchor").groupBy(*document).agg(F.collect_set("place").alias("places")),
                         run_folder(spark, "shared-anchors"))
    # Both joins deal the texts out alike, so Spark shuffles them once.
    hashed = texts.join(places, document, "left").select(*document, "text", "places").mapInArrow(
        _windows, "window long, doc_id long, text_hash long, place int")
    earlier = hashed.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where(
        "first < last").select("window", "first")
    starts = (hashed.join(earlier, "window").where("first < doc_id")
              .groupBy(*document).agg(F.collect_set("place").alias("starts")))
    return texts.join(starts, document, "left").select("doc_id", "text", "starts").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, kept string")


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses to earlier ones, and the SHA-256 of what is left."""
    return without_repeated_passages(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
