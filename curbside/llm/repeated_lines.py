"""Removes lines that repeat an earlier line of the corpus, exactly or but for one word.

One edit leaves the first or the last half of a line as it was.  So the halves are compared
first, and only lines that have a half in common with a different line are looked at word by
word.

Each line gives the hash of its words as a key; a line that met another one also gives one key
for each way to leave out a word, with the place of that word.  Lines that share a key have the
same words left, and the places tell how far apart they are:

- both whole: the lines are equal;
- one whole: the other has one word more;
- both without the word at the same place: that word was changed;
- without words at different places: two edits, so the key alone links them not.

Keys that no two lines share are filtered out where the texts are read, before any line is moved.
So the edit distance is verified without comparing pairs of lines: per key and place, a line
goes if an earlier one is within one edit, and the earliest stays.  Keys are 95 bits wide,
sums over every word and its place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from curbside.llm.words import Words, mix, slices
from curbside.session import run_folder, write_table
from curbside.sources.tables import read_table

#: Shorter lines go only when equal: with one of three words changed, a line says something else.
VARIED_WORDS = 4
#: Bits per key of the filters that hold the keys which lines have in common, and the most bits
#: of one: 32 MB.  A fuller filter lets more lines through that have nothing in common, which
#: costs time but changes no result.
KEY_BITS = 16
FILTER_BITS = 1 << 28

_PLACE = np.random.default_rng(11).integers(1, 1 << 63, 1 << 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _placed(hashes: np.ndarray, place: np.ndarray) -> np.ndarray:
    """A word's share in the two sums that make the key of its line, by its place."""
    share = mix(hashes * _PLACE[place & 0xFFF] + place.astype(np.uint64))
    return np.stack([share, mix(share)])


class Lines:
    """The lines of a slice of texts that have a word.

    ``text`` and ``number`` tell where each line is, ``whole`` is the key of all its words.  A
    key is a column of two sums.
    """

    def __init__(self, encoded: list[bytes]):
        words = Words(encoded)
        breaks = np.flatnonzero(words.data == 10)
        of = words.text_of()
        line = np.searchsorted(breaks, words.starts)
        new = np.flatnonzero(np.concatenate([[True], (line[1:] != line[:-1]) | (of[1:] != of[:-1])])) if len(of) else np.empty(0, np.int64)
        lengths = np.diff(np.append(new, len(of)))
        place = np.arange(len(of)) - np.repeat(new, lengths)
        self.ahead, self.behind = np.zeros((2, 2, len(of) + 1), np.uint64)
        np.cumsum(_placed(words.hashes, place), axis=1, out=self.ahead[:, 1:])
        np.cumsum(_placed(words.hashes, place - 1), axis=1, out=self.behind[:, 1:])
        self.begin, self.lengths = new, lengths
        self.end = self.begin + self.lengths
        self.text = of[self.begin]
        self.number = line[self.begin] - np.searchsorted(breaks, words.bounds)[self.text]
        self.whole = mix(self.ahead[:, self.end] - self.ahead[:, self.begin] + self.lengths.astype(np.uint64))

    def halves(self) -> tuple[np.ndarray, np.ndarray]:
        """(line, key) of both halves of each line, to meet lines as long and one word longer,
        and again to meet those one word shorter."""
        lines, keys = [], []
        for less, sums in enumerate((self.ahead[0], self.behind[0])):
            at = np.flatnonzero(self.lengths - less >= VARIED_WORDS - 1)
            begin, end, size = self.begin[at], self.end[at], self.lengths[at] - less
            first = self.ahead[0][begin + size // 2] - self.ahead[0][begin]
            last = sums[end] - sums[end - (size - size // 2)]
            size = size.astype(np.uint64) * np.uint64(2)
            lines += [at, at]
            keys += [mix(first + size), mix(last + size + np.uint64(1))]
        return np.concatenate(lines), np.concatenate(keys)

    def variants(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(line, key, place of the missing word from 1 on) of the chosen lines without a word."""
        at = np.repeat(chosen, self.lengths[chosen])
        ends = np.cumsum(self.lengths[chosen])
        place = np.arange(len(at)) - np.repeat(ends - self.lengths[chosen], self.lengths[chosen])
        begin, end = self.begin[at], self.end[at]
        left = (self.ahead[:, begin + place] - self.ahead[:, begin] + self.behind[:, end]
                - self.behind[:, begin + place + 1] + (self.lengths[at] - 1).astype(np.uint64))
        return at, mix(left), place + 1


def _half_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of lines and of their halves, each with the key of the whole line."""
    for batch in batches:
        for _, encoded in slices(batch.column(0)):
            lines = Lines(encoded)
            of, halves = lines.halves()
            whole = lines.whole[0]
            yield _mark_rows(np.concatenate([whole, halves]), np.concatenate([whole, whole[of]]))


def _variant_marks(met) -> Callable:
    """Keys of the lines that may repeat another one and of their variants, each with the key of the whole line."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, encoded in slices(batch.column(0)):
                lines = Lines(encoded)
                at, keys, _ = _chosen(lines, met.value)
                yield _mark_rows(keys[0], lines.whole[0][at])

    return run


def _mark_rows(keys: np.ndarray, whole: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(whole.view(np.int64))], names=["key", "whole"])


def filter_bits(keys: int) -> int:
    """Bits of a filter of so many keys: a power of two, as every Python worker holds its own copy."""
    return min(FILTER_BITS, max(64, 1 << (keys * KEY_BITS - 1).bit_length()))


def _common_keys(texts: DataFrame, marks: Callable) -> Broadcast:
    """A filter of the keys of repeated lines and of those that different lines share."""
    spark = texts.sparkSession
    common = write_table(
        texts.mapInArrow(marks, "key long, whole long").groupBy("key")
        .agg(F.min("whole").alias("low"), F.max("whole").alias("high"), F.count("*").alias("lines"))
        .where("low < high OR key = low AND lines > 1").select("key"), run_folder(spark, "common-line-keys"))
    size = filter_bits(common.count())
    bits = common.select(F.explode(F.expr(
        f"array(key & {size - 1}, shiftrightunsigned(key, 32) & {size - 1})")).alias("bit"))
    held = (bits.groupBy(F.expr("shiftright(bit, 6)").alias("at"))
            .agg(F.expr("bit_or(shiftleft(1L, CAST(bit & 63 AS INT)))").alias("bits")).toArrow())
    out = np.zeros(size // 64, np.uint64)
    out[held["at"].to_numpy()] = held["bits"].to_numpy().view(np.uint64)
    return spark.sparkContext.broadcast(out)


def _held(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    found = np.ones(len(keys), bool)
    for shift in (0, 32):
        bit = keys >> np.uint64(shift) & np.uint64(64 * len(bits) - 1)
        found &= (bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found


def _chosen(lines: Lines, met: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(line, key, left out) of the lines that are repeated or have a half in common with another
    one, and of the latter's variants.  ``left out`` is 0 in a whole line."""
    of, halves = lines.halves()
    near = np.zeros(len(lines.text), bool)
    near[of[_held(met, halves)]] = True
    whole = np.flatnonzero(near | _held(met, lines.whole[0]))
    varied, variants, places = lines.variants(np.flatnonzero(near & (lines.lengths >= VARIED_WORDS)))
    return (np.concatenate([whole, varied]), np.concatenate([lines.whole[:, whole], variants], axis=1),
            np.concatenate([np.zeros(len(whole), np.int64), places]))


def _keys(met, shared) -> Callable:
    """The keys that lines have in common, with the place of each line."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, encoded in slices(batch.column(2)):
                lines = Lines(encoded)
                at, keys, left_out = _chosen(lines, met.value)
                found = _held(shared.value, keys[0])
                at, (key, check), left_out = at[found], keys[:, found], left_out[found]
                rows = pa.array(lines.text[at] + first)
                yield pa.RecordBatch.from_arrays([
                    pa.array(key.view(np.int64)), pa.array((check >> np.uint64(33)).astype(np.int32)),
                    batch.column(0).take(rows), batch.column(1).take(rows), pa.array(lines.number[at].astype(np.int32)),
                    pa.array(left_out.astype(np.int32)),
                ], names=["key", "check", "doc_id", "text_hash", "line", "left_out"])

    return run


@F.arrow_udf(StringType())
def _without(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """The texts without their removed lines; only a few at a time are held as strings."""
    out = []
    for at in range(0, len(texts), 128):
        part, lines = texts.slice(at, 128), removed.slice(at, 128).to_pylist()
        if any(lines):
            part = pa.array([_left(text, set(gone)) if gone else text for text, gone in zip(part.to_pylist(), lines)], texts.type)
        out.append(part)
    return pa.concat_arrays(out) if out else texts


def _left(text: str, gone: set[int]) -> str:
    return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The lines to remove: (doc_id, text_hash, removed), ``removed`` an array of line numbers.

    Lines are ordered by document id, then by number.  A line goes if an earlier one is equal
    or one word edit away, judged on the input: the earlier one may itself go.  Rows that
    repeat a document in id and text are treated as one.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[text_col])
    halves = _common_keys(texts, _half_marks)
    shared = _common_keys(texts, _variant_marks(halves))
    keys = (docs.select(docs[id_col].cast("long").alias("doc_id"), F.xxhash64(docs[text_col]).alias("text_hash"),
                        docs[text_col])
            .mapInArrow(_keys(halves, shared), "key long, check int, doc_id long, text_hash long, line int, left_out int"))
    met = write_table(keys, run_folder(spark, "shared-line-keys"))
    place = F.struct("doc_id", "text_hash", "line")
    by_gap = met.groupBy("key", "check", "left_out").agg(F.min(place).alias("first"))
    by_key = by_gap.groupBy("key", "check").agg(
        F.min("first").alias("first_of_all"), F.min(F.when(F.col("left_out") == 0, F.col("first"))).alias("first_whole"))
    earliest = by_gap.join(by_key, ["key", "check"]).select(
        "key", "check", "left_out",
        F.when(F.col("left_out") == 0, F.col("first_of_all"))
        .otherwise(F.least("first", "first_whole")).alias("earliest"))
    return (met.join(earliest, ["key", "check", "left_out"]).where(place > F.col("earliest"))
            .groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("removed")))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that repeat earlier ones, plus ``n_removed``, which takes
    the place of a column of that name.

    All documents are returned, those that lose every line with an empty text.  Null and
    empty texts stay as they are.
    """
    found = repeated_lines(docs, id_col, text_col)
    joined = docs.join(found, docs[id_col].cast("long").eqNullSafe(found["doc_id"])
                       & (F.xxhash64(docs[text_col]) == found["text_hash"]), "left")
    return joined.select(
        *(_without(docs[text_col], found["removed"]).alias(c) if c == text_col else docs[c]
          for c in docs.columns if c != "n_removed"),
        F.coalesce(F.size(found["removed"]), F.lit(0)).alias("n_removed"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses, and the SHA-256 of what is left."""
    kept = without_repeated_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_removed", F.length("text").alias("n_chars_kept"),
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
