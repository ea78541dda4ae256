"""Documents whose word shingles overlap, found with parity sketches.

A document is the set of its distinct shingles of a given number of words.  Two sets that
overlap enough differ in few elements, at most D for their size.

1. Hashes of a set are cut into more than D ranges, and each range is reduced to the XOR of
   its hashes.  Two sets within D differences agree on at least one range, so equal ranges
   are the join keys.  Sizes fall into bands with a D of their own.
2. A parity sketch has one bit per hash value modulo its length, flipped by each element.
   The bits in which two sketches differ are a lower bound of the sets' difference.  Among
   documents with a key in common it rules out nearly all chance meetings.
3. What is left falls into small clusters, in which the sets themselves are compared.

Documents with equal sets are one from the start.  No step lists the pairs of a group: a
document once linked to a group is not compared with its members again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from curbside.operators.components import components
from curbside.llm.words import Words, mix, slices, windows
from curbside.session import run_folder, write_table
from curbside.sources.tables import read_table

#: Words of a shingle and least overlap in percent, unless others are given.
SHINGLE, PERCENT = 4, 85
#: Shingles that one comparison task holds of either of its two blocks, about.
BLOCK_SHINGLES = 1_000_000
#: Sets with a key in common that are told apart by sketch; more of them are one cluster.
LARGE_KEY = 50_000
#: Copies of so many frequent sets are skipped where they are read.
FREQUENT = 1024
#: Size of the bitmap that keeps texts outside of clusters from being shuffled: 1 MB.
FILTER_BITS = 1 << 23
_SHORT, _SKETCH_BITS, _LONG_SKETCH_BITS = 1000, 512, 4096


def shingle_sets(encoded: list[bytes], shingle: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    words = Words(encoded, lower=True)
    runs = windows(words.hashes, shingle)
    out = []
    for begin, end in zip(words.first[:-1], words.first[1:]):
        if end - begin >= shingle:
            out.append(np.unique(runs[begin:end - shingle + 1]))
        elif end > begin:
            out.append(mix(windows(words.hashes[begin:end], int(end - begin)) + np.uint64(end - begin)))
        else:
            out.append(np.empty(0, np.uint64))
    return out


@dataclass(frozen=True)
class Overlap:
    """Two sets link when 100 * intersection >= percent * union."""

    percent: int

    def most_differences(self, a, b):
        """Elements in which two sets of these sizes may differ and still link."""
        return (100 - self.percent) * (a + b) // (100 + self.percent)

    @cached_property
    def bands(self) -> list[tuple[int, int, int]]:
        """(least size, greatest size of the larger set, differences), by size of the smaller set."""
        out, low = [], 1
        while low < 1 << 40:
            high = max(low, int(low * 1.3))
            larger = 100 * high // self.percent
            out.append((low, larger, self.most_differences(high, larger)))
            low = high + 1
        return out

    @cached_property
    def band_starts(self) -> np.ndarray:
        return np.array([band[0] for band in self.bands])


def set_id(hashes: np.ndarray) -> int:
    """One number for the whole set; 0 for the empty one."""
    return int(mix(mix(hashes).sum(keepdims=True) + np.uint64(len(hashes))).view(np.int64)[0]) if len(hashes) else 0


def sketch(hashes: np.ndarray) -> bytes:
    bits = _SKETCH_BITS if len(hashes) <= _SHORT else _LONG_SKETCH_BITS
    return np.packbits(np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


def range_keys(hashes: np.ndarray, overlap: Overlap) -> np.ndarray:
    """The join keys of a set, in each size band that it may find a partner in.

    A band has more ranges than needed.  A set leaves out those with the fewest elements,
    which would agree by chance, but keeps more than the allowed differences.
    """
    size, out = len(hashes), []
    own = int(np.searchsorted(overlap.band_starts, size, "right")) - 1
    running = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(hashes)])
    for band in range(own, -1, -1):
        _, larger, differences = overlap.bands[band]
        if size > larger or not differences:
            break
        ranges = differences + 2 + differences // 6
        edges = (np.arange(1, ranges) * (2.0 ** 64 / ranges)).astype(np.uint64)
        at = np.concatenate([[0], np.searchsorted(hashes, edges), [size]])
        held = np.diff(at)
        least = np.sort(held)[::-1][differences]
        strong = np.flatnonzero(held >= least)
        parity = running[at[strong + 1]] ^ running[at[strong]]
        out.append(mix(parity + (strong + (band << 40)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def _describe(shingle: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, encoded in slices(batch.column(1)):
                sets = shingle_sets(encoded, shingle)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([set_id(s) for s in sets], pa.int64()), pa.array([sketch(s) for s in sets], pa.binary())],
                    names=["doc_id", "n_shingles", "set_id", "sketch"])
    return run


def _emit_keys(frequent, shingle: int, overlap: Overlap) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, encoded in slices(batch.column(1)):
                found, of = [], []
                for i, hashes in enumerate(shingle_sets(encoded, shingle), first):
                    number = set_id(hashes)
                    if len(hashes) and frequent.value.get(number, ids[i]) == ids[i]:
                        found.append(range_keys(hashes, overlap))
                        of.append(np.full(len(found[-1]), number, np.int64))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(of))],
                        names=["key", "set_id"])
    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and set, those whose key has more than one set."""
    last, last_shared = None, False
    for batch in batches:
        keys, sets = (batch.column(i).to_numpy() for i in (0, 1))
        if last is not None:
            keys, sets = np.append(last[0], keys), np.append(last[1], sets)
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1])])
        keys, sets = keys[new], sets[new]
        same = keys[1:] == keys[:-1]
        shared = np.concatenate([[last_shared], same]) | np.concatenate([same, [False]])
        last, last_shared = (keys[-1], sets[-1]), bool(shared[-1])
        yield pa.RecordBatch.from_arrays([pa.array(keys[:-1][shared[:-1]]), pa.array(sets[:-1][shared[:-1]])],
                                         names=["key", "set_id"])
    if last_shared:
        yield pa.RecordBatch.from_arrays([pa.array([last[0]]), pa.array([last[1]])], names=["key", "set_id"])


def forest(n: int, linked_to: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect ``n`` items as all their links would.

    ``linked_to(i, others)`` tells which of ``others`` link with ``i``.  Each item is
    compared only with those that no group has taken yet.
    """
    out, free = [], np.arange(n)
    while len(free):
        todo, free = [int(free[0])], free[1:]
        while todo and len(free):
            item = todo.pop()
            linked = linked_to(item, free)
            out += [(item, int(other)) for other in free[linked]]
            todo += free[linked].tolist()
            free = free[~linked]
    return out


class Sketches:
    """Sketches and sizes of a group, to tell which may link."""

    def __init__(self, sizes: np.ndarray, sketches: list[bytes], overlap: Overlap):
        self.overlap = overlap
        self.sizes = sizes
        self.long = sizes > _SHORT
        self.short_bits = np.frombuffer(b"".join(_folded(s) for s in sketches), np.uint64).reshape(len(sizes), -1)
        self.long_bits = {i: np.frombuffer(s, np.uint64) for i, s in enumerate(sketches) if self.long[i]}

    def near(self, i: int, others: np.ndarray) -> np.ndarray:
        a, b = self.sizes[i], self.sizes[others]
        most = self.overlap.most_differences(a, b)
        apart = np.bitwise_count(self.short_bits[others] ^ self.short_bits[i]).sum(axis=1, dtype=np.int64)
        near = (apart <= most) & (100 * np.minimum(a, b) >= self.overlap.percent * np.maximum(a, b))
        if self.long[i]:
            for k in np.flatnonzero(near & self.long[others]):
                near[k] = np.bitwise_count(self.long_bits[others[k]] ^ self.long_bits[i]).sum() <= most[k]
        return near


def _folded(sketch: bytes) -> bytes:
    """A long sketch as a short one: bits that fall together flip each other."""
    if len(sketch) * 8 == _SKETCH_BITS:
        return sketch
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint8).reshape(-1, _SKETCH_BITS // 8)).tobytes()


def _meet(overlap: Overlap, large: int) -> Callable:
    """Links by sketch within each key; rows come sorted by key.

    Of a key with more than ``large`` sets only one is held: all others are linked with it.
    Clusters may be too large, as their sets are compared later on, but not too small.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: pa.Table) -> pa.RecordBatch:
            keys, sets = rows["key"].to_numpy(), rows["set_id"].to_numpy()
            sizes, sketches = rows["n_shingles"].to_numpy(), rows["sketch"]
            edges = np.append(np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])), len(keys))
            found: set[tuple[int, int]] = set()
            for begin, end in zip(edges[:-1], edges[1:]):
                pair = (int(sets[begin]), int(sets[begin + 1])) if end - begin == 2 else None
                if pair in found or end - begin < 2:
                    continue
                group = Sketches(sizes[begin:end], sketches.slice(begin, end - begin).to_pylist(), overlap)
                found.update((int(sets[begin + i]), int(sets[begin + k])) for i, k in forest(end - begin, group.near))
            return pa.RecordBatch.from_arrays([pa.array([a for a, _ in found], pa.int64()),
                                               pa.array([b for _, b in found], pa.int64())], names=["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column(0).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            if cut or held and held[-1].column(0)[-1].as_py() != keys[0]:
                yield links(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
            if sum(map(len, held)) > large:
                sets = pa.Table.from_batches(held)["set_id"].to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(sets) - 1, sets[0])), pa.array(sets[1:])], names=["a", "b"])
                held = [held[0].slice(0, 1)]
        if held:
            yield links(pa.Table.from_batches(held))

    return run


def _compare(overlap: Overlap) -> Callable:
    """Links between the sets of a cluster, or of two blocks of a large one."""
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        sizes = np.array([len(s) for s in sets])
        group = Sketches(sizes, [sketch(s) for s in sets], overlap)

        def linked(i: int, others: np.ndarray) -> np.ndarray:
            near = group.near(i, others)
            at = np.flatnonzero(near)
            if len(at):
                lengths = sizes[others[at]]
                everything = np.concatenate([sets[k] for k in others[at]])
                place = np.minimum(np.searchsorted(sets[i], everything), sizes[i] - 1)
                common = np.add.reduceat(sets[i][place] == everything, np.cumsum(lengths) - lengths, dtype=np.int64)
                near[at] = 100 * common >= overlap.percent * (lengths + sizes[i] - common)
            return near

        ids = rows["set_id"].to_numpy()
        return pd.DataFrame([(ids[i], ids[k]) for i, k in forest(len(ids), linked)], columns=["a", "b"], dtype="int64")

    return run


def _shingles(shingle: int) -> Callable:
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([s.tobytes() for _, encoded in slices(texts.tolist()) for s in shingle_sets(encoded, shingle)],
                         dtype=object)

    return F.pandas_udf(run, BinaryType())


def _likely(rows: DataFrame, id_col: str, wanted: DataFrame, wanted_col: str) -> DataFrame:
    """``rows`` without most of those whose id is not in ``wanted``, ahead of a join.

    A bitmap of hashed ids, held as a table of at most ``FILTER_BITS`` / 64 rows, is
    broadcast whatever the size of ``wanted``.
    """
    def bit(column: str) -> str:
        return f"pmod(xxhash64({column}), {FILTER_BITS})"

    def flag(column: str) -> str:
        return f"shiftleft(1L, CAST({bit(column)} % 64 AS INT))"

    bitmap = wanted.groupBy(F.expr(f"{bit(wanted_col)} DIV 64").alias("_word")).agg(
        F.expr(f"bit_or({flag(wanted_col)})").alias("_bits"))
    return (rows.join(F.broadcast(bitmap), F.expr(f"{bit(id_col)} DIV 64") == F.col("_word"))
            .where(F.expr(f"_bits & {flag(id_col)} != 0")).drop("_word", "_bits"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                percent: int = PERCENT) -> DataFrame:
    """Per document the size of its shingle set and its component: (doc_id, n_shingles,
    component_id).

    Documents link when their sets of shingles of ``shingle`` words have ``percent`` of their
    union in common.  The component is the smallest id reachable by links, the document's own
    included.
    A document without words links with nothing.  Rows that repeat an id are listed each.  A
    row without an id is listed without a component unless others link with it.
    """
    spark, overlap = docs.sparkSession, Overlap(percent)
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    described = write_table(texts.mapInArrow(_describe(shingle), "doc_id long, n_shingles long, set_id long, sketch binary"),
                            run_folder(spark, "shingle-sets"))
    sets = write_table(
        described.where("n_shingles > 0").groupBy("set_id").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies"),
            F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")),
        run_folder(spark, "distinct-sets"))
    frequent = spark.sparkContext.broadcast({
        row["set_id"]: row["first_id"]
        for row in sets.where("copies > 1").orderBy(F.desc("copies"), "set_id").limit(FREQUENT).collect()})
    keys = texts.mapInArrow(_emit_keys(frequent, shingle, overlap), "key long, set_id long")
    shared = write_table(keys.repartition("key").sortWithinPartitions("key", "set_id")
                         .mapInArrow(_shared, "key long, set_id long"), run_folder(spark, "shared-keys"))
    met = (shared.join(sets, "set_id").select("key", "set_id", "n_shingles", "sketch")
           .repartition("key").sortWithinPartitions("key").mapInArrow(_meet(overlap, LARGE_KEY), "a long, b long").distinct())
    clusters = components(met).withColumnRenamed("node", "set_id").withColumnRenamed("component", "cluster")
    members = write_table(clusters.join(sets.select("set_id", "first_id", "n_shingles"), "set_id"),
                          run_folder(spark, "clusters"))
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    held = (_likely(texts, "doc_id", members, "first_id").join(members.join(blocks, "cluster"), F.col("doc_id") == F.col("first_id"))
            .select("cluster", "set_id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
                    _shingles(shingle)("text").alias("shingles"))
            .select("cluster", "set_id", "shingles", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    links = held.groupBy("cluster", "low", "high").applyInPandas(_compare(overlap), "a long, b long")
    linked = components(links)
    labels = (linked.join(sets.select("set_id", "first_id"), F.col("node") == F.col("set_id"))
              .groupBy("component").agg(F.min("first_id").alias("component_id")))
    of_set = (sets.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left").join(labels, "component", "left")
              .select("set_id", F.coalesce("component_id", "first_id").alias("component_id")))
    return described.select("doc_id", "n_shingles", "set_id").join(of_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def first_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                  percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id.

    Rows that repeat an id are one document: they stay or go together.  Rows without an id
    stay, as do texts without words.
    """
    gone = near_copies(docs, id_col, text_col, shingle, percent).where("component_id < doc_id")
    return docs.join(gone, docs[id_col] == gone["doc_id"], "left_anti")


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Components of near copies in the documents table."""
    return near_copies(read_table(spark, root, "documents"))
