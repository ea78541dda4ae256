"""Best-fit packing of documents into sequences of fixed capacity.

Documents longer than a sequence are cut.  Pieces are then packed from the longest down:
each goes to the bin with the least room that still holds it and that it does not clash
with.  A bin takes one document of a duplicate cluster and a few of a source; it carries
both as bitmaps, and the search walks from the tightest bin to roomier ones until it
finds a match.

Packing runs in groups of some thousand pieces dealt by hash, so a group is bounded
whatever the sizes of sources and clusters.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.text_columns import join_texts, with_row, word_count, word_runs
from curbside.session import run_folder, write_table
from curbside.sources.tables import read_table

#: Words of a sequence.
CAPACITY = 2048
#: Documents of one source in a sequence, at most.
PER_SOURCE = 4
GROUP_PIECES = 4096
_PLACED = "doc_id long, text_hash long, copy int, first_word long, n_words long, bin long, position int"


def pack(sizes: list[int], sources: list[int], clusters: list[int], capacity: int,
         per_source: int = PER_SOURCE) -> list[int]:
    """The bin number of each piece, given in order of falling size."""
    rooms: list[int] = []  # the distinct amounts of room, in order
    bins_with: dict[int, list[int]] = {}
    held_sources: list[list[int]] = []  # per bin, bitmaps of sources held once, twice, ...
    held_clusters: list[int] = []
    out = []
    for size, source, cluster in zip(sizes, sources, clusters):
        source_bit, cluster_bit = 1 << source, 1 << cluster if cluster >= 0 else 0
        chosen, at = -1, bisect_left(rooms, size)
        while chosen < 0 and at < len(rooms):
            room = rooms[at]
            for i, number in enumerate(bins_with[room]):
                if not (held_clusters[number] & cluster_bit or held_sources[number][-1] & source_bit):
                    chosen = bins_with[room].pop(i)
                    break
            at += 1
        if chosen < 0:
            chosen, room = len(held_clusters), capacity
            held_clusters.append(0)
            held_sources.append([0] * per_source)
        elif not bins_with[room]:
            del bins_with[room]
            rooms.pop(at - 1)
        held_clusters[chosen] |= cluster_bit
        for level, held in enumerate(held_sources[chosen]):
            if not held & source_bit:
                held_sources[chosen][level] |= source_bit
                break
        room -= size
        if room:
            if room not in bins_with:
                insort(rooms, room)
                bins_with[room] = []
            bins_with[room].append(chosen)
        out.append(chosen)
    return out


def _pack_group(capacity: int):
    def run(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["n_words", "doc_id", "text_hash", "copy", "first_word"],
                                    ascending=[False, True, True, True, True])
        # Only clusters with more than one piece here need a bit.
        shared = pieces["cluster"].duplicated(keep=False)
        clusters = pd.Series(-1, pieces.index)
        clusters[shared] = pd.factorize(pieces.loc[shared, "cluster"])[0]
        pieces["bin"] = pack(pieces["n_words"].tolist(), pd.factorize(pieces["source"], use_na_sentinel=False)[0].tolist(),
                             clusters.tolist(), capacity)
        pieces["position"] = pieces.groupby("bin").cumcount()
        pieces["bin"] += int(key[0]) << 24
        return pieces[["doc_id", "text_hash", "copy", "first_word", "n_words", "bin", "position"]]
    return run


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, id_col: str = "doc_id",
                   text_col: str = "text", source_col: str = "source",
                   cluster_col: str | None = None) -> DataFrame:
    """Where each piece of a document goes: (row, first_word, n_words, bin, position).

    ``cluster_col`` names the duplicate cluster of each document; without it, rows with
    equal texts form one.  Documents without words are not packed; null is a source and
    a cluster of its own.
    """
    spark = docs.sparkSession
    sized = write_table(with_row(
        docs.select(docs[id_col].cast("long").alias("doc_id"), F.xxhash64(docs[text_col]).alias("text_hash"),
                    docs[source_col].cast("string").alias("source"), word_count(docs[text_col]).alias("size"),
                    F.xxhash64(docs[cluster_col or text_col]).alias("cluster"))
        .where("size > 0")), run_folder(spark, "packed-sizes"))
    pieces = (sized.select("row.*", "source", "cluster", "size", F.explode(
        F.sequence(F.lit(0), F.floor((F.col("size") - 1) / capacity))).alias("part"))
        .withColumn("first_word", F.col("part") * capacity)
        .withColumn("n_words", F.least(F.lit(capacity), F.col("size") - F.col("first_word"))))
    total = pieces.count()
    groups = max(1, round(total / GROUP_PIECES))
    placed = (pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "text_hash", "copy", "part"), F.lit(groups)))
              .groupBy("group").applyInPandas(_pack_group(capacity), _PLACED))
    return placed.select(F.struct("doc_id", "text_hash", "copy").alias("row"),
                         "first_word", "n_words", "bin", "position")


def packed_sequences(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The sequences themselves: (bin, doc_ids, n_words, text), one row per bin.

    Documents follow each other in order of falling size, a blank line between them.  Rows
    with the same id never share a sequence.  Null and empty texts are left out, and an
    empty table gives no sequences.
    """
    pieces = pack_documents(docs, capacity, cluster_col="doc_id")
    texts = join_texts(docs.select("doc_id", "text"), pieces).withColumn(
        "piece", word_runs(F.col("document.text"), F.array(F.struct("first_word", "n_words")))[0])
    held = F.array_sort(F.collect_list(F.struct("position", F.col("row.doc_id").alias("doc_id"), "piece")))
    return texts.groupBy("bin").agg(held.alias("held"), F.sum("n_words").alias("n_words")).select(
        "bin", F.col("held.doc_id").alias("doc_ids"), "n_words", F.array_join("held.piece", "\n\n").alias("text"))


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """The bin and place of every piece of the documents table."""
    return pack_documents(read_table(spark, root, "documents")).select(
        F.col("row.doc_id").alias("doc_id"), "first_word", "n_words", "bin", "position")
