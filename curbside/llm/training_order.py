"""Tokenised documents in training order, in shards of fixed-length records.

Every document is encoded with a byte-pair vocabulary.  Documents are laid end to end, each
closed by an end id, and cut into sequences of the same length.  Sequences are numbered, and a keyed Feistel permutation gives each number a slot
in the training order: a shuffle of the whole corpus that needs no sort and no table of
random numbers.  Slots are dealt to shards by range.  As each record takes the same number
of bytes, a reader finds any slot at once and can resume a run where it stopped.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.session import run_folder, write_table
from curbside.sources.tables import read_table

SEQUENCE_TOKENS = 512
SHARD_SEQUENCES = 8192
#: How the vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer runs of white space are encoded in parts; the splitting pattern fails on very long ones.
BLANK_RUN = 4096
_ROUNDS = 6


_BLANKS = re.compile(rf"(\s{{{BLANK_RUN}}})")


class Encoder:
    """Texts to token ids of two bytes; the id after the vocabulary's last ends a document."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(piece): int(rank)
                 for piece, rank in (line.split() for line in vocabulary.splitlines() if line)}
        self.encoding = tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end = len(ranks)

    def encode(self, text: str | None) -> bytes:
        parts = _BLANKS.split(text or "")
        return np.array([i for part in parts if part for i in self.encoding.encode_ordinary(part)], "<u2").tobytes()


def slot_of(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 .. total - 1.

    The Feistel network permutes the next power of four; results beyond the total go
    through it again until they fall below, which keeps it a permutation.
    """
    half = np.uint64(max(1, ((total - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for turn in range(_ROUNDS):
            mixed = (right + np.uint64((key + turn) * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= total]
    return out.astype(np.int64)


_HELD = pa.list_(pa.struct([("doc_id", pa.int64()), ("part", pa.int64()), ("n_tokens", pa.int64())]))


def _sequences(vocabulary, length: int):
    """Documents laid end to end and cut into sequences; only a task's last one is padded."""
    stride = 2 * length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        end = np.array([encoder.end], "<u2").tobytes()
        task, number = TaskContext.get().partitionId(), 0
        open_, pieces, rows = bytearray(), [], []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), _HELD, pa.binary()))],
                names=["task", "number", "documents", "tokens"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data, at, part = encoder.encode(text.as_py()) + end, 0, 0
                while at < len(data):
                    piece = data[at:at + stride - len(open_)]
                    open_ += piece
                    pieces.append((doc_id, part, len(piece) // 2))
                    at, part = at + len(piece), part + 1
                    if len(open_) == stride:
                        rows.append((task, number, pieces, bytes(open_)))
                        open_, pieces, number = bytearray(), [], number + 1
                    if len(rows) * stride > 1 << 22:
                        yield batch_of(rows)
                        rows = []
        if pieces:
            rows.append((task, number, pieces, bytes(open_) + end * (length - len(open_) // 2)))
        yield batch_of(rows)
    return run


def training_order(docs: DataFrame, vocabulary_path: str, key: int = 1, length: int = SEQUENCE_TOKENS,
                   shard_sequences: int = SHARD_SEQUENCES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One record per sequence, in training order: (slot, shard, byte_offset, documents,
    tokens).

    ``documents`` lists what the sequence holds, in order: (doc_id, part, n_tokens), parts of
    a document counting from 0.  ``tokens`` holds ``length`` ids of two bytes; the last
    sequence of a task is padded with the end id.  Each partition is one shard, sorted by
    slot.  A null or empty text is just an end id; repeated rows are documents of their own;
    an empty table gives no records.
    """
    spark = docs.sparkSession
    with open(vocabulary_path, "rb") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    folder = run_folder(spark, "sequences")
    docs.select(docs[id_col].cast("long"), docs[text_col]).mapInArrow(
        _sequences(vocabulary, length),
        "task long, number long, documents array<struct<doc_id:long,part:long,n_tokens:long>>, tokens binary",
    ).write.option("compression", "zstd").parquet(folder)
    cut = spark.read.parquet(folder)
    counted = cut.groupBy("task").agg(F.count("*").alias("n"))
    offsets = write_table(counted.withColumn("offset", F.sum("n").over(Window.orderBy("task")) - F.col("n")),
                          run_folder(spark, "sequence-offsets"))
    total = offsets.agg(F.sum("n")).first()[0] or 0
    shards = max(1, -(-total // shard_sequences))

    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(slot_of(numbers.to_numpy(), total, key))

    return (cut.join(F.broadcast(offsets), "task").withColumn("slot", slot(F.col("offset") + F.col("number")))
            .withColumn("shard", F.floor(F.col("slot") / shard_sequences))
            .repartitionById(shards, F.col("shard").cast("int"))
            .sortWithinPartitions("slot")
            .select("slot", "shard", (F.col("slot") % shard_sequences * 2 * length).alias("byte_offset"),
                    "documents", "tokens"))


def address(folder: str) -> str:
    """A plain path, or one in the form file:/path that Spark gives, as an address."""
    scheme, _, path = folder.rpartition(":") if "://" not in folder else ("", "", folder)
    return path if "://" in path else f"{scheme or 'file'}://{path}"


def write_shards(records: DataFrame, folder: str) -> DataFrame:
    """Write each shard as ``shard-<number>.bin`` below ``folder`` and return the index of all
    records: the columns of ``records`` but the tokens, which the files hold.

    ``folder`` is a path or address that all executors share and Arrow can write to.  A shard is written under a
    name of its own and then renamed, so a task that runs again leaves whole files only.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = pafs.FileSystem.from_uri(address(folder))
        files.create_dir(base, recursive=True)
        own = f"{base}/.{uuid.uuid4().hex}"
        shard, out = None, None
        for batch in batches:
            tokens = batch.schema.get_field_index("tokens")
            if batch.num_rows and out is None:
                shard, out = batch.column("shard")[0].as_py(), files.open_output_stream(own)
            for record in batch.column(tokens):
                out.write(record.as_buffer())
            yield batch.drop_columns("tokens")
        if out is not None:
            out.close()
            files.move(own, f"{base}/shard-{shard:06d}.bin")

    index = records.drop("tokens").schema
    return write_table(records.mapInArrow(write, index), run_folder(records.sparkSession, "shard-index"))


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents table as shards in training order, with the vocabulary in
    TOKENIZER_DIR, below the run's folder; return the index of their records."""
    records = training_order(read_table(spark, root, "documents"),
                             os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return write_shards(records, run_folder(spark, "shards"))
