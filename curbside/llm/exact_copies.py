"""Exact copies of documents, with the most frequent texts handled apart.

Each text is reduced to the SHA-256 of its normalised form.  Misra-Gries counters, one
set per task, name every digest that might be frequent; their true counts and earliest
documents are then found and broadcast, so rows of a huge group of copies are decided
where they are read and never meet in one task.  All other digests are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.session import run_folder, write_table
from curbside.sources.tables import read_table

#: Counters of a task: a digest with over 1 / COUNTERS of its rows is always named.
#: As many frequent digests are broadcast at most, about 100 KB.
COUNTERS = 1024


def normalised(text: Column) -> Column:
    """Each run of white space becomes one space; null becomes the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[bytes, int] = {}
    for batch in batches:
        for row in batch.column(0).value_counts():
            digest, n = row["values"].as_py(), row["counts"].as_py()
            held[digest] = held.get(digest, 0) + n
        if len(held) > COUNTERS:  # take the next largest count off all counters
            least = sorted(held.values(), reverse=True)[COUNTERS]
            held = {digest: n - least for digest, n in held.items() if n > least}
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())],
        names=["digest", "n"])


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the copy that stays, the size of its group and its text's digest.

    Of texts that are equal but for white space, the row with the smallest id stays.
    Null and empty texts are copies of each other.  Where an id itself is repeated, all
    its rows with the kept text count as kept.  Other columns are not read.
    """
    digests = write_table(
        docs.select(docs[id_col].alias("doc_id"), F.unhex(F.sha2(normalised(docs[text_col]), 256)).alias("digest")),
        run_folder(docs.sparkSession, "digests"))
    named = (digests.select("digest").mapInArrow(_frequent, "digest binary, n long")
             .groupBy("digest").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "digest").limit(COUNTERS).select("digest"))
    groups = (F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    winners = write_table(digests.join(F.broadcast(named), "digest").groupBy("digest").agg(*groups),
                          run_folder(docs.sparkSession, "frequent-digests"))
    common = digests.join(F.broadcast(winners), "digest")
    others = digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
    counted = others.join(others.groupBy("digest").agg(*groups), "digest")
    return common.unionByName(counted).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies in the documents table."""
    return exact_copies(read_table(spark, root, "documents"))


#: The same result in plain SQL.
DOCUMENT_COPIES_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM digests WINDOW same AS (PARTITION BY text_sha256)
"""
