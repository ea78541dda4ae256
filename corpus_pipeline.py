"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder of the tables) and returns documents with the columns
it was given; the last one returns packed sequences.  Between stages the documents are
written and read again, so a lost executor never sets a run back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.near_copies import first_of_each
from curbside.llm.packing import packed_sequences
from curbside.llm.repeated_lines import without_repeated_lines
from curbside.llm.source_mix import mixed_documents
from curbside.llm.subword_classifier import GOOD, quality_scorer
from curbside.session import run_folder, write_table
from curbside.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on all labels, accepts."""
    score = quality_scorer(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    return docs.where(score(docs["text"]) >= GOOD)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines of earlier ones; those left without a word go."""
    kept = without_repeated_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast("long"))
    return kept.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies, which share 80% of their five-word shingles."""
    return first_of_each(docs, shingle=5, percent=80)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Words of each source in their target share; some documents come in two passes."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of fixed capacity, without two passes of a document in one."""
    return packed_sequences(docs)


STAGES = [
    ("quality", good_quality),
    ("lines", new_lines),
    ("near_copies", one_of_each),
    ("mix", mixed),
    ("pack", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), run_folder(spark, f"corpus-{name}"))
    return docs
