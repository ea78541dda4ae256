"""Column functions on texts, and keys that tell rows apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def word_runs(text: Column, pieces: Column) -> Column:
    """The words of each of ``pieces``, an array of (first_word, n_words), with the white
    space that follows each in the text."""
    words = F.split(F.regexp_replace(text, r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")

    def join(words: Column) -> Column:
        return F.transform(pieces, lambda piece: F.array_join(
            F.slice(words, (piece["first_word"] + 1).cast("int"), piece["n_words"].cast("int")), ""))

    # As the argument of a function the words are split once, not once for each piece.
    return F.transform(F.array(words), join)[0]


def with_row(docs: DataFrame) -> DataFrame:
    """Adds ``row``, a key of its own for each row of (doc_id, text_hash, ...).

    Rows that repeat a document are numbered; they are alike, so it does not matter which
    gets which number.
    """
    alike = Window.partitionBy("doc_id", "text_hash").orderBy("source")
    return docs.withColumn("row", F.struct("doc_id", "text_hash", F.row_number().over(alike).alias("copy")))


def join_texts(docs: DataFrame, pieces: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``pieces`` (with ``row``) beside their document, whose columns are fields of ``document``.

    Texts are shuffled once, and repeated documents are held once.
    """
    held = (docs.select(docs[id_col].alias("_id"), F.xxhash64(docs[text_col]).alias("_hash"),
                        F.struct(*(docs[c] for c in docs.columns)).alias("document"))
            .groupBy("_id", "_hash").agg(F.first("document").alias("document")))
    return pieces.join(held, F.col("row.doc_id").eqNullSafe(F.col("_id"))
                       & (F.col("row.text_hash") == F.col("_hash"))).drop("_id", "_hash")
