"""A bounded, balanced sample of labelled texts to fit a classifier on."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Sample:
    """Texts with their 0/1 labels, and how the labels fall over all labelled rows.

    ``shift`` turns the log odds a model learns from the balanced sample into those of
    all labelled rows.
    """

    texts: list[str]
    labels: list[int]
    counts: dict[int, int]

    @property
    def shift(self) -> float:
        drawn = [self.labels.count(k) + 1 for k in (0, 1)]
        return math.log((self.counts.get(1, 0) + 1) / (self.counts.get(0, 0) + 1)) - math.log(
            drawn[1] / drawn[0])

    @property
    def base_rate(self) -> float:
        """The share of label 1, drawn to a half where there are few labels."""
        return (self.counts.get(1, 0) + 1) / (sum(self.counts.values()) + 2)


def held_out(id_col: Column, folds: int, fold: int) -> Column:
    """Whether a document is kept from training: CRC-32 of its id as text, by fold."""
    return F.coalesce(F.crc32(id_col.cast("string")) % folds == fold, F.lit(False))


def sample(docs: DataFrame, labels: DataFrame, label: str, train: Column, per_class: int,
           id_col: str = "doc_id", text_col: str = "text") -> Sample:
    """Up to ``per_class`` texts of either label among the ``train`` rows of ``labels``.

    Rows are drawn by a hash of their id, so reruns draw the same ones.  Labels other than
    0 and 1 are left out; an id labelled twice counts with its smallest label.
    """
    known = (labels.where(train & labels[label].isin(0, 1))
             .groupBy(labels[id_col].cast("long").alias("_id")).agg(F.min(label).cast("int").alias("_label")))
    counts = {row["_label"]: row["count"] for row in known.groupBy("_label").count().collect()}
    drawn = None
    for value in (0, 1):
        part = known.where(F.col("_label") == value).orderBy(F.xxhash64("_id"), "_id").limit(per_class)
        drawn = part if drawn is None else drawn.unionAll(part)
    # At most 2 * per_class ids, so they always fit a broadcast.
    rows = (docs.select(docs[id_col].cast("long").alias("_id"), docs[text_col].alias("_text"))
            .join(F.broadcast(drawn), "_id").orderBy(F.xxhash64("_id"), "_text")
            .select("_text", "_label").limit(2 * per_class).collect())
    return Sample([row["_text"] or "" for row in rows], [row["_label"] for row in rows], counts)
