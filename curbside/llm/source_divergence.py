"""How far the wording of each source is from that of the others.

Groups are the sources of a language.  A group's share of a term is its smoothed frequency
in billionths, and the divergence of two groups adds up, term by term, the squared
difference of their shares over the second one's.

The work is a cube with two axes of groups and one of terms, each cut into blocks.  A cell
of two group blocks and a term block gets the counts of just these, which are copied to
the cells that need them, and compares every group of one block with every group of the
other.  Sums over the term axis give the divergences.  Neither a source with most of the
rows nor a very common term weighs on a cell: cells hold counts, one per source and term.

All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.llm.words import LOWER, Words, slices
from curbside.session import run_folder, write_table
from curbside.sources.tables import read_table

#: Documents of a language that a term must be in.
LEAST_DOCS = 3
#: Terms reported per group.
TOP_TERMS = 200
#: Groups in a block, about.
BLOCK_GROUPS = 32
#: Counts in a term block, about.
BLOCK_COUNTS = 65_536
#: Shares are in units of one to so many.
UNITS = 1_000_000_000
_TEXT_BYTES = 3 << 20
_TERMS_AT_ONCE = 8192
_GAPS = np.zeros(256, bool)
_GAPS[:128] = True
_GAPS[65:91] = _GAPS[97:123] = False


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of slices of documents: (lang, source, term, n, docs)."""
    for batch in batches:
        group = pc.binary_join_element_wise(batch.column(0), batch.column(1), "\0").dictionary_encode().indices.to_numpy()
        for first, encoded in slices(batch.column(2), _TEXT_BYTES):
            words = Words(encoded, lower=True, gaps=_GAPS)
            if not len(words.starts):
                continue
            text = words.text_of()
            keys = words.hashes ^ (group[first:first + len(encoded)].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))[text]
            order = np.argsort(keys, kind="stable")
            keys, text = keys[order], text[order]
            new = np.concatenate([[True], keys[1:] != keys[:-1]])
            begins = np.flatnonzero(new)
            new[1:] |= text[1:] != text[:-1]
            # Words and the gaps between them lie end to end, so that one array holds both.
            edges = np.stack([words.starts, words.ends], axis=1).ravel()
            everything = pa.LargeStringArray.from_buffers(
                len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(LOWER[words.data]))
            rows = pa.array(first + text[begins])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows),
                 everything.take(pa.array(2 * order[begins])).cast(pa.string()),
                 pa.array(np.diff(np.append(begins, len(keys)))), pa.array(np.add.reduceat(new, begins, dtype=np.int64))],
                names=["lang", "source", "term", "n", "docs"])


def shares(counts: np.ndarray, total: int | np.ndarray) -> np.ndarray:
    """1 + floor(UNITS * (counts + 1) / total), by long division to stay within 64 bits."""
    rest, out = counts + 1, np.zeros(np.broadcast_shapes(np.shape(counts), np.shape(total)), np.int64)
    whole, rest = np.divmod(rest, total)
    out += whole
    for _ in range(3):
        whole, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + whole
    return out + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _cell(rows: pa.Table) -> pa.Table:
    """Partial divergences of a cell and, where both its blocks are one, the terms that set
    each of its groups most apart from the language.

    Rows without a term name the groups of the two blocks with their number of terms.
    """
    lang, low, high = (rows[c][0].as_py() for c in ("lang", "low", "high"))
    kept, all_terms = rows["n_terms"][0].as_py(), rows["lang_total"][0].as_py()
    heads = rows.filter(pc.is_null(rows["term"]))
    names, blocks = heads["source"].combine_chunks(), heads["own"].to_numpy()
    totals = heads["total"].to_numpy() + kept
    rows = rows.filter(pc.is_valid(rows["term"]))
    who = pc.index_in(rows["source"], names).to_numpy()
    terms = rows["term"].combine_chunks().dictionary_encode()
    term, n = terms.indices.to_numpy(), rows["n"].to_numpy()
    seen = len(terms.dictionary)
    out = []

    first, second = np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)
    sums = np.zeros((len(names), len(names)), np.int64)
    order = np.argsort(term, kind="stable")
    for at in range(0, seen, _TERMS_AT_ONCE):
        here = order[slice(*np.searchsorted(term[order], [at, at + _TERMS_AT_ONCE]))]
        held = np.zeros((len(names), min(_TERMS_AT_ONCE, seen - at)), np.int64)
        held[who[here], term[here] - at] = n[here]
        held = shares(held, totals[:, None])
        for i in first:
            sums[i, second] += gap(held[i], held[second]).sum(axis=1)
            if low != high:
                sums[second, i] += gap(held[second], held[i]).sum(axis=1)
    a, b = (x.ravel() for x in np.meshgrid(first, second, indexing="ij"))
    if low != high:
        a, b = np.append(a, b), np.append(b, a)
    a, b = a[a != b], b[a != b]
    # What a term adds that neither group has; the language may hold no term at all.
    none = shares(np.zeros(len(names), np.int64), np.maximum(totals, 1))
    out.append(pa.table({"source": names.take(pa.array(a)), "part": pa.array(["pair"] * len(a), pa.string()),
                         "item": names.take(pa.array(b)), "value": sums[a, b], "seen": np.full(len(a), seen),
                         "absent": gap(none[a], none[b])}))
    if low == high and len(n):
        p, q = shares(n, totals[who]), shares(rows["term_total"].to_numpy(), all_terms + kept)
        over = np.flatnonzero(p > q)
        best = pa.table({"source": rows["source"].combine_chunks().take(pa.array(over)), "item": rows["term"].combine_chunks().take(pa.array(over)),
                         "value": gap(p[over], q[over])}).sort_by(
            [("source", "ascending"), ("value", "descending"), ("item", "ascending")])
        if len(best):
            begins = np.flatnonzero(np.append(True, pc.not_equal(best["source"][1:], best["source"][:-1]).to_numpy()))
            place = np.arange(len(best)) - np.repeat(begins, np.diff(np.append(begins, len(best))))
            best = best.filter(pa.array(place < TOP_TERMS))
        zeros = np.zeros(len(best), np.int64)
        out.append(pa.table({"source": best["source"], "part": pa.array(["term"] * len(best), pa.string()),
                             "item": best["item"], "value": best["value"], "seen": zeros, "absent": zeros}))
    found = pa.concat_tables(out)
    return found.add_column(0, "lang", pa.array([lang] * len(found), pa.string()))


def _text(column: Column) -> Column:
    return F.coalesce(column.cast("string"), F.lit(""))


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source",
                      text_col: str = "text") -> DataFrame:
    """What sets each source of a language apart: (lang, source, part, item, value, rank).

    Terms are runs of letters and of characters beyond ASCII, with A-Z in lower case; only
    those in at least ``LEAST_DOCS`` documents of the language count.  Rows with part
    ``pair`` hold the divergence from each other source of the language, those with part
    ``term`` the ``TOP_TERMS`` terms that a source uses most beyond the language's share.
    Both are ranked from 1 by falling value, then by item.

    Null languages, sources and texts count as empty ones, and repeated rows as documents
    of their own.  Sources without terms are compared all the same; in a language without
    terms all divergences are 0.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(_text(docs[lang_col]).alias("lang"), _text(docs[source_col]).alias("source"),
                        _text(docs[text_col]).alias("text"))
    counts = (texts.mapInArrow(_counts, "lang string, source string, term string, n long, docs long")
              .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    of_term = Window.partitionBy("lang", "term")
    kept = write_table(
        counts.withColumn("term_docs", F.sum("docs").over(of_term)).withColumn("term_total", F.sum("n").over(of_term))
        .withColumn("first", F.row_number().over(of_term.orderBy("source")) == 1)
        .where(F.col("term_docs") >= LEAST_DOCS).drop("docs", "term_docs"), run_folder(spark, "term-counts"))

    langs = kept.groupBy("lang").agg(
        F.count_if("first").alias("n_terms"), F.sum("n").alias("lang_total"), F.count("*").alias("n_counts"))
    groups = texts.select("lang", "source").distinct().join(
        kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    plan = groups.groupBy("lang").agg(F.ceil(F.count("*") / BLOCK_GROUPS).alias("group_blocks")).join(
        langs, "lang", "left").select(
        "lang", "group_blocks", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_terms", "lang_total")),
        F.greatest(F.lit(1), F.ceil(F.coalesce("n_counts", F.lit(0)) / BLOCK_COUNTS)).alias("term_blocks"))
    plan = write_table(plan, run_folder(spark, "cube-plan"))

    heads = groups.join(plan, "lang").select(
        "*", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)).alias("term_block"),
        F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("term_total")
    ).withColumn("total", F.coalesce("total", F.lit(0)))
    slices_ = kept.join(plan, "lang").select(
        "*", F.pmod(F.xxhash64("term"), F.col("term_blocks")).alias("term_block"), F.lit(0).cast("long").alias("total"))
    cells = (heads.unionByName(slices_.drop("first"))
             .withColumn("own", F.pmod(F.xxhash64("source"), F.col("group_blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("group_blocks") - 1)))
             .select("lang", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "term_block",
                     "own", "source", "term", "n", "term_total", "total", "n_terms", "lang_total"))
    partial = write_table(
        cells.groupBy("lang", "low", "high", "term_block").applyInArrow(
            _cell, "lang string, source string, part string, item string, value long, seen long, absent long"),
        run_folder(spark, "partial-divergences"))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = (partial.where("part = 'pair'").groupBy("lang", "source", "part", "item")
             .agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"), F.first("absent").alias("absent"))
             .join(plan.select("lang", "n_terms"), "lang")
             .withColumn("value", F.col("value") + (F.col("n_terms") - F.col("seen")) * F.col("absent")))
    terms = partial.where("part = 'term'").withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= TOP_TERMS)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("rank", F.row_number().over(by_value)).select(columns).unionByName(terms.select(columns))


def document_divergence(spark: SparkSession, root: str) -> DataFrame:
    """The divergence report of the documents table."""
    return source_divergence(read_table(spark, root, "documents"))
