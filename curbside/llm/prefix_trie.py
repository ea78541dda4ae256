"""The trie of conversation prefixes: which openings are shared, and what sharing them saves.

Every distinct sequence of first turns is a node.  Sequences are cut at half their depth.
The prefix up to the cut gets a name, a digest of the name it starts from and the turns
since; the upper halves then span a trie of half the depth, and the lower halves a forest
whose roots are the names.  Both are cut again in the same way, all at once, until pieces
are one turn long: each is then a node that knows its parent.  Depth d takes log2(d) cuts.

Conversations longer than ``PIECE`` turns are rows of several pieces.  The names at which
these meet come from a trie of whole pieces, built the same way.

A node belongs to its smallest conversation, so each conversation owns the lower end of its
path.  Totals of the owned nodes are summed from the end up, first within pieces and then
across them, and every node adds up what its members bring.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.session import run_folder, write_table

#: Turns that one row holds, at most; a power of two.
PIECE = 512
ROOT = ""


def _name(start: Column, turns: Column) -> Column:
    """The name of the prefix that goes on from ``start`` by ``turns``."""
    return F.md5(F.concat(start, F.array_join(turns, "")))


def in_order(turns: DataFrame, key: str, order: list[str], keep: list[str]) -> DataFrame:
    """(key, at, *keep): the place of each row among those of its key, from 0.

    Rows are sorted over all tasks, so that one key may hold any share of them: a row's
    place is its place in its task plus the rows of its key in earlier tasks.
    """
    # Equal rows would all go to one task; their number deals them out.
    by = [key, *order, "_row"]
    dealt = write_table(turns.withColumn("_row", F.monotonically_increasing_id())
                        .repartitionByRange(*by).sortWithinPartitions(*by)
                        .select(key, *keep, F.monotonically_increasing_id().alias("_row")),
                        run_folder(turns.sparkSession, "ordered-turns"))
    task = F.shiftright("_row", 33)
    counts = dealt.groupBy(key, task.alias("_task")).agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy(key).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col(key).alias("_key"), "_task",
                           (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return dealt.join(starts, (F.col(key) == F.col("_key")) & (task == F.col("_task"))).select(
        key, (F.col("_row") + F.col("_shift")).alias("at"), *keep)


def prefix_names(turns: DataFrame) -> DataFrame:
    """Names of all prefixes: (conv_id, at, name, parent), one row per row of (conv_id, at,
    digest); ``name`` covers the turns up to ``at``, ``parent`` those before.
    """
    spark = turns.sparkSession
    deepest = turns.agg(F.max("at")).first()[0] or 0
    piece = F.floor(F.col("at") / PIECE)
    pieces = turns.groupBy("conv_id", piece.alias("piece")).agg(
        F.array_sort(F.collect_list(F.struct("at", "digest")))["digest"].alias("turns"))
    if deepest < PIECE:
        width = 1 << int(deepest).bit_length()
        state = pieces.withColumn("start", F.lit(ROOT)).withColumn("end", F.lit(None).cast("string"))
    else:
        width = PIECE
        pieces = write_table(pieces, run_folder(spark, "turn-pieces"))
        whole = pieces.where(F.size("turns") == PIECE).select(
            "conv_id", F.col("piece").alias("at"), _name(F.lit(ROOT), F.col("turns")).alias("digest"))
        cuts = prefix_names(whole)
        ends = cuts.select("conv_id", F.col("at").alias("piece"), F.col("name").alias("end"))
        starts = cuts.select("conv_id", (F.col("at") + 1).alias("piece"), F.col("name").alias("start"))
        state = (pieces.join(starts, ["conv_id", "piece"], "left").join(ends, ["conv_id", "piece"], "left")
                 .withColumn("start", F.coalesce("start", F.lit(ROOT))))
    state = state.select("conv_id", (F.col("piece") * PIECE).alias("at"), "turns", "start", "end")
    while width > 1:
        width //= 2
        upper = F.slice("turns", 1, width)
        state = state.withColumn("cut", F.when(F.size("turns") >= width, _name(F.col("start"), upper)))
        halves = F.array(
            F.struct("at", upper.alias("turns"), "start", F.col("cut").alias("end")),
            F.struct((F.col("at") + width).alias("at"), F.slice("turns", width + 1, width).alias("turns"),
                     F.col("cut").alias("start"), "end"))
        state = state.select("conv_id", F.explode(halves).alias("half")).select("conv_id", "half.*").where(F.size("turns") > 0)
    return state.select("conv_id", "at", F.coalesce("end", _name(F.col("start"), F.col("turns"))).alias("name"),
                        F.col("start").alias("parent"))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of rows sorted by (name, id) as comma-joined runs: (name, first_id, ids)."""
    for batch in batches:
        names, ids = (batch.column(i).to_pylist() for i in (0, 1))
        begins = [i for i in range(len(names)) if not i or names[i] != names[i - 1]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([names[i] for i in begins], pa.string()), pa.array([ids[i] for i in begins], pa.int64()),
             pa.array([",".join(map(str, ids[i:k])) for i, k in zip(begins, [*begins[1:], len(ids)])], pa.string())],
            names=["name", "first_id", "ids"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each name's runs, which come in order; only one hash is held."""
    last, state = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if name == last:
                state.update(b",")
            else:
                if state:
                    done.append((last, state.hexdigest()))
                last, state = name, hashlib.sha256()
            state.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.string()), pa.array([h for _, h in done], pa.string())],
                                         names=["name", "ends_sha256"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([state.hexdigest()])], names=["name", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """(name, ends_sha256): the SHA-256 of the sorted, comma-joined ids of (name, conv_id)."""
    runs = (ends.repartitionByRange("name", "conv_id").sortWithinPartitions("name", "conv_id")
            .mapInArrow(_joined, "name string, first_id long, ids string"))
    return (runs.repartition("name").sortWithinPartitions("name", "first_id").select("name", "ids")
            .mapInArrow(_hashed, "name string, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included:

    - ``conv_id``: the smallest conversation that starts with it; ``depth``: its turns
    - ``parent_conv_id``: the same of the sequence one turn shorter, null for the empty one
    - ``n_convs``: conversations that start with it; ``n_children``: sequences one turn
      longer; ``n_leaves``: sequences below it, itself included, that none goes on from
    - ``saved_tokens``: over all of these, characters of the last turn times the
      conversations but one, which need not be encoded again
    - ``ends_sha256``: SHA-256 of the ids of the conversations that end here

    ``conversations`` may name ids that have no turns.  Turns without an order come first;
    equal places are ordered by role and text, and repeated rows are turns of their own.
    Null roles and texts count as empty.  Rows with a null id are left out.  Without any
    conversation there is no row.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in (role_col, text_col))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    known = turns.select(turns[id_col].cast("long").alias("conv_id"), turns[turn_col].alias("turn"), role.alias("role"),
                         text.alias("text"), digest.alias("digest"), F.length(text).cast("long").alias("chars"))
    ordered = write_table(in_order(known.where("conv_id IS NOT NULL"), "conv_id", ["turn", "role", "text"], ["digest", "chars"]),
                          run_folder(spark, "turns"))
    ids = turns.select(turns[id_col].cast("long").alias("conv_id"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select(conversations[id_col].cast("long").alias("conv_id")))
    lengths = ids.where("conv_id IS NOT NULL").distinct().join(
        ordered.groupBy("conv_id").agg(F.count("*").alias("length")), "conv_id", "left").select(
        "conv_id", F.coalesce("length", F.lit(0)).alias("length"))
    lengths = write_table(lengths, run_folder(spark, "conversation-lengths"))
    steps = prefix_names(ordered).join(ordered.select("conv_id", "at", "chars"), ["conv_id", "at"]).select(
        "conv_id", (F.col("at") + 1).alias("depth"), "name", "parent", "chars")
    roots = lengths.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("name"),
                           F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("chars"))
    paths = write_table(steps.unionByName(roots).join(lengths, "conv_id"), run_folder(spark, "paths"))

    nodes = write_table(
        paths.groupBy("name").agg(
            F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
            F.count("*").alias("n_convs"), ((F.count("*") - 1) * F.first("chars")).alias("saved"),
            (F.max("length") == F.first("depth")).cast("long").alias("leaf")), run_folder(spark, "nodes"))

    owned = paths.select("conv_id", "depth", "name").join(
        nodes.select("conv_id", "depth", "saved", "leaf", F.lit(1).cast("long").alias("own")), ["conv_id", "depth"], "left").fillna(
        0, ["saved", "leaf", "own"]).withColumn("piece", F.floor(F.col("depth") / PIECE))
    whole = owned.groupBy("conv_id", "piece").agg(F.sum("saved").alias("saved_all"), F.sum("leaf").alias("leaf_all"),
                                                  F.max(F.when(F.col("depth") % PIECE == 0, F.col("own"))).alias("next_own"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("piece"))
    lower = below.rowsBetween(Window.unboundedPreceding, -1)
    grafts = whole.select("conv_id", "piece", F.coalesce(F.sum("saved_all").over(lower), F.lit(0)).alias("saved_below"),
                          F.coalesce(F.sum("leaf_all").over(lower), F.lit(0)).alias("leaf_below"),
                          F.coalesce(F.lag("next_own").over(below), F.lit(0)).alias("next_own"))
    inside = Window.partitionBy("conv_id", "piece").orderBy(F.desc("depth"))
    upward = inside.rowsBetween(Window.unboundedPreceding, 0)
    brought = (owned.join(grafts, ["conv_id", "piece"]).select(
        "name", (F.sum("saved").over(upward) + F.col("saved_below")).alias("saved"),
        (F.sum("leaf").over(upward) + F.col("leaf_below")).alias("leaves"),
        F.coalesce(F.lag("own").over(inside), F.col("next_own")).alias("children")))
    totals = brought.groupBy("name").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"),
                                         F.sum("children").alias("n_children"))
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    digests = end_digests(paths.where("depth = length").select("name", "conv_id"))
    return (nodes.join(totals, "name").join(parents, "parent", "left").join(digests, "name", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))
