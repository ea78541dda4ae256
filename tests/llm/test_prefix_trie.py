"""The trie of prefixes against one built in plain Python, over made-up turns."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from curbside.llm import prefix_trie as pt

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(rows, others=()):
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: tuple(t[2:] for t in sorted(turns)) for conv, turns in found.items()}
    paths |= {conv: () for conv in others if conv not in paths}
    members = defaultdict(list)
    for conv in sorted(paths):
        for depth in range(len(paths[conv]) + 1):
            members[paths[conv][:depth]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in members[node] if len(paths[c]) == len(node))
        out.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                    len(below), leaves[node], saved[node], sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


def made_up():
    rows = []
    for conv in range(120):
        for turn in range(conv * 7 % 12):
            text = ("hello", "héllo 😀", "")[conv % (turn + 1) % 3] if turn < 6 else str(conv // 9)
            rows.append((conv, turn, ("user", "assistant")[turn % 2], text))
    # Equal places, repeated rows, nulls, and one long conversation that others begin like.
    rows += [(200, 1, "user", "b"), (200, 1, "user", "a"), (200, None, None, None), (200, 1, "user", "a"), (None, 1, "user", "x")]
    for conv, length in ((300, 75), (301, 64), (302, 65), (303, 16), (304, 75), (305, 33)):
        rows += [(conv, t, "user", f"line {t}") for t in range(length)]
    return rows + [(305, 40, "user", "else")]


@pytest.mark.parametrize("piece", [512, 4, 16])
def test_the_trie_matches_one_built_in_plain_python(spark, monkeypatch, piece):
    monkeypatch.setattr(pt, "PIECE", piece)
    rows = made_up()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = turns.withColumn("at", F.lit(1)).withColumn("name", F.lit("x")).withColumn("_row", F.lit(3))
    empty = spark.createDataFrame([(7777,), (3,)], "conv_id long")
    got = pt.prefix_trie(turns, empty)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == brute_force(rows, [7777, 3])


def test_tables_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert pt.prefix_trie(turns).collect() == []
    one = pt.prefix_trie(turns, spark.createDataFrame([(5,)], "conv_id long")).collect()
    assert [tuple(r) for r in one] == [(5, 0, None, 1, 0, 1, 0, sha256(b"5").hexdigest())]
