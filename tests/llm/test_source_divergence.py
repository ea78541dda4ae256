"""Divergences against a plain count over small made-up texts."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from curbside.llm import source_divergence as sd

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def brute_force(rows):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = [t.translate(CAPITALS) for t in TERM.findall(text or "")]
        groups.add((lang, source))
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = []
    for lang, source in groups:
        kept = [t for t, n in documents[lang].items() if n >= 3]
        sources = [s for other, s in groups if other == lang]

        def shares(names):
            held = {t: sum(counts[lang, s][t] for s in names) for t in kept}
            total = sum(held.values()) + len(kept)
            return {t: 1 + 10 ** 9 * (n + 1) // total for t, n in held.items()}

        p, everywhere = shares([source]), shares(sources)
        pairs = []
        for item in set(sources) - {source}:
            q = shares([item])
            pairs.append((sum((p[t] - q[t]) ** 2 // q[t] for t in kept), item))
        terms = [((p[t] - everywhere[t]) ** 2 // everywhere[t], t) for t in kept
                 if counts[lang, source][t] and p[t] > everywhere[t]]
        for part, found, most in (("pair", pairs, None), ("term", terms, 200)):
            found.sort(key=lambda x: (-x[0], x[1].encode()))
            out += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(found[:most], 1)]
    return sorted(out)


def made_up(n_sources):
    """Texts of made-up words, a third of them from one source, with odd rows."""
    words = [f"{a}{b}{c}" for a in ("Ba", "é", "zu") for b in ("ka", "LÖ", "mi", "no") for c in "xyzäq"]
    rows = []
    for i in range(240):
        source = "s0" if i % 3 == 0 else f"s{i % n_sources}"
        text = " ".join(words[(i * k * k + k + i // 7) % len(words)] for k in range(i % 23)) + f"\n{i}-the_The,"
        rows.append((i, ("en", "fr")[i % 5 == 0], source, text))
    return rows + [(900, None, None, None), (901, "en", "silent", ""), (902, "en", None, "the only"),
                   (903, "xx", "a", "rare"), (904, "xx", "b", None), (905, "fr", "s1", "ba " * 3000), rows[0], rows[0]]


@pytest.mark.parametrize("blocks", [(32, 65_536), (3, 40)])
def test_divergences_match_a_plain_count(spark, monkeypatch, blocks):
    monkeypatch.setattr(sd, "BLOCK_GROUPS", blocks[0])
    monkeypatch.setattr(sd, "BLOCK_COUNTS", blocks[1])
    rows = made_up(11)
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
    docs = docs.withColumn("term", F.lit(1)).withColumn("own", F.lit(2)).withColumn("total", F.lit("x"))
    got = sd.source_divergence(docs)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, source string, text string")
    assert sd.source_divergence(docs).collect() == []


def test_shares_stay_exact_beyond_64_bits():
    counts, total = 7 * 10 ** 12 + 3, 9 * 10 ** 12 + 11
    assert sd.shares(sd.np.array([counts]), total)[0] == 1 + 10 ** 9 * (counts + 1) // total
