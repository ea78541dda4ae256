"""Each operator on small texts that the tests build, against brute force, laws and round
trips.  All texts, insults and disguises in them are made up for the tests."""

import collections
import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from curbside.llm import (
    compression_bands, exact_copies, near_copies, packing, repeated_lines, repeated_passages,
    source_mix, subword_classifier, toxicity, training_order,
)
from curbside.llm.words import Words, windows

from ..conftest import assert_same_rows, data_dir, duck_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, text_hash long, n_removed int"


def words(rng, n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def odd_rows():
    """Copies, near copies, shared passages and lines, nulls, repeats and extremes."""
    rng = random.Random(5)
    base, passage, line = words(rng, 300), words(rng, 70), words(rng, 12)
    texts = [None, "", "  \n\t ", "one", "one two three", base, base.replace(" ", "\n\n"), base.upper()]
    for i in range(12):
        changed = base.split()
        changed[20 * i] = f"new{i}"
        texts.append(" ".join(changed[i:]))
        texts.append(words(rng, 60 + i) + " " + passage + "\n" + words(rng, 40))
        texts.append(words(rng, 30) + "\n" + " ".join(w for k, w in enumerate(line.split()) if k != i) + "\n" + line)
    texts += ["same " * 400, "x" * 20000, words(rng, 30000), "é ü\x1c ß " * 30]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None, "r", i, 1)
            for i, t in enumerate(texts)]
    return rows + [rows[5], rows[0], (None, "no id here at all", None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    """The rows above, with more columns whose names operators could trip over."""
    more = {name: F.lit(i) for i, name in enumerate(("_id", "_hash", "_removed", "_gone", "document", "taken", "pass", "kept"))}
    return spark.createDataFrame(odd_rows(), SCHEMA).withColumns(more).repartition(3).cache()


def split(text):
    return (text or "").encode().split()


def test_word_windows_are_equal_when_words_are():
    a, b = Words([b"a b c d", b"b c", b"x" * 400 + b" c"]), Words([b"b\tc  d"])
    assert list(np.diff(a.first)) == [4, 2, 2]
    assert windows(a.hashes, 3)[1] == windows(b.hashes, 3)[0]
    assert len(set(a.hashes.tolist())) == 5


OPERATORS = {
    "compression": compression_bands.compression_bands,
    "copies": exact_copies.exact_copies,
    "near": near_copies.near_copies,
    "lines": repeated_lines.without_repeated_lines,
    "passages": repeated_passages.without_repeated_passages,
    "mix": source_mix.mixed_documents,
    "packed": packing.packed_sequences,
    "order": lambda d: training_order.training_order(d, vocabulary()),
}


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_empty_table_gives_no_rows(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).collect() == []


def test_compression_counts_and_verdicts(docs, spark):
    got = {r.doc_id: r for r in compression_bands.compression_bands(docs).collect()}
    for i, text, *_ in odd_rows()[:-3]:
        found, grams = split(text), collections.Counter()
        for k in range(len(found) - 2):
            grams[tuple(found[k:k + 3])] += 1
        again = {j for k in range(len(found) - 2) if grams[tuple(found[k:k + 3])] > 1 for j in (k, k + 1, k + 2)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(found), len(again))
        assert got[i].word_chars == sum(len(w.decode()) for w in found)
        lines = [line for line in (text or "").split("\n") if split(line)]
        assert got[i].n_dup_lines == len(lines) - len(set(lines))
        assert got[i].n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
        assert got[i].base_failed == (len(found) < 50 or 100 * len(again) > 50 * len(found))
        assert got[i].kept <= (not got[i].base_failed)
    prose = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").where("doc_id < 3").first().text
    noise = " ".join(hashlib.sha512(str(i).encode()).hexdigest() + chr(0x4e00 + 37 * i) * 9 for i in range(60))
    loop = " ".join(f"a{i} b{i % 7}" for i in range(40)) + "\n"
    made = spark.createDataFrame([(1, prose), (2, loop * 3 + words(random.Random(1), 5)), (3, None)], "doc_id long, text string")
    assert not any(r.kept for r in compression_bands.compression_bands(made).where("doc_id > 1").collect())
    assert compression_bands.in_band(3000, 0.45) and not compression_bands.in_band(3000, 0.05)
    assert not compression_bands.in_band(len(noise), 0.95)


def test_the_end_of_a_text_is_judged_like_the_rest():
    packer = compression_bands.zstandard.ZstdCompressor(level=3)
    rng = random.Random(3)
    prose = words(rng, 900).encode()[:4096]
    noise = rng.randbytes(4000)
    assert compression_bands.compression(prose + noise, packer)[1] == 0.5
    assert compression_bands.compression(noise, packer)[1] == 1 and compression_bands.compression(prose, packer)[1] == 0


def test_exact_copies_match_a_plain_grouping(docs):
    groups = collections.defaultdict(list)
    rows = [(r[0], re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "")) for r in odd_rows() if r[0] is not None]
    for i, text in rows:
        groups[text].append(i)
    want = sorted((i, min(groups[text]), len(groups[text]), hashlib.sha256(text.encode()).hexdigest()) for i, text in rows)
    got = exact_copies.exact_copies(docs.where("doc_id IS NOT NULL")).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_exact_copies_match_sql(docs, spark):
    import duckdb
    con = duckdb.connect()
    con.register("rows", docs.select("doc_id", "text").toArrow())
    con.execute("CREATE VIEW documents AS SELECT * FROM rows WHERE doc_id IS NOT NULL")
    assert_same_rows(exact_copies.exact_copies(docs.where("doc_id IS NOT NULL")),
                     duck_rows(con, exact_copies.DOCUMENT_COPIES_SQL))


@pytest.mark.parametrize("large, block", [(50_000, 1_000_000), (2, 400)])
def test_near_copies_match_all_pairs(docs, monkeypatch, large, block):
    monkeypatch.setattr(near_copies, "LARGE_KEY", large)
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", block)
    sets = {}
    for i, text, *_ in odd_rows()[:-1]:
        w = [x.lower() for x in split(text)]
        sets[i] = frozenset(zip(w, w[1:], w[2:], w[3:])) if len(w) > 3 else frozenset([tuple(w)] if w else [])
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_copies.near_copies(docs).where("doc_id IS NOT NULL").collect()
    assert len(got) == len(odd_rows()) - 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(sets) - 10


def test_pipeline_drops_near_copies_that_share_four_fifths_of_five_word_shingles(spark):
    text = [f"w{i}" for i in range(100)]
    both = text[:20] + ["new"] + text[21:50] + ["new"] + text[51:]
    far = [f"new{i}" if i in (10, 30, 50) else w for i, w in enumerate(text)]
    rows = [(i, " ".join(t)) for i, t in enumerate([text, both, far])]
    # 86 of 106 five-word shingles are in common with the second text, 81 of 111 with the third;
    # of four-word shingles 89 of 105 with the second.
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, "").collect()) == [0, 2]
    assert near_copies.first_of_each(docs).count() == 3


def test_repeated_passages_match_brute_force(docs):
    found, first = {i: split(t) for i, t, *_ in odd_rows()[:-1]}, {}
    for i in sorted(found):
        for k in range(len(found[i]) - 49):
            first.setdefault(tuple(found[i][k:k + 50]), i)
    for r in repeated_passages.without_repeated_passages(docs).where("doc_id IS NOT NULL").collect():
        w = found[r.doc_id]
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < r.doc_id for j in range(k, k + 50)}
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
        assert r.kept.encode() == b" ".join(x for k, x in enumerate(w) if k not in gone)


def one_edit_apart(a, b):
    """Whether two lines are equal or one changed, added or missing word apart."""
    short, long = sorted((a, b), key=len)
    if a == b or len(long) < 4 or len(long) - len(short) > 1:
        return a == b
    if len(long) > len(short):
        return any(long[:k] + long[k + 1:] == short for k in range(len(long)))
    return sum(x != y for x, y in zip(a, b)) == 1


def lines_gone(rows):
    """Per document, the number of lines within one edit of an earlier line."""
    seen, gone = set(), {}
    for i, text in rows:
        gone[i] = 0
        for line in (text or "").split("\n"):
            w = tuple(split(line))
            if w:
                gone[i] += any(one_edit_apart(w, other) for other in seen)
                seen.add(w)
    return gone


def test_repeated_lines_match_brute_force(docs):
    got = repeated_lines.without_repeated_lines(docs).where("doc_id IS NOT NULL").collect()
    expected = lines_gone([row[:2] for row in odd_rows()[:-3]])
    assert {r.doc_id: r.n_removed for r in got} == expected


@pytest.mark.parametrize("size", [4, 5, 7, 8, 24, 25, 26, 120])
def test_lines_of_any_length_go_when_one_word_differs(spark, size):
    line = [f"w{i}" for i in range(size)]
    changed = [line[:k] + new + line[k + 1:] for k in (0, size // 2 - 1, size // 2, size - 1) for new in (["x"], ["x", line[k]])]
    far = ["y", *line[1:-1], "y"]
    rows = [(i, " ".join(t)) for i, t in enumerate([line, *changed, far])]
    got = repeated_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in got} == {i: int(0 < i < len(rows) - 1) for i in range(len(rows))}


def test_short_lines_go_when_equal_and_stay_when_a_word_differs(spark):
    texts = ["All rights reserved.\nYes\n\n", "Yes\n\nAll rights  reserved.", "No\nAll rights waived.\nAll rights", " \n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in repeated_lines.without_repeated_lines(docs).collect()}
    assert got == {0: texts[0], 1: "", 2: texts[2], 3: texts[3]}


def test_lines_two_edits_apart_stay_though_they_share_a_variant(spark):
    rng = random.Random(8)
    line = "a a b c d e f g h i".split()
    rows = [(0, " ".join(line)), (1, " ".join(line[1:5] + line[:1] + line[5:])), (2, "a b a c d e f g h i")]
    for i in range(3, 150):
        changed = list(line)
        for _ in range(rng.randrange(4)):
            k = rng.randrange(len(changed))
            changed[k:k + 1] = rng.choice([[], ["x"], ["y"], [changed[k], "a"], [changed[k], changed[k]]])
        rows.append((i, " ".join(changed)))
    got = repeated_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in got} == lines_gone(rows)


def test_filter_of_common_lines_is_as_large_as_its_keys_need(spark):
    texts = spark.createDataFrame([("the same line here\nanother",), ("the same line here\nother",)], "text string")
    assert repeated_lines._common_keys(texts, repeated_lines._half_marks).value.nbytes < 100
    assert repeated_lines.filter_bits(0) == 64
    assert repeated_lines.filter_bits(1 << 40) == repeated_lines.FILTER_BITS


def test_mix_comes_near_its_targets_and_repeats_itself(docs, spark):
    real = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    listed, pieces = source_mix.mix_sources(real)
    taken = listed.join(pieces.groupBy("row").agg(F.sum("n_words").alias("taken")), "row", "left").fillna(0)
    assert taken.where("taken > 2 * size").isEmpty()
    for r in taken.groupBy("source").agg(F.sum("taken").alias("t"), F.first("target").alias("target")).collect():
        assert abs(r.t - r.target) < 0.02 * r.target
    again = source_mix.mixed_documents(docs)
    assert again.columns == docs.columns
    whole = collections.defaultdict(set)
    for i, text, *_ in odd_rows():
        whole[i].add(" " + " ".join((text or "").split()) + " ")
    mixed = again.collect()
    # Every row is an unbroken run of its text's words, and the rows hold all that the mix takes.
    assert all(any(" " + " ".join(r.text.split()) + " " in text for text in whole[r.doc_id]) for r in mixed)
    assert sum(len(split(r.text)) for r in mixed) == source_mix.mix_sources(docs)[1].agg(F.sum("n_words")).first()[0]
    assert sorted(map(str, again.collect())) == sorted(map(str, source_mix.mixed_documents(docs).collect()))


def test_slots_of_the_mix_are_never_broadcast(docs):
    _, pieces = source_mix.mix_sources(docs)
    assert pieces.collect()
    plan = pieces._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan
    assert re.search(r"SortMergeJoin(\(.*?\))? \[source_key#\d+, block#", plan.split("== Initial Plan ==")[0])


def test_permutations_hit_every_slot_once(spark):
    for n in (1, 2, 7, 100, 1025):
        assert sorted(training_order.slot_of(np.arange(n), n, 3)) == list(range(n))
        placed = spark.range(n).select(source_mix.place(F.col("id"), F.lit(n), F.lit(9)).alias("p"))
        assert sorted(r.p for r in placed.collect()) == list(range(n))


def test_packing_obeys_capacity_and_conflicts(docs):
    rows = packing.pack_documents(docs, 500).collect()
    texts = {i: t for i, t, *_ in odd_rows()}
    bins = collections.defaultdict(list)
    for r in rows:
        bins[r.bin].append(r)
    assert sum(r.n_words for r in rows) == sum(len(split(t)) for _, t, *_ in odd_rows())
    for held in bins.values():
        assert sum(r.n_words for r in held) <= 500
        assert len({texts[r.row.doc_id] for r in held}) == len(held)
    # The tightest bin that fits and does not clash: 6 goes beside 4 unless they are copies.
    assert packing.pack([7, 6, 4, 3], [0, 1, 2, 3], [-1, -1, -1, -1], 10) == [0, 1, 1, 0]
    assert packing.pack([7, 6, 4, 3], [0, 1, 2, 3], [-1, 0, 0, -1], 10) == [0, 1, 2, 0]


def test_training_order_round_trip(docs, spark, tmp_path):
    records = training_order.training_order(docs, vocabulary(), length=64, shard_sequences=100)
    rows = records.collect()
    assert [r.slot for r in rows] == list(range(len(rows)))
    index = training_order.write_shards(records, f"file:{tmp_path}/shards")
    assert training_order.address("/a/b") == "file:///a/b" and training_order.address("hdfs://x:9/a") == "hdfs://x:9/a"
    assert index.orderBy("slot").collect() == [r[:-1] for r in rows]
    with open(vocabulary(), "rb") as file:
        encoder = training_order.Encoder(file.read())
    parts = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in rows:
        with open(tmp_path / "shards" / f"shard-{r.shard:06d}.bin", "rb") as file:
            file.seek(r.byte_offset)
            assert file.read(128) == r.tokens
        ids, at = np.frombuffer(r.tokens, "<u2").tolist(), 0
        for piece in r.documents:
            parts[piece.doc_id][piece.part].append(ids[at:at + piece.n_tokens])
            at += piece.n_tokens
        assert at == 64 or set(ids[at:]) == {encoder.end}
    assert sum(p.n_tokens for r in rows for p in r.documents) > 64 * (len(rows) - 3)
    copies = collections.Counter(i for i, *_ in odd_rows())
    for i, text, *_ in odd_rows():
        if copies[i] == 1:
            (ids,) = zip(*(parts[i][k] for k in sorted(parts[i])))
            ids = [token for piece in ids for token in piece]
            assert ids[-1] == encoder.end and encoder.encoding.decode(ids[:-1]) == (text or "")
        else:
            # Copies may be cut at different places; none of their tokens is missing.
            length = len(encoder.encode(text)) // 2 + 1
            assert sum(len(piece) for k in parts[i] for piece in parts[i][k]) == copies[i] * length


@pytest.mark.parametrize("job, label, folds, fold, least", [
    (subword_classifier.document_quality, "quality", 5, 0, 0.9), (toxicity.document_toxicity, "toxic", 4, 2, 0.9)])
def test_classifiers_tell_held_out_documents(spark, job, label, folds, fold, least):
    root = data_dir("sf0.01")
    scored = job(spark, root)
    rows = scored.join(spark.read.parquet(root + "/labels.parquet"), "doc_id").where("held_out").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % folds == fold for r in rows)
    good, bad = ([r.score for r in rows if r[label] == k] for k in (1, 0))
    assert sum((a > b) + (a == b) / 2 for a in good for b in bad) / len(good) / len(bad) > least
    assert scored.count() == 1000


def test_disguised_words_are_restored(spark):
    text = "you are an idiot and a stupid moron " * 20
    model = toxicity.character_model(spark.createDataFrame([(text,)], "text string"))
    restore = toxicity.Restorer(model)
    assert restore([b"an 1d10t (i d i o t) st00pid moooron. 2021 a b"])[0].startswith(b"an idiot (idiot")
    assert restore([b"plain words stay, 12:30"]) == [b"plain words stay, 12:30"]


def test_disguises_of_every_kind_reach_the_decoder(spark):
    text = "you are an idiot and a stupid moron, what an ass " * 20
    restore = toxicity.Restorer(toxicity.character_model(spark.createDataFrame([(text,)], "text string")))
    for disguised, plain in ((b"an a$$ here", b"an ass here"), (b"an idi07.", b"an idiot."), (b"so 1 d 1 0 t", b"so idiot"),
                             (b"an iiddiioott!", b"an idiot!")):
        assert restore([disguised]) == [plain]


def test_very_long_runs_are_encoded_and_decoded_in_time(spark):
    with open(vocabulary(), "rb") as file:
        encoder = training_order.Encoder(file.read())
    for text in (" " * 1_000_000 + "end", "a" + "\n" * 1_000_000, "b" * 300_000):
        assert encoder.encoding.decode(np.frombuffer(encoder.encode(text), "<u2").tolist()) == text
    assert encoder.encode("a  b\n\n c") == np.array(encoder.encoding.encode_ordinary("a  b\n\n c"), "<u2").tobytes()
    restore = toxicity.Restorer(toxicity.character_model(spark.createDataFrame([("some words",)], "text string")))
    began = time.monotonic()
    assert restore([random.Random(1).randbytes(500_000).hex().encode()])
    assert time.monotonic() - began < 60


def test_classifiers_score_no_rows_of_an_empty_table(spark):
    docs, labels = (spark.createDataFrame([], s) for s in (SCHEMA, "doc_id long, quality int, toxic int"))
    for scorer in (subword_classifier.quality_scorer, toxicity.toxicity_scorer):
        assert docs.select(scorer(docs, labels, F.lit(True))("text")).collect() == []


def test_classifiers_score_odd_texts_without_labels(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for scorer in (subword_classifier.quality_scorer, toxicity.toxicity_scorer):
        scores = [r.s for r in docs.select(scorer(docs, labels, F.lit(True))("text").alias("s")).collect()]
        assert scores == [0.5] * len(odd_rows())


def test_pipeline_stages_keep_columns_and_clean_documents(spark, docs):
    root, kept = data_dir("sf0.001"), docs
    for name, stage in corpus_pipeline.STAGES:
        kept = corpus_pipeline.write_table(stage(spark, kept, root), corpus_pipeline.run_folder(spark, name))
        assert name == "pack" or kept.columns == docs.columns
    assert kept.columns == ["bin", "doc_ids", "n_words", "text"]
