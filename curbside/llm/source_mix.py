"""Mix sources to target weights, in blocks of words.

The words of each source, laid end to end, are packed into blocks of fixed length.  The
output is a row of shards with a fixed number of block slots.  Each shard draws how many
slots each source gets: the whole part of its expected number, plus a multinomial draw of
what is left over.  A source's slots, counted over all shards, run through a pseudorandom
permutation of its block numbers, and again for every further pass; blocks are then
joined to slots by source and number.

Everything is DataFrame functions.  No source is ever sorted or counted in one task: block
numbers come from the sums of small buckets of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.llm.text_columns import join_texts, with_row, word_count, word_runs
from curbside.session import run_folder, write_table
from curbside.sources.tables import read_table

BLOCK_WORDS = 64
#: Slots of a shard, about.
SHARD_SLOTS = 8192
#: Documents that share a bucket, on average.
BUCKET_DOCS = 2000
#: Weights by turns over the sources in order of their names.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix per word of input, and of a source at most.
SHARE, MOST = 1.5, 2.0
_ROUNDS = 20


def source_key(source: Column) -> Column:
    """The source as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def targets(sizes: DataFrame) -> DataFrame:
    """Words each source gives: (source, source_size, target), one row per source.

    The share of all words is dealt by weight.  A source whose part is above twice its
    size gives just that, and the excess is dealt to the others by weight until none is
    above.  In order of size per weight, the sources that stop are the first ones, so one
    running sum finds them all.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), turn))
    first = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before = first.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    capped = F.coalesce(F.sum("source_size").over(before), F.lit(0)) * MOST
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * SHARE - capped) / weight_left
    ranked = weighed.withColumn("level", level).withColumn(
        "stops", F.col("level") * F.col("weight") > F.col("source_size") * MOST)
    # The level at the first source that does not stop holds for all after it.
    going = F.first(F.when(~F.col("stops"), F.col("level")), ignorenulls=True).over(
        first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return ranked.withColumn("going", going).select(
        "source", "source_size",
        F.least(F.col("source_size") * MOST, F.coalesce(F.col("going") * F.col("weight"), F.col("source_size") * MOST)).alias("target"))


def place(number: Column, domain: Column, key: Column) -> Column:
    """A keyed permutation of 0 .. domain - 1 by swap-or-not rounds.

    Each round pairs every number with another and swaps the pair or not by a hash of it,
    which works for any domain and needs no sort.
    """
    def swap(x: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(key, turn, domain), domain) - x, domain)
        return F.when(F.xxhash64(key, turn, F.greatest(x, other)) % 2 == 0, x).otherwise(other)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), number, swap)


def laid_out(docs: DataFrame) -> DataFrame:
    """Adds ``start``, the number of words of the source before each document.

    ``docs`` has source, size, a row key ``row`` and a bucket number ``bucket``.
    """
    sums = docs.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"),
                          F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    inner = Window.partitionBy("source", "bucket").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (docs.withColumn("inner", F.coalesce(F.sum("size").over(inner), F.lit(0)))
            .join(offsets, (F.col("source").eqNullSafe(F.col("_source"))) & (F.col("bucket") == F.col("_bucket")))
            .withColumn("start", F.col("offset") + F.col("inner"))
            .drop("_source", "_bucket", "offset", "inner", "bucket"))


def draws(mix: DataFrame, seed: int) -> DataFrame:
    """Slots per shard and source: (shard, source, slots).

    A shard's expected slots per source are split in a whole part and a rest.  The rests,
    laid end to end, form a line on which one uniform point is thrown per unit of length;
    each point gives the source it hits a slot.  Unit cells of the line serve as join key.
    """
    everything = Window.partitionBy()
    running = Window.orderBy("source_key").rowsBetween(Window.unboundedPreceding, 0)
    plan = (mix.where("target > 0")
            .withColumn("slots", F.col("target") * F.col("blocks") / F.col("source_size"))
            .withColumn("shards", F.greatest(F.lit(1), F.round(F.sum("slots").over(everything) / SHARD_SLOTS)).cast("long"))
            .withColumn("expected", F.col("slots") / F.col("shards"))
            .withColumn("whole", F.floor("expected"))
            .withColumn("upto", F.sum(F.col("expected") - F.col("whole")).over(running))
            .withColumn("rest", F.max("upto").over(everything)))
    sure = plan.select(F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"), "source_key",
                       F.col("whole").alias("slots"))
    cells = plan.select("source_key", "upto", (F.col("upto") - F.col("expected") + F.col("whole")).alias("from")).select(
        "*", F.explode(F.sequence(F.floor("from"), F.floor("upto"))).alias("cell"))
    thrown = (plan.select("shards", "rest").limit(1).where(F.round("rest") >= 1)
              .select("rest", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"))
              .select("shard", "rest", F.explode(F.sequence(F.lit(1), F.round("rest").cast("long"))).alias("point"))
              .withColumn("at", F.pmod(F.xxhash64(F.lit(seed), "shard", "point"), F.lit(1 << 40)) / F.lit(1 << 40)
                          * F.col("rest"))
              .withColumn("cell", F.floor("at")))
    drawn = thrown.join(F.broadcast(cells), "cell").where("at >= from AND at < upto").select(
        "shard", "source_key", F.lit(1).cast("long").alias("slots"))
    return sure.unionByName(drawn).groupBy("shard", "source_key").agg(F.sum("slots").alias("slots"))


def mix_sources(docs: DataFrame, seed: int = 17, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """(documents, pieces) of a mix.

    Documents have ``row``, ``doc_id``, ``source``, ``size`` in words, ``source_size`` and
    ``target``.  Pieces say which words the mix takes: ``row``, ``pass`` (0 for the first
    use of a word, 1 for the second), ``first_word`` and ``n_words``, with the ``shard``
    they go to.  Each source comes to within a few blocks per shard of its target, and no
    word is taken more than twice.  Documents without words, null texts among them, are
    listed but give no pieces; rows that repeat an id count as documents of their own.
    """
    spark = docs.sparkSession
    sized = write_table(
        docs.select(docs[id_col].alias("doc_id"), docs[source_col].cast("string").alias("source"),
                    word_count(docs[text_col]).alias("size"), F.xxhash64(docs[text_col]).alias("text_hash")),
        run_folder(spark, "sizes"))
    mix = write_table(
        targets(sized).withColumn("source_key", source_key(F.col("source")))
        .withColumn("blocks", F.ceil(F.col("source_size") / BLOCK_WORDS)), run_folder(spark, "targets"))
    buckets = max(1, sized.count() // BUCKET_DOCS)
    documents = write_table(
        with_row(sized).withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(buckets))), run_folder(spark, "mixed-documents"))
    placed = laid_out(documents.where("size > 0"))
    by_source = Window.partitionBy("source_key").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    slots = (draws(mix, seed)
             .withColumn("before", F.coalesce(F.sum("slots").over(by_source), F.lit(0)))
             .join(F.broadcast(mix), "source_key")
             # These few rows stand for all slots, so they are spread over all cores first.
             .repartition(spark.sparkContext.defaultParallelism, "shard", "source_key")
             .select("shard", "source_key", "blocks",
                     F.explode(F.when(F.col("slots") > 0, F.sequence(F.col("before"), F.col("before") + F.col("slots") - 1))).alias("slot"))
             .where(F.col("slot") < F.col("blocks") * int(MOST))
             .withColumn("pass", F.floor(F.col("slot") / F.col("blocks")))
             .withColumn("block", place(F.col("slot") % F.col("blocks"), F.col("blocks"),
                                        F.xxhash64(F.lit(seed), "source_key", "pass"))))
    covered = placed.select(
        "row", source_key(F.col("source")).alias("source_key"), "start", "size",
        F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS),
                             F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS))).alias("block"))
    begin = F.greatest(F.col("block") * BLOCK_WORDS, F.col("start"))
    end = F.least((F.col("block") + 1) * BLOCK_WORDS, F.col("start") + F.col("size"))
    # Slots grow with the words of the mix, though Spark guesses their size from the few rows
    # that they are made of and would send them all to every executor.
    pieces = covered.join(slots.hint("merge"), ["source_key", "block"]).select(
        "row", "pass", "shard", (begin - F.col("start")).alias("first_word"), (end - begin).alias("n_words"))
    listed = documents.join(F.broadcast(mix.withColumnRenamed("source", "_source")),
                            F.col("source").eqNullSafe(F.col("_source"))).select(
        "row", "doc_id", "source", "size", "source_size", "target")
    return listed, pieces


def mixed_documents(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mix as documents: one row for each unbroken run of words that a pass takes of a text.

    No row skips words of its text, so a text of which the mix leaves out the middle comes as
    two.  Columns are those of ``docs``; ``n_chars``, where there is one, is counted anew.
    Null and empty texts give no rows, and repeated rows are documents of their own.
    """
    _, pieces = mix_sources(docs, seed)
    in_text = Window.partitionBy("row", "pass").orderBy("first_word")
    goes_on = F.coalesce(F.lag(F.col("first_word") + F.col("n_words")).over(in_text) == F.col("first_word"), F.lit(False))
    runs = (pieces.withColumn("new", (~goes_on).cast("int")).withColumn("run", F.sum("new").over(in_text))
            .groupBy("row", "pass", "run").agg(F.min("first_word").alias("first_word"), F.sum("n_words").alias("n_words")))
    taken = runs.groupBy("row").agg(F.collect_list(F.struct("first_word", "n_words")).alias("runs"))
    cut = join_texts(docs, taken).select("document", F.explode(word_runs(F.col("document.text"), F.col("runs"))).alias("taken"))
    changed = {"text": F.col("taken"), "n_chars": F.length("taken").cast("long")}
    return cut.select(*(changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix of the documents table takes."""
    listed, pieces = mix_sources(read_table(spark, root, "documents"))
    taken = pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return listed.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
