"""Mixing sources to target weights.

Each source's texts, laid end to end, are packed into blocks of a fixed number
of words.  Output shards draw how many blocks they take of each source; the
draws are multinomial, given that every source meets its target over all
shards.  A source's slots are mapped through a pseudorandom permutation of
its block numbers, pass after pass, and joined with the blocks by number.

Everything is a DataFrame expression.  A source that holds a large share of
all rows is spread over ``PARTS`` parts, so no task sees all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"
BLOCK_WORDS = 64
SHARD_BLOCKS = 4096
WEIGHTS = (1.0, 2.0, 3.0)
MOST_PASSES = 3
PARTS = 512
ROUNDS = 12


def permuted(x: Column, size: Column, *key: Column | int) -> Column:
    """A pseudorandom permutation of 0 .. ``size`` - 1, chosen by ``key``.

    Each round pairs ``x`` with a partner, ``k - x`` modulo ``size``, and a
    hash of the pair tells whether the two change places.
    """
    key = [k if isinstance(k, Column) else F.lit(k) for k in key]

    def turn(at: Column, n: Column) -> Column:
        partner = F.pmod(F.xxhash64(n, *key) - at, size)
        return F.when(F.xxhash64(F.greatest(at, partner), n, *key) % 2 == 0, at).otherwise(partner)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), x.cast("long"), turn)


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_PASSES) -> DataFrame:
    """``source, source_size, target``: the words wanted of each source, of
    ``sizes (source, source_size)``.

    In code point order, null last, sources weigh ``weights``, repeating, and
    share the sum of all sizes.  A target stops at ``most`` times its source's
    size, and the excess goes to the others by weight.  So a target is
    min(most x size, level x weight): sorted by size per weight, sources
    are full up to the first whose cap the level doesn't reach.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    nth = (F.row_number().over(order) - 1) % len(weights) + 1
    named = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), nth.cast("int")))
    cap = F.lit(float(most)) * F.col("source_size")
    all_rows = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy(cap / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    spread = named.select(
        "*", cap.alias("cap"), F.sum("source_size").over(all_rows).alias("total"),
        F.sum("weight").over(all_rows).alias("weights"), F.coalesce(F.sum(cap).over(before), F.lit(0.0)).alias("full"),
        F.coalesce(F.sum("weight").over(before), F.lit(0.0)).alias("full_weight"))
    level = (F.col("total") - F.col("full")) / (F.col("weights") - F.col("full_weight"))
    levelled = spread.withColumn("level", F.max(F.when(level * F.col("weight") <= F.col("cap"), level)).over(all_rows))
    return levelled.select("source", "source_size", F.least("cap", F.coalesce(
        F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))


def row_of_document(doc_id: Column, source: Column, text: Column) -> Column:
    """Tells rows with the same doc_id apart, by a number from 1; rows that
    agree in all three can take each other's."""
    return F.row_number().over(Window.partitionBy(doc_id).orderBy(source, text))


def sized(documents: DataFrame) -> DataFrame:
    """``doc_id, nth, source, size`` with the number of words; null has none."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = documents.select("doc_id", "source", size.alias("size"), F.xxhash64("text").alias("text_hash"))
    return rows.select("doc_id", row_of_document(F.col("doc_id"), F.col("source"), F.col("text_hash")).alias("nth"), "source", "size")


def placed(sizes: DataFrame) -> DataFrame:
    """Each document's first word in its source's stream: ``sizes (doc_id, nth,
    source, size)`` with a column ``first``.  Documents follow each other by
    part and then doc_id."""
    dealt = sizes.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int"))
    parts = dealt.groupBy("source", "part").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("s"), F.col("part").alias("p"),
                         F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "part").orderBy("doc_id", "nth").rowsBetween(Window.unboundedPreceding, -1)
    own = dealt.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return (own.join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
            .select("doc_id", "nth", "source", "size", (F.col("start") + F.col("inner")).alias("first")))


def blocks(documents: DataFrame, words: int = BLOCK_WORDS) -> DataFrame:
    """What each block holds: ``source, block, doc_id, nth, start, words``, of
    ``documents (doc_id, nth, source, size, first)``; ``start`` counts the
    document's words from 0."""
    first, size = F.col("first"), F.col("size")
    numbers = F.sequence(F.floor(first / words), F.floor((first + size - 1) / words))
    cut = documents.where(size > 0).select("source", "doc_id", "nth", "first", "size", F.explode(numbers).alias("block"))
    start = F.greatest(F.col("block") * words - first, F.lit(0))
    end = F.least((F.col("block") + 1) * words - first, size)
    return cut.select("source", "block", "doc_id", "nth", start.alias("start"), (end - start).alias("words"))


def draws(wanted: DataFrame, words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 0) -> DataFrame:
    """Which block stands in each output slot: ``shard, slot, source, pass,
    block``, of ``wanted (source, source_size, target)``.

    All slots, source after source, are dealt to shards by one permutation:
    that draws every shard's counts from the multinomial distribution, given
    the sources' totals.  A source's slots then walk its permuted blocks.
    """
    count = F.ceil(F.col("source_size") / words)
    order = Window.orderBy(F.col("source").isNull(), "source")
    quota = (wanted.where("source_size > 0").withColumn("blocks", count)
             .withColumn("quota", F.least(F.round(F.col("target") * count / F.col("source_size")), MOST_PASSES * count).cast("long"))
             .select("source", "blocks", "quota", F.sum("quota").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("end"),
                     F.sum("quota").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("slots")))
    # Many slots of one source: first in runs, which are dealt out, then one by one.
    run = 10_000
    runs = quota.where("quota > 0").select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("quota") - 1) / run))).alias("run"))
    parts = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a number of its own keeps them apart
    runs = runs.repartition(parts, "source", "run")
    slots = runs.select("*", F.explode(F.sequence(F.col("run") * run, F.least((F.col("run") + 1) * run, F.col("quota")) - 1)).alias("nth"))
    place = permuted(F.col("end") - F.col("quota") + F.col("nth"), F.col("slots"), seed)
    return slots.withColumn("place", place).select(
        F.floor(F.col("place") / shard_blocks).alias("shard"), (F.col("place") % shard_blocks).alias("slot"), "source",
        F.floor(F.col("nth") / F.col("blocks")).alias("pass"),
        permuted(F.col("nth") % F.col("blocks"), F.col("blocks"), F.col("source"), seed).alias("block"))


def mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, words: int = BLOCK_WORDS,
        shard_blocks: int = SHARD_BLOCKS, seed: int = 0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The mix of ``documents (doc_id, source, text)`` as ``(pieces, sizes,
    wanted)``.

    ``pieces`` has ``shard, slot, source, pass, block, doc_id, nth, start, words``:
    so many words of a document, from ``start``, stand in a slot of a shard.
    ``sizes`` has each document's words, ``wanted`` each source's target.
    Texts without words, and null, are in no piece; null is a source like any
    other; rows that repeat count as often as they stand there.  The same
    input and seed give the same mix.
    """
    sizes = materialize(sized(documents), "mix-sizes")
    wanted = materialize(targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights), "mix-targets")
    held = blocks(placed(sizes), words).withColumnsRenamed({"source": "s", "block": "b"})
    # Spark takes the slots for as few as the sources they are made from, and would broadcast them.
    pieces = draws(wanted, words, shard_blocks, seed).hint("merge").join(held, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
    return pieces.drop("s", "b"), sizes, wanted


def taken_words(documents: DataFrame, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """How much of each document the mix takes, repeats counted, beside its
    source's size and target.

    ``shards`` tells which output shards, of ``shard_blocks`` blocks each, drew
    the words: an array of (shard, words), one for each block drawn, by shard.
    """
    pieces, sizes, wanted = mix(documents, shard_blocks=shard_blocks)
    taken = pieces.groupBy(F.col("doc_id").alias("d"), F.col("nth").alias("n")).agg(
        F.sum("words").alias("taken"), F.sort_array(F.collect_list(F.struct("shard", "words"))).alias("shards"))
    wanted = wanted.withColumnRenamed("source", "s")
    return (sizes.join(taken, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("nth") == F.col("n")), "left")
            .join(wanted, F.col("source").eqNullSafe(F.col("s")))
            .select("doc_id", "size", F.col("source_size"), "target", F.coalesce("taken", F.lit(0)).alias("taken"),
                    F.coalesce("shards", F.array()).alias("shards")))


def mixed_texts(documents: DataFrame) -> DataFrame:
    """The mix as documents: for each pass, a row for every passage that it
    takes of a document, with all the document's columns.

    A passage is as long as the words taken follow each other.  It is cut
    from the text as it stands there, with the white space between its words
    and after them; a document that a pass takes whole keeps its text as it was.
    """
    pieces, sizes, _ = mix(documents)
    taken = pieces.groupBy("doc_id", "nth", "pass").agg(F.sort_array(F.collect_list(F.struct("start", (F.col("start") + F.col("words")).alias("end")))).alias("taken"))
    # Where a piece doesn't follow the one before it, a passage ends and another starts.
    starts = F.filter("taken", lambda p, i: F.coalesce(F.get("taken", i - 1)["end"] != p["start"], F.lit(True)))
    ends = F.filter("taken", lambda p, i: F.coalesce(F.get("taken", i + 1)["start"] != p["end"], F.lit(True)))
    runs = taken.select(F.col("doc_id").alias("d"), F.col("nth").alias("n"),
                        F.arrays_zip(starts["start"].alias("start"), ends["end"].alias("end")).alias("runs"))
    runs = (sizes.join(runs, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("nth") == F.col("n")))
            .select("d", "n", "runs", "size"))
    document = F.struct("*").alias("document")
    rows = documents.select(document).withColumn("nth", row_of_document(
        F.col("document.doc_id"), F.col("document.source"), F.xxhash64("document.text")))
    # Rows are numbered where their doc_id is, and joined there: the difference keeps the number out of the join's keys.
    found = rows.join(runs, F.col("document.doc_id").eqNullSafe(F.col("d")) & (F.col("nth") - F.col("n") == 0))
    own = F.regexp_extract_all("document.text", F.lit(f"({SPACE}*{WORD}{SPACE}*)"))
    cut = lambda words: F.transform("runs", lambda r: F.array_join(
        F.slice(words, r["start"].cast("int") + 1, (r["end"] - r["start"]).cast("int")), ""))
    whole = (F.size("runs") == 1) & (F.col("runs")[0]["end"] - F.col("runs")[0]["start"] == F.col("size"))
    # Inside an array of one, the words are found once, not for each run.
    texts = F.when(whole, F.array("document.text")).otherwise(F.transform(F.array(own), cut)[0])
    others = [F.col("document")[c].alias(c) for c in documents.columns if c != "text"]
    return found.select(*others, F.explode(texts).alias("text")).select(*documents.columns)
