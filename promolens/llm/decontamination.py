"""Benchmark decontamination by winnowing.

A benchmark item's windows are its runs of ``WINDOW`` neighbouring words.
Of every run of k-grams as long as a window, the one with the smallest hash is
kept as a fingerprint, so texts that share a window always share a
fingerprint.  Joined fingerprints are extended to whole windows, which are
compared word for word.

Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.session import materialize

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
GRAM = 5


def words(text: str | Column) -> Column:
    """Words in order, A-Z lower-cased; none for null."""
    text = F.col(text) if isinstance(text, str) else text
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _paired(a: Column, b: Column, shift: int, join) -> Column:
    """``join`` of each element of ``a`` and the one ``shift`` later in ``b``,
    as far as there is one."""
    rest = F.slice(b, shift + 1, F.greatest(F.size(b) - shift, F.lit(0)))
    fit = F.least(F.size(a), F.size(rest))
    return F.zip_with(F.slice(a, 1, fit), F.slice(rest, 1, fit), join)


def with_fingerprints(rows: DataFrame) -> DataFrame:
    """Adds ``grams``, the hash of each k-gram of ``words``, and ``least``, the
    smallest hash of each window.  Both double their reach step by step:
    5 = 1 + 4 words, 6 = 2 + 4 grams."""
    both = lambda x, y: F.shiftleft(x, 7).bitwiseXOR(F.shiftrightunsigned(x, 57)).bitwiseXOR(y)
    least = lambda x, y: F.least(x, y)
    hashed = rows.withColumn("g1", F.transform("words", lambda w: F.xxhash64(w)))
    for name, a, b, shift, join in (
            ("g2", "g1", "g1", 1, both), ("g4", "g2", "g2", 2, both), ("grams", "g4", "g1", 4, both),
            ("m2", "grams", "grams", 1, least), ("m4", "m2", "m2", 2, least), ("least", "m4", "m2", 4, least)):
        hashed = hashed.withColumn(name, _paired(F.col(a), F.col(b), shift, join))
    return hashed.drop("g1", "g2", "g4", "m2", "m4")


def _windows(starts: Column, length: int) -> Column:
    """``start, length, window`` for each start (from 0): so many words from
    there on, as one text."""
    return F.transform(starts, lambda s: F.struct(
        s.cast("int").alias("start"), F.lit(length).alias("length"),
        F.array_join(F.slice("words", s.cast("int") + 1, length), " ").alias("window")))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct ``window, length, items``: the ids, as strings, of the items
    of ``benchmark (item_id, text)`` that hold each window.  An item with
    fewer words than a window is one itself."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words("text").alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - WINDOW, F.lit(0)))
    cut = items.select("item", F.least(F.size("words"), F.lit(WINDOW)).alias("length"), F.explode(_windows(starts, WINDOW)).alias("w"))
    return cut.groupBy("w.window", "length").agg(F.sort_array(F.collect_set("item")).alias("items"))


def find_hits(documents: DataFrame, windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(counts, hits)``: ``doc_id, n_words`` of every row of ``documents
    (doc_id, text)``, and ``doc_id, start, length, items`` of each place where
    one of ``windows`` occurs."""
    texts = documents.select("doc_id", words("text").alias("words"))
    whole = windows.where(F.col("length") == WINDOW)
    marks = materialize(with_fingerprints(whole.select(F.split("window", " ").alias("words")))
                        .select(F.explode_outer("least").alias("mark")).where("mark IS NOT NULL").distinct(), "benchmark-marks")
    # Every document gives one row without a mark, which carries its length.
    # An outer explode adds no filter that would work out the arrays twice.
    marked = (with_fingerprints(texts)
              .select("doc_id", F.size("words").alias("n_words"), F.explode_outer(F.concat(
                  F.array(F.lit(None).cast("long")), F.array_distinct("least"))).alias("mark"))
              .join(marks.withColumn("known", F.lit(True)), "mark", "left").where(F.col("mark").isNull() | F.col("known")))
    marked = materialize(marked.select("doc_id", "n_words", "mark"), "document-marks")
    shared = marked.where(F.col("mark").isNotNull()).groupBy("doc_id").agg(F.collect_set("mark").alias("marks"))

    # Extend each shared k-gram to the windows around it.
    grams = with_fingerprints(texts.join(shared, "doc_id"))
    near = F.filter(F.sequence(F.lit(0), F.size("grams") - 1), lambda i: F.array_contains("marks", F.get("grams", i)))
    starts = F.array_distinct(F.flatten(F.transform(near, lambda i: F.sequence(
        F.greatest(i - (WINDOW - GRAM), F.lit(0)), F.least(i, F.size("words") - WINDOW)))))
    found = grams.select("doc_id", F.explode_outer(_windows(starts, WINDOW)).alias("w"))
    # Items shorter than a window have too few words for a fingerprint.
    for length in [r["length"] for r in windows.where(F.col("length") < WINDOW).select("length").distinct().collect()]:
        starts = F.sequence(F.lit(0), F.size("words") - length)
        found = found.union(texts.where(F.size("words") >= length).select(
            "doc_id", F.explode(_windows(starts, length)).alias("w")))
    hits = found.select("doc_id", "w.*").join(windows, ["window", "length"]).select("doc_id", "start", "length", "items")
    return marked.where(F.col("mark").isNull()).select("doc_id", "n_words"), materialize(hits, "benchmark-hits")


def covered(spans: Column) -> Column:
    """How many places an array of (start, length), sorted by start, covers."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

    def add(so_far: Column, span: Column) -> Column:
        end = F.greatest(so_far["end"], span["start"] + span["length"])
        return F.struct(end.alias("end"), (so_far["total"] + end - F.greatest(so_far["end"], F.least(span["start"], end))).alias("total"))

    return F.aggregate(spans, start, add, lambda a: a["total"])


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for every row of ``documents
    (doc_id, text)``: how many of its words lie in an occurrence of a window
    of ``benchmark (item_id, text)``, and the ids, sorted as strings, of the
    items whose windows occur.

    Null and empty texts have no words and no hits, in documents as in items;
    items that repeat are each named; an empty benchmark hits nothing; other
    columns are ignored.
    """
    counts, hits = find_hits(documents, materialize(benchmark_windows(benchmark), "benchmark-windows"))
    places = hits.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"))
    items = (hits.select("doc_id", "items").distinct().select("doc_id", F.explode("items").alias("item"))
             .groupBy("doc_id").agg(F.sort_array(F.collect_set("item")).alias("items")))
    return (counts.join(places.select("doc_id", covered(F.col("spans")).alias("n_hit")).join(items, "doc_id"), "doc_id", "left")
            .select("doc_id", F.col("n_words").cast("long"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def clean(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no window of ``benchmark``."""
    # Stored, so that Spark knows how few they are before it shuffles any text.
    found = materialize(contamination(documents, benchmark).where("n_hit > 0").select("doc_id"), "contaminated")
    return documents.join(found, "doc_id", "left_anti").select(*documents.columns)
