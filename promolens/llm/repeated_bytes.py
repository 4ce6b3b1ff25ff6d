"""Removing long byte strings that already stand earlier in the corpus.

Strings of ``LENGTH`` bytes are compared through suffix arrays.  One array over
the whole corpus would have to be merged across all shards, so equal strings
are first brought into the same shard: of the hashes of all ``GRAM``-byte
pieces of a string the smallest is its anchor, and equal strings have equal
anchors.  The surroundings of an anchor hold every string that it anchors.

- Anchors with the same surroundings as an earlier one need no comparison:
  all their strings stand earlier.
- The surroundings that are left and share an anchor meet in one shard.  Its
  suffix array is sorted by refinement: ranks of short prefixes give those of
  twice the length, and only suffixes that still have an equal take part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.text_blocks import mix, span_hashes, utf8_blocks
from promolens.session import discard, materialize

LENGTH = 100
GRAM = 32
WINDOW = LENGTH - GRAM + 1
# An anchor with more different surroundings than this (a common phrase) has its
# strings compared by their 128-bit hashes, which can be dealt out.
MOST_AROUND = 20_000
SHARD_BYTES = 2 << 20


def sliding(values: np.ndarray, width: int, least) -> np.ndarray:
    """``least`` (a ufunc) over each ``width`` neighbours, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = least(values[:-reach], values[reach:])
        reach *= 2
    return least(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def find_anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in the row and hash of each anchor of any string."""
    sizes = np.diff(bounds)
    # Rows stand apart, so that no window reaches from one into the next.
    starts = bounds[:-1] + LENGTH * np.arange(len(sizes))
    spaced = np.zeros(len(data) + LENGTH * (len(sizes) + 1), np.uint8)
    row = np.repeat(np.arange(len(sizes)), sizes)
    spaced[np.arange(len(data)) + LENGTH * row] = data
    at = np.arange(len(spaced) - GRAM)
    hashes = span_hashes(spaced, at, at + GRAM)
    order = (hashes >> np.uint64(32)).astype(np.uint32)
    least = sliding(order, WINDOW, np.minimum)
    # Only windows that lie within a row count.
    inside = np.zeros(len(least) + 1, np.int8)
    some = sizes >= LENGTH
    np.add.at(inside, starts[some], 1)
    np.add.at(inside, starts[some] + sizes[some] - LENGTH + 1, -1)
    least[np.cumsum(inside[:-1]) == 0] = 0
    most = sliding(np.concatenate([np.zeros(WINDOW - 1, np.uint32), least, np.zeros(WINDOW - 1, np.uint32)]), WINDOW, np.maximum)
    found = np.flatnonzero((most[:len(order)] == order[:len(most)]) & (order[:len(most)] > 0))
    rows = np.searchsorted(starts, found, "right") - 1
    return rows, found - starts[rows], hashes[found]


def anchors(documents: DataFrame) -> DataFrame:
    """``anchor, around, doc_id, start, end``: where an anchor's surroundings
    lie, and their hash."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in utf8_blocks(batches, "text"):
            rows, at, hashes = find_anchors(data, bounds)
            first, last = np.maximum(at - (WINDOW - 1), 0), np.minimum(at + LENGTH, np.diff(bounds)[rows])
            around = span_hashes(data, bounds[rows] + first, bounds[rows] + last) + mix((at - first).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(around.view(np.int64)), batch.column("doc_id").take(pa.array(rows)),
                 pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))], ["anchor", "around", "doc_id", "start", "end"])

    return documents.select("doc_id", "text").mapInArrow(find, f"anchor long, around long, doc_id {kind}, start int, end int")


def settle(sorted_anchors: DataFrame) -> DataFrame:
    """``doc_id, start, end, anchor``, of anchors sorted by anchor, surroundings
    and place: without ``anchor``, spans whose strings all stand earlier; with
    it, surroundings to compare with others of the same anchor.  Anchors that
    occur once are left out."""
    kind = sorted_anchors.schema["doc_id"].dataType.simpleString()
    columns = ["anchor", "around", "doc_id", "start", "end"]

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last row waits for the next batch, which tells whether its anchor goes on.
        waiting: pa.Table | None = None
        ahead = (None, None)  # anchor and surroundings of the row before it

        def tell(rows: pa.Table, n: int) -> Iterator[pa.RecordBatch]:
            nonlocal ahead
            anchor, around = (rows.column(c).to_numpy() for c in columns[:2])
            follows = np.concatenate([[ahead[0] == anchor[0]], anchor[1:] == anchor[:-1]])
            repeated = follows & np.concatenate([[ahead[1] == around[0]], around[1:] == around[:-1]])
            told = np.flatnonzero((follows | np.append(follows[1:], False))[:n])
            ahead = (anchor[n - 1], around[n - 1]) if n else ahead
            places = rows.take(pa.array(told))
            yield from pa.table([*(places.column(c) for c in columns[2:]), pa.array(anchor[told], mask=repeated[told])],
                                [*columns[2:], "anchor"]).to_batches()

        for batch in batches:
            if len(batch):
                rows = pa.Table.from_batches([batch]).select(columns)
                rows = pa.concat_tables([waiting, rows]) if waiting else rows
                # A row that repeats has the same places again, which are no other strings.
                own = [rows.column(c).to_numpy() for c in columns]
                rows = rows.filter(pa.array(np.concatenate([[True], np.any([c[1:] != c[:-1] for c in own], axis=0)])))
                yield from tell(rows, len(rows) - 1)
                waiting = rows.slice(len(rows) - 1)
        if waiting:
            yield from tell(waiting, 1)

    return sorted_anchors.select(*columns).mapInArrow(runs, f"doc_id {kind}, start int, end int, anchor long")


def equal_strings(data: np.ndarray, ends: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Places of all ``length``-byte strings that occur more than once, in the
    order of the suffix array, and a rank that equal strings share.  ``ends``
    has, for each byte, where its text ends."""
    # Prefixes of 7 bytes fit into one number; then each round doubles the reach.
    reach = 7
    key = np.zeros(len(data), np.int64)
    for i in range(reach):
        key[:len(data) - i] |= data[i:].astype(np.int64) << (8 * (reach - 1 - i))
    places = np.arange(len(data))
    active = places[places + reach <= ends]
    rank, key = np.zeros(len(data), np.int64), key[active]
    while True:
        order = np.argsort(key)
        active, key = active[order], key[order]
        new = np.concatenate([[True], key[1:] != key[:-1], [True]])
        # A group's rank is the place of its first suffix; parts of a group keep to its range.
        group = np.maximum.accumulate(np.where(new[:-1], np.arange(len(active)), 0))
        old = rank[active]
        starts = np.concatenate([[True], old[1:] != old[:-1]])
        rank[active] = old + group - np.maximum.accumulate(np.where(starts, np.arange(len(active)), 0))
        # A suffix without an equal has its final rank.
        active = active[~(new[:-1] & new[1:])]
        if reach == length or not len(active):
            return active, rank[active]
        step = min(reach, length - reach)
        reach += step
        active = active[active + reach <= ends[active]]
        key = rank[active] << 32 | rank[active + step]


def joined_spans(docs: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """The strings at these places as spans, overlapping ones as one."""
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    new = np.ones(len(docs) + 1, bool)
    new[1:-1] = (docs[1:] != docs[:-1]) | (starts[1:] > starts[:-1] + LENGTH)
    return pa.RecordBatch.from_arrays([pa.array(docs[new[:-1]]), pa.array(starts[new[:-1]].astype(np.int32)),
                                       pa.array((starts[new[1:]] + LENGTH).astype(np.int32))], ["doc_id", "start", "end"])


def compare_shards(around: DataFrame) -> DataFrame:
    """Spans ``doc_id, start, end`` of the strings that stand earlier within the
    same shard of ``around (shard, doc_id, start, bytes)``."""
    kind = around.schema["doc_id"].dataType.simpleString()

    def compare(table: pa.Table) -> pa.Table:
        texts = table.column("bytes").to_pylist()
        sizes = np.array([len(t) for t in texts])
        ends = np.cumsum(sizes)
        places, rank = equal_strings(np.frombuffer(b"".join(texts), np.uint8), np.repeat(ends, sizes))
        text = np.searchsorted(ends, places, "right")
        docs = table.column("doc_id").to_numpy()[text]
        starts = table.column("start").to_numpy()[text] + places - (ends - sizes)[text]
        order = np.lexsort((starts, docs, rank))
        docs, starts, rank = docs[order], starts[order], rank[order]
        first = np.maximum.accumulate(np.where(np.concatenate([[True], rank[1:] != rank[:-1]])[:len(rank)], np.arange(len(rank)), 0))
        later = (docs != docs[first]) | (starts != starts[first])
        return pa.Table.from_batches([joined_spans(docs[later], starts[later])])

    return around.groupBy("shard").applyInArrow(compare, f"doc_id {kind}, start int, end int")


def compare_hashes(around: DataFrame) -> DataFrame:
    """The same for surroundings of common anchors, string by string."""
    kind = around.schema["doc_id"].dataType.simpleString()

    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, start, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "bytes")), strict=True):
                data = np.frombuffer(text, np.uint8)
                at = np.arange(max(0, len(data) - LENGTH + 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(span_hashes(data, at, at + LENGTH).view(np.int64)), pa.array(span_hashes(data ^ 0xFF, at, at + LENGTH).view(np.int64)),
                     pa.array(np.full(len(at), doc)), pa.array((at + start).astype(np.int32))], ["low", "high", "doc_id", "start"])

    found = around.select("doc_id", "start", "bytes").mapInArrow(strings, f"low long, high long, doc_id {kind}, start int")
    firsts = found.groupBy("low", "high").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    return found.join(firsts, ["low", "high"]).where(F.struct("doc_id", "start") != F.col("first")).select(
        "doc_id", "start", (F.col("start") + LENGTH).alias("end"))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc_id, start, end``: spans, in bytes, that cover every string of
    ``LENGTH`` bytes that also starts earlier; they may overlap."""
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select("doc_id", "text", F.octet_length("text").alias("size")).where(F.col("size") >= LENGTH)
    # Copies of whole texts repeat from their first byte to their last.
    hashed = materialize(texts.select("doc_id", "size", F.xxhash64("text").alias("low"), F.xxhash64(F.lit(1), F.reverse("text")).alias("high")), "text-hashes")
    same = ["size", "low", "high"]
    firsts = hashed.groupBy(*same).agg(F.min("doc_id").alias("first"))
    copies = materialize(hashed.join(firsts, same).where("doc_id > first").select("doc_id", F.lit(0).alias("start"), F.col("size").alias("end")), "text-copies")
    own = texts.join(copies.select("doc_id"), "doc_id", "left_anti")
    told = materialize(settle(anchors(own).repartition(parts, "anchor").sortWithinPartitions("anchor", "around", "doc_id", "start")), "anchor-runs")

    open_ones = told.where("anchor IS NOT NULL")
    heavy = open_ones.groupBy("anchor").agg(F.count(F.lit(1)).alias("around")).where("around > 1")
    places = materialize(open_ones.join(heavy, "anchor"), "anchor-places")
    shards = max(1, places.count() * (WINDOW + LENGTH) // SHARD_BYTES)
    cuts = places.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "anchor", "around")).alias("cuts"))
    around = materialize(
        documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(cuts, "doc_id")
        .select("doc_id", "text", F.explode("cuts").alias("c"))
        .select("doc_id", "c.start", "c.around", F.pmod(F.xxhash64("c.anchor"), F.lit(shards)).alias("shard"),
                F.substring(F.col("text"), F.col("c.start") + 1, F.col("c.end") - F.col("c.start")).alias("bytes")), "anchor-texts")
    discard(hashed, places)
    columns = ["doc_id", "start", "end"]
    return (copies.union(told.where("anchor IS NULL").select(*columns))
            .union(compare_shards(around.where(F.col("around") <= MOST_AROUND)))
            .union(compare_hashes(around.where(F.col("around") > MOST_AROUND))))


def remove_repeated(documents: DataFrame) -> DataFrame:
    """``doc_id, kept, removed`` for every row of ``documents (doc_id, text)``.

    ``kept`` are the text's bytes (UTF-8) outside all repeated strings, in
    their order; ``removed`` lists the longest removed runs as (start, end),
    ends exclusive.  A string is repeated if the same bytes start earlier, in a
    document with a smaller doc_id or in the same one; strings never cross
    documents and are judged on the input.  Null counts as empty; texts
    shorter than ``LENGTH`` bytes stay whole; doc_id is an integer.  It names
    one text: rows that repeat both are one document, and each has its result.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    spans = repeated_spans(documents).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, own in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
                data, runs = (text.as_py() or "").encode(), []
                for span in sorted((s["start"], s["end"]) for s in own or ()):
                    if runs and span[0] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], span[1])
                    else:
                        runs.append([*span])
                edges = [0, *(x for run in runs for x in run), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append([{"start": a, "end": b} for a, b in runs])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(
                removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))], ["doc_id", "kept", "removed"])

    return documents.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(
        cut, f"doc_id {kind}, kept binary, removed array<struct<start: int, end: int>>")


def summary(removed: DataFrame) -> DataFrame:
    """Byte counts and a digest of what ``remove_repeated`` kept."""
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return removed.select("doc_id", (F.octet_length("kept") + gone).alias("n_bytes"), gone.alias("n_removed"),
                          F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
