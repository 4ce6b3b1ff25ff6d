"""Joining documents whose sets of word n-grams have a high Jaccard likeness.

A document's n-gram hashes are sorted and cut by position into blocks, each a
fixed range of hashes.  Two sets within the threshold differ in a limited number
of n-grams.  Each set is listed under the content of its fullest blocks, one
more than can differ, so that at least one is listed for both: the lists hold
every pair that can be linked, and all blocks without an equal partner are
skipped.  Blocks with few n-grams, which unrelated sets have in common, need no
list.  Sets of incompatible sizes never meet, as lists are kept by size class.

The first set of a list leads it.  Members of all lists with the same leader
are compared together: the overlaps of each with all others are derived from
the leader's, by reading only the postings of the n-grams in which it differs
from the leader.  No link is missed, whatever the sizes of the lists.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.llm.text_blocks import mix, span_hashes, utf8_blocks, words
from promolens.operators.graph import connected_components
from promolens.session import discard, materialize

WORDS = 3
PERCENT = 90
# Up to this size, sets are indexed by single n-grams.
SMALL_SET = 25
# Members of one leader are compared in parts of about so many n-grams.
PART_GRAMS = 1_000_000
_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def size_classes(largest: int = 1 << 40) -> list[int]:
    """The least size of each class; each spans about half its least size."""
    bounds = [1]
    while bounds[-1] < largest:
        bounds.append(bounds[-1] * 3 // 2 + 1)
    return bounds


CLASSES = np.array(size_classes())


def gram_sets(data: np.ndarray, bounds: np.ndarray, n: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of each row's word n-grams.  A row with fewer
    words has one for all of them; a row without words has none."""
    data = _LOWER[data]
    starts, ends, rows = words(data, bounds, _IN_WORD)
    hashes = span_hashes(data, starts, ends)
    grams = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for i in range(n):
        grams = mix(grams * _SPREAD + hashes[i:i + len(grams)])
    firsts = np.searchsorted(rows, np.arange(len(bounds)))
    found = []
    for first, end in zip(firsts[:-1], firsts[1:], strict=True):
        if end - first >= n:
            own = np.sort(grams[first:end - n + 1])
            found.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            whole = np.uint64(end - first)
            for h in hashes[first:end]:
                whole = mix(np.array([whole ^ h]) * _SPREAD)[0]
            found.append(np.array([whole] if end > first else [], np.uint64))
    return found


def block_keys(own: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Index keys of a sorted set, for each size class that can hold its larger
    partners: the content of its fullest blocks, one more than can differ.

    Blocks are ranked by what they hold, so equal blocks rank alike in both sets.
    Of two sets, take the one whose last listed block ranks higher: one of its
    listed blocks is unchanged in the other, and ranks high enough there."""
    keys, at = [], int(np.searchsorted(CLASSES, len(own), "right")) - 1
    sums = np.zeros(len(own) + 1, np.uint64)
    np.cumsum(mix(own), out=sums[1:])
    while True:
        most = int(CLASSES[at + 1]) - 1
        differ = (100 - percent) * (len(own) + min(most, 100 * len(own) // percent)) // (100 + percent)
        if most <= SMALL_SET:  # each n-gram is a block, as ranges would often be empty
            content, held = mix(own), np.ones(len(own), np.int64)
        else:
            blocks = (2 * (100 - percent) * most // (100 + percent) + 1) * 5 // 4 + 4
            edges = (np.arange(1, blocks, dtype=np.float64) * (2.0 ** 64 / blocks)).astype(np.uint64)
            cuts = np.concatenate([[0], np.searchsorted(own, edges), [len(own)]])
            content, held = sums[cuts[1:]] - sums[cuts[:-1]] + np.arange(blocks, dtype=np.uint64) * _SPREAD, np.diff(cuts)
        key = mix(mix(content) + np.uint64(at))
        keys.append(key[np.lexsort((key, -held))[:differ + 1]])
        at += 1
        if 100 * len(own) < percent * CLASSES[at]:
            return np.concatenate(keys)


def index_sets(documents: DataFrame, percent: int = PERCENT, n: int = WORDS) -> DataFrame:
    """``doc_id, n_shingles, low, high, keys``; ``low`` and ``high`` are equal for
    equal sets."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in utf8_blocks(batches, "text"):
            sets = gram_sets(data, bounds, n)
            keys = [block_keys(s, percent) if len(s) else s for s in sets]
            sums = np.array([(s.sum(), mix(s).sum()) for s in sets], np.uint64).view(np.int64)
            ends = np.cumsum([0] + [len(k) for k in keys]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys).view(np.int64)))],
                ["doc_id", "n_shingles", "low", "high", "keys"])

    return documents.select("doc_id", "text").mapInArrow(
        index, f"doc_id {kind}, n_shingles long, low long, high long, keys array<long>")


def stored_sets(documents: DataFrame, n: int = WORDS) -> DataFrame:
    """``doc_id, grams``: each set's sorted hashes as bytes."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def store(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in utf8_blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(
                [s.tobytes() for s in gram_sets(data, bounds, n)], pa.binary())], ["doc_id", "grams"])

    return documents.select("doc_id", "text").mapInArrow(store, f"doc_id {kind}, grams binary")


def linked(sets: list[np.ndarray], sides: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """For each set, the first of the group that it reaches by links between
    sets of different ``sides`` (or of side 0, which meets every side)."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sets, sizes, sides = [sets[i] for i in order], sizes[order], sides[order]
    grams, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    member = np.repeat(np.arange(len(sets)), sizes)
    by_gram = np.argsort(inverse, kind="stable")
    postings, starts = member[by_gram], np.searchsorted(inverse[by_gram], np.arange(len(grams) + 1))
    own = np.split(inverse, np.cumsum(sizes)[:-1])
    lead = own[int(np.flatnonzero(order == 0)[0])]
    shared = np.zeros(len(sets), np.int64)
    for g in lead:
        shared[postings[starts[g]:starts[g + 1]]] += 1
    root = np.arange(len(sets))
    for i, mine in enumerate(own):
        # Only sets from this one on whose size allows a link.
        end = int(np.searchsorted(sizes, 100 * sizes[i] // percent, "right"))
        if end <= i + 1:
            continue
        overlap = shared.copy()
        for g in np.setdiff1d(mine, lead, True):
            overlap[postings[starts[g]:starts[g + 1]]] += 1
        for g in np.setdiff1d(lead, mine, True):
            overlap[postings[starts[g]:starts[g + 1]]] -= 1
        both = overlap[i + 1:end]
        near = 100 * both >= percent * (sizes[i] + sizes[i + 1:end] - both)
        near &= (sides[i] == 0) | (sides[i + 1:end] != sides[i])
        joined = np.unique(root[np.concatenate([[i], i + 1 + np.flatnonzero(near)])])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    first = np.full(len(sets), len(sets))
    np.minimum.at(first, root, order)
    found = np.empty(len(sets), np.int64)
    found[order] = first[root]
    return found


def compare_groups(members: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links ``a, b`` found within each group of ``members (lead, part, doc_id,
    side, grams)``, sorted so that groups follow each other and each group's
    leader comes first."""
    kind = members.schema["doc_id"].dataType.simpleString()

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sides, sets, at = [], [], [], None

        def links() -> Iterator[pa.RecordBatch]:
            if len(ids) > 1:
                to = linked(sets, np.array(sides), percent)
                some = np.flatnonzero(to != np.arange(len(to)))
                if len(some):
                    own = np.array(ids)
                    yield pa.RecordBatch.from_arrays([pa.array(own[some]), pa.array(own[to[some]])], ["a", "b"])

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("lead", "part", "doc_id", "side", "grams")]
            for lead, part, doc, side, grams in zip(*columns, strict=True):
                if at != (lead, part):
                    yield from links()
                    ids, sides, sets, at = [], [], [], (lead, part)
                ids.append(doc)
                sides.append(side)
                sets.append(np.frombuffer(grams, np.uint64))
        yield from links()

    return members.select("lead", "part", "doc_id", "side", "grams").mapInArrow(compare, f"a {kind}, b {kind}")


def candidates(index: DataFrame) -> DataFrame:
    """``lead, doc_id, n_shingles``: the members of all lists by their leader,
    the first document of the list."""
    keyed = index.select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    lead = F.min("doc_id").over(Window.partitionBy("key"))
    return keyed.select(lead.alias("lead"), "doc_id", "n_shingles").where(F.col("doc_id") != F.col("lead")).distinct()


def dealt_groups(pairs: DataFrame, part_grams: int = PART_GRAMS) -> DataFrame:
    """``lead, part, doc_id, side``: who is compared where.  Members of a leader
    with more than ``part_grams`` n-grams are split into k sides; every two
    sides meet in a part of their own, so each pair still meets."""
    k = F.ceil(F.col("grams") / part_grams).cast("int")
    heavy = pairs.groupBy("lead").agg(F.sum("n_shingles").alias("grams")).select("lead", k.alias("k"))
    sided = pairs.join(heavy, "lead").withColumn("s", F.pmod(F.xxhash64("doc_id"), F.col("k")).cast("int"))
    low, high = F.least("s", "o"), F.greatest("s", "o")
    split = sided.withColumn("o", F.explode(F.sequence(F.lit(0), F.col("k") - 1)))
    members = split.select("lead", (low * F.col("k") + high).alias("part"), "doc_id",
                           # On the diagonal a side meets itself.
                           F.when(F.col("s") == F.col("o"), 0).otherwise(F.col("s") + 1).alias("side"))
    return members.union(members.select("lead", "part", F.col("lead").alias("doc_id"), F.lit(0).alias("side")).distinct())


def components(documents: DataFrame, percent: int = PERCENT, n: int = WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents
    (doc_id, text)``.

    Two documents are linked when their sets of word ``n``-grams (A-Z
    lower-cased) share at least ``percent`` % of their union; a component is
    named by its smallest doc_id.  Documents without words have an empty set
    and are linked with nothing.  Equal sets are compared once.
    """
    spark = documents.sparkSession
    index = materialize(index_sets(documents, percent, n), "set-index")
    same = ["low", "high", "n_shingles"]
    firsts = materialize(index.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first")), "set-firsts")
    distinct = index.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    pairs = materialize(candidates(distinct), "set-candidates")
    groups = materialize(dealt_groups(pairs), "set-groups")
    sets = materialize(stored_sets(documents.join(groups.select("doc_id").distinct(), "doc_id", "left_semi"), n), "set-grams")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    members = (groups.join(sets, "doc_id").withColumn("later", F.col("doc_id") != F.col("lead"))
               .repartition(parts, "lead", "part").sortWithinPartitions("lead", "part", "later", "doc_id"))
    links = materialize(compare_groups(members, percent), "set-links")
    joined = materialize(connected_components(links), "set-components")
    discard(pairs, groups, sets, links)
    named = firsts.join(joined, F.col("first") == F.col("node"), "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    return index.join(named, same, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(documents: DataFrame, percent: int = PERCENT, n: int = WORDS) -> DataFrame:
    """The rows of ``documents`` but for those linked, directly or through
    others, with a document of a smaller doc_id; ``components`` tells what
    ``percent`` and ``n`` mean."""
    # Stored, so that Spark knows how few they are before it shuffles any text.
    others = materialize(components(documents, percent, n).where(F.col("doc_id") != F.col("component_id")).select("doc_id"), "set-copies")
    return documents.join(others, "doc_id", "left_anti").select(*documents.columns)
