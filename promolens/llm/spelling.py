"""Grouping spelling variants: words that are one edit apart, the rarer ones
hung on the more frequent.

The vocabulary is a minimised finite-state acceptor.  Composed with a
transducer that makes exactly one edit and with the acceptor again, it accepts
the pairs of words that are one insertion, deletion or replacement apart.  Such
a pair has the same first half or the same second half, so the composed machine
falls apart by its initial state, the one reached after the half that is
shared (read backwards for second halves).  Each of these parts is composed and
enumerated by itself, in whichever task it lands.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.llm.text_blocks import mix
from promolens.session import discard, materialize

LETTERS = "[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 5
LEAST_TIMES = 3
# A word's form must be this many times as frequent as the word.
LEAST_RATIO = 2
# Parts are composed together, about so many words at a time.
BLOCK_WORDS = 50_000
_LABELS = np.int64(1 << 21)  # more than there are code points
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_ENDS = np.uint64(0xC2B2AE3D27D4EB4F)
_LONGEST = np.int64(1 << 62)


def runs(documents: DataFrame) -> DataFrame:
    """``doc_id, word``: every run of letters in ``documents (doc_id, text)``, A-Z
    lower-cased.  A null text has none."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return documents.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("word"))


def vocabulary(words: DataFrame) -> DataFrame:
    """``word, n`` of the words long and frequent enough to be grouped."""
    return (words.where(F.char_length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= LEAST_TIMES))


def shared_halves(known: DataFrame) -> DataFrame:
    """``half, short, front, rest, word, n``: each word under the halves that it can
    share with a word of its own length or one longer or shorter.

    ``short`` is the length of the shorter word of the pair, which is cut in the
    middle; ``rest`` is what follows the shared half, backwards if that is the
    second.  ``front`` is then the word's first half, by which pairs that
    share both halves are left to the part of the first."""
    length = F.char_length("word")
    cut = lambda text, start, size: F.substring(text, start, size)

    def halves(short: Column) -> list[Column]:
        first = F.floor(short / 2).cast("int")
        second = short - first
        back, front = F.reverse("word"), cut(F.col("word"), F.lit(1), first)
        part = lambda way, shared, unequal, rest: F.struct(
            F.xxhash64(F.lit(way), short, shared).alias("half"), short.alias("short"), unequal.alias("front"), rest.alias("rest"))
        return [part("first", front, F.lit(0).cast("long"), cut(F.col("word"), first + 1, length)),
                part("second", cut(back, F.lit(1), second), F.xxhash64(front), cut(back, second + 1, length))]

    return known.select("word", "n", F.inline(F.array(*halves(length), *halves(length - 1)))).select(
        "half", "short", "front", "rest", "word", "n")


class Acceptor:
    """The minimised acceptor of several sorted lists of distinct texts, each
    with an initial state of its own.

    State ``s`` has the edges ``first[s]`` to ``first[s + 1]``, by rising label.  An
    edge skips as many texts of the list as precede those that go through it, so
    the skips along a path add up to the place of its text."""

    def __init__(self, texts: list[str], lists: np.ndarray):
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        lengths = np.array([len(t) for t in texts])
        begins = np.cumsum(lengths) - lengths
        # The tree of all prefixes, level by level; texts with equal prefixes follow each other.
        node = np.cumsum(np.concatenate([[True], lists[1:] != lists[:-1]])) - 1
        self.lists = count = int(node[-1]) + 1
        levels, ends = [], [node[lengths == 0]]
        active = np.flatnonzero(lengths > 0)
        while len(active):
            depth = len(levels)
            above, label = node[active], points[begins[active] + depth]
            new = np.concatenate([[True], (above[1:] != above[:-1]) | (label[1:] != label[:-1])])
            node[active] = count + np.cumsum(new) - 1
            levels.append((above[new], label[new], count))
            count += int(new.sum())
            ends.append(node[active][lengths[active] == depth + 1])
            active = active[lengths[active] > depth + 1]
        # States are nodes from which the same texts follow: they have equal sums, from the leaves up.
        final = np.zeros(count, bool)
        final[np.concatenate(ends)] = True
        follows, accepted = final.astype(np.uint64) * _ENDS, final.astype(np.int64)
        sizes = final.astype(np.int64)
        for above, label, start in reversed(levels):
            own = slice(start, start + len(above))
            at = np.flatnonzero(np.concatenate([[True], above[1:] != above[:-1]]))
            follows[above[at]] += np.add.reduceat(mix(follows[own] + label.astype(np.uint64) * _SPREAD), at)
            accepted[above[at]] += np.add.reduceat(accepted[own], at)
            sizes[above[at]] |= np.bitwise_or.reduceat(sizes[own] << 1 & _LONGEST - 1 | sizes[own] & _LONGEST // 2, at)
        _, one, state = np.unique(follows, return_index=True, return_inverse=True)
        above = np.concatenate([l[0] for l in levels]) if levels else np.zeros(0, np.int64)
        label = np.concatenate([l[1] for l in levels]) if levels else np.zeros(0, np.int64)
        below = np.arange(self.lists, count)
        kept = np.flatnonzero(one[state[above]] == above)
        kept = kept[np.lexsort((label[kept], state[above[kept]]))]
        self.initial, self.final = state[:self.lists], final[one]
        self.label, self.to, source = label[kept], state[below[kept]], state[above[kept]]
        self.first = np.searchsorted(source, np.arange(len(one) + 1))
        before = np.cumsum(accepted[below[kept]]) - accepted[below[kept]]
        self.skip = before - before[self.first[source]] + self.final[source] if len(kept) else before
        self.key = source * _LABELS + self.label
        # How many labels can follow a state, a bit for each number (the last for all larger ones).
        self.sizes = sizes[one]

    def edges(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All edges of ``states``, and the place in ``states`` of each."""
        counts = self.first[states + 1] - self.first[states]
        owner = np.repeat(np.arange(len(states)), counts)
        return np.repeat(self.first[states] - (np.cumsum(counts) - counts), counts) + np.arange(len(owner)), owner


def one_edit_apart(acceptor: Acceptor, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the texts that are one edit apart within each list, whose first
    texts are at ``starts``.  Each pair comes once.

    Runs through the acceptor, the one-edit transducer and the acceptor again,
    one label at a time.  Before the edit both sides are in the same state
    (``state, at``); after it each has its own (``p, i`` and ``q, j``)."""
    a = acceptor
    state, at = a.initial, starts
    p = q = i = j = banned = np.zeros(0, np.int64)
    while len(state) or len(p):
        # After the edit both sides read the same label.
        done = a.final[p] & a.final[q]
        yield i[done], j[done]
        edge, owner = a.edges(p)
        fits = a.label[edge] != banned[owner]
        edge, owner = edge[fits], owner[fits]
        key = q[owner] * _LABELS + a.label[edge]
        other = np.searchsorted(a.key, key)
        met = np.flatnonzero(a.key[np.minimum(other, len(a.key) - 1)] == key) if len(a.key) else other
        edge, owner, other = edge[met], owner[met], other[met]
        after = [(a.to[edge], i[owner] + a.skip[edge], a.to[other], j[owner] + a.skip[other], np.full(len(edge), -1))]
        # The edit: the second side reads another label, or one more.
        edge, owner = a.edges(state)
        to, place = a.to[edge], at[owner] + a.skip[edge]
        last = np.searchsorted(owner, owner, "right")
        later = last - np.arange(len(edge)) - 1
        one = np.repeat(np.arange(len(edge)), later)
        two = one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(later) - later, later)
        after.append((to[one], place[one], to[two], place[two], np.full(len(one), -1)))
        # Of equal labels in a row, the last counts as inserted.
        after.append((state[owner], at[owner], to, place, a.label[edge]))
        p, i, q, j, banned = (np.concatenate(c) for c in zip(*after, strict=True))
        live = (a.sizes[p] & a.sizes[q]) != 0
        p, i, q, j, banned = p[live], i[live], q[live], j[live], banned[live]
        state, at = to, place


def near_words(halves: DataFrame) -> DataFrame:
    """``word, n, near, form_n, form``: per word and shared half, how many words are
    one edit away, and the most frequent of them.  ``halves`` must come with equal
    ``half, short`` together, by rising ``rest``."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        half, short, front, n = (rows.column(c).to_numpy() for c in ("half", "short", "front", "n"))
        starts = np.flatnonzero(np.concatenate([[True], half[1:] != half[:-1]]))
        acceptor = Acceptor(rows.column("rest").to_pylist(), half)
        pairs = [np.stack(p) for p in one_edit_apart(acceptor, starts)]
        a, b = np.concatenate(pairs, axis=1)
        words = rows.column("word").combine_chunks()
        size = pc.utf8_length(words).to_numpy(zero_copy_only=False)
        own = (np.minimum(size[a], size[b]) == short[a]) & ((front[a] == 0) | (front[a] != front[b]))
        me, other = np.concatenate([a[own], b[own]]), np.concatenate([b[own], a[own]])
        rank = pc.rank(words, tiebreaker="dense").to_numpy()
        order = np.lexsort((rank[other], -n[other], me))
        me, other = me[order], other[order]
        found, at, near = np.unique(me, return_index=True, return_counts=True)
        best = other[at]
        return pa.RecordBatch.from_arrays([words.take(pa.array(found)), pa.array(near), pa.array(n[best]), words.take(pa.array(best))],
                                          ["word", "near", "form_n", "form"])

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= BLOCK_WORDS:
                rows = pa.Table.from_batches(waiting)
                half = rows.column("half").to_numpy()
                whole = np.flatnonzero(half != half[-1])
                if len(whole):  # the last part may go on in the next batch
                    yield compare(rows.slice(0, whole[-1] + 1))
                    waiting = rows.slice(whole[-1] + 1).combine_chunks().to_batches()
        if waiting:
            yield compare(pa.Table.from_batches(waiting))

    return halves.mapInArrow(blocks, "word string, near long, form_n long, form string")


def followed(forms: DataFrame) -> DataFrame:
    """``word, root``: where ``forms (word, form)`` lead from each word.  Each round
    doubles the steps taken, so their number grows with the logarithm of the
    longest chain."""
    state = materialize(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = state.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = materialize(state.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        discard(state)
        state = moved
        if not state.where("moved").limit(1).count():
            return state.select("word", "root")


def variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every distinct word of ``words
    (word)`` with at least ``LEAST_LENGTH`` letters that occurs ``LEAST_TIMES`` times.

    ``n_near`` counts the words one edit away.  The most frequent of them (the
    first in code-point order if several are) is the word's ``form`` if it is at
    least ``LEAST_RATIO`` times as frequent, else ``form`` and its number are null.
    ``root`` is where forms of forms end.  Null words are ignored, other columns
    too, and an empty table has no rows.
    """
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = materialize(vocabulary(words), "vocabulary")
    halves = shared_halves(known).repartition(parts, "half").sortWithinPartitions("half", "rest")
    near = near_words(halves).groupBy("word").agg(
        F.sum("near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best"))
    enough = -F.col("best.rank") >= LEAST_RATIO * F.col("n")
    formed = materialize(known.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("best.form")).alias("form"), F.when(enough, -F.col("best.rank")).alias("form_n")), "spelling-forms")
    discard(known)
    roots = followed(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
