"""Language identification by cross-parsing.

A text is cut, from left to right, into the longest phrases that also occur
in a language's sample.  The language that needs the fewest phrases describes
the text best.  Phrases are found with a suffix automaton of each sample,
stored as a transition table that many texts walk through at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.llm.text_blocks import utf8_blocks

UNKNOWN = "und"
# The bound of the sample: so many documents a language, giving so many
# letters (with one space between words) in equal shares.
SAMPLE_DOCUMENTS = 64
SAMPLE_LETTERS = 40_000
# Texts are parsed in pieces of this length, side by side.
PIECE = 2048
# Letters as UTF-8 bytes: a-z and all bytes above ASCII.  The rest separates.
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True


def letters(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Only the letters of lower-cased rows, with one space for whatever lies
    between or beside them."""
    kept = _LETTER[data]
    kept[1:] |= _LETTER[data[:-1]]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    kept[first] = _LETTER[data[first]]
    own = np.concatenate([[0], np.cumsum(kept)])[bounds]
    return np.where(_LETTER[data], data, 32)[kept].astype(np.uint8), own


def suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Transitions of each state; state 0 is the root.  Every substring of
    ``sample``, and nothing else, can be walked from the root."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in sample:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            onto = moves[at][c]
            if length[onto] > length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[onto]))
                link.append(link[onto])
                length.append(length[at] + 1)
                while at >= 0 and moves[at].get(c) == onto:
                    moves[at][c] = copy
                    at = link[at]
                link[onto] = copy
                onto = copy
            link[new] = onto
        last = new
    return moves


class CrossParser:
    """One transition table for the automata of all languages."""

    def __init__(self, samples: dict[str, bytes]):
        self.names = sorted(samples)
        known = sorted(set(b"".join(samples.values())))
        # Symbol 0 stands for bytes that no sample holds, the last one for the end of a piece.
        self.symbol = np.zeros(256, np.uint8)
        self.symbol[known] = np.arange(1, len(known) + 1)
        self.end = len(known) + 1
        width = self.width = len(known) + 2
        automata = [suffix_automaton(samples[name]) for name in self.names]
        self.roots = np.cumsum([0] + [len(a) for a in automata[:-1]], dtype=np.int32)[:len(automata)] * width
        # An entry is twice the next state's row, plus 1 where a new phrase begins.
        table = np.zeros((sum(map(len, automata)), width), np.int32)
        for root, moves in zip(self.roots // width, automata, strict=True):
            own = table[root:root + len(moves)]
            own[:] = 2 * root * width + 1
            for c, to in moves[0].items():
                own[:, self.symbol[c]] = 2 * (root + to) * width + 1
            for state, out in enumerate(moves):
                for c, to in out.items():
                    own[state, self.symbol[c]] = 2 * (root + to) * width
            own[:, self.end] = 2 * root * width
        self.table = table.ravel()
        self.bits = np.array([math.log2(max(2, len(samples[name]))) for name in self.names])

    def phrases(self, text: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Phrases that each row needs (rows x languages)."""
        sizes = np.diff(bounds)
        pieces = -(-sizes // PIECE)
        row = np.repeat(np.arange(len(sizes)), pieces)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = bounds[row] + nth * PIECE
        size = np.minimum(PIECE, bounds[row + 1] - start)
        order = np.argsort(-size, kind="stable")
        row, start, size = row[order], start[order], size[order]
        symbols = self.symbol[text]
        state = np.repeat(self.roots[:, None], len(row), 1)
        count = np.zeros(state.shape, np.int32)
        open_at = np.searchsorted(-size, -np.arange(size.max(initial=0)), "left")  # pieces longer than each step
        for step, n in enumerate(open_at):
            to = self.table.take(state[:, :n] + symbols.take(start[:n] + step))
            count[:, :n] += to & 1
            state[:, :n] = to >> 1
        total = np.zeros((len(sizes), len(self.names)), np.int64)
        np.add.at(total, row, count.T + 1)
        return total


def learn(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, letter_count: int = SAMPLE_LETTERS) -> CrossParser:
    """Fit on rows of ``labelled (doc_id, text, lang)`` that have both a text
    and a language.  Per language, the ``documents`` rows whose ids hash
    lowest are sampled, however many rows there are."""
    rows = (labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
            .select("lang", "doc_id", F.xxhash64(F.col("doc_id").cast("string")).alias("at")))
    first = rows.withColumn("nth", F.row_number().over(Window.partitionBy("lang").orderBy("at", "doc_id")))
    chosen = [r["doc_id"] for r in first.where(F.col("nth") <= documents).select("doc_id").collect()]
    texts: dict[str, list[bytes]] = {}
    share = letter_count // max(1, documents)
    for r in (labelled.where(F.col("doc_id").isin(chosen) & F.col("lang").isNotNull() & (F.length("text") > 0))
              .select("lang", "doc_id", F.lower(F.substring("text", 1, 4 * share)).alias("text"))
              .orderBy("lang", "doc_id", "text").collect()):
        data = np.frombuffer(r["text"].encode(), np.uint8)
        texts.setdefault(r["lang"], []).append(letters(data, np.array([0, len(data)]))[0].tobytes())
    samples = {}
    for lang, parts in texts.items():
        each = max(share, letter_count // len(parts))
        samples[lang] = b" ".join(p[:each] for p in parts)[:letter_count]
    return CrossParser({lang: s for lang, s in samples.items() if s.strip()})


def identify(documents: DataFrame, parser: CrossParser, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``documents``, ``lang_pred`` and ``score`` for
    every row, judged by its ``text`` alone.

    ``score`` is the winner's share of the likelihood, a phrase costing as
    many bits as name its place in the sample.  Ties go to the first language
    by name.  Texts that are null, empty or without letters are ``und`` with
    score 0, as is everything if nothing was learned.  Columns named like the
    new ones are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(parser)
    keep = tuple(c for c in keep if c not in ("lang_pred", "score"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for rows, data, bounds in utf8_blocks(batches, "lower-case text", 4 << 20):
            text, own = letters(data, bounds)
            names, score = np.full(len(rows), UNKNOWN, object), np.zeros(len(rows))
            if known.names:
                cost = known.phrases(text, own) * known.bits
                best = cost.argmin(1)
                some = (np.diff(own) > 0) & rows.column("has letters").to_numpy(zero_copy_only=False)
                names[some] = np.array(known.names, object)[best[some]]
                score[some] = (1 / np.exp2(np.maximum(cost.min(1)[:, None] - cost, -900)).sum(1))[some]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in keep), pa.array(names, pa.string()), pa.array(score)],
                                             [*keep, "lang_pred", "score"])

    read = documents.select(*keep, F.lower("text").alias("lower-case text"),
                            F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has letters"))
    fields = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in keep)
    return read.mapInArrow(predict, f"{fields}, lang_pred string, score double")
