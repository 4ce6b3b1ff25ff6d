"""Document fingerprints that stay close under edits.

A random walk reads a text from left to right: at each step it notes the
character it stands on, and a coin, fixed for this step and this character,
tells whether it moves on.  All texts use the same coins, so after an edit two
walks fall into step again, and the number of steps at which they differ
follows the edit distance.

The fingerprint samples ``SLOTS`` steps of the walk.  Each slot goes by its
own fixed order of all steps and takes the last step that came first in that
order, so the sample covers a walk of any length evenly, and two walks of
nearly the same length nearly always sample the same steps.  The share of equal slots estimates the
likeness of two texts; groups of slots serve as band keys to find near texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.llm.text_blocks import mix, utf8_blocks

SLOTS = 128
BAND_SLOTS = 8
_COIN_STEPS = 8191  # the coins repeat after so many steps
_LONGEST = 1 << 40


@lru_cache(1)
def _coins() -> list[bytes]:
    """0 or 1 for each symbol, by step.  Symbol 0 ends a text and holds the walk."""
    coins = np.random.Generator(np.random.PCG64(20_011)).integers(0, 2, (_COIN_STEPS, 256), np.uint8)
    coins[:, 0] = 0
    return [row.tobytes() for row in coins]


@lru_cache(1)
def _sampled_steps() -> dict[int, np.ndarray]:
    """The slots that take a new value at each step: the first step, and
    from step ``s`` on the next one that precedes all before it in a random
    order, which lies beyond ``t`` with probability ``(s + 1) / (t + 1)``."""
    random = np.random.Generator(np.random.PCG64(20_022))
    steps: dict[int, list[int]] = {}
    for slot in range(SLOTS):
        step = 0
        while step < _LONGEST:
            steps.setdefault(step, []).append(slot)
            step = int((step + 1) / (1 - random.random()))
    return {step: np.array(slots) for step, slots in sorted(steps.items())}


def symbols(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Characters of UTF-8 texts as symbols 1 to 255 with a 0 behind each
    text, and where each text starts."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
    own = (mix(points.astype(np.uint64)) % np.uint64(255) + np.uint64(1)).astype(np.uint8)
    return np.insert(own, starts[1:], 0), starts[:-1] + np.arange(len(starts) - 1)


def walk(own: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The fingerprint, ``SLOTS`` bytes, of the text at each start; zeros if
    it is empty.  All texts take each step together, so a call should get
    many of them."""
    texts, at = np.arange(len(starts)), starts.copy()
    prints = np.zeros((len(texts), SLOTS), np.uint8)
    coins, sampled, step = _coins(), _sampled_steps(), 0
    while len(texts):
        now = own.take(at)
        if step in sampled:
            going = now > 0
            prints[texts[going, None], sampled[step]] = now[going, None]
        at += np.frombuffer(now.tobytes().translate(coins[step % _COIN_STEPS]), np.uint8)
        step += 1
        if step % 64 == 0:
            going = own.take(at) > 0
            if going.mean() < 0.9 or len(going) < 64:
                texts, at = texts[going], at[going]
    return prints


def fingerprints(batch: pa.RecordBatch, columns: Iterable[str]) -> list[np.ndarray]:
    """Of the texts in each of these columns."""
    parts = [symbols(data, bounds) for c in columns for _, data, bounds in utf8_blocks([batch], c)]
    if not parts:
        return [np.zeros((0, SLOTS), np.uint8) for _ in columns]
    shifts = np.cumsum([0] + [len(own) for own, _ in parts])
    prints = walk(np.concatenate([own for own, _ in parts]),
                  np.concatenate([starts + shift for (_, starts), shift in zip(parts, shifts, strict=False)]))
    return np.split(prints, len(columns))


def with_fingerprints(texts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``texts`` with a fingerprint (hexadecimal) of each text column, named by
    ``columns {text column: new column}``.

    Text columns themselves are left out of the result.  Equal texts have
    equal fingerprints; null counts as empty, whose fingerprint is all zeros.
    """
    kept = [c for c in texts.columns if c not in columns and c not in columns.values()]

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            written = [pa.array([p.tobytes().hex() for p in found], pa.string()) for found in fingerprints(batch, [*columns])]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *written], [*kept, *columns.values()])

    fields = [f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in kept] + [f"`{c}` string" for c in columns.values()]
    return texts.select(*kept, *columns).mapInArrow(add, ", ".join(fields))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of equal slots of two fingerprints, 0 to 1."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    same = lambda i: (F.substring(a, 2 * i + 1, 2) == F.substring(b, 2 * i + 1, 2)).cast("int")
    return sum((same(i) for i in range(1, SLOTS)), same(0)) / F.lit(float(SLOTS))


def band_keys(fingerprint: str | Column) -> Column:
    """Keys of the bands: place and value of each run of ``BAND_SLOTS`` slots."""
    width = 2 * BAND_SLOTS
    return F.array(*[F.concat(F.lit(f"{i}:"), F.substring(fingerprint, i * width + 1, width))
                     for i in range(SLOTS // BAND_SLOTS)])


def near_texts(queries: DataFrame, texts: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs of fingerprints ``(query, found, likeness)`` that share a band
    and reach ``least``.

    Of pairs with a likeness of 0.8, the bands bring more than nine in ten
    together, and nearly all of those above 0.9; below, they find ever fewer (half at
    0.67).  Shorter bands would find those too, but also be shared by many
    unrelated texts, as common letters fill most slots.

    Both inputs have a column ``fingerprint``; rows with equal ones are
    alike, so only distinct fingerprints are compared, and a group of copies
    costs as much as one text.  Texts without content match nothing.
    """
    def banded(rows: DataFrame, name: str) -> DataFrame:
        some = rows.where(F.col("fingerprint") != "00" * SLOTS).select(F.col("fingerprint").alias(name)).distinct()
        return some.select(name, F.explode(band_keys(name)).alias("band"))

    pairs = banded(queries, "query").join(banded(texts, "found"), "band").select("query", "found").distinct()
    return pairs.withColumn("likeness", likeness("query", "found")).where(F.col("likeness") >= least)
