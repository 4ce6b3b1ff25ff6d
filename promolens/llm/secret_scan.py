"""Secrets in text: known formats, and tokens too random to be words.

Known formats are found by pattern.  For everything else, a window slides
over each long token and its Shannon entropy is kept up to date from the
counts of the characters that enter and leave.  What counts as random depends
on the token's character class: sixteen hexadecimal symbols can never reach
the entropy of sixty-four.  Tokens on the allow list are suppressed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
# Every match of ASSIGN holds one of these (in lower case).
NAMES = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Character classes, narrowest first: pattern, and the least entropy in bits
# a character that some window of WINDOW characters must reach.  Nine in ten
# random tokens of 24 characters reach it; of letters in one case, which long
# words come close to, nine in ten of 36.  Numbers, and words joined by
# separators or capitals, are never random enough.
WINDOW = 20
CLASSES = ((re.compile(r"[0-9]+"), math.inf), (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 2.9),
           (re.compile(r"[A-Z]?[a-z]+|[A-Z]+"), 3.68), (re.compile(r"[A-Z]?[a-z_=-]+|[A-Z_=-]+"), math.inf),
           (re.compile(r"[A-Z]?[a-z]{2,}([A-Z][a-z]{2,}|[/_=+-][A-Z]?[a-z]+)+"), math.inf),
           (re.compile(r"[A-Za-z/_=+-]+"), 3.78), (re.compile(r"[a-z0-9_=-]+|[A-Z0-9_=-]+"), 3.7), (re.compile(r".+"), 3.8))
# Random-looking tokens that are no secrets: UUIDs, dated file names and
# paths, documentation placeholders, the alphabet spelled out.
ALLOWED = (r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r"(?i:.*(example|placeholder|dummy|x{6}).*)",
           r"(?i:.*(abcdefgh|123456789).*)", r"/?[a-z0-9_-]{1,15}(/[a-z0-9_-]{1,15}){2,}/?")
_GAIN = [0.0, 0.0] + [n * math.log2(n) - (n - 1) * math.log2(n - 1) for n in range(2, WINDOW + 2)]


def peak_entropy(token: str, window: int = WINDOW) -> float:
    """The largest Shannon entropy (bits a character) of any ``window``
    neighbouring characters.  With S the sum of n log2 n over the counts, it
    is log2(window) - S / window; one step changes two counts."""
    window = min(window, len(token))
    counts: dict[str, int] = {}
    weight, least = 0.0, math.inf
    for i, c in enumerate(token):
        if i >= window:
            gone = token[i - window]
            weight -= _gain(counts[gone])
            counts[gone] -= 1
        counts[c] = counts.get(c, 0) + 1
        weight += _gain(counts[c])
        if i >= window - 1:
            least = min(least, weight)
    return math.log2(window) - least / window if window else 0.0


def _gain(n: int) -> float:
    return _GAIN[n] if n < len(_GAIN) else n * math.log2(n) - (n - 1) * math.log2(n - 1)


def find_secrets(text: str, allowed: re.Pattern) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` in characters, by start and then kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    for m in TOKEN.finditer(text):
        least = next(bits for kind, bits in CLASSES if kind.fullmatch(m[0]))
        if least < math.inf and not allowed.fullmatch(m[0]) and peak_entropy(m[0]) >= least \
                and not any(start < m.end() and m.start() < end for start, end, _ in found):
            found.append((m.start(), m.end(), "entropy"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def scan(documents: DataFrame, allow: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (start, end, kind) with ends
    exclusive, for every row of ``documents (doc_id, text)``.

    ``allow`` holds patterns of whole tokens that are suppressed among the
    random ones; secrets of a known format stay.  A random token that touches
    a known secret isn't told twice.  Null and empty texts have no secrets;
    repeated rows are each scanned; other columns are ignored.
    """
    patterns = "|".join(f"(?:{p})" for p in allow) or r"(?!)"

    def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        allowed = re.compile(patterns)
        for rows in batches:
            found = [find_secrets(text, allowed) if text else [] for text in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "secrets": [
                [{"start": s, "end": e, "kind": k} for s, e, k in spans] for spans in found]})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(
        spans, f"doc_id {kind}, secrets array<struct<start: int, end: int, kind: string>>")


def redact(text: str, secrets: list[tuple[int, int, str]]) -> str:
    """``text`` with each secret replaced by its kind in brackets."""
    out, at = [], 0
    for start, end, kind in secrets:
        if end > at:
            out += [text[at:max(at, start)], f"[{kind}]"]
            at = end
    return "".join(out) + text[at:]


def summary(secrets: DataFrame) -> DataFrame:
    """Counts per known kind, and the spans written as
    ``kind:start:end`` joined by commas."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return secrets.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(written(known), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
