"""Responder actions: the template's rule that splits responders from
non-responders, evaluated on each member's promo-period features."""

from __future__ import annotations

import dataclasses
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from promolens import spec
from promolens.functions.text import ordinal

_COMPARISON = re.compile(r"^\s*([a-z0-9_]+)\s*(>=|<=|>|<|=)\s*(-?\d+)\s*$")
_NTH_BOX = re.compile(r"^ordered_(\d+)(st|nd|rd|th)_box$")
_DS = re.compile(r"^ordered_ds_(\S+)$")


@dataclasses.dataclass(frozen=True)
class ResponderAction:
    """A parsed action: a feature (optionally compared with an integer), or
    everyone (``1`` / ``TRUE``)."""
    text: str
    feature: str | None
    op: str | None = None
    value: int | None = None

    @property
    def family(self) -> str | None:
        if self.feature is None:
            return None
        if _NTH_BOX.match(self.feature) or _DS.match(self.feature):
            return spec.BOXES
        return spec.FEATURE_FAMILY.get(self.feature)

    @property
    def nth_box(self) -> int | None:
        m = _NTH_BOX.match(self.feature or "")
        return int(m.group(1)) if m else None

    @property
    def schedule(self) -> str | None:
        m = _DS.match(self.feature or "")
        return m.group(1) if m else None

    def predicate(self) -> Column:
        if self.feature is None:
            return F.lit(True)
        c = F.col(self.feature)
        if self.op is None:
            return c.cast("boolean")
        v = F.lit(self.value)
        return {">=": c >= v, ">": c > v, "<=": c <= v, "<": c < v, "=": c == v}[self.op]


def parse_action(text: str | None) -> ResponderAction:
    """Accept a known feature name, or a numeric feature, an operator and an
    integer; anything else raises ``ValueError``."""
    if text is None:
        raise ValueError("campaign has no responder action")
    t = text.strip()
    if t.upper() in ("1", "TRUE"):
        return ResponderAction(t, None)
    m = _COMPARISON.match(t)
    if m:
        name, op, value = m.groups()
        if name not in spec.NUMERIC_FEATURES:
            raise ValueError(f"not a numeric feature: {name}")
        return ResponderAction(t, name, op, int(value))
    if m := _NTH_BOX.match(t):
        return ResponderAction(t, f"ordered_{ordinal(int(m[1]))}_box")  # also for a name like 2th
    if t in spec.BOOLEAN_FEATURES or _DS.match(t):
        return ResponderAction(t, t)
    raise ValueError(f"unknown responder action: {text!r}")


def is_known_action(text: str | None) -> bool:
    try:
        parse_action(text)
        return True
    except ValueError:
        return False
