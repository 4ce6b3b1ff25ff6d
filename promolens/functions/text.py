"""Text helpers: CSV fields of one line, header names, ordinals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after a separating comma: a double-quoted field (with ""
# escapes) or a run of non-commas.  A comma is prepended to the line so that
# every field, the first included, follows one.  Possessive repeats keep the
# matcher's stack flat, however long a quoted field is.
_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def csv_fields(line: Column) -> Column:
    """Split one CSV line into an array of field texts.

    Quoted fields lose their quotes and ``""`` becomes ``"``; empty fields
    become null; other text is kept exactly, spaces included.  Runs in the
    JVM (regular expression plus higher-order functions), so it stays inside
    generated code instead of a Python round trip.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), F.lit(1))
    return F.transform(raw, _unquote)


def _unquote(x: Column) -> Column:
    quoted = (F.length(x) >= 2) & x.startswith('"') & x.endswith('"')
    body = F.regexp_replace(F.regexp_replace(x, r'^"', ""), r'"$', "")
    text = F.when(quoted, F.replace(body, F.lit('""'), F.lit('"'))).otherwise(x)
    return F.when(text == "", F.lit(None).cast("string")).otherwise(text)


def header_name(name: Column) -> Column:
    """Normalise a send-list header: trimmed, lower-cased, spaces to ``_``,
    with the aliases ``internal_user_id`` and ``email_address`` folded in."""
    n = F.regexp_replace(F.lower(F.trim(name)), " ", "_")
    return (F.when(n == "internal_user_id", F.lit("user_id"))
            .when(n == "email_address", F.lit("email"))
            .otherwise(n))


def field_named(fields: Column, header: Column, name: str) -> Column:
    """The cell under the first header equal to ``name`` (null if absent or
    if the row is short)."""
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))


def blank_to_null(c: Column) -> Column:
    """Trimmed text, null when empty."""
    t = F.trim(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def digits_to_long(c: Column) -> Column:
    """The trimmed cell as a 64-bit integer when it is digits only, else null
    (so ``1.0E+10`` or ``12a`` give null)."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def ordinal(n: int) -> str:
    """English ordinal: 1st, 2nd, 3rd, 4th, 11th, 12th, 13th, 21st."""
    if 10 <= n % 100 <= 20:
        suffix = "th"
    else:
        suffix = {1: "st", 2: "nd", 3: "rd"}.get(n % 10, "th")
    return f"{n}{suffix}"
