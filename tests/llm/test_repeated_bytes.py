"""Removed bytes against a set of all strings seen so far."""

import hashlib

import pytest

from promolens.llm import repeated_bytes


def expected(texts):
    seen, rows = set(), {}
    for doc, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        rows[doc] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return rows


@pytest.mark.parametrize("most_around", [20_000, 0])
def test_odd_documents(odd_documents, odd_rows, monkeypatch, most_around):
    monkeypatch.setattr(repeated_bytes, "MOST_AROUND", most_around)
    got = repeated_bytes.summary(repeated_bytes.remove_repeated(odd_documents)).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == expected({i: r["text"] for i, r in odd_rows.items()})


@pytest.mark.parametrize("most_around", [20_000, 0])
def test_repeated_rows_are_one_document(spark, monkeypatch, most_around):
    monkeypatch.setattr(repeated_bytes, "MOST_AROUND", most_around)
    # made-up texts: 2 holds a part of 1, and 3 repeats a part of its own
    words = [" ".join(f"{c}{i * i}" for i in range(60)) for c in "abcd"]
    texts = {1: words[0], 2: words[1] + words[0][20:200], 3: words[2] + words[3] + words[2]}
    rows = spark.createDataFrame([*texts.items()] * 3, "doc_id long, text string")
    got = repeated_bytes.summary(repeated_bytes.remove_repeated(rows)).collect()
    assert sorted(map(tuple, got)) == sorted((i, *r) for i, r in expected(texts).items() for _ in range(3))


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_bytes.summary(repeated_bytes.remove_repeated(none)).collect() == []
