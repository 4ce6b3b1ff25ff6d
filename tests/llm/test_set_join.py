"""Near-duplicate groups against all pairs compared one by one."""

from collections import Counter
import re

import numpy as np
import pytest

import corpus_pipeline
from promolens.llm import set_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def grams(text):
    found = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(found[i:i + 3]) for i in range(len(found) - 2)} or ({tuple(found)} if found else set())


def expected(texts):
    sets = {i: grams(t) for i, t in texts.items()}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def found(frame):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in frame.collect()}


def test_odd_documents(odd_documents, odd_rows):
    assert found(set_join.components(odd_documents)) == expected({i: r["text"] for i, r in odd_rows.items()})


@pytest.mark.parametrize("part_grams", [1_000_000, 1_500])
def test_group_of_near_copies_in_any_number_of_parts(spark, monkeypatch, part_grams):
    # made-up near copies: each changes a few words of the same text
    base = [f"w{i}" for i in range(120)]
    texts = {0: " ".join(base)}
    for i in range(1, 60):
        own = list(base)
        for k in range(i % 9):
            own[(i * 37 + k * 17) % 120] = f"x{i}-{k}"
        texts[i] = " ".join(own)
    monkeypatch.setattr(set_join.dealt_groups, "__defaults__", (part_grams,))
    assert found(set_join.components(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))) == expected(texts)


def test_training_data_keeps_one_of_two_texts_that_share_five_sixths(spark):
    # made-up texts: the first two share 100 of their 120 different passages of 5 words
    base = [f"w{i}" for i in range(104)]
    texts = {1: [*base, *(f"x{i}" for i in range(10))], 2: [*(f"y{i}" for i in range(10)), *base], 3: [f"z{i}" for i in range(104)]}
    sets = {i: {tuple(t[k:k + 5]) for k in range(len(t) - 4)} for i, t in texts.items()}
    assert round(len(sets[1] & sets[2]) / len(sets[1] | sets[2]), 2) == 0.83
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.join_near_duplicates(spark, docs, "").collect()} == {1, 3}
    assert set_join.one_of_each(docs).count() == 3


@pytest.mark.parametrize("percent", [80, 90])
def test_index_keys_join_what_is_near_and_nothing_else(percent):
    draw = np.random.default_rng(percent)
    gram = lambda n: draw.integers(0, 2**64, n, dtype=np.uint64)
    for size in (1, 2, 4, 5, 6, 9, 16, 25, 26, 27, 60, 300):
        own = np.unique(gram(size))
        far = Counter(k for _ in range(1000) for k in set(set_join.block_keys(np.unique(gram(size)), percent).tolist()))
        assert max(far.values()) == 1
        for _ in range(60):
            # As many n-grams taken out and added as the likeness allows.
            out = draw.integers(0, size * (100 - percent) // 100 + 1)
            most = (size - out) * 100 // percent - size
            other = np.unique(np.concatenate([draw.permutation(own)[out:], gram(draw.integers(0, max(most, 0) + 1))]))
            shared = len(np.intersect1d(own, other))
            assert 100 * shared >= percent * (len(own) + len(other) - shared)
            assert np.intersect1d(set_join.block_keys(own, percent), set_join.block_keys(other, percent)).size


def test_empty_table(spark):
    assert set_join.components(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert set_join.one_of_each(spark.createDataFrame([], "doc_id long, text string")).columns == ["doc_id", "text"]
