import random

from hypothesis import given, settings
from hypothesis import strategies as st
import numpy as np

from promolens.llm import spelling


def near(a, b):
    """Whether one code point inserted, deleted or replaced turns a into b."""
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sets(st.text("abé", max_size=6), min_size=1, max_size=25), min_size=1, max_size=3))
def test_composition_accepts_exactly_the_pairs_one_edit_apart(lists):
    texts = [sorted(own) for own in lists]
    starts = np.cumsum([0] + [len(own) for own in texts])[:-1]
    flat = [t for own in texts for t in own]
    owner = np.repeat(np.arange(len(texts)), [len(own) for own in texts])
    found = [tuple(sorted(pair)) for a, b in spelling.one_edit_apart(spelling.Acceptor(flat, owner), starts) for pair in zip(a.tolist(), b.tolist())]
    wanted = [(i, j) for i in range(len(flat)) for j in range(i + 1, len(flat)) if owner[i] == owner[j] and near(flat[i], flat[j])]
    assert sorted(found) == wanted


def test_equal_endings_share_their_states():
    texts = sorted(a + "tion" for a in "abcdefgh")
    assert len(spelling.Acceptor(texts, np.zeros(8, int)).final) == 6


def brute_force(counts):
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, found = {}, {}
    for w, n in known.items():
        others = [v for v in known if near(v, w)]
        best = min(others, key=lambda v: (-known[v], v), default=None)
        if best and known[best] >= 2 * n:
            forms[w] = best
        found[w] = len(others)
    rows = []
    for w, n in known.items():
        root = w
        while root in forms:
            root = forms[root]
        rows.append((w, forms.get(w), root, n, found[w], known.get(forms.get(w))))
    return sorted(rows)


def test_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 50)
    draw = random.Random(5)
    # Made-up words: variants of variants, ties, words too short or too rare, and very long ones.
    stems = ["separate", "recieve", "banana", "aaaaa", "élève" * 2, "x" * 300, "abcd"]
    counts = {"nothing": 2}
    for stem in stems:
        for _ in range(25):
            word = list(stem)
            for _ in range(draw.randrange(3)):
                at = draw.randrange(len(word))
                word[at:at + draw.randrange(2)] = draw.choice(["", "a", "é", "ab"])
            counts["".join(word)] = draw.choice([2, 3, 3, 7, 15, 40])
    words = spark.createDataFrame([(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1)], "word string, n int")
    got = sorted(tuple(r) for r in spelling.variants(words).collect())
    assert got == brute_force(counts)
    assert any(r[1] and r[1] != r[2] for r in got)


def test_runs_and_empty_tables(spark):
    texts = spark.createDataFrame([(1, "Été, ÉTÉ x2y"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted((r["doc_id"], r["word"]) for r in spelling.runs(texts).collect()) == [(1, "x"), (1, "y"), (1, "ÉtÉ"), (1, "Été")]
    assert spelling.variants(spelling.runs(texts.limit(0))).count() == 0
