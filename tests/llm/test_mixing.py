"""The mix keeps to targets, and its pieces to their documents."""

import re

from pyspark.sql import functions as F

from promolens.llm import mixing


def test_targets_fill_sources_by_weight(spark):
    sizes = {"a": 1000, "b": 10, "c": 100, "é": 500, None: 40}
    got = {r["source"]: r["target"] for r in mixing.targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    # by hand: pour what is left by weight until no source is above three times its size
    weight, want, left = dict(zip(["a", "b", "c", "é", None], [1, 2, 3, 1, 2], strict=True)), {}, sum(sizes.values())
    while full := [s for s in weight if left * weight[s] / sum(weight.values()) > 3 * sizes[s]]:
        for s in full:
            want[s] = 3 * sizes[s]
        left = sum(sizes.values()) - sum(want.values())
        weight = {s: w for s, w in weight.items() if s not in want}
    want |= {s: left * w / sum(weight.values()) for s, w in weight.items()}
    assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-6 for s in want)


def test_permutation(spark):
    for size in (1, 2, 7, 1000):
        rows = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size), F.lit("a"), 3).alias("x")).collect()
        assert sorted(r["x"] for r in rows) == list(range(size))


def test_odd_documents(odd_documents, odd_rows):
    rows = mixing.taken_words(odd_documents).collect()
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for i, r in odd_rows.items()}
    assert {r["doc_id"]: r["size"] for r in rows} == size
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    for source in {r["source"] for r in odd_rows.values()}:
        own = [r for r in rows if odd_rows[r["doc_id"]]["source"] == source]
        assert own[0]["source_size"] == sum(size[r["doc_id"]] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= mixing.BLOCK_WORDS
    assert sorted(rows) == sorted(mixing.taken_words(odd_documents.repartition(3)).collect())
    texts = mixing.mixed_texts(odd_documents)
    assert texts.columns == odd_documents.columns
    taken = {}
    for r in texts.collect():
        taken[r["doc_id"]] = taken.get(r["doc_id"], 0) + len(re.findall(r"[^\x20\x09-\x0D]+", r["text"]))
    assert taken == {r["doc_id"]: r["taken"] for r in rows if r["taken"]}


def test_passages_stand_in_their_documents_as_they_are(spark):
    # made-up texts with line breaks; a pass takes only part of the first source
    text = {i: "".join(f"w{i}-{k}" + ("\n\n" if k % 7 == 0 else "  ") for k in range(1000)) for i in range(6)}
    rows = [(i, t, "a" if i < 4 else "b") for i, t in text.items()]
    got = mixing.mixed_texts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(r["text"] in text[r["doc_id"]] for r in got)
    part = [r for r in got if r["source"] == "a"]
    assert 4 < len(part) and sum(len(r["text"].split()) for r in part) < 3000
    # no passage ends where another of the same pass goes on
    edges = [(r["doc_id"], text[r["doc_id"]].index(r["text"]), len(r["text"])) for r in part]
    assert not {(d, at + n) for d, at, n in edges} & {(d, at) for d, at, _ in edges}


def test_shards_draw_each_source_by_its_target(spark):
    # made-up texts: 300 blocks of a and 600 of b, dealt to shards of 100 blocks
    rows = [(i, "w " * 640, "a" if i % 2 else "b") for i in range(90)]
    got = mixing.taken_words(spark.createDataFrame(rows, "doc_id long, text string, source string"), shard_blocks=100).collect()
    assert all(sum(s["words"] for s in r["shards"]) == r["taken"] for r in got)
    drawn = {}
    for r in got:
        for s in r["shards"]:
            blocks = drawn.setdefault(s["shard"], {"a": 0, "b": 0})
            blocks["a" if r["doc_id"] % 2 else "b"] += s["words"] / 64
    assert sorted(drawn) == list(range(9)) and all(sum(d.values()) == 100 for d in drawn.values())
    shares = [d["a"] for d in drawn.values()]
    assert sum(shares) == 300 and len(set(shares)) > 1 and all(15 <= s <= 52 for s in shares)


def test_repeated_rows_are_taken_as_rows_of_their_own(spark):
    # made-up rows: one repeats, one doc_id has two texts, two have none
    rows = [(1, "w " * 500, "a"), (1, "w " * 500, "a"), (2, "x " * 300, "a"), (2, "y " * 200, "b"), (None, "z " * 100, "b"), (None, "v " * 100, "b")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.taken_words(documents).collect()
    assert sorted(r["size"] for r in got) == [100, 100, 200, 300, 500, 500]
    assert all(r["taken"] <= 3 * r["size"] for r in got)
    words = sum(len(r["text"].split()) for r in mixing.mixed_texts(documents).collect())
    assert words == sum(r["taken"] for r in got) and abs(words - 1700) <= 2 * mixing.BLOCK_WORDS


def test_empty_table(spark):
    assert mixing.taken_words(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
