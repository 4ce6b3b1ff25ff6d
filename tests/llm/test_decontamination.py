"""Benchmark overlap against windows looked up one by one."""

import re

from promolens.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def test_odd_documents(spark, data_dir, odd_documents, odd_rows):
    given = spark.read.parquet(f"{data_dir}/odd/benchmark.parquet").select("item_id", "text")
    # made-up items: shorter than a window, repeated, empty
    made = [(900, "one TWO"), (901, "one two"), (902, ""), (903, None), (904, "word word word"), (905, "in the")]
    items = given.union(spark.createDataFrame(made, given.schema))
    windows = {}
    for item, text in items.collect():
        own = words(text)
        for i in range(len(own) - min(10, len(own)) + 1 if own else 0):
            windows.setdefault(tuple(own[i:i + 10]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontamination.contamination(odd_documents, items).collect()}
    want = {}
    for doc, row in odd_rows.items():
        own, hit, named = words(row["text"]), set(), set()
        for n in lengths:
            for i in range(len(own) - n + 1):
                if found := windows.get(tuple(own[i:i + n])):
                    hit.update(range(i, i + n))
                    named |= found
        want[doc] = (len(own), len(hit), sorted(named))
    assert got == want
    assert sum(1 for w in want.values() if w[1]) > 5
    kept = {r["doc_id"] for r in decontamination.clean(odd_documents, items).collect()}
    assert kept == {doc for doc, w in want.items() if not w[1]}


def test_empty_benchmark(spark, odd_documents):
    got = decontamination.contamination(odd_documents, spark.createDataFrame([], "item_id int, text string"))
    assert got.where("n_hit > 0").count() == 0
    assert got.count() == odd_documents.count()
