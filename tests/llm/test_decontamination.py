import os
import re

import pyarrow.parquet as pq
from corpus import ODD_TEXTS, documents, prose
from tollgate.llm import decontamination, jobs


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window=13):
    """Hit words and matching items by comparing every window of every item with every place."""
    own, hit, found = words(text), set(), set()
    for key, item in items:
        parts = words(item)
        size = min(window, len(parts))
        for k in range(len(parts) - size + 1 if size else 0):
            for at in range(len(own) - size + 1):
                if own[at : at + size] == parts[k : k + size]:
                    hit |= set(range(at, at + size))
                    found.add(key)
    return len(own), len(hit), found


def test_matches_agree_with_brute_force(spark):
    a, b = prose("en", 40, 1), prose("de", 20, 2)
    items = [(1, a), (2, b), (3, "Short item, ONE!"), (4, None), (5, "..."), (6, a[len(a) // 2 :]), (7, "one one")]
    texts = [*ODD_TEXTS, a, f"{prose('en', 30, 3)} {a.upper()} {b[:80]}", f"{b}. {b}", b.replace(" ", "--"), "say short item one", " ".join(words(a)[5:18]), " ".join(words(a)[5:17]), "short", "item one"]
    index = decontamination.build_index(documents(spark, texts).repartition(3), segment_words=100)
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], set(r["item_ids"])) for r in decontamination.contamination(index, decontamination.search(index, table)).collect()}
    assert found == {i: expected(t, items) for i, t in enumerate(texts)}


def test_several_passes_over_a_large_benchmark_give_the_same(spark, monkeypatch):
    items = spark.createDataFrame([(i, prose("es", 15, i)) for i in range(6)], "item_id long, text string")
    index = decontamination.build_index(documents(spark, [prose("es", 15, i) for i in range(4)]))
    once = decontamination.contamination(index, decontamination.search(index, items)).orderBy("doc_id").collect()
    monkeypatch.setattr(decontamination, "PHRASE_WORDS", 20)
    assert decontamination.contamination(index, decontamination.search(index, items)).orderBy("doc_id").collect() == once
    assert [r["n_hit"] for r in once] == [15] * 4


def test_proximity_finds_reordered_terms_in_one_document_only(spark):
    index = decontamination.build_index(documents(spark, ["red x fox y quick", "red fox", "quick", "quick a b c d e f g h red fox"]))
    item = spark.createDataFrame([(1, "quick red fox")], "item_id long, text string")
    assert decontamination.search(index, item).count() == 0
    assert [r["doc_id"] for r in decontamination.search(index, item, slack=2).collect()] == [0]


def test_each_segment_is_read_alone(spark, tmp_path):
    """Row groups of many segments don't fit the memory of a task that reads them."""
    texts = documents(spark, [prose("en", 60, i) for i in range(9)]).coalesce(1)
    index = decontamination.build_index(texts, str(tmp_path / "index"), segment_words=100)
    groups = [pq.ParquetFile(f).metadata for f in (tmp_path / "index").glob("*.parquet")]
    assert index.count() == sum(g.num_row_groups for g in groups) > 1


def test_empty_tables(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    index = decontamination.build_index(documents(spark, ["a b"]))
    assert [tuple(r) for r in decontamination.contamination(index, decontamination.search(index, items)).collect()] == [(0, 2, 0, [])]
    assert decontamination.build_index(documents(spark, ["a b"]).limit(0)).count() == 0


def test_whole_tables(spark, tables):
    found = {r["doc_id"]: r for r in jobs.benchmark_contamination(spark, tables).collect()}
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "text").collect()
    items = [tuple(r) for r in spark.read.parquet(os.path.join(tables, "benchmark.parquet")).select("item_id", "text").collect()]
    grams = {tuple(w[k : k + 13]): None for _, t in items for w in [words(t)] for k in range(max(1, len(w) - 12))}
    assert len(found) == len(docs)
    for doc_id, text in docs:
        own = words(text)
        if any(tuple(own[k : k + 13]) in grams for k in range(max(1, len(own) - 12))):
            n_words, n_hit, matching = expected(text, items)
            assert (found[doc_id]["n_words"], found[doc_id]["n_hit"], found[doc_id]["n_items"]) == (n_words, n_hit, len(matching))
        elif min((len(words(t)) for _, t in items if words(t)), default=13) >= 13:
            assert found[doc_id]["n_hit"] == 0
