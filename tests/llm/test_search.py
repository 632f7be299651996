import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from corpus import ODD_TEXTS, documents, prose
from tollgate.llm import jobs, search


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, results=50):
    """Every document's score for every item, straight from the formula."""
    counts = {key: Counter(terms(text)) for key, text in docs}
    counts = {key: c for key, c in counts.items() if c}
    size, words = len(counts), sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for key, c in counts.items():
            m = 50 + (50 * c.total() * size) // words
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c)
            if score:
                scores.append((-score, key))
        out += [(item, i + 1, key, -score) for i, (score, key) in enumerate(sorted(scores)[:results])]
    return sorted(out)


def test_rankings_agree_with_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(search, "SEGMENT_WORDS", 300)
    monkeypatch.setattr(search, "BLOCK", 4)
    base = prose("en", 30, 1)
    texts = [*ODD_TEXTS, *(prose("en", 5 + i % 40, i) for i in range(150)), *[base] * 70, *(f"{base} {w}" for w in ("The", "x", "été", "the the"))]
    items = [(1, base), (2, "the, THE & été"), (3, None), (4, "..."), (5, "nowhere"), (6, prose("en", 60, 7)), (7, "one")]
    index = search.build_index(documents(spark, texts).repartition(3))
    table = spark.createDataFrame(items, "item_id long, text string")
    truth = expected(list(enumerate(texts)), items)
    assert sorted(tuple(r) for r in search.search(index, table).collect()) == truth
    monkeypatch.setattr(search, "QUERY_TERMS", 20)  # several passes
    assert sorted(tuple(r) for r in search.search(index, table).collect()) == truth
    assert [tuple(r) for r in search.search(index, table.where("item_id = 1"), results=1).collect()] == [r for r in truth if r[:2] == (1, 1)]


def test_each_segment_is_read_alone(spark, tmp_path, monkeypatch):
    """Row groups of many segments don't fit the memory of a task that reads them."""
    monkeypatch.setattr(search, "SEGMENT_WORDS", 100)
    index = search.build_index(documents(spark, [prose("en", 60, i) for i in range(9)]).coalesce(1), str(tmp_path / "index"))
    groups = [pq.ParquetFile(f).metadata for f in (tmp_path / "index").glob("*.parquet")]
    assert index.segments.count() == sum(g.num_row_groups for g in groups) > 1


def test_tables_without_terms(spark):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(search.build_index(documents(spark, ["a"]).limit(0)), items).count() == 0
    assert search.search(search.build_index(documents(spark, [None, "?"])), items).count() == 0
    assert search.search(search.build_index(documents(spark, ["a"])), items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


@pytest.mark.parametrize("seed", range(5))
def test_reading_stops_only_when_the_best_are_known(monkeypatch, seed):
    monkeypatch.setattr(search, "BLOCK", 3)
    draw = np.random.default_rng(seed)
    lists, full = [], np.zeros(60, dtype=np.int64)
    for weight in (5, 3, 0, 9):
        documents = draw.permutation(60)[: draw.integers(1, 60)]
        gains = np.sort(draw.integers(1, 6, len(documents)))[::-1]
        lists.append((weight, documents, gains))
        full[documents] += weight * gains
    found, scores = search.best_documents(lists, 60, 5)
    least = np.sort(full)[-5]
    assert {d for d in range(60) if full[d] >= max(1, least)} <= set(found.tolist())
    assert (scores == full[found]).all()


def test_whole_tables(spark, tables):
    docs, items = (spark.read.parquet(os.path.join(tables, f"{name}.parquet")).select(key, "text").collect() for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    items = [tuple(r) for r in items if r[0] is not None]
    merged = {key: " ".join(t or "" for k, t in items if k == key) for key, _ in items}
    found = [tuple(r) for r in jobs.documents_for_benchmark(spark, tables).collect()]
    assert sorted(r for r in found if r[0] is not None) == expected([tuple(r) for r in docs], list(merged.items()))
