import os
import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
from corpus import ODD_TEXTS, documents, prose
from tollgate.llm import jobs, near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts: dict):
    """(number of shingles, smallest id reachable) by comparing every pair that shares a shingle."""
    sets = {i: shingles(t) for i, t in texts.items()}
    common = Counter()
    holders = defaultdict(list)
    for i in sorted(sets):
        for shingle in sets[i]:
            common.update((j, i) for j in holders[shingle])
            holders[shingle].append(i)
    group = {i: i for i in sets}
    for (i, j), n in common.items():
        if 100 * n >= 75 * (len(sets[i]) + len(sets[j]) - n) and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited(text, edits, seed):
    draw, words = Random(seed), text.split(" ")
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"changed{draw.random()}"
    return " ".join(words)


def test_groups_agree_with_all_pairs(spark):
    base = prose("en", 200, 1)
    texts = [*ODD_TEXTS, base, base.upper(), *(edited(base, i % 9, i) for i in range(60)), *(prose("de", 80, i) for i in range(20)), "a b c d", "A  b\nc d", "a b c d e"]
    found = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected(dict(enumerate(texts)))
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_whole_tables(spark, tables):
    docs = dict(tuple(r) for r in spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "text").collect())
    found = jobs.near_duplicate_documents(spark, tables).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected(docs)


def test_tables_without_links(spark):
    assert near_duplicates.near_duplicates(documents(spark, ["x"]).limit(0)).count() == 0
    assert [tuple(r) for r in near_duplicates.near_duplicates(documents(spark, [None])).collect()] == [(0, 0, 0, True)]


def test_copies_that_resemble_only_their_original_are_linked_to_it(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FAR", 8)
    base = prose("en", 1000, 3).split()
    texts = [" ".join(base)]
    for i in range(1000):  # every copy has 24 made-up words of its own at random places
        draw, words = Random(i), list(base)
        for k in draw.sample(range(len(words)), 24):
            words[k] = f"own{i}x{k}"
        texts.append(" ".join(words))
    original, one, other = (shingles(texts[i]) for i in (0, 1, 21))
    assert len(original & one) >= 0.75 * len(original | one) and len(one & other) < 0.7 * len(one | other)
    docs = documents(spark, texts)
    assert [r["doc_id"] for r in near_duplicates.near_duplicates(docs).where("kept").collect()] == [0]
    regions = near_duplicates.crowded_regions
    monkeypatch.setattr(near_duplicates, "crowded_regions", lambda classes: regions(classes).limit(0))
    assert near_duplicates.near_duplicates(docs).where("kept").count() > 1  # the forest alone doesn't reach them all


def test_neighbours_in_a_crowded_region_all_meet_across_batches_but_not_within_groups(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FAR", 30)
    alike = near_duplicates.signature(np.arange(1, 200, dtype=np.uint64) << np.uint64(32)).tobytes()
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        classes = spark.createDataFrame([(i, i, bytearray(alike)) for i in range(31)], "id long, component long, signature binary").coalesce(1)
        assert near_duplicates.candidate_pairs(classes).count() == 31 * 30 // 2
        assert near_duplicates.candidate_pairs(classes.withColumn("component", classes.id % 2)).count() == 16 * 15
        closest = near_duplicates.candidate_pairs(classes, closest=True)
        assert closest.count() < 100 and {i for r in closest.collect() for i in (r["a"], r["b"])} == set(range(31))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)


def test_pairs_at_the_limit_survive_the_comparison_of_sketches():
    draw, lost = np.random.default_rng(1), 0
    for _ in range(4000):
        values = draw.integers(0, 1 << 63, 800, dtype=np.uint64)
        one, other = (near_duplicates.sketch(near_duplicates.signature(v)) for v in (values[:700], values[100:]))  # 600 of 800 in common
        lost += near_duplicates.agreement(one, other) < near_duplicates.SKETCH_AGREEMENT
    assert lost <= 2
