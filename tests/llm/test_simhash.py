import os
import re
from itertools import combinations
from random import Random

import pytest
import xxhash
from corpus import ODD_TEXTS, documents, prose
from tollgate.llm import groups, jobs, simhash


def mark(text):
    """The fingerprint, bit by bit."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest(ids, links):
    """The smallest id reachable from each id, by following links until nothing changes."""
    group = {i: i for i in ids}
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def expected(texts):
    marks = {i: mark(t) for i, t in texts.items()}
    links = [(i, j) for i, j in combinations(marks, 2) if (marks[i] ^ marks[j]).bit_count() <= 2]
    return {i: (f"{marks[i]:016x}", group) for i, group in smallest(marks, links).items()}


def test_documents_agree_with_all_pairs(spark):
    base = prose("en", 400, 1).split(" ")
    near = [" ".join([*base[:k], "other", *base[k + 1 :]]) for k in range(0, 60, 2)]
    texts = dict(enumerate([*ODD_TEXTS, " ".join(base), *near, *(prose("de", 9, i) for i in range(30)), "a b", "A  B"]))
    found = simhash.near_duplicates(documents(spark, list(texts.values())).repartition(3))
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found.collect()} == expected(texts)
    assert simhash.near_duplicates(documents(spark, ["x"]).limit(0)).count() == 0


def test_whole_tables(spark, tables):
    texts = dict(tuple(r) for r in spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "text").collect())
    found = jobs.simhash_groups(spark, tables).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found} == expected(texts)


def test_every_pair_within_two_bits_meets_in_a_table():
    for one, other in combinations(range(64), 2):
        assert any(not simhash.seen_bits(t) & (1 << one | 1 << other) for t in simhash.TABLES)


def test_links_at_exactly_two_bits(spark):
    draw = Random(1)
    marks = [draw.getrandbits(64) for _ in range(40)]
    marks += [marks[0] ^ 1 << 63 ^ 1, marks[0] ^ 7, marks[1] ^ 1 << 62, marks[2] ^ 0b111]
    table = spark.createDataFrame([(i, m - (1 << 64) if m >> 63 else m) for i, m in enumerate(marks)], "id long, fingerprint long")
    found = {frozenset(r) for r in simhash.close_pairs(table).collect()}
    assert found == {frozenset(p) for p in ((0, 40), (1, 42))} | ({frozenset((40, 41))} if (marks[40] ^ marks[41]).bit_count() <= 2 else set())


@pytest.mark.parametrize("links_per_task", [1 << 18, 7])
def test_groups_of_chains_stars_and_random_links(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(groups, "LINKS_PER_TASK", links_per_task)
    draw = Random(2)
    links = [(i, i + 1) for i in range(40)] + [(100 + i, 160) for i in range(50)] + [(draw.randrange(200, 260), draw.randrange(200, 260)) for _ in range(30)] + [(300, 300)]
    draw.shuffle(links)
    found = groups.linked_groups(spark.createDataFrame(links, "a long, b long")).collect()
    truth = smallest({i for link in links for i in link}, links)
    assert len(found) == len(truth) and {r["id"]: r["component"] for r in found} == truth
    assert groups.linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0
