import os
import re

from corpus import ODD_TEXTS, documents, prose
from tollgate.llm import jobs, licenses


def shingles(text):
    words = [w for w in re.split("[^a-z0-9]+", (text or "").lower()) if w]
    return [tuple(words[i : i + 3]) for i in range(len(words) - 2)]


def test_notices_are_found_wherever_they_stand(spark):
    texts, wanted = [*ODD_TEXTS], {}
    for n, (license, notice) in enumerate(licenses.TEMPLATES * 4):
        wanted[len(texts)] = license
        texts.append(f"{prose('en', 7 * n, n)}\n{notice.upper() if n % 2 else notice}.\n{prose('de', 3 * n, n)}")
    texts += ["Licensed under the", "The MIT license was released under another name", prose("en", 3000, 5)]
    table = spark.createDataFrame(licenses.TEMPLATES + [("none", None), ("short", "a b")], "license string, text string")
    found = licenses.scan(documents(spark, texts), table).collect()
    assert {r["doc_id"]: r["license"] for r in found} == wanted and len(found) == len(wanted)
    assert all(r["containment"] == 1 for r in found)
    assert licenses.scan(documents(spark, texts).limit(0), table).count() == 0


def test_a_full_text_counts_as_its_own_license_only(spark):
    texts = {"AGPL-3.0": [t for name, t in licenses.TEMPLATES if name == "AGPL-3.0"], "ISC": [t for name, t in licenses.TEMPLATES if name == "ISC"]}
    docs = documents(spark, [f"{prose('en', 40, i)}\n{part}\n{prose('en', 40, i + 9)}" for i, part in enumerate(t for parts in texts.values() for t in parts)])
    table = spark.createDataFrame(licenses.TEMPLATES, "license string, text string")
    assert {r["license"] for r in licenses.scan(docs, table).collect()} == set(texts)  # neither GPL-3.0 nor 0BSD, which these resemble


def test_whole_tables(spark, tables):
    found = {r["doc_id"] for r in jobs.license_notices(spark, tables).collect()}
    templates = [set(shingles(t)) for _, t in licenses.TEMPLATES]
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "text").collect()
    full = {i for i, t in docs for s in [set(shingles(t))] if any(template <= s for template in templates)}
    some = {i for i, t in docs for s in [set(shingles(t))] if any(4 * len(template & s) >= 3 * len(template) for template in templates)}
    assert full <= found <= some
