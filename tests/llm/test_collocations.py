import os
import re
from collections import Counter, defaultdict

from corpus import ODD_TEXTS, documents, prose
from tollgate.llm import collocations, jobs


def expected(rows, least=10, most=2000):
    """Phrases by counting every run of one to three words."""
    runs = defaultdict(Counter)
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            runs[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in runs.items():
        n, found = sum(c for phrase, c in f.items() if len(phrase) == 1), []
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longest = Counter()
        for p, a in often.items():
            for part in (p[:-1], p[1:]) if len(p) == 3 else ():
                longest[part] = max(longest[part], a)
        for p, a in often.items():
            if 100 * longest[p] < 50 * a:
                score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(found)[:most])]
    return sorted(out)


def test_phrases_agree_with_counting_every_run(spark, monkeypatch):
    monkeypatch.setattr(collocations, "HELD_WORDS", 500)
    phrase = "New York City, new york city! new york\tstate of new york . "
    rows = [(t, None, None) for t in ODD_TEXTS] + [(phrase * 12, "en", None), ("a b c a b c " * 9 + "é ü é ü\x0bé ü\x85 ", "en", None), ("été d'été " * 15, "fr", None)]
    rows += [(prose("de", 300, i % 7), "de", None) for i in range(20)] + [("ab " * 11, "de", None)] * 2
    found = collocations.collocations(documents(spark, rows).repartition(5)).collect()
    assert sorted(tuple(r) for r in found) == expected([r[:2] for r in rows])
    assert collocations.collocations(documents(spark, ["x"]).limit(0)).count() == 0


def test_a_full_pair_table_changes_nothing(spark, monkeypatch):
    docs = documents(spark, [(prose("es", 400, i % 5), "es", None) for i in range(25)])
    found = sorted(tuple(r) for r in collocations.collocations(docs, per_language=50).collect())
    monkeypatch.setattr(collocations, "PAIR_BITS", 64)
    assert found and sorted(tuple(r) for r in collocations.collocations(docs, per_language=50).collect()) == found


def test_whole_tables(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("text", "lang").collect()
    assert sorted(tuple(r) for r in jobs.phrase_collocations(spark, tables).collect()) == expected([tuple(r) for r in docs])
