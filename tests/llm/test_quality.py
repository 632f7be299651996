import os
import re
from collections import defaultdict
from random import Random

from corpus import ODD_TEXTS, documents, prose
from pyspark.sql import functions as F
from tollgate.llm import jobs, quality
from tollgate.llm.texts import WordHashes

WORD = r"[^\x20\x09-\x0D]+"


def expected(text):
    """The plain measures, each computed straight from its definition."""
    text = text or ""
    words = re.findall(WORD, text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)} if len(words) < 2000 else set(range(len(words)))
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_measures_agree_with_their_definitions(spark):
    texts = [*ODD_TEXTS, "a b c a b c", "a a a a", "x\nx\n \n \nx y z\x0b\x0cé #*|\r\n", *(prose("es", 60, i) * 2 for i in range(3))]
    found = quality.judge(quality.measure(documents(spark, texts))).orderBy("doc_id").collect()
    assert [tuple(r[n] for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) for r in found] == [expected(t) for t in texts]
    assert [r["base_failed"] for r in found] == [e[0] < 50 or 2 * e[4] > e[0] for e in map(expected, texts)]


def test_lines_of_many_documents_go_and_depleted_documents_with_them(spark):
    notice = prose("en", 40, 0, line=40)
    rows = [(f"{prose('de', 60, i)}\n{notice} {i + 10}", "de", "host") for i in range(30)]  # digits count as equal
    rows += [(f"{notice} 99\n{notice}! 77\n{prose('de', 11, 90 + i)}", "de", "host") for i in range(3)]  # little else
    rows += [(f"{prose('es', 70, 7)}\n{prose('es', 3, i)}", "es", "host") for i in range(40)]  # near copies keep their lines
    rows += [(f"{prose('de', 60, 200)}\n{notice}", "de", "other"), (f"{prose('de', 60, 201)}\n{notice}", "de", None)]
    docs = documents(spark, rows)
    kept = {r["doc_id"]: r for r in quality.cleaned(docs).collect()}
    assert all(notice not in kept[i]["text"] and kept[i]["text"] == prose("de", 60, i) for i in range(30))
    assert all(kept[i]["n_chars"] == len(kept[i]["text"]) for i in kept)
    assert not {30, 31, 32} & set(kept)
    assert all(kept[i]["text"] == rows[i][0] for i in range(33, len(rows)))


def judged(rows):
    """Whether each (text, lang, source) is kept, by going through all lines of all documents of its host."""

    def lines(text):
        found = {}
        for line in (text or "").split("\n"):
            if key := " ".join(re.sub("[0-9]", "0", re.sub(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", " ", re.sub("[A-Z]", lambda m: m[0].lower(), line))).split()):
                words = re.findall(WORD, line)
                marks = quality.line_marks(WordHashes().of([w.encode() for w in words]), [len(words)])[:, 0].tolist()
                found[key] = (found[key][0] + len(words), found[key][1]) if key in found else (len(words), {(k, m) for k, m in enumerate(marks) if m < 2**63 - 1})
        return found

    docs = [(text, source, lines(text)) for text, _, source in rows]
    holders = defaultdict(set)
    for text, source, own in docs:
        for line in own:
            holders[source, line].add(text)
    shared = {place for place, texts in holders.items() if len(texts) >= 20}
    known = {(source, mark[1]) for text, source, own in docs for line in own if (source, line) in shared for mark in own[line][1]}
    votes = defaultdict(set)
    for text, source, own in docs:
        new = [own[line] for line in own if (source, line) not in shared]
        copied = sum(n for n, marks in new if any((source, m) in known for _, m in marks))
        own_words = sum(n for n, _ in new)
        if own_words - copied >= 10 and 2 * copied < own_words:
            for line in own:
                votes[source, line].add(text)
    out = []
    for text, source, own in docs:
        lost = sum(n for line, (n, _) in own.items() if (source, line) in shared and len(votes[source, line]) >= max(20, len(holders[source, line]) / 10))
        n_words, _, _, _, repeated = expected(text)
        out.append(n_words >= 50 and 2 * repeated <= n_words and 2 * lost <= n_words)
    return out


def test_verdicts_agree_with_going_through_all_lines(spark):
    notices = prose("en", 200, 0, line=20)
    own = [20 + i % 100 for i in range(300)]
    rows = [(f"{prose('de', own[i], i)}\n{notices}", "de", "large") for i in range(300)]  # different documents, mostly notices
    rows += [(f"{prose('de', 250, 500 + i)}\n{notices}", "de", "large") for i in range(5)]  # enough of their own
    rows += [(f"{prose('de', 30, 900 + i)}\n{notices}", "de", "small") for i in range(25)] + [(f"{prose('de', 30, 900 + i)}\n{notices}", "de", "few") for i in range(15)]
    article = prose("es", 300, 7).split("\n")
    for i in range(80):  # near copies of one article, with a word changed in some of its lines
        draw, lines = Random(i), list(article)
        for k in draw.sample(range(len(lines)), 1 + i % 6):
            words = lines[k].split(" ")
            words[draw.randrange(len(words))] = f"changed{i}"
            lines[k] = " ".join(words)
        rows.append(("\n".join(lines), "es", "large"))
    rows += [(text, None, None) for text in ODD_TEXTS] + [rows[0]] * 3
    found = [r["kept"] for r in quality.judge(quality.measure(documents(spark, rows))).orderBy("doc_id").collect()]
    assert found == judged(rows)
    assert not any(found[:300]) and all(found[300:305]) and not any(found[305:330]) and all(found[330:345]) and all(found[345:425])


def test_odd_and_empty_tables(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    found = jobs.quality_of_documents(spark, tables)
    assert found.count() == docs.count() and found.where("kept is null or kept and base_failed").count() == 0
    doubled = docs.unionAll(docs).withColumn("_kept", F.lit(1)).withColumn("line", F.lit("x"))
    assert quality.cleaned(doubled.withColumnRenamed("_kept", "row")).columns == [*docs.columns, "row", "line"]
    assert quality.cleaned(docs.limit(0)).count() == 0
