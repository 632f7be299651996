import fnmatch
import os
import re
from random import Random

from tollgate.llm import jobs, url_filter
from tollgate.llm.url_filter import Rule


def expected(url, rules, default="allow"):
    """Host, path, rule and verdict by trying every rule on its own."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), re.match(r"[^/?#]*", rest)[0])
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
    best = None
    for rule in rules:
        name, _, start = rule.prefix.partition("/")
        fits = (host == name or host.endswith(f".{name}")) and path.startswith(f"/{start}")
        if fits and (best is None or len(rule.prefix) > len(best.prefix)):
            best = rule
    return host, path, best and best.prefix, best.verdict if best else default


ODD_URLS = [None, "", "no host", "http://", "http://com", "http://com/", "HTTP://A.COM/x?y#z", "https://xcom/a", "http://a.b/com/", "://net/es/", "x://y://net/fr/", "http://é.net/es/é", "http://a.net/es", "http://net#/es/", "http://u.example.com/en/" + "long/" * 20_000, "http://a.net/\n/fr/"]


def test_verdicts_agree_with_single_rules(spark):
    draw = Random(5)
    names = ["a", "b", "www", "example", "com", "net"]
    rules = jobs.URL_RULES + [Rule(f"{draw.choice(names)}.{draw.choice(names)}{i}/p{i % 7}/", "block") for i in range(60)]
    urls = ODD_URLS + ["http://" + ".".join(draw.choices(names, k=draw.randint(1, 4))) + draw.choice(["", str(draw.randint(0, 60))]) + draw.choice(["", "/", "/en/", "/es/x", f"/p{draw.randint(0, 7)}/?q"]) for _ in range(800)]
    table = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "host long, url string").withColumnRenamed("host", "verdict_id")
    found = {r[0]: tuple(r[1:]) for r in url_filter.judge_urls(table, rules, keep=["verdict_id"]).collect()}
    assert found == {i: expected(u, rules) for i, u in enumerate(urls)}
    assert url_filter.judge_urls(table.limit(0), rules).count() == 0


def test_single_stars_stay_within_a_path_segment():
    globs = ["a*c", "*.org/**", "x/*/z"]
    automaton = url_filter.GlobAutomaton(globs)
    texts = ["ac", "abbc", "a/c", "w.org/", "w/.org/a", "x/y/z", "x//z", "x/y/y/z", "", "q.org/a/b/c"]
    whole = [re.compile(fnmatch.translate(g).replace(".*", "[^/]*") if "**" not in g else r"[^/]*\.org/.*") for g in globs]
    assert list(automaton.match([t.encode() for t in texts])) == [max([i for i, g in enumerate(whole) if g.fullmatch(t)], default=-1) for t in texts]


def test_whole_tables(spark, tables):
    pages = dict(tuple(r) for r in spark.read.parquet(os.path.join(tables, "pages.parquet")).select("page_id", "url").collect())
    assert {r[0]: tuple(r[1:]) for r in jobs.judged_urls(spark, tables).collect()} == {i: expected(u, jobs.URL_RULES) for i, u in pages.items()}
