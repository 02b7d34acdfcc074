"""URL rules against a plain check of every rule, on URLs and rules made up for the tests."""

import itertools
import re

import pytest

from velomart.llm.url_rules import RULES, judge_urls


def expected(url, rules, default):
    found = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [(len(h), len(p), v, h + p) for h, p, v in rules if h and p is not None and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[3], best[2] if best else default


HOSTS = ["example.com", "www.Example.com", "notexample.com", "com", "a.b.example.net", "net", "example.org", "", "example.com:80", "ex ample.com", "münchen.example.com", "example.com."]
PATHS = ["", "/", "/en", "/en/", "/en/1?q=/es/", "/es/x#/fr/", "/fr/é", "?u=http://example.com/en/", "/EN/", "/en//en/" + "x" * 3000]
URLS = [f"http://{h}{p}" for h, p in itertools.product(HOSTS, PATHS)] + [None, "", "example.com/en/", "x://a://example.com/en/", "http://example.com/en/1"]
NESTED = [
    ("example.com", "", "block"), ("example.com", "/e", "allow"), ("example.com", "/en", "block"), ("example.com", "/en/", "allow"),
    ("example.com", "/en/", "block"), ("com", "/en/1", "allow"), ("www.example.com", "/", "allow"), ("b.example.net", "/e", "block"),
    ("", "/", "block"), ("org", None, "block"), ("org", "en", "block"), ("ample.com", "/", "block"),
]


@pytest.mark.parametrize("rules,default", [(RULES, "allow"), (NESTED, "block")])
def test_equals_checking_every_rule(spark, rules, default):
    rows = [(i // 2, u, "x", 1, "k") for i, u in enumerate(URLS + URLS[:40])]  # repeated ids and rows
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, row int, key string")
    found = [tuple(r) for r in judge_urls(pages, rules, default=default).collect()]
    assert sorted(map(str, found)) == sorted(str((i, *expected(u, rules, default))) for i, u, *_ in rows)


def test_rules_as_a_table_and_empty_inputs(spark):
    pages = spark.createDataFrame([(1, "http://a.example.com/en/"), (None, None)], "page_id long, url string")
    rules = spark.createDataFrame([(f"h{i}.com", "/", "block") for i in range(500)] + [("example.com", "/en", "block")], "host string, path string, verdict string")
    assert {(r.id, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()} == {(1, "example.com/en", "block"), (None, None, "allow")}
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert judge_urls(pages, rules.limit(0)).where("rule is null").count() == 2
