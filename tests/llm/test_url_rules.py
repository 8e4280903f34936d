"""Given rules and rules mined from what they label."""

from __future__ import annotations

import random
from itertools import combinations

from clipframe.llm.url_rules import judge_urls, mine_rules

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("com/ads/", "block"), ("com/en/", "allow")]
COLUMNS = "page_id long, url string"


def verdicts(spark, urls) -> dict:
    rows = spark.createDataFrame([*enumerate(urls)], COLUMNS)
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(rows, RULES, support=0.05).collect()}


def test_given_rules(spark):
    urls = ["http://A.Example.ORG/es/1?x=/q", "https://example.org/en#/es/", "http://borg/es/", "http://org", "org/", None, "", "x://y.com/ads/?a://b.org/",
            "http://ÄB.org/x", "http://myexample.org/es/1"]
    found = verdicts(spark, urls)
    assert found[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[1] == ("example.org", "/en", "org/", "allow")
    assert found[2][:3] == ("borg", "/es/", None)
    assert found[3][:3] == ("org", "", None)
    assert found[4][:3] == found[5][:3] == found[6][:3] == ("", "", None)
    assert found[7] == ("y.com", "/ads/", "com/ads/", "block")
    assert found[8] == ("Äb.org", "/x", "org/", "allow")
    assert found[9][2] == "org/"


def test_mined_rules_judge_other_hosts(spark):
    urls = [f"http://s{n}.com/ads/{n}" for n in range(40)] + [f"http://s{n}.com/en/{n}" for n in range(40)]
    found = verdicts(spark, [*urls, "http://s.net/ads/7", "http://s.net/en/7", "http://s.net/other", "http://s.net/ads/7"])
    assert [found[n][3] for n in range(80, 84)] == ["block", "allow", "allow", "block"]


def test_empty_table(spark):
    assert verdicts(spark, []) == {}


def test_many_shared_parts_make_few_rules(spark):
    shared = "/".join(f"part{n}" for n in range(30))
    noisy = ["/".join(f"p{n}" for n in range(30) if n != skipped % 31) for skipped in range(200)]
    urls = [f"http://s{n}.com/{'ads' if n % 2 else 'en'}/{shared}/{noisy[n]}" for n in range(200)] + [f"http://s.net/x/{shared}", "http://s.net/ads"]
    assert verdicts(spark, urls)[201][3] == "block"


def test_frequent_tokens_count_beside_many_rarer_ones(spark):
    # Made-up URLs: those with both x and y are blocked, and each has over ten parts that are rarer than x and y.
    draw = random.Random(4)
    urls = []
    for n in range(300):
        both = [["x", "y"], ["x", "y"], ["x"], ["y"], []][n % 5]
        rare = [f"p{k}" for k in draw.sample(range(36), 12)]
        urls.append(f"http://s{n}.com/{'ads' if len(both) == 2 else 'en'}/{'/'.join(both + rare)}")
    rest = "/".join(f"p{k}" for k in range(36))
    assert verdicts(spark, [*urls, f"http://s.net/x/y/{rest}"])[300][3] == "block"


def test_mined_rules_equal_a_brute_force_version(spark):
    draw = random.Random(6)
    rows = [(draw.sample("abcdef", draw.randint(1, 5)), draw.choice(["allow", "block"])) for _ in range(40)]
    rows = [([*tokens, "twin"] if "a" in tokens else tokens, "block" if {"b", "c"} <= {*tokens} or "f" in tokens else says) for tokens, says in rows]
    expected = {}
    for size in range(1, 8):
        for wanted in map(set, combinations(["a", "b", "c", "d", "e", "f", "twin"], size)):
            fitting = [says for tokens, says in rows if wanted <= {*tokens}]
            for says in {*fitting}:
                if len(fitting) and fitting.count(says) >= 0.05 * len(rows) and fitting.count(says) >= 0.8 * len(fitting):
                    expected[frozenset(wanted), says] = (round(fitting.count(says) / len(fitting), 9), round(fitting.count(says) / len(rows), 9))
    mined = mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.05, 0.8).collect()
    for size in range(1, 8):  # the best rule for every URL that may come
        for url in map(set, combinations(["a", "b", "c", "d", "e", "f", "twin"], size)):
            best = max(((*figures, says) for (wanted, says), figures in expected.items() if wanted <= url), default=None)
            fits = [(round(r.confidence, 9), round(r.support, 9), r.says) for r in mined if r.key_token in url and all(url & {*g} for g in r.groups)]
            assert max(fits, default=None) == best, url
