"""URL rules against a plain reading of them, name splitting and held-out verdicts."""

from __future__ import annotations

import itertools
import math
import random

from postwatch.llm.url_filter import UrlRule, best_split, judge_urls, page_word_counts

# Sites and words here are made up for the test.
RULES = [
    UrlRule("allow", "org"),
    UrlRule("block", "site.org", "/de/"),
    UrlRule("allow", "www.site.org", "/de/a"),
]


def plain_verdict(host: str, path: str):
    fits = [r for r in RULES if (f".{host}").endswith(f".{r.host}") and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return (best.host + best.path, best.verdict) if best else None


def test_longest_rule_decides(spark):
    hosts, paths = ["org", "site.org", "www.site.org", "mysite.org", "site.net"], ["", "/", "/de/", "/de/abc", "/De/"]
    cases = [(h, p, end) for h, p in itertools.product(hosts, paths) for end in ("", "?q=/de/", "#://x")]
    urls = [f"http://{h.upper()}{p}{end}" for h, p, end in cases]
    rows = [(i, u, "x", 1) for i, u in enumerate(urls)] + [(900, None, "x", 1), (901, "site.org/de/", "x", 1), (None, "a://org/", "x", 1)]
    frame = spark.createDataFrame(rows, "page_id long, url string, host string, word int")
    counts = spark.createDataFrame([("site", 5)], "word string, n long")
    got = {r["page_id"]: r for r in judge_urls(frame, RULES, counts).collect()}
    assert len(got) == len(rows)
    for i, (host, path, _) in enumerate(cases):
        assert (got[i]["host"], got[i]["path"]) == (host, path)
        want = plain_verdict(host, path)
        assert (got[i]["rule"], got[i]["verdict"]) == want if want else got[i]["rule"] is None
    assert all((got[i]["host"], got[i]["path"], got[i]["rule"]) == ("", "", None) for i in (900, 901))
    assert judge_urls(frame.limit(0), RULES, counts.limit(0)).count() == 0


def test_split_is_the_most_probable_one():
    counts = {"cheap": 50, "pills": 20, "pill": 30, "she": 9, "heap": 40, "s": 1, "a": 300, "c": 2}
    total = sum(counts.values())
    cost = lambda w: math.log(total / counts[w]) if w in counts else math.log(total) + len(w) * math.log(10)
    rng = random.Random(1)
    names = ["cheappills", "pillscheap", "a", "", "qqq"] + ["".join(rng.choices("cheapils", k=7)) for _ in range(60)]
    for name in names:
        cuts = (c for k in range(len(name)) for c in itertools.combinations(range(1, len(name)), k))
        splits = [[name[a:b] for a, b in zip((0, *c), (*c, len(name)))] for c in cuts] if name else [[]]
        found = best_split(name, counts, total)
        assert "".join(found) == name
        assert abs(sum(map(cost, found)) - min(sum(map(cost, s)) for s in splits)) < 1e-9
    assert best_split("cheappills", counts, total) == ["cheap", "pills"]


def test_rules_carry_over_to_similar_hosts(spark):
    rng = random.Random(2)
    good, bad = ["garden", "river", "school", "music"], ["casino", "pills", "poker", "loan"]
    name = lambda words: "".join(rng.sample(words, 2))
    sites = [(name(good), "ok") for _ in range(40)] + [(name(bad), "spam") for _ in range(40)]
    pages = [(i, f"http://{n}.{top}/en/{i}", f"<p class='x'>{' '.join(good + bad)}</p>") for i, (n, top) in enumerate(sites)]
    new = [(100 + i, f"http://my{name(words)}.info/{i}", None) for i, words in enumerate([good, bad] * 20)]
    frame = spark.createDataFrame(pages + new, "page_id long, url string, html string")
    counts = page_word_counts(frame)
    assert {r["word"]: r["n"] for r in counts.collect()} == {w: 80 for w in good + bad}
    got = {r["page_id"]: r["verdict"] for r in judge_urls(frame, [UrlRule("allow", "ok"), UrlRule("block", "spam")], counts).collect()}
    assert [got[100 + i] for i in range(40)] == ["allow", "block"] * 20
