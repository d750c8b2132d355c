from __future__ import annotations

import re

import numpy as np
import pytest

from hearth.llm import url_filter
from hearth.llm.url_filter import PAGE_RULES, judge_urls

URLS = [
    "https://example.org/es/a", "http://EXAMPLE.org/es", "https://www.example.org/en/12?x=/es/", "https://example.org/en/2", "https://notexample.org/es/",
    "https://a.com/fr/x", "https://a.com/de/x#y", "https://a.com/DE/x", "https://a.com", "https://com/de/", "https://a.net/", "//a.com/de/", "a.com/de/", "", None,
    "https://", "https:///de/", "x://y://a.com/de/", "https://a.com?/de/", "https://a..com/de/", "https://.com/de/", "https://a.com/de/\u00e9\nb", "https://\u00c9.com/fr/",
    "https://com./de/", "https://user@a.com:80/de/",
]


def expected(url, rules, default="allow"):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.sub("[A-Z]", lambda m: m[0].lower(), re.match("[^/?#]*", rest)[0])
    path = re.match("[^/?#]*([^?#]*)", rest)[1]
    fit = [(len(h + p), len(h), v, h + p) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fit, default=None)
    return host, path, best and best[3], best[2] if best else default


@pytest.mark.parametrize("extra", [0, 500])
def test_verdicts(spark, extra):
    rules = [*PAGE_RULES, *(("block", f"site{i}.net", f"/p{i % 7}/") for i in range(extra))]
    urls = URLS + [f"https://www.site{i}.net/p{i % 5}/x" for i in range(extra)] + ["https://a.com/de/x"] * 50
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, _url string")
    got = judge_urls(pages, spark.createDataFrame(rules, "verdict string, host string, path string"))
    assert got.columns == ["page_id", "url", "_url", "host", "path", "rule", "verdict"]
    rows = sorted(got.collect())
    assert [tuple(r)[3:] for r in rows] == [expected(u, rules) for u in urls] and {r["_url"] for r in rows} == {"own"}


def test_empty_tables(spark):
    rules = spark.createDataFrame([], "verdict string, host string, path string")
    pages = spark.createDataFrame([(1, "https://a.com/de/")], "page_id long, url string")
    assert [tuple(r)[2:] for r in judge_urls(pages, rules, default="block").collect()] == [("a.com", "/de/", None, "block")]
    assert judge_urls(pages.limit(0), spark.createDataFrame(list(PAGE_RULES), rules.schema)).count() == 0


def test_filter_has_every_key_and_few_others(spark):
    bits = url_filter.blocked_filter(spark.range(20_000).selectExpr("xxhash64(id) as key"))

    def hits(first):
        keys = np.array([r[0] for r in spark.range(first, first + 20_000).selectExpr("xxhash64(id)").collect()], np.int64)
        block, places = url_filter.bit_places(keys, len(bits))
        return ((bits[block[:, None], places >> 3] >> (7 - (places & 7))) & 1).all(axis=1).mean()

    assert hits(0) == 1 and hits(20_000) < 0.03
