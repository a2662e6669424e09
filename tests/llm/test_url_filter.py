"""Rules against a plain reading of them, and templates on made-up addresses."""

import re

from hirescope.llm import url_filter as u

ODD = [None, "", "no scheme", "://", "http://", "HTTP://EXAMPLE.NET/en/1", "http://example.net/EN/1", "http://a.example.com/de",
       "http://a.example.com/de/", "http://net/", "http://xnet/", "http://x.org/fr/a?b#c", "http://x.org?/fr/", "ftp://É.NET/#x",
       "a://b.net/c://d.com/e", "http://example.net", "http://example.com//de/", "http://x.org/fr/\nz", "x://y.net:80/"]


def plain(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in u.RULES for h, p in [r.split("/", 1)]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return host, path, max(fits, key=len, default=None)


def test_rules_on_odd_addresses(spark):
    pages = spark.createDataFrame([(i, x, "a") for i, x in enumerate(ODD)] + [(0, None, "a")], "page_id long, url string, Address string")
    judged, found = u.judge_addresses(pages)
    assert judged.columns == [*pages.columns, found]
    rows = judged.select("url", f"{found}.*").collect()
    assert len(rows) == len(ODD) + 1
    for r in rows:
        host, path, rule = plain(r.url)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (u.RULES[rule] if rule else "allow")
    assert u.judge_addresses(pages.limit(0))[0].count() == 0


def test_a_bad_branch_is_rejected_and_others_stay(spark):
    label = lambda i, bad: bad if i % 2 else None
    rows = [(f"http://shop.test/ads/{i}/x", label(i, True)) for i in range(400)]
    rows += [(f"http://shop.test/news/{i}.html", label(i, i % 20 == 1)) for i in range(400)]
    rows += [(f"http://shop.test/help/{i}", None) for i in range(100)]
    rows += [(f"http://shop.test/{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}/1", label(i, False)) for i in range(100)]
    pages = spark.createDataFrame(rows, "url string, bad boolean")
    judged, found = u.judge_addresses(pages, rules={}, blocked=pages["bad"])
    got = judged.select("url", f"{found}.*").collect()
    assert all((r.verdict == "block") == ("/ads/" in r.url) for r in got)
    assert {r.template for r in got if "/ads/" in r.url} == {"/ads/#/x"}
    assert any(r.template.startswith("/*") for r in got)


def test_branches_far_down_are_told_apart(spark):
    rows = [(f"http://a.test/one/{i}/two/three/{'ads' if i % 2 else 'news'}/{i}.html", i % 2 == 1) for i in range(400)]
    pages = spark.createDataFrame(rows, "url string, bad boolean")
    judged, found = u.judge_addresses(pages, rules={}, blocked=pages["bad"])
    got = judged.select("url", f"{found}.*").collect()
    assert len(got) == 400 and all((r.verdict == "block") == ("/ads/" in r.url) for r in got)
