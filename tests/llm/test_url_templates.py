import re

from skewlens.llm import url_templates
from tests.llm.samples import rows

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def brute_force(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.S)
    host, path = (found[1], found[2]) if found else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_match_brute_force(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://WWW.Example.ORG/es/1?x=/de/#y", "http://a.com?x=/fr/1", "http://a.com#/fr/1", "http://com/fr/", "http://xcom/fr/",
            "http://x.org", "http://x.org/", "http://example.org/en/12", "http://badexample.org/en/12", "http://a.b.com/de/1", "a://b://c/de/", "http://x.com/fr",
            "http://a.com/x#y?z", "http://a.com/x?y#z", "http://É.COM/fr/é", "http://x.org:80/", "http://u@x.org/"]
    pages = spark.createDataFrame([(i, u, "h", "v") for i, u in enumerate(urls + urls)] + [(None, urls[4], "h", "v")], "page_id long, url string, host string, verdict string")
    found = rows(url_templates.judge(pages))
    assert len(found) == 2 * len(urls) + 1
    for r in found:
        url = urls[4 if r["page_id"] is None else r["page_id"] % len(urls)]
        host, path, rule, verdict = brute_force(url)
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule), url
        assert r["verdict"] == verdict if rule else r["verdict"] in ("allow", "block")
    assert url_templates.judge(pages.limit(0)).count() == 0


def test_templates_learn_from_ruled_pages(spark):
    """Numbered articles become one template, whose examples decide pages that no rule covers."""
    rules = [("good.net/news/", "allow"), ("bad.net/ads/", "block")]
    urls = [f"http://{h}.{d}.net/{s}/{i}" for d, s in (("good", "news"), ("bad", "ads")) for h in "ab" for i in range(40)]
    urls += [f"http://other.net/{s}/{i}" for s in ("news", "ads") for i in range(100, 130)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {urls[r["page_id"]]: r["verdict"] for r in rows(url_templates.judge(pages, rules))}
    assert len(verdicts) == len(urls)
    assert all(v == ("block" if "/ads/" in u else "allow") for u, v in verdicts.items())


def test_pages_fetched_again_change_nothing(spark):
    rules = [("good.net/news/", "allow"), ("bad.net/ads/", "block")]
    urls = [f"http://{h}.net/{s}/{i}" for h, s in (("good", "news"), ("bad", "ads")) for i in range(40)]
    urls += [f"http://other.net/{s}/{i}" for s in ("news", "ads") for i in range(100, 130)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    once, more = url_templates.judge(pages, rules), url_templates.judge(pages.union(pages).union(pages), rules)
    judged = {r["page_id"]: (r["verdict"], r["purity"]) for r in rows(once)}
    assert all(judged[i][0] == ("block" if "/ads/" in u else "allow") for i, u in enumerate(urls))
    assert {r["page_id"]: (r["verdict"], r["purity"]) for r in rows(more)} == judged


def test_varying_segments(spark):
    """Numbers and titles vary on small hosts too; a dozen sections keep their names, many users do not."""
    expected = {(f"h{i}.net", f"/news/{i}.html"): "/news/*" for i in range(12)}
    expected |= {(f"h{i}.net", f"/blog/how-we-made-{'abcdefghijkl'[i]}"): "/blog/*" for i in range(12)}
    expected |= {("h0.net", f"/{'abcdefghijkl'[i]}-section/"): f"/{'abcdefghijkl'[i]}-section" for i in range(12)}
    expected |= {("users.net", f"/{a}{b}/photos"): "/*/photos" for a in "abcdefgh" for b in "abcdefgh"}
    expected |= {("h1.net", ""): "", ("h2.net", "/"): "", ("h3.net", "/v1/x"): "/v1/x", ("h3.net", "/v2/x"): "/v2/x", ("h4.net", "/x" * 300): "/x" * 300}
    found = rows(url_templates.templates(spark.createDataFrame(list(expected), "host string, path string")))
    assert {(r["host"], r["path"]): r["template"] for r in found} == expected


def test_deep_branches_have_their_own_verdicts(spark):
    rules = [("good.net/a/b/c/d/news/", "allow"), ("bad.net/a/b/c/d/ads/", "block")]
    urls = [f"http://{h}.net/a/b/c/d/{s}/{i}/x" for h, s in (("good", "news"), ("bad", "ads"), ("other", "news"), ("other", "ads")) for i in range(20)]
    judged = rows(url_templates.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules))
    assert {urls[r["page_id"]]: r["verdict"] for r in judged} == {u: "block" if "/ads/" in u else "allow" for u in urls}


def test_long_paths_take_no_more_rounds(spark, monkeypatch):
    """Paths of 500 segments, as endless links give them, are decided in as many rounds as short ones."""
    rounds = []
    decide = url_templates._generalised
    monkeypatch.setattr(url_templates, "_generalised", lambda *args: rounds.append(1) or decide(*args))
    for length in (3, 500):
        rounds.append(0)
        deep = {("trap.net", f"/{i}" + "/next" * (length - 2) + f"/{i}"): "/*" + "/next" * (length - 2) + "/*" for i in range(12)}
        found = rows(url_templates.templates(spark.createDataFrame(list(deep), "host string, path string")))
        assert {(r["host"], r["path"]): r["template"] for r in found} == deep
    assert len(rounds[rounds.index(0, 1):]) <= len(rounds[:rounds.index(0, 1)]) <= 4


def test_wildcards_within_wildcards(spark):
    """A name varies only once the names before it are pooled: 60 users with two albums each, and two pages in each album."""
    paths = {("users.net", f"/{chr(97 + u // 26)}{chr(97 + u % 26)}/{chr(97 + u // 26)}x{chr(97 + u % 26)}{a}/{p}{u}"): u for u in range(60) for a in "yz" for p in (1, 2)}
    found = rows(url_templates.templates(spark.createDataFrame(list(paths), "host string, path string")))
    assert len(found) == len(paths) and {r["template"] for r in found} == {"/*/*/*"}
