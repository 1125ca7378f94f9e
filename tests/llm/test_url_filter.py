from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from catalog_atlas.llm import url_filter

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged(spark, urls: list[str | None]) -> list:
    pages = spark.createDataFrame([(i, u, "t") for i, u in enumerate(urls)], "page_id long, url string, template string")
    return sorted(url_filter.judge_urls(pages, "page_id", "url", RULES).collect())


def test_hosts_paths_and_rules(spark):
    cases = [
        ("HTTP://A.Example.NET/en/1?x=/de/", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://example.net/de/1#top", "example.net", "/de/1", "net/", "block"),
        ("https://x.example.com/de/5.html", "x.example.com", "/de/5.html", "example.com/de/", "block"),
        ("https://badexample.com/de/5", "badexample.com", "/de/5", None, "allow"),
        ("https://x.org/fr/ÀB", "x.org", "/fr/ÀB", "org/fr/", "allow"),
        ("https://x.org?y://z/q", "x.org", "", None, "allow"),
        ("mail\nto://net/", "net", "/", "net/", "block"),
        ("no scheme/net/", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
        ("http://net", "net", "", None, "allow"), ("http:///a/b/c/d/e/f/g", "", "/a/b/c/d/e/f/g", None, "allow"),
    ]
    found = judged(spark, [c[0] for c in cases] + [cases[0][0]])
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [c[1:] for c in cases] + [cases[0][1:]]
    assert judged(spark, []) == []


def test_templates_learn_from_judged_pages(spark):
    """Pages that share a template with many blocked ones are blocked, other branches of the host are not."""
    urls = [f"http://a.example.com/de/{i}" for i in range(60)] + [f"http://a.example.com/en/{i}" for i in range(60)]
    found = judged(spark, urls)
    assert {r.template for r in found} == {"/de/*", "/en/*"}
    assert all(r.verdict == ("block" if r.page_id < 60 else "allow") for r in found)


def plain_tree(pages: list[tuple[str, str, bool]]) -> list[bool]:
    """Which pages (host, path, blocked) lie on a rejected template, with dictionaries."""
    forms = [(host, [("*" if re.search(url_filter.VARIABLE, s) else s) for s in path.split("/") if s]) for host, path, _ in pages]
    templates: list[tuple] = [()] * len(pages)
    for level in range(max(len(form) for _, form in forms)):
        children = Counter((h, t, f[level] if level < len(f) else "") for (h, f), t in zip(forms, templates))
        parents = Counter((h, t) for (h, _), t in zip(forms, templates))
        templates = [t if level >= len(f) else t + (
            f[level] if children[h, t, f[level]] >= max(url_filter.MIN_PAGES, url_filter.MIN_SHARE * parents[h, t]) else "*",)
            for (h, f), t in zip(forms, templates)]
    size, blocked = Counter(), Counter()
    for (host, _, bad), template in zip(pages, templates):
        size[host, template] += 1
        blocked[host, template] += bad
    best = {}
    spots = {(h, t[:i], t[i + 1:], t[i]): (h, t) for h, t in size for i in range(len(t))}
    for host, before in {(h, b) for h, b, _, _ in spots}:
        here = {(after, seg): key for (h, b, after, seg), key in spots.items() if (h, b) == (host, before)}
        total = sum(size[k] for k in here.values())
        there = Counter()
        for (after, _), key in here.items():
            there[after] += size[key]
        merged = defaultdict(list)
        for segment in {seg for _, seg in here}:
            own = {after: key for (after, seg), key in here.items() if seg == segment}
            pages_own = sum(size[k] for k in own.values())
            if sum(min(size[k] / pages_own, there[a] / total) for a, k in own.items()) >= 1 - url_filter.MERGE_DISTANCE:
                for after, key in own.items():
                    merged[after].append(key)
        for keys in merged.values():
            found = (sum(size[k] for k in keys), sum(blocked[k] for k in keys))
            for key in keys:
                best[key] = max(best.get(key, (0, 0)), found)
    prior, rejected = url_filter.PRIOR_PAGES, []
    for (host, _, _), template in zip(pages, templates):
        n, bad = best.get((host, template), (size[host, template], blocked[host, template]))
        rejected.append((bad + prior / 2) / (n + prior) >= url_filter.REJECT_FROM)
    return rejected


def test_verdicts_equal_a_plain_tree(spark):
    """A few unknown pages between many blocked ones go. The rules block by the ending of the host or the first segments."""
    rng, urls = random.Random(4), []
    for host in ("a.example.com", "example.com", "b.org", "c.dev"):
        for section in rng.sample(["de", "en", "fr", "news", "about", "shop"], 5):
            for _ in range(rng.choice([1, 4, 30, 90])):
                rest = rng.choice(["{}", "{}", "x/{}", f"tag{rng.randrange(3)}/{{}}", "p.html"])
                urls.append(f"http://{host}/{section}/{rest.format(rng.randrange(999))}")
    urls += [f"http://d.example.com/de/{i}" for i in range(60)] + ["http://d.example.com/fr/1", "http://d.example.com/fr/2"]
    found = judged(spark, urls)
    want = plain_tree([(r.host, r.path, r.rule is not None and RULES[r.rule] == "block") for r in found])
    assert [r.verdict for r in found] == [
        RULES[r.rule] if r.rule else "block" if rejected else "allow" for r, rejected in zip(found, want)]
    assert {r.verdict for r in found if r.host == "d.example.com" and r.rule is None} == {"block"}


def test_rare_blocked_sections_leave_others_alone(spark):
    """Rare sections beside a small blocked one stay allowed, and so do long paths that part late from blocked ones."""
    rules = {"example.com/de/": "block", "example.com/a/b/c/d/e/bad/": "block"}
    urls = [f"http://example.com/en/{i}" for i in range(400)] + [f"http://example.com/de/{i}" for i in range(12)]
    urls += [f"http://example.com/{s}/{i}" for s in ("it", "pl", "about") for i in range(2)]
    urls += [f"http://example.com/a/b/c/d/e/bad/{i}/x" for i in range(40)] + [f"http://example.com/a/b/c/d/e/good/{i}/x" for i in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge_urls(pages, "page_id", "url", rules).collect()
    assert len(found) == len(urls)
    assert {r.path for r in found if r.verdict == "block"} == {u[18:] for u in urls if "/de/" in u or "/bad/" in u}
