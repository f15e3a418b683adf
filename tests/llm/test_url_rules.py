import random

from sluice.llm import url_rules
from sluice.llm.url_rules import PAGE_RULES, Rule, judge_urls, page_verdicts, rank


def parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    path = rest[end:]
    stop = min([path.find(c) for c in "?#" if c in path], default=len(path))
    return "".join(c.lower() if c.isascii() else c for c in rest[:end]), path[:stop]


def brute(url, rules):
    host, path = parts(url)
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: rank(r.text), default=None)
    return host, path, best and best.text, best.verdict if best else "allow"


def check(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [brute(u, rules) for u in urls]


def test_odd_urls(spark):
    check(spark, [None, "", "no url", "http://", "https://COM/", "http://a.com", "http://badexample.com/en/", "x://example.com/en/?q=/es/",
                  "http://www.example.com/en/1#top", "http://a.www.example.com/en/", "http://x.net/es/\n?a", "HTTP://É.Net/fr/9",
                  "http://x.net?u=http://y.com/", "http://example.com/EN/", "http://net./es/", "http://..com//en/", "http://x.net/es/"], PAGE_RULES)


def test_random_rules_and_blocks(spark, monkeypatch):
    rng = random.Random(3)
    host = lambda: ".".join(rng.choice("ab") for _ in range(rng.randint(1, 4)))
    path = lambda: "/" + "".join(rng.choice("a/") for _ in range(rng.randint(0, 4)))
    rules = list({(r.host, r.path): r for r in (Rule(rng.choice(["allow", "block"]), host(), path()) for _ in range(60))}.values())
    urls = [f"http://{host()}{path()}" for _ in range(400)]
    check(spark, urls, rules)
    monkeypatch.setattr(url_rules, "RULES_PER_SWEEP", 7)
    check(spark, urls, rules)


def test_pages(spark, odd_dir):
    pages = {(r.page_id, *brute(r.url, PAGE_RULES)) for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()}
    assert {tuple(r) for r in page_verdicts(spark, odd_dir).collect()} == pages


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), PAGE_RULES).count() == 0
