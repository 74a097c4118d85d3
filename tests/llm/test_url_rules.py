import random
import re

from furrow.llm.url_rules import RULES, judge_urls


def plain(url, rules):
    """The longest fitting rule, by trying all."""
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]+", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = []
    for verdict, rule in rules:
        h, slash, p = rule.partition("/")
        if ("." + host).endswith("." + h) and path.startswith(slash + p):
            fits.append((len(rule), len(h), rule, verdict))
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def check(spark, urls, rules):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr(
        "*", "1 AS key", "2 AS active", "3 AS host")
    got = {r.page_id: tuple(r[1:]) for r in judge_urls(
        pages.repartition(3), spark.createDataFrame(rules, "verdict string, rule string")).collect()}
    assert got == {i: plain(u, rules) for i, u in enumerate(urls)}


def test_equals_trying_every_rule(spark):
    r = random.Random(6)
    labels = ["a", "b", "net", "org", "a-b", "x1", "é", ""]
    host = lambda: ".".join(r.choice(labels) for _ in range(r.randint(1, 4)))
    path = lambda: "".join("/" + r.choice(["en", "de", "e", ""]) for _ in range(r.randint(0, 3)))
    urls = [None, "", "no scheme/x", "http://", "HTTP://A.Net/en?x=/de#y", "a://b://c/d", "http://a.net\n/en"]
    urls += [f"https://{host()}{path()}{r.choice(['', '?q=1', '#top', '?a#b'])}" for _ in range(1500)]
    urls += ["https://hot.a.net/en/1"] * 800
    rules = {h + (path() or "/"): r.choice(["allow", "block"]) for h in (host() for _ in range(60)) if h}
    check(spark, urls, [(v, k) for k, v in rules.items()])
    check(spark, urls, RULES)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "verdict string, rule string")
    assert judge_urls(none, rules).count() == 0
    one = spark.createDataFrame([(None, "http://a.net/")], "page_id long, url string")
    assert [tuple(x) for x in judge_urls(one, rules.limit(0)).collect()] == [(None, "a.net", "/", None, "allow")]
