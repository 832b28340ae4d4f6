"""The URL filter against plain Python: rules, character models and verdicts."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from spendlens.llm.url_filter import ORDER, RULES, judge_urls, log_ratios, mean_ratios

SCHEMA = "page_id long, url string, host string, row long"  # the last two only clash by name


@pytest.fixture(scope="module")
def urls():
    """Made-up addresses: shops sell on .com/de/ and .net/x/, libraries lend on .org and .net/y/."""
    pick = random.Random(3)
    words = {"good": ["library", "archive", "reading", "lend"], "bad": ["cheap", "casino", "bonus", "deal"]}
    found = {}
    for page in range(900):
        kind = pick.choice(["good", "bad"])
        word = lambda: pick.choice(words[kind]) + str(pick.randrange(50))
        host, path = {"good": [("org", ""), ("net", "y/")], "bad": [("com", "de/"), ("net", "x/")]}[kind][page % 2]
        found[page] = f"https://{pick.choice(['', 'www.'])}{word()}.{host}/{path}{word()}{pick.choice(['', '?q=1', '#top'])}"
    odd = [
        None, "", "no scheme", "http://ORG/a", "http://borg/x", "http://a.Example.org/es/1?x://y.com/de/", "x://example.org", "ftp://example.org/en/12#a",
        "http://com/de", "://com/fr/", "http://a.com/fr/é\n日本?x", "http://" + "a" * 30_000 + ".org/", "HTTP://É.org/Ä",
    ]
    return found | dict(enumerate(odd, 2000))


def ruled(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), match[1]), match[2]) if match else ("", "")
    fitting = [x for x in RULES if (host == x.host or host.endswith("." + x.host)) and path.startswith(x.path)]
    best = max(fitting, key=lambda x: len(x.text), default=None)
    return host, path, best and best.text, best and best.verdict


def test_rules_decide_and_models_judge_the_rest(spark, urls):
    rows = {row.page_id: row for row in judge_urls(spark.createDataFrame([(*x, "h", 1) for x in urls.items()], SCHEMA)).collect()}
    assert len(rows) == len(urls)
    right = []
    for page, url in urls.items():
        host, path, rule, verdict = ruled(url)
        assert tuple(rows[page])[:3] == (page, host, path) and rows[page].rule == rule
        assert rows[page].verdict == verdict if verdict else rows[page].verdict in ("allow", "block")
        if ".net/" in (url or ""):
            right.append(rows[page].verdict == ("allow" if "/y/" in url else "block"))
    assert len(right) > 300 and sum(right) > 0.95 * len(right)


def test_chances_of_characters(spark):
    counted = [(x, 1, a, b) for x, a, b in (("\2\2\2\2a", 3, 1), ("\2\2\2ab", 2, 0), ("\2\2\2aa", 1, 1), ("\2\2aba", 0, 0), ("ababa", 4, 7))]
    runs = spark.createDataFrame(counted, "run string, uses long, allow long, block long")

    def chance(run, column):
        found = 1 / 1000
        for length in range(1, ORDER + 1):
            counts = defaultdict(Counter)
            for row in counted:
                tail = row[0][-length:]
                counts[tail[:-1]][tail[-1]] += row[column]
            seen = +counts[run[-length:-1]]
            if seen:
                found = (seen[run[-1]] + len(seen) * found) / (seen.total() + len(seen))
        return found

    for row in log_ratios(runs, len(counted)).collect():
        assert row.ratio == pytest.approx(math.log(chance(row.run, 2) / chance(row.run, 3)))


def test_rare_runs_count_like_frequent_ones(spark):
    positions = spark.range(5000).selectExpr("id % 90 as row", "cast(if(id % 3 = 0, 1, id % 200) as string) as run")
    ratios = positions.groupBy("run").count().selectExpr("run", "count as uses", "cast(run as double) as ratio")
    expected, found = ({row.row: row.score for row in mean_ratios(positions, ratios, 200, sent).collect()} for sent in (1000, 20))
    assert found == pytest.approx(expected) and len(found) == 90


def test_repeated_pages_and_none(spark, urls):
    pages = spark.createDataFrame([(*x, "h", 1) for x in list(urls.items())[:20] * 3 + [(None, "http://a.org/")]], SCHEMA)
    rows = judge_urls(pages).collect()
    assert len(rows) == 61 and len({tuple(row) for row in rows}) == 21
    assert judge_urls(pages.where("page_id < 0")).count() == 0
