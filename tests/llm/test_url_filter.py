"""Addresses against a plain-Python reading of the rules, and the reputation of hosts. The addresses are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from cairn.llm.url_filter import DEFAULT_RULES, Rule, domain_and_suffix, host_reputation, judge_urls


def plain(url, rules=DEFAULT_RULES):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max(fits, key=lambda r: len(r.name)).name if fits else None


def test_hosts_paths_and_rules_match_a_plain_reading(spark):
    urls = ["http://A.Example.ORG/es/1?x=/de/", "https://example.org/en/12#top", "https://notexample.org/es/", "http://org", "http://org/",
            "https://shop.com/de/?q", "https://shop.com/fr/a/b", "https://Ünï.COM/fr/\nx?y", "mailto:someone", "", None, "http://x.net?u=http://y.org/",
            "http://", "://example.org/es/", "HTTP://b.example.net:80/a//b#c?d", "http://user@example.com/de/x"]
    pages = spark.createDataFrame([(n, u) for n, u in enumerate(urls)] * 2, "page_id int, url string")
    for row in judge_urls(pages).collect():
        assert (row.address.host, row.address.path, row.address.rule) == plain(urls[row.page_id]), urls[row.page_id]
    assert judge_urls(pages).count() == 2 * len(urls)


def test_registered_domains(spark):
    hosts = {"a.b.example.com": ("example.com", "com"), "x.shop.co.uk": ("shop.co.uk", "co.uk"), "example.com": ("example.com", "com"), "localhost": ("localhost", "localhost"),
             "10.0.0.1": ("10.0.0.1", ""), "u:p@m.example.org:8080": ("example.org", "org"), "": ("", "")}
    domain, suffix = domain_and_suffix(F.col("host"))
    for row in spark.createDataFrame([(h,) for h in hosts], "host string").select("host", domain.alias("d"), suffix.alias("s")).collect():
        assert (row.d, row.s) == hosts[row.host]


def test_few_labels_lean_on_the_domain_and_many_on_the_host(spark):
    rows = [("bad.spam.net", 400, 390), ("new.spam.net", 2, 1), ("old.spam.net", 300, 290), ("new.good.org", 2, 1), ("a.good.org", 500, 3), ("none.good.org", 0, 0)]
    found = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, labelled long, blocked long")).collect()}
    assert found["new.spam.net"].share > 0.5 > found["new.good.org"].share
    assert abs(found["bad.spam.net"].share - 0.975) < 0.02 and found["none.good.org"].share < 0.4
    assert all(0 <= r.least_share <= r.share <= 1 for r in found.values())


def test_verdicts_foretell_held_out_pages(spark):
    draw = random.Random(5)
    rules = [Rule("block", "net", "/junk/"), Rule("allow", "net", "/read/")]
    # Every host has its own share of junk; half of its pages fall under the rules, the others are to be foretold.
    pages, junk = [], {}
    for host in range(60):
        share = draw.choice((0.05, 0.95))
        for _ in range(20):
            bad, ruled = draw.random() < share, draw.random() < 0.5
            junk[len(pages)] = bad
            pages.append((len(pages), f"http://h{host}.d{host}.net/{('junk' if bad else 'read') if ruled else 'x'}/"))
    found = judge_urls(spark.createDataFrame(pages, "page_id int, url string"), rules).where("address.rule is null").collect()
    assert sum((r.address.verdict == "block") == junk[r.page_id] for r in found) > 0.85 * len(found)


def test_empty_tables_clashing_names_and_no_rules(spark):
    empty = spark.createDataFrame([], "page_id int, url string")
    assert judge_urls(empty).count() == 0
    odd = spark.createDataFrame([(None, None, 1, 2)], "page_id int, url string, host int, address int")
    row = judge_urls(odd, rules=()).first()
    assert (row.host, row.address.verdict, row.address.host) == (1, "allow", "")
