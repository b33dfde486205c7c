import numpy as np
import pytest
from pyspark.sql import functions as F

from spokehouse.llm.bloom import BloomFilter
from spokehouse.llm.urls import canonical_url, classify_urls
from tests.llm.corpus import index_by_id, table


def make_pages_df(spark, urls):
    return table(spark, enumerate(urls), page_id="int64", url="string")


def test_canonicalizes_url_variants(spark):
    cases = {
        " HTTPS://u:p@WWW.Site.example:443//a/index.html?z&utm_id=3&b#top": "site.example/a?b&z",
        "http://site.example./A/": "site.example/A",
        "http://site.example:8080?ref=x&refund=1": "site.example:8080?refund=1",
        "site.example/a": None,
        None: None,
    }
    results = index_by_id(
        make_pages_df(spark, cases).select("page_id", canonical_url(F.col("url")))
    )
    assert [results[i][1] for i in range(len(cases))] == list(cases.values())


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    cases = {
        "http://A.Example.NET/en/X?q#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?/": ("example.net", "", None, "allow"),
        "http://example.net:81/": ("example.net:81", "/", None, "allow"),
        "http://net/a\nb#://x": ("net", "/a\nb", "net/", "block"),
        "http://example.org/fr/1": ("example.org", "/fr/1", "org/fr/", "allow"),
        "http://example.org/de/1/": ("example.org", "/de/1/", None, "block"),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist = make_pages_df(
        spark, ["https://example.org/fr/1", "https://example.org/de/1", None, "x"] * 2
    )
    results = index_by_id(classify_urls(make_pages_df(spark, cases), blocklist, rules))
    assert [tuple(results[i][1:5]) for i in range(len(cases))] == list(cases.values())


@pytest.mark.parametrize("max_filter_bytes", [32, 1 << 20])
def test_bloom_filter_false_positives_are_not_blocked(spark, max_filter_bytes):
    urls = [f"http://site.example/{i}" for i in [*range(2000), *[3] * 1000]]
    blocklist = set(urls[:2000:3])
    results = index_by_id(
        classify_urls(
            make_pages_df(spark, urls),
            make_pages_df(spark, blocklist),
            None,
            max_filter_bytes,
        )
    )
    assert [results[i].verdict == "block" for i in range(3000)] == [
        url in blocklist for url in urls
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter.build(spark.range(5000), F.xxhash64("id"))
    hashes = spark.range(105_000).select(F.xxhash64("id")).toArrow()[0].to_numpy()
    member_hits, non_member_hits = np.split(bloom.test(hashes), [5000])
    assert member_hits.all()
    assert non_member_hits.mean() < 0.003
