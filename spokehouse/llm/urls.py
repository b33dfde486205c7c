"""Classify URLs using host and path rules and a block list of any size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.bloom import MAX_BYTES, BloomFilter
from spokehouse.llm.columns import WHITESPACE, ascii_lower
from spokehouse.operators.skew import salted_join
from spokehouse.session import materialize

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify a campaign or a click, not a page.
_TRACKING_PARAMETER = r"(?i)^(utm_\w+|gclid|fbclid|msclkid|ref)(=|$)"


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    The scheme, credentials, ``www.``, default port, index file, trailing slash, tracking
    parameters and fragment are removed. The host is lower-cased and the parameters are sorted.
    """
    host, path, query = _parse_url(F.btrim(url, F.lit(WHITESPACE)))
    host = F.regexp_replace(host, r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = F.regexp_replace(
        F.regexp_replace(path, "/+", "/"), r"/(index\.(html?|php))?$", ""
    )
    parameters = F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.rlike(_TRACKING_PARAMETER)
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Mapping[str, str] | None = None,
    max_filter_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Assign a ``verdict`` of ``allow`` or ``block`` to each ``(page_id, url)`` in ``pages``.

    ``rules`` maps ``host/path`` to a verdict. A rule matches its host and all subdomains by path
    prefix. The longest matching ``rule`` takes precedence, with ties going to the first. If no
    rule matches, a page is blocked when it is ``listed``: its canonical URL equals that of a
    ``url`` in ``block_list``. A Bloom filter selects candidates, and only those are joined with
    the block list to remove false positives.

    A null URL, or one without ``://``, has an empty ``host`` and ``path`` and is allowed; such
    block list entries are ignored. Duplicate pages are each classified, the block list is
    deduplicated, and other input columns are dropped.
    """
    rules = rules or {}
    if set(rules.values()) - {"allow", "block"}:
        raise ValueError("a rule's verdict must be allow or block")
    canonical = canonical_url(F.col("url")).alias("canonical_url")
    listed_urls = materialize(
        block_list.select(canonical).dropna().distinct(), "block-list"
    )
    url_hash = F.xxhash64("canonical_url")
    bloom = BloomFilter.build(listed_urls, url_hash, max_bytes=max_filter_bytes)

    host, path, _ = _parse_url(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), canonical)
    is_candidate = F.col("canonical_url").isNotNull() & bloom.might_contain(url_hash)
    probed = materialize(parsed.withColumn("listed", is_candidate), "urls")

    candidates = probed.where("listed").drop("listed")
    entries = listed_urls.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    lookup = (
        candidates.select("canonical_url")
        .distinct()
        .join(entries, "canonical_url", "left")
    )
    verified = salted_join(
        candidates, lookup.fillna({"listed": False}), ["canonical_url"], ["page_id"]
    )
    classified = verified.unionByName(probed.where(~F.col("listed")))

    classified = classified.withColumn("rule", _longest_matching_rule(rules))
    block_rules = [rule for rule, verdict in rules.items() if verdict == "block"]
    is_blocked = F.nvl2(F.col("rule"), F.col("rule").isin(block_rules), F.col("listed"))
    verdict = F.when(is_blocked, "block").otherwise("allow").alias("verdict")
    return classified.select(
        "page_id", "host", "path", "rule", verdict, "canonical_url", "listed"
    )


def _parse_url(url: Column) -> tuple[Column, Column, Column]:
    url = F.coalesce(url, F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _HOST_PATH_QUERY, group) for group in (1, 2, 3)
    )
    return ascii_lower(host), path, query


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    def matches_rule(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        in_domain = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        return in_domain & F.col("path").startswith(slash + path)

    matches = [
        F.when(matches_rule(rule), rule)
        for rule in sorted(rules, key=len, reverse=True)
    ]
    return F.coalesce(*matches, F.lit(None).cast("string"))
