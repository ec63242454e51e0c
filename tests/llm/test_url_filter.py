"""Tests for URL rules, the blocklist and its Bloom filter. All URLs and credentials are fake."""

import pytest
from pyspark.sql import functions as F

from reelmine.llm import bloom
from reelmine.llm.queries import url_verdicts
from reelmine.llm.url_filter import UrlRule, canonicalize_url, classify_urls
from tests.helpers import physical_plan, rows

PAGES_SCHEMA = "page_id bigint, url string"
RULES = [
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("allow", "a.example.org", "/es/1"),
]


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(frame):
    cases = [
        (
            "https://Example.ORG/es/2?x#y",
            "example.org",
            "/es/2",
            "example.org/es/",
            "block",
        ),
        (
            "http://b.a.example.org/es/19",
            "b.a.example.org",
            "/es/19",
            "a.example.org/es/1",
            "allow",
        ),
        ("http://notexample.org/es/2", "notexample.org", "/es/2", "org/", "allow"),
        ("http://example.org/ES/listed", "example.org", "/ES/listed", "org/", "allow"),
        ("http://example.org?to=http://x/es/", "example.org", "", None, "allow"),
        ("http://example.org:8080/es/", "example.org:8080", "/es/", None, "allow"),
        ("://É.borg/\n", "É.borg", "/\n", None, "allow"),
        (
            "https://www.example.net/bad/?utm_source=a#top",
            "www.example.net",
            "/bad/",
            None,
            "block",
        ),
        ("https://example.net/bad?page=2", "example.net", "/bad", None, "allow"),
        ("example.net/bad", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    blocklist = ["http://example.net/bad"] * 2 + [
        "http://example.org/ES/listed",
        "example.net/bad",
        "",
        None,
    ]
    pages_df = frame(
        [(page_id, case[0], 1, 2) for page_id, case in enumerate(cases)],
        f"{PAGES_SCHEMA}, verdict int, listed int",
    )
    verdicts_df = classify_urls(pages_df, frame(zip(blocklist), "url string"), RULES)
    assert [
        row[1:]
        for row in rows(
            verdicts_df.select("page_id", "url", "host", "path", "rule", "verdict")
        )
    ] == cases


def test_equivalent_urls_have_same_canonical_url(frame):
    url_variants = [
        "http://a.example/p?a=1&b=2",
        "HTTPS://user:pw@WWW.A.example.:443/p/?b=2&&gclid=7&a=1#part",
    ]
    canonical_df = frame(zip(url_variants), "url string").select(
        canonicalize_url(F.col("url"))
    )
    assert rows(canonical_df) == [("a.example/p?a=1&b=2",)] * 2


def test_bloom_filter_has_no_false_negatives_and_few_false_positives_without_shuffle(
    spark,
):
    candidates_df, rejected_df = bloom.BlockedBloomFilter.of(
        spark.range(5_000), "id", 5_000
    ).split(spark.range(105_000))
    assert rejected_df.filter("id < 5000").isEmpty()
    assert 5_000 <= candidates_df.count() == 105_000 - rejected_df.count() < 5_400
    assert "Exchange hashpartitioning" not in physical_plan(rejected_df)


def test_bloom_filter_too_large_to_broadcast_keeps_low_false_positive_rate(
    spark, monkeypatch, setting
):
    monkeypatch.setattr(bloom, "MAX_BROADCAST_BLOCKS", 10)
    setting("spark.sql.autoBroadcastJoinThreshold", "1k")
    candidates_df, rejected_df = bloom.BlockedBloomFilter.of(
        spark.range(5_000), "id", 5_000
    ).split(spark.range(105_000))
    assert (
        candidates_df.filter("id < 5000").count()
        == 5_000
        <= candidates_df.count()
        < 5_400
    )
    assert "Broadcast" not in physical_plan(rejected_df)


def test_url_verdicts_match_python_reference(frame):
    hosts = [
        "org",
        "Example.ORG",
        "a.example.org",
        "notexample.org",
        "example.com",
        "x.COM",
        "telecom",
        "org.net",
        "",
    ]
    paths = [
        "",
        "/",
        "/es",
        "/es/a",
        "/ES/a",
        "/en/1",
        "/en/12",
        "/en/2",
        "/fr/",
        "/de/x",
        "?q=/es/",
        "/de/#://org/",
    ]
    urls = [
        None,
        "example.org/es/",
        *(f"https://{host}{path}" for host in hosts for path in paths),
    ]
    blocklist = [
        "https://example.com/en/2",
        "https://example.com/fr/",
        "https://telecom/de/x",
    ]
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}
    rules |= {"com/fr/": "allow", "com/de/": "block"}

    def build_expected_row(url):
        address = (url or "").partition("://")[2].partition("#")[0].partition("?")[0]
        host = address.partition("/")[0].lower()
        path = "".join(address.partition("/")[1:])
        domains = [host.split(".", depth)[-1] for depth in range(host.count(".") + 1)]
        matching_rules = (
            prefix
            for prefix in rules
            for domain in domains
            if (domain + path).startswith(prefix)
        )
        rule = max(matching_rules, key=len, default=None)
        return (
            host,
            path,
            rule,
            rules.get(rule, "block" if url in blocklist else "allow"),
            url in blocklist,
        )

    verdicts_df = url_verdicts(
        frame(enumerate(urls), PAGES_SCHEMA), frame(zip(blocklist), "url string")
    )
    assert rows(verdicts_df) == [
        (page_id, *build_expected_row(url)) for page_id, url in enumerate(urls)
    ]


@pytest.mark.usefixtures("hot_keys")
def test_hash_join_removes_false_positives_from_saturated_bloom_filter(
    frame, monkeypatch
):
    monkeypatch.setattr(bloom, "KEYS_PER_BLOCK", 10_000)
    pages = [(page_id, f"http://example.net/{page_id}") for page_id in range(1_500)]
    pages += [(None, "http://example.net/0")] * 900
    verdicts_df = classify_urls(
        frame(pages, PAGES_SCHEMA), frame(pages[:1_500:2], PAGES_SCHEMA)
    )
    assert "ShuffledHashJoin" in physical_plan(verdicts_df)
    expected = [(None, "block")] * 900 + [
        (page_id, "allow" if page_id % 2 else "block") for page_id in range(1_500)
    ]
    assert rows(verdicts_df.select("page_id", "verdict")) == expected


@pytest.mark.parametrize(
    "keys_per_block",
    [10_000, 140, 32],
    ids=["full filters", "many false positives", "few"],
)
def test_bloom_semi_join_is_exact(frame, monkeypatch, keys_per_block):
    monkeypatch.setattr(bloom, "KEYS_PER_BLOCK", keys_per_block)
    left_df = frame(zip([*range(6_000), 0, None]), "id bigint")
    matching_keys = [*range(0, 6_000, 6), 0]
    joined_df = bloom.bloom_semi_join(
        left_df, frame(zip([*matching_keys, -1, None]), "id int"), "id"
    )
    assert rows(joined_df) == sorted(zip(matching_keys))


def test_handles_empty_inputs_and_very_long_url(frame):
    empty_df = frame([], PAGES_SCHEMA)
    long_url_df = frame([(1, "http://example.net/" + "a/" * 100_000)], PAGES_SCHEMA)
    assert rows(classify_urls(long_url_df, empty_df).select("verdict")) == [("allow",)]
    assert rows(classify_urls(empty_df, long_url_df, RULES)) == []
