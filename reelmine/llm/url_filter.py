"""Classify URLs using host and path rules and a blocklist of any size."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.llm.bloom import bloom_left_join
from reelmine.llm.text import ascii_lower

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Matches credentials, a leading "www.", a trailing dot and the default HTTP and HTTPS ports.
_HOST_STRIP_PATTERN = r"(?s)^(.*@)?(www\.)?|\.?(:80|:443)?\z"
# Query parameters used only for traffic attribution.
_TRACKING_PARAMETER = r"^(utm_\w+|gclid|fbclid|msclkid)(=|\z)"


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_QUERY, group)


def extract_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``) with A-Z lowercased; empty if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``)."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Scheme, credentials, ``www.``, default ports, trailing slashes, tracking parameters and the fragment
    are dropped, and the remaining parameters are sorted.
    """
    host = F.regexp_replace(extract_host(url), _HOST_STRIP_PATTERN, "")
    params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
    )
    query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
    return F.when(
        host != "",
        F.concat_ws("?", F.concat(host, F.rtrim(extract_path(url), F.lit("/"))), query),
    )


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return ``(rule, verdict)`` for the longest matching rule. Ties prefer the longer host, then ``block``."""
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    match_exprs = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame, blocklist: DataFrame, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``listed``, ``rule`` and ``verdict`` to rows with a ``url``.

    The longest matching rule takes precedence. If none matches, a page is blocked when its canonical URL equals
    that of a ``url`` in ``blocklist``. A blocked Bloom filter rules out most pages without a shuffle; the rest
    go through an exact hash join, so false positives never block a page.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. In the blocklist, such URLs and
    duplicates are ignored. Duplicate pages are each classified, and an empty blocklist blocks nothing. Existing
    columns with an output name are overwritten; all others are preserved. Empty input returns an empty result.
    """
    url = F.col("url")
    blocked_urls = blocklist.select(
        canonicalize_url(url).alias("canonical_url"), F.lit(True).alias("listed")
    )
    keyed = pages.drop("listed").withColumn("canonical_url", canonicalize_url(url))
    joined = bloom_left_join(
        keyed, blocked_urls.dropna().distinct(), "canonical_url"
    ).fillna(False, ["listed"])
    parsed = joined.withColumns({"host": extract_host(url), "path": extract_path(url)})
    matched_rule = _match_longest_rule(F.col("host"), F.col("path"), rules)
    blocklist_verdict = F.when(F.col("listed"), "block").otherwise("allow")
    return parsed.withColumns(
        {
            "rule": matched_rule["rule"],
            "verdict": F.coalesce(matched_rule["verdict"], blocklist_verdict),
        }
    )
