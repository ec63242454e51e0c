"""Detect and redact credentials.

The trigram index is partition-local: each task indexes the texts it reads, intersects the posting lists for a
rule's trigram query, and runs the rule's regex on those candidates. Neither texts nor posting lists are
shuffled, so common trigrams do not become hot keys.
"""

import re
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.llm.frames import annotate, unique_column_name
from reelmine.llm.kernels.trigrams import PrefilteredPattern, find_spans, mask_spans
from reelmine.llm.trigram_query import build_trigram_query


class SecretRule(NamedTuple):
    """A secret detection rule. Matches are dropped if capture ``group`` has fewer than ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:[^-]|-(?!----))*+-----END [A-Z ]*KEY-----)?",
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bauthorization: *bearer +[\w.~+/-]{16,}=*"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/@]+@"),
)

_SECRETS_SCHEMA = "secrets array<struct<kind: string, start: int, end: int>>"


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES
) -> DataFrame:
    """Add a ``secrets`` column with each rule's leftmost non-overlapping matches as ``(kind, start, end)``.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start and then by rule, and
    spans from different rules may overlap. Rules with no required trigrams run on every text. Null and empty texts
    get an empty list, and each row is scanned independently. An existing ``secrets`` column is overwritten, and all
    others are preserved. Empty input gives empty output.
    """
    return annotate(
        docs,
        partial(find_spans, rules=[_compile_rule(rule) for rule in rules]),
        _SECRETS_SCHEMA,
    )


def mask_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    mark: str = "[REDACTED]",
) -> DataFrame:
    """Like :func:`find_secrets`, but also replace secrets in ``text`` with ``mark``, merging overlapping spans.

    Span offsets refer to the original text. Runtime is linear in text length, regardless of the number of secrets.
    Texts without secrets, including null and empty ones, are unchanged and are not sent back from the Python worker.
    """
    masked_col = unique_column_name(docs, "masked")
    mask_fn = partial(
        mask_spans,
        rules=[_compile_rule(rule) for rule in rules],
        mark=mark,
        column=masked_col,
    )
    scanned = annotate(docs, mask_fn, f"{_SECRETS_SCHEMA}, {masked_col} string")
    return scanned.withColumn("text", F.coalesce(masked_col, "text")).drop(masked_col)


def _compile_rule(rule: SecretRule) -> PrefilteredPattern:
    pattern = re.compile(rule.pattern, re.ASCII)
    return PrefilteredPattern(
        rule.kind, pattern, build_trigram_query(pattern), rule.group, rule.min_length
    )
