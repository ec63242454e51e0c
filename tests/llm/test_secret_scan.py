"""Tests for secret detection rules and their trigram queries. All keys and passwords are fake."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmine.llm.kernels.trigrams import TrigramIndex
from reelmine.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    SecretRule,
    find_secrets,
    mask_secrets,
)
from reelmine.llm.trigram_query import MATCH_ALL, build_trigram_query
from tests.helpers import rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    join_word_lists,
    generate_random_words,
)

REGEX_TEMPLATES = st.sampled_from(
    ["{}{}", "(?:{}|{})", "({})?{}", "(?:{})+{}", "(?:{})*{}", "(?i:{}){}"]
)
PATTERNS = st.recursive(
    st.sampled_from(
        [
            "a",
            "B",
            "ab",
            "abc",
            "cab",
            "é",
            "[ab]",
            "[^a]",
            "[a-c]",
            ".",
            r"\b",
            "(?=ab)",
            "(?!ab)",
        ]
    ),
    lambda subpatterns: st.builds(
        str.format, REGEX_TEMPLATES, subpatterns, subpatterns
    ),
    max_leaves=6,
)


def find_candidate_rows(pattern, texts):
    query = build_trigram_query(re.compile(pattern, re.ASCII))
    return (
        TrigramIndex(pa.array(texts, pa.string()), query.trigrams())
        .rows(query)
        .tolist()
    )


def test_falls_back_to_full_scan_when_regex_parser_is_unavailable(monkeypatch, caplog):
    pattern = re.compile("password", re.ASCII)
    assert build_trigram_query(pattern) != MATCH_ALL
    with monkeypatch.context() as patch:
        patch.delattr(re, "_parser")
        assert build_trigram_query(pattern) == MATCH_ALL
    assert "will scan all texts" in caplog.text


@settings(deadline=None, max_examples=400)
@given(
    PATTERNS,
    st.lists(
        st.lists(st.sampled_from(["abc", "cab", *"abcABé "]), max_size=5).map("".join),
        min_size=8,
    ),
)
def test_trigram_index_has_no_false_negatives(pattern, texts):
    matching_rows = {
        row for row, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    }
    assert matching_rows <= set(find_candidate_rows(pattern, texts))


def test_candidates_contain_all_trigrams_of_at_least_one_alternative():
    texts = ["my PassWd", "pass word", "API_KEY", "tok", "en", None, "akia"]
    assert [find_candidate_rows(rule.pattern, texts) for rule in BASE_RULES] == [
        [0, 2],
        [6],
        list(range(7)),
    ]
    queries = {
        rule.kind: build_trigram_query(re.compile(rule.pattern, re.ASCII))
        for rule in BASE_RULES + FORMAT_RULES
    }
    assert [kind for kind, query in queries.items() if query == MATCH_ALL] == ["hex"]


def test_spans_use_code_point_offsets_and_exclude_invalid_matches(frame, anonymous):
    long_text = join_word_lists(generate_random_words(1, 30_000))
    cases = [
        ('😀 Api_Key\' : "abc+/="', [("assign", 2, 20)]),
        ("token=token=abcdef", [("assign", 0, 18)]),
        ("token=token: abcdef", []),
        ("toKen=abcdefgh paſſword=abcdefgh", []),
        (f"AKIA{'X' * 15} AKIA{'X' * 16}", [("access", 20, 40)]),
        (f"{'a' * 23} x{'0' * 24}", [("hex", 25, 49)]),
        (f"secret={'f' * 24}", [("assign", 0, 31), ("hex", 7, 31)]),
        (
            f"ghp_{'Z' * 36} ftp://me:pw@example.net",
            [("github_token", 0, 40), ("url_password", 44, 53)],
        ),
        (
            "-----BEGIN RSA PRIVATE KEY-----\nmade-up\n-----END RSA PRIVATE KEY----- .",
            [("private_key", 0, 69)],
        ),
        (
            f"{long_text} passwd=123456",
            [("assign", len(long_text) + 1, len(long_text) + 14)],
        ),
        *((text, []) for text in EDGE_CASE_TEXTS),
    ] * 2
    texts, spans = zip(*cases)
    assert rows(
        find_secrets(anonymous(texts, "secrets")).select("row", "secrets")
    ) == list(enumerate(spans))
    assert rows(find_secrets(frame([], DOCS_SCHEMA))) == []


def test_masking_merges_overlapping_spans(frame):
    texts = [f"é secret={'f' * 24} and 😀 {'0' * 30}", "nothing", None]
    masked_df = mask_secrets(frame(enumerate(texts), DOCS_SCHEMA), mark="#").drop(
        "secrets"
    )
    assert rows(masked_df) == [(0, "é # and 😀 #"), (1, "nothing"), (2, None)]


def test_masking_preserves_edge_case_and_duplicate_rows(frame, anonymous):
    texts = EDGE_CASE_TEXTS * 2
    assert rows(
        mask_secrets(anonymous(texts, "_masked")).select("row", "text")
    ) == list(enumerate(texts))
    assert rows(mask_secrets(frame([], DOCS_SCHEMA))) == []


def test_masks_all_secrets_in_very_large_text(frame):
    text = "".join(f"é{i} {i:032x}\n" for i in range(100_000))
    masked_text = (
        mask_secrets(frame([(1, text)], DOCS_SCHEMA), mark="#")
        .select("text")
        .first()
        .text
    )
    assert masked_text.splitlines() == [f"é{i} #" for i in range(100_000)]


def test_unmatched_optional_group_has_zero_length(frame):
    rule = SecretRule("pin", r"pin(?:=(\d+))?", group=1, min_length=4)
    assert rows(
        find_secrets(frame([(1, "pin pin=1234")], DOCS_SCHEMA), [rule]).select(
            "secrets"
        )
    ) == [([("pin", 4, 12)],)]


def test_each_format_rule_matches_full_credential(frame):
    # Fake test values: none of these is a real credential.
    samples = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----\nxxxx\n-----END TEST PRIVATE KEY-----",
        "github_token": "ghp_" + "x" * 36,
        "slack_token": "xoxb-" + "x" * 10,
        "stripe_key": "sk_live_" + "x" * 16,
        "google_key": "AIza" + "x" * 35,
        "web_token": ".".join(["eyJ" + "x" * 8] * 3),
        "bearer": "Authorization: Bearer " + "x" * 16,
        "url_password": "://name:xxxx@",
    }
    findings_df = find_secrets(
        frame(
            enumerate(f"see {sample} here" for sample in samples.values()), DOCS_SCHEMA
        )
    )
    assert [row[-1] for row in rows(findings_df)] == [
        [(rule.kind, 4, 4 + len(samples[rule.kind]))] for rule in FORMAT_RULES
    ]
