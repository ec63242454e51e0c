"""Tests for token counts and token IDs against the `tokenizers` library."""

import json
import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmine.llm.token_counts import count_tokens, load_encoder
from tests.helpers import rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    join_word_lists,
    generate_random_words,
)

FRAGMENTS = [
    *"  ''\n\t\r\x1c\x85\xa0 　́!<|>sStmd1٣é漢😀",
    "re",
    "ll",
    "ve",
    "the",
    "<|endoftext|>",
    "ab" * 30,
]
TEXTS = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
    min_size=1,
    max_size=5,
)


@settings(deadline=None, max_examples=400)
@given(texts=TEXTS)
def test_token_ids_match_reference_tokenizer(tokenizer, texts):
    ids, offsets = load_encoder().encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_counts_tokens_in_edge_case_rows(frame, anonymous, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        "it's  a <|endoftext|> ",
        join_word_lists(generate_random_words(1, 30_000)),
    ] * 2
    docs_df = anonymous(texts, "n_tokens")
    assert rows(count_tokens(docs_df).select("row", "n_bytes", "n_tokens")) == [
        (row, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for row, text in enumerate(texts)
    ]
    assert rows(count_tokens(frame([], DOCS_SCHEMA))) == []


def test_whole_token_ids_match_reference_tokenizer(tokenizer):
    whole_token_ids = set(load_encoder().whole_ids.tolist()) - {
        tokenizer.token_to_id("<|endoftext|>")
    }
    vocabulary = tokenizer.get_vocab().items()
    assert whole_token_ids == {
        token_id
        for token, token_id in vocabulary
        if len(tokenizer.model.tokenize(token)) == 1
    }


def test_whole_tokens_skip_bpe_merges():
    counts = load_encoder().count(pa.array(["the cat zqxjkv the"]))
    assert (counts["n_pre_tokens"][0], counts["n_whole_tokens"][0]) == (4, 3)


def test_vocab_entry_unreachable_by_merges_is_not_a_whole_token(tokenizer, tmp_path):
    spec = json.loads(tokenizer.to_str())
    base_vocab = {
        token: token_id
        for token, token_id in spec["model"]["vocab"].items()
        if len(token) == 1
    }
    spec["model"] |= {
        "vocab": base_vocab | {"bc": 256, "ab": 257, "abc": 258},
        "merges": ["b c", "a b", "ab c"],
    }
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(spec | {"added_tokens": []}))
    assert Tokenizer.from_file(str(path)).encode("abc").tokens == ["a", "bc"]
    assert load_encoder(str(path)).count(pa.array(["abc", "ab"]))[
        "n_tokens"
    ].tolist() == [2, 1]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_encoder(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
