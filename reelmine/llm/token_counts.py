"""Exact token counts for a byte-level BPE tokenizer, with a fast path for pre-tokens that encode to one token."""

import functools
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from reelmine.llm.frames import annotate
from reelmine.llm.kernels.batches import release_memory
from reelmine.llm.kernels.bpe import ByteLevelEncoder, Merges

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# BPE merges run once per distinct pre-token in a slice, so slices are larger here than elsewhere.
ENCODING_SLICE_BYTES = 2 << 20


def load_encoder(tokenizer_path: str | None = None) -> ByteLevelEncoder:
    """Load an encoder from a ``tokenizers`` file, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    The file is read on the driver. The encoder's lookup tables, which scale with the vocabulary size, are
    serialised with the tasks.
    """
    encoder = _build_encoder(
        Path(
            tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_bytes()
    )
    release_memory()
    return encoder


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        "merges" not in model
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE without normalisation, dropout or affixes is supported"
        )


def _build_byte_alphabet() -> list[str]:
    """Map bytes to vocabulary characters: printable bytes to themselves, the rest sequentially from U+0100."""
    alphabet = set(ByteLevel.alphabet())
    substitutes = iter(
        sorted(character for character in alphabet if ord(character) > 255)
    )
    return [
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    ]


@functools.lru_cache(maxsize=2)
def _build_encoder(definition: bytes) -> ByteLevelEncoder:
    """Build an encoder from a JSON tokenizer definition.

    A vocabulary entry does not necessarily encode to a single token, so each is verified by applying the merges.
    """
    spec = json.loads(definition)
    _validate_byte_level_bpe(spec)
    vocabulary = spec["model"]["vocab"]
    characters = _build_byte_alphabet()
    merge_rules = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    ]
    pairs = np.array(
        [vocabulary[left] << 32 | vocabulary[right] for left, right in merge_rules],
        np.int64,
    )
    merges = Merges(
        byte_ids=np.array(
            [vocabulary[character] for character in characters], np.int32
        ),
        pairs=np.sort(pairs),
        pair_ranks=np.argsort(pairs),
        merged_ids=np.array(
            [vocabulary[left + right] for left, right in merge_rules], np.int32
        ),
    )

    char_to_byte = {character: byte for byte, character in enumerate(characters)}
    token_bytes = [
        bytes(map(char_to_byte.get, token))
        for token in vocabulary
        if char_to_byte.keys() >= set(token)
    ]
    encoded = merges.apply(pa.array(token_bytes)).to_pylist()
    special_tokens = {
        token["content"].encode(): token["id"] for token in spec["added_tokens"]
    }
    whole_tokens = {
        token: ids[0] for token, ids in zip(token_bytes, encoded) if len(ids) == 1
    } | special_tokens
    whole_strings = pa.array(list(whole_tokens), pa.large_binary())
    whole_ids = np.array(list(whole_tokens.values()), np.int32)
    return ByteLevelEncoder(
        definition, list(special_tokens), whole_strings, whole_ids, merges
    )


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens``, ``n_pre_tokens`` and ``n_whole_tokens``, without a shuffle.

    ``n_tokens`` matches the tokenizer library's count for the full text without added special tokens; a special
    token within the text counts as one. ``n_whole_tokens`` is the number of pre-tokens resolved by lookup; only
    the rest go through BPE merges. Null and empty texts count as 0, invalid UTF-8 is replaced with U+FFFD, and
    rows are counted independently. Existing columns with an output name are overwritten; all others are
    preserved. Empty input returns an empty result.
    """
    schema = (
        "n_bytes bigint, n_tokens bigint, n_pre_tokens bigint, n_whole_tokens bigint"
    )
    utf8_docs = docs.withColumn("text", F.make_valid_utf8("text"))
    return annotate(
        utf8_docs,
        load_encoder(tokenizer_path).count,
        schema,
        slice_bytes=ENCODING_SLICE_BYTES,
    )
