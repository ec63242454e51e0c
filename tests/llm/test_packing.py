"""Tests for sequence packing, using a brute-force best-fit search and a pack/unpack round trip."""

import random
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmine.llm import packing
from reelmine.llm.kernels.best_fit import OpenWindows
from tests.helpers import rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    join_word_lists,
    generate_random_words,
)


def decode_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@settings(deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_place_selects_best_fit_window(case):
    capacity, lengths = case
    windows, free_space = OpenWindows(capacity), {}
    for length in lengths:
        window, offset = windows.place(length)
        best_fit_space = min(
            (space for space in free_space.values() if space >= length),
            default=capacity,
        )
        assert free_space.get(window, capacity) == capacity - offset == best_fit_space
        free_space[window] = best_fit_space - length


def test_packed_sequences_round_trip_to_documents(frame, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 200)
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            join_word_lists(generate_random_words(seed, rng.randrange(60)))
            for seed in range(500)
        ),
    ]
    docs_df = frame(
        [(*doc, "clash") for doc in enumerate(texts)], f"{DOCS_SCHEMA}, length string"
    )
    pieces_df = packing.pack_documents(docs_df, capacity=100)
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(pieces_df, 100, pad_id=7).collect()
    }

    unpacked = defaultdict(list)
    filled_positions = defaultdict(list)
    placements = rows(pieces_df)
    for (
        doc_id,
        start,
        length,
        checksum,
        doc_tokens,
        sequence_id,
        offset,
        ids,
    ) in placements:
        assert (start, checksum) == (len(unpacked[doc_id]), zlib.crc32(ids))
        assert length == min(100, doc_tokens - start)
        unpacked[doc_id] += decode_token_ids(sequences[sequence_id].ids)[
            offset : offset + length
        ]
        filled_positions[sequence_id] += range(offset, offset + length)
    assert unpacked == {
        doc_id: [*tokenizer.encode(text or "").ids, 0]
        for doc_id, text in enumerate(texts)
    }
    for sequence_id, (_, n_tokens, _, ids) in sequences.items():
        assert sorted(filled_positions[sequence_id]) == list(range(n_tokens))
        assert decode_token_ids(ids)[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (100 - n_tokens)
        )
    assert len(sequences) <= 1.02 * sum(map(len, unpacked.values())) / 100
    assert rows(
        packing.pack_documents(docs_df.repartition(3), 100, keep_ids=False)
    ) == [row[:-1] for row in placements]


def test_packs_duplicate_rows_and_null_ids(frame):
    pieces_df = packing.pack_documents(
        frame([(1, "a b"), (1, "a b"), (None, None)], DOCS_SCHEMA), capacity=4
    )
    placements = rows(pieces_df.select("doc_id", "length", "sequence_id", "offset"))
    assert placements == [(None, 1, 1, 3), (1, 3, 0, 0), (1, 3, 1, 0)]
    assert rows(packing.pack_documents(frame([], DOCS_SCHEMA))) == []
