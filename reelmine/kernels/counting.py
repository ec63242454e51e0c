"""Itemset support counting over the baskets of a single task."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from reelmine.kernels.ragged import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    chunk_slices,
)

# Target length of the largest temporary array in one vectorized step.
STEP_SIZE = 2_000_000
# Pairs need many intermediate arrays before they are filtered, so they use a smaller chunk size.
PAIRS_PER_STEP = 250_000
# Co-occurrence matrix rows are computed in bands covering about this many movie occurrences.
LISTED_PER_BAND = 500_000
WORD_BITS = 64
# Approximate cost of counting one pair, measured in bitmap lookups.
_LOOKUPS_PER_PAIR = 8

PAIR_SCHEMA = pa.schema(
    {"movie_id": pa.int64(), "other_movie_id": pa.int64(), "support": pa.int64()}
)


def bit_masks(positions: np.ndarray) -> np.ndarray:
    """Return the bit mask for each position within its bitmap word."""
    return np.uint64(1) << (positions % WORD_BITS).astype(np.uint64)


def _build_bitmaps(
    rows: np.ndarray, positions: np.ndarray, n_rows: int, n_words: int
) -> np.ndarray:
    bitmaps = np.zeros((n_rows, n_words), np.uint64)
    np.bitwise_or.at(bitmaps, (rows, positions // WORD_BITS), bit_masks(positions))
    return bitmaps


def _count_movie_ids(baskets: pa.RecordBatch) -> int:
    return len(baskets["movie_ids"].flatten())


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    size_fn: Callable[[pa.RecordBatch], int] = _count_movie_ids,
    target_size: int | None = None,
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until their total size, measured by ``size_fn``, reaches ``target_size``.

    Larger batches allow more partial aggregation. The default target is ``STEP_SIZE`` movie IDs.
    """
    pending, total_size = [], 0
    for batch in batches:
        pending.append(batch)
        total_size += size_fn(batch)
        if total_size >= (target_size or STEP_SIZE):
            yield pa.concat_batches(pending)
            pending, total_size = [], 0
    if pending:
        yield pa.concat_batches(pending)


def rebalance_batches(
    batches: Iterable[pa.RecordBatch],
    row_sizes_fn: Callable[[pa.RecordBatch], np.ndarray],
    target_size: int,
) -> Iterator[pa.RecordBatch]:
    """Like :func:`coalesce_batches`, but use per-row sizes to also split oversized batches."""
    slices = (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(row_sizes_fn(batch), target_size // 4 + 1)
    )
    return coalesce_batches(
        slices, lambda batch: row_sizes_fn(batch).sum(), target_size
    )


def cooccurrences(
    baskets: pa.ListArray, n_rows: np.ndarray, min_support: int | np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the cells of the movie co-occurrence matrix that meet the ``min_support`` of their row's movie.

    Each of a basket's first ``n_rows`` movies is paired with every movie after that prefix. If there are none, it
    is paired with the movies that follow it, so all baskets must use the same movie order. ``min_support`` is
    either a scalar or one value per movie occurrence.

    A movie's ``min_support - 1`` longest baskets cannot make a pair frequent on their own. When it is cheaper, they
    are deferred: only the movie's other baskets generate candidate pairs, and the deferred baskets are added to
    those counts through bitmap lookups.
    """
    movies, codes = _encode_movies(baskets.flatten())
    thresholds = np.zeros(len(movies), np.int64)
    thresholds[codes] = min_support
    # From here on, baskets are indexed in descending order of length.
    lengths = baskets.value_lengths().to_numpy()
    ends, lengths, n_rows = _sort_by_key(
        -lengths, np.cumsum(lengths, dtype=np.int32), lengths, n_rows
    )
    n_occurrences = np.zeros(len(movies), np.int64)
    np.add.at(n_occurrences, codes, 1)
    is_row = np.zeros(len(codes), bool)
    for _, positions in _positions(ends - lengths, n_rows):
        is_row[positions] = True
    offset_order = np.argsort(ends, kind="stable").astype(np.int32)
    basket_ids = np.repeat(offset_order, lengths[offset_order])

    for band in chunk_slices(n_occurrences, LISTED_PER_BAND):
        positions = np.flatnonzero(
            is_row & (codes >= band.start) & (codes < band.stop)
        ).astype(np.int32)
        if not len(positions):
            continue
        anchors = _build_anchors(
            codes, ends, lengths, n_rows, positions, basket_ids[positions]
        )
        for row, column, support in _count_band_cells(
            codes, ends, lengths, thresholds, anchors
        ):
            pairs = movies[row], movies[column]
            yield pa.record_batch(
                [np.minimum(*pairs), np.maximum(*pairs), support], schema=PAIR_SCHEMA
            )


def _count_band_cells(
    codes: np.ndarray,
    ends: np.ndarray,
    lengths: np.ndarray,
    thresholds: np.ndarray,
    anchors: list[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(row, column, support)`` arrays for the frequent cells in the rows covered by ``anchors``."""
    (rows, basket_ids, n_partners), n_movies = anchors, len(thresholds)
    n_anchors = np.bincount(rows, minlength=n_movies)
    n_deferred = np.clip(thresholds - 1, 0, n_anchors)
    is_deferred = np.repeat(
        np.tile([True, False], n_movies),
        np.column_stack([n_deferred, n_anchors - n_deferred]).ravel(),
    )
    n_words = _cheapest_bitmap_width(basket_ids, n_partners, is_deferred, n_movies)
    is_deferred &= basket_ids < n_words * WORD_BITS
    deferred_bitmaps = _build_bitmaps(
        rows[is_deferred], basket_ids[is_deferred], n_movies, n_words
    )
    longest = slice(n_words * WORD_BITS)
    membership_bitmaps = np.zeros_like(deferred_bitmaps)
    for long_ids, positions in _positions(
        ends[longest] - lengths[longest], lengths[longest]
    ):
        np.bitwise_or.at(
            membership_bitmaps,
            (codes[positions], long_ids // WORD_BITS),
            bit_masks(long_ids),
        )
    n_partners[is_deferred] = 0

    offsets = lengths_to_offsets(n_anchors)
    n_pairs = np.zeros(n_movies, np.int64)
    n_pairs[n_anchors > 0] = np.add.reduceat(n_partners, offsets[:-1][n_anchors > 0])
    for chunk in chunk_slices(n_pairs, PAIRS_PER_STEP):
        anchor_slice = slice(offsets[chunk.start], offsets[chunk.stop])
        cells, support = _count_cells(
            codes,
            n_movies,
            rows[anchor_slice],
            ends[basket_ids[anchor_slice]],
            n_partners[anchor_slice],
        )
        row, column = np.divmod(cells, n_movies)
        for word in range(n_words):
            support += np.bitwise_count(
                deferred_bitmaps[row, word] & membership_bitmaps[column, word]
            )
        is_frequent = support >= thresholds[row]
        yield row[is_frequent], column[is_frequent], support[is_frequent]


def _encode_movies(movie_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``movie_ids``, returning the sorted distinct IDs and each input's index into them."""
    encoded = movie_ids.dictionary_encode()
    movies, sorted_positions = np.unique(encoded.dictionary, return_inverse=True)
    return (
        movies.astype(np.int64),
        sorted_positions.astype(np.int32)[encoded.indices.to_numpy()],
    )


def _sort_by_key(key: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(key, kind="stable")
    return [column[order] for column in columns]


def _positions(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand ranges in chunks, yielding parallel arrays of range indices and positions."""
    for chunk in chunk_slices(lengths, PAIRS_PER_STEP):
        yield np.repeat(
            np.arange(chunk.start, chunk.stop), lengths[chunk]
        ), concat_ranges(starts[chunk], lengths[chunk])


def _build_anchors(
    codes: np.ndarray,
    ends: np.ndarray,
    lengths: np.ndarray,
    n_rows: np.ndarray,
    positions: np.ndarray,
    basket_ids: np.ndarray,
) -> list[np.ndarray]:
    """Return the code, basket and partner count of each row movie at ``positions``, sorted by movie and basket."""
    rows = codes[positions]
    n_columns = lengths[basket_ids] - n_rows[basket_ids]
    n_partners = np.where(n_columns > 0, n_columns, ends[basket_ids] - positions - 1)
    order = np.argsort(rows.astype(np.int64) << 32 | basket_ids)
    return [rows[order], basket_ids[order], n_partners[order]]


def _count_cells(
    codes: np.ndarray,
    n_movies: int,
    rows: np.ndarray,
    ends: np.ndarray,
    n_partners: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each row with the ``n_partners`` codes before its end offset, and return the nonzero cells and counts."""
    cells = support = np.zeros(0, np.int64)
    for chunk in chunk_slices(n_partners, 2 * PAIRS_PER_STEP):
        partners = codes[
            concat_ranges(ends[chunk] - n_partners[chunk], n_partners[chunk])
        ]
        pair_keys = (
            np.repeat(rows[chunk].astype(np.int64) * n_movies, n_partners[chunk])
            + partners
        )
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        if len(cells):
            pair_keys = np.append(cells, pair_keys)
            pair_keys, counts = _sort_by_key(
                pair_keys, pair_keys, np.append(support, counts)
            )
            run_starts = run_offsets(pair_keys)[:-1]
            pair_keys = pair_keys[run_starts]
            counts = np.add.reduceat(counts, run_starts)
        cells, support = pair_keys, counts
    return cells, support


def _cheapest_bitmap_width(
    length_ranks: np.ndarray,
    n_pairs: np.ndarray,
    is_deferred: np.ndarray,
    n_movies: int,
) -> int:
    """Return the bitmap width, in words, with the lowest estimated cost.

    Each extra word avoids generating pairs for 64 more baskets, but adds a lookup for every remaining pair.
    """
    pairs_saved = np.bincount(
        length_ranks[is_deferred] // WORD_BITS + 1, n_pairs[is_deferred], minlength=1
    ).cumsum()
    widths = np.arange(min(len(pairs_saved), STEP_SIZE // max(n_movies, 1) + 2))
    return int(
        np.argmin(
            (n_pairs.sum() - pairs_saved[widths]) * (_LOOKUPS_PER_PAIR + widths)
            + n_movies * widths
        )
    )


def encode_itemsets(candidates: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct movie IDs and each itemset as a row of indices into them.

    Shorter itemsets are padded by repeating their last movie, which does not affect support counts.
    """
    movies, codes = np.unique(candidates.flatten().to_numpy(), return_inverse=True)
    sizes = candidates.value_lengths().to_numpy()[:, None]
    return (
        movies,
        codes[
            np.cumsum(sizes)[:, None]
            - sizes
            + np.minimum(np.arange(sizes.max()), sizes - 1)
        ],
    )


def movie_bitmaps(baskets: pa.ListArray, movies: np.ndarray) -> np.ndarray:
    """Build a bitmap for each movie in the sorted array ``movies``, with one bit per basket."""
    flat_movie_ids = baskets.flatten().to_numpy()
    basket_ids = np.repeat(np.arange(len(baskets)), baskets.value_lengths().to_numpy())
    codes = np.searchsorted(movies, flat_movie_ids).clip(max=len(movies) - 1)
    is_match = movies[codes] == flat_movie_ids
    return _build_bitmaps(
        codes[is_match],
        basket_ids[is_match],
        len(movies),
        len(baskets) // WORD_BITS + 1,
    )


def count_support(
    baskets: pa.ListArray, movies: np.ndarray, itemsets: np.ndarray
) -> np.ndarray:
    """Count the baskets containing each itemset, given as a row of indices into the sorted array ``movies``.

    Support is the popcount of the bitwise AND of the movies' bitmaps, so the cost is linear in basket length.
    """
    bitmaps = movie_bitmaps(baskets, movies)
    chunks = np.array_split(itemsets, itemsets.size * bitmaps.shape[1] // STEP_SIZE + 1)
    intersections = (np.bitwise_and.reduce(bitmaps[chunk.T]) for chunk in chunks)
    return np.concatenate(
        [np.bitwise_count(bits).sum(axis=1, dtype=np.int64) for bits in intersections]
    )


def counts_in_baskets(
    baskets: pa.RecordBatch, movies: np.ndarray, itemsets: np.ndarray
) -> np.ndarray:
    """Apply :func:`count_support` to the ``movie_ids`` column of a batch."""
    return count_support(baskets["movie_ids"], movies, itemsets)
