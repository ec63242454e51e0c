"""The memory that counting a tile takes. All baskets are made up for the tests."""

import tracemalloc

import numpy as np
import pyarrow as pa

from reelmine.kernels.counting import cooccurrences
from reelmine.kernels.ragged import list_column
from reelmine.kernels.tiles import (
    MOVIE_TYPE,
    BasketSplitter,
    FrequentPairs,
    TileCounter,
)

N_MOVIES, N_LISTED = 2_000, 1_000_000
MAX_PEAK_BYTES = 80 * N_LISTED


def make_packets(baskets, block_starts=(0,)):
    legend = pa.array([(movie, movie, 500) for movie in range(N_MOVIES)], MOVIE_TYPE)
    movie_ids = list_column(
        baskets.ravel(), np.arange(len(baskets) + 1) * baskets.shape[1]
    )
    return list(
        BasketSplitter(np.array(block_starts), 10_000).of_ids(
            [pa.record_batch({"movie_ids": movie_ids})], legend
        )
    )


def make_random_packets(n_listed=N_LISTED):
    return make_packets(
        np.random.default_rng(0).integers(N_MOVIES, size=(n_listed // 5, 5))
    )


def measure_fill_peak_bytes(selection, packets, n_parts=1):
    tracemalloc.start()
    try:
        sum(
            map(
                len,
                TileCounter(1_024, selection).fill(
                    pa.array([0, 0, n_parts]), iter(packets)
                ),
            )
        )
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def collect_selected_pairs(selection, packets):
    outcomes = TileCounter(1_024, selection).fill(pa.array([0, 0, 1]), iter(packets))
    return sorted(
        tuple(pair.values())
        for outcome in outcomes
        for pair in outcome["pairs"].flatten().to_pylist()
    )


def test_frequent_pairs_take_little_memory_per_listed_movie():
    assert (
        measure_fill_peak_bytes(FrequentPairs(5), make_random_packets())
        < MAX_PEAK_BYTES
    )


def test_a_part_of_a_split_tile_takes_little_memory_per_listed_movie():
    assert (
        measure_fill_peak_bytes(FrequentPairs(5), make_random_packets(), n_parts=2)
        < MAX_PEAK_BYTES
    )


def test_a_movie_in_every_basket_is_counted_exactly_and_in_little_memory():
    others = 1 + (np.arange(4 * N_LISTED) % N_MOVIES).reshape(-1, 100)
    baskets = list_column(
        np.insert(others, 0, 0, axis=1).ravel(), np.arange(len(others) + 1) * 101
    )
    tracemalloc.start()
    cells = pa.Table.from_batches(
        list(cooccurrences(baskets, np.ones(len(others), np.int32), 1))
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [tuple(cell.values()) for cell in cells.to_pylist()] == [
        (0, 1 + other, 2_000) for other in range(N_MOVIES)
    ]
    assert peak < 20 * others.size


def test_packets_take_few_bytes_per_listed_movie():
    assert sum(batch.nbytes for batch in make_random_packets()) < 4 * N_LISTED


def test_the_memory_of_a_split_tile_does_not_grow_with_its_parts():
    small, large = (
        measure_fill_peak_bytes(FrequentPairs(5), n * make_random_packets(), n_parts=2)
        for n in (2, 5)
    )
    assert large < min(1.2 * small, MAX_PEAK_BYTES)


def test_narrow_bands_give_the_same_pairs(monkeypatch):
    draw = np.random.default_rng(0)
    packets = make_packets(draw.integers(300, size=(2_000, 5))) + make_packets(
        draw.integers(300, size=(6, 400))
    )
    whole = collect_selected_pairs(FrequentPairs(7), packets)
    monkeypatch.setattr("reelmine.kernels.counting.LISTED_PER_BAND", 500)
    assert collect_selected_pairs(FrequentPairs(7), packets) == whole != []


def measure_split_peak_bytes(n_batches, n_baskets, length):
    legend = pa.array([(movie, movie, 500) for movie in range(N_MOVIES)], MOVIE_TYPE)
    movie_ids = list_column(
        np.arange(n_baskets * length) % N_MOVIES, np.arange(n_baskets + 1) * length
    )
    batches = n_batches * [pa.record_batch({"movie_ids": movie_ids})]
    tracemalloc.start()
    try:
        packets = BasketSplitter(np.array([0]), 10_000).of_ids(batches, legend)
        assert (
            sum(sum(batch["n_listed"].to_pylist()) for batch in packets)
            == n_batches * n_baskets * length
        )
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_many_baskets_are_cut_for_few_tiles_in_small_steps():
    assert (
        measure_split_peak_bytes(n_batches=40, n_baskets=10_000, length=5)
        < MAX_PEAK_BYTES / 2
    )


def test_a_single_batch_of_long_baskets_is_cut_in_small_steps():
    assert (
        measure_split_peak_bytes(n_batches=1, n_baskets=4_000, length=500)
        < MAX_PEAK_BYTES / 2
    )


def test_the_stretches_of_a_part_add_up_to_the_counts_of_the_whole_tile(monkeypatch):
    monkeypatch.setattr("reelmine.kernels.tiles._LISTED_PER_STRETCH", 20_000)
    packets = make_random_packets(100_000)
    counter = TileCounter(2_048, FrequentPairs(3))
    blocks = list(counter.fill(pa.array([0, 0, 2]), iter(packets)))
    outcomes = counter.add_up(pa.array([0, 0, 1]), iter(blocks))
    found = sorted(
        tuple(pair.values())
        for outcome in outcomes
        for pair in outcome["pairs"].flatten().to_pylist()
    )
    assert len(blocks) > 2
    assert found == collect_selected_pairs(FrequentPairs(3), packets) != []


def measure_sum_peak_bytes(n_blocks):
    counter = TileCounter(2_048, FrequentPairs(2 * n_blocks))
    (block,) = counter.fill(pa.array([0, 0, 2]), iter(make_random_packets(100_000)))
    # As in a task, all columns of an arriving batch share one buffer.
    arriving = (
        pa.ipc.read_record_batch(block.serialize().to_pybytes(), block.schema)
        for _ in range(n_blocks)
    )
    tracemalloc.start()
    try:
        assert sum(map(len, counter.add_up(pa.array([0, 0, 1]), arriving))) > 0
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_the_memory_of_a_sum_does_not_grow_with_its_blocks():
    assert measure_sum_peak_bytes(500) < 1.2 * measure_sum_peak_bytes(5)
