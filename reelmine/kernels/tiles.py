"""Tiled pair counting in three stages: split baskets, compute partial counts and merge them.

Movies are identified by ``rank``. Shuffled data carries a ``legend``, a dictionary that maps each rank it contains to
the movie's id and support.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmine.kernels.counting import (
    PAIR_SCHEMA,
    PAIRS_PER_STEP,
    STEP_SIZE,
    cooccurrences,
    rebalance_batches,
    coalesce_batches,
)
from reelmine.kernels.ragged import (
    list_column,
    lengths_to_offsets,
    pack_ints,
    concat_ranges,
    run_offsets,
    run_slices,
    chunk_slices,
    unpack_ints,
)

MOVIE_TYPE = pa.struct(
    {"rank": pa.int32(), "movie_id": pa.int64(), "support": pa.int64()}
)
# A packet holds sub-baskets for one tile: ``n_listed`` movies in total, encoded as indices into its legend. The low
# byte of each index does not compress, so it is stored in ``ranks``. The rest is a :class:`_Packet` in ``content``.
PACKET_SCHEMA = pa.schema(
    {
        "tile": pa.int64(),
        "n_listed": pa.int64(),
        "ranks": pa.list_(pa.int8()),
        "content": pa.binary(),
    }
)

_PAIRS_PER_ROW = 1_024
_LISTED_PER_STRETCH = 1_000_000
# Splitting more baskets at once only helps when there are more tiles to fill packets for.
_ITEMS_PER_SPLIT_BLOCK = 150_000


class _Packet(NamedTuple):
    """A legend and sub-baskets. Each sub-basket has ``lengths`` movies; the first ``n_rows`` are in the row block."""

    rank_gaps: np.ndarray
    movie_ids: np.ndarray
    supports: np.ndarray
    upper_bytes: np.ndarray
    lengths: np.ndarray
    n_rows: np.ndarray


@dataclass(frozen=True)
class FrequentPairs:
    """Tile output filter that keeps all pairs meeting ``min_support``. Subclasses filter further."""

    min_support: int
    schema = PAIR_SCHEMA

    def __post_init__(self) -> None:
        if self.min_support < 1:
            raise ValueError(
                f"the minimum support must be at least 1, not {self.min_support}"
            )

    def floors(self, supports: np.ndarray) -> np.ndarray:
        """Return the minimum pair count required for each movie, given its support."""
        return np.full(len(supports), self.min_support)

    def select(self, cells: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Select output rows from fully counted pairs, whose movie supports are in ``size`` and ``other_size``."""
        return (batch.select(PAIR_SCHEMA.names) for batch in cells)


@dataclass(frozen=True)
class BasketSplitter:
    """Splits baskets at the ``block_starts`` boundaries into per-tile packets of about ``packet_size`` ranks."""

    block_starts: np.ndarray
    packet_size: int

    def of_ids(
        self, batches: Iterable[pa.RecordBatch], legend: pa.StructArray
    ) -> Iterator[pa.RecordBatch]:
        """Build packets from ``movie_ids`` lists, dropping duplicates and movies missing from the legend."""
        for batch in self._steps(batches, "movie_ids"):
            codes = pc.index_in(batch["movie_ids"].flatten(), legend.field("movie_id"))
            baskets = pc.list_parent_indices(batch["movie_ids"]).filter(
                codes.is_valid()
            )
            yield from self._cut(
                legend, baskets.to_numpy(), codes.drop_null().to_numpy()
            )

    def of_movies(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Build packets from ``movies`` lists of ``(rank, movie_id, support)`` structs."""
        for batch in self._steps(batches, "movies"):
            legend, codes = _build_movie_dictionary(batch["movies"].flatten())
            yield from self._cut(
                legend, pc.list_parent_indices(batch["movies"]).to_numpy(), codes
            )

    def _steps(
        self, batches: Iterable[pa.RecordBatch], list_col: str
    ) -> Iterator[pa.RecordBatch]:
        size = min(STEP_SIZE, _ITEMS_PER_SPLIT_BLOCK * max(len(self.block_starts), 1))
        return rebalance_batches(
            batches,
            lambda batch: batch[list_col].value_lengths().fill_null(0).to_numpy(),
            size,
        )

    def _cut(
        self, legend: pa.StructArray, baskets: np.ndarray, codes: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        baskets, codes = np.divmod(_sorted_unique(baskets << 32 | codes), 1 << 32)
        blocks = (
            np.searchsorted(self.block_starts, legend.field("rank"), "right") - 1
        )[codes]
        fragment_offsets = run_offsets(baskets, blocks)
        starts = fragment_offsets[:-1]
        sizes = np.diff(fragment_offsets)
        blocks, first_fragments = blocks[starts], np.searchsorted(
            baskets[starts], baskets[starts]
        )

        block_order = np.argsort(blocks, kind="stable")
        for fragments in (block_order[run] for run in run_slices(blocks[block_order])):
            # A fragment is a basket's movies within one block. Pair it with the basket's earlier fragments, and
            # with itself if it has at least two movies. Each pair forms a sub-basket.
            n_pairs = fragments - first_fragments[fragments] + (sizes[fragments] > 1)
            rows = np.repeat(fragments, n_pairs)
            columns = concat_ranges(first_fragments[fragments], n_pairs)
            fragment_pairs = np.column_stack([rows, columns])[
                np.argsort(blocks[columns], kind="stable")
            ]
            tiles = blocks[fragment_pairs] @ [1 << 32, 1]
            lengths = sizes[fragment_pairs]
            lengths[fragment_pairs[:, 0] == fragment_pairs[:, 1], 1] = 0
            for chunk in chunk_slices(lengths.sum(axis=1), STEP_SIZE):
                items = codes[
                    concat_ranges(
                        starts[fragment_pairs[chunk]].ravel(), lengths[chunk].ravel()
                    )
                ]
                yield self._packets(
                    legend,
                    tiles[chunk],
                    items,
                    lengths[chunk].sum(axis=1),
                    lengths[chunk, 0],
                )

    def _packets(
        self,
        legend: pa.StructArray,
        tiles: np.ndarray,
        items: np.ndarray,
        lengths: np.ndarray,
        n_rows: np.ndarray,
    ) -> pa.RecordBatch:
        offsets = lengths_to_offsets(lengths)
        bounds = run_offsets(tiles, offsets[:-1] // self.packet_size)
        (ranks, movie_ids, supports), contents = (
            column.to_numpy() for column in legend.flatten()
        ), []
        codes = np.empty(len(legend), np.int32)
        low_bytes = np.empty(len(items), np.uint8)
        for start, end in pairwise(bounds):
            packet_items = items[offsets[start] : offsets[end]]
            distinct = _sorted_unique(packet_items)
            codes[distinct] = np.arange(len(distinct))
            upper_bytes, low_bytes[offsets[start] : offsets[end]] = np.divmod(
                codes[packet_items], 256
            )
            movies = (
                np.diff(ranks[distinct], prepend=0),
                movie_ids[distinct].view(np.uint64),
                supports[distinct],
            )
            contents.append(
                _compress_packet(
                    _Packet(*movies, upper_bytes, lengths[start:end], n_rows[start:end])
                )
            )
        columns = {
            "tile": tiles[bounds[:-1]],
            "n_listed": np.diff(offsets[bounds]),
            "content": contents,
        }
        columns["ranks"] = list_column(low_bytes.view(np.int8), offsets[bounds])
        return pa.record_batch(columns).select(PACKET_SCHEMA.names).cast(PACKET_SCHEMA)


@dataclass(frozen=True)
class TileCounter:
    """Counts tiles in blocks of ``side`` by ``side`` counters, and applies ``selection`` to the final counts.

    Both stages take the rows of one ``part`` of a ``tile`` split into ``n_parts``. A single-part tile yields lists of
    selected ``pairs``. Otherwise each part yields blocks of partial counts, each treated as its own tile downstream.
    """

    side: int
    selection: FrequentPairs

    @property
    def schema(self) -> pa.Schema:
        """Output schema of both stages. Blocks store non-zero ``counters`` and delta-encoded indices in ``gaps``."""
        return pa.schema(
            dict.fromkeys(["tile", "part", "n_parts"], pa.int64())
            | {
                "legend": pa.list_(MOVIE_TYPE),
                "gaps": pa.binary(),
                "counters": pa.binary(),
            }
            | {"pairs": pa.list_(pa.struct(self.selection.schema))}
        )

    def fill(
        self, key: tuple[pa.Scalar, ...], packets: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count co-occurrences in the packets' sub-baskets. Partial counts are computed one chunk at a time."""
        _, part, n_parts = (value.as_py() for value in key)
        for chunk in [packets] if n_parts == 1 else _chunk_packets(packets):
            legend, sub_baskets, n_rows = _merge_packets(chunk)
            # No count exceeds the number of sub-baskets, so thresholds can be capped just above it to fit the dtype.
            thresholds = np.minimum(self._floors(legend), len(sub_baskets) + 1).astype(
                np.int32
            )
            cells = cooccurrences(
                sub_baskets,
                n_rows,
                thresholds[sub_baskets.values.to_numpy()] if n_parts == 1 else 1,
            )
            yield from self._outcome(cells, legend, part, n_parts)

    def add_up(
        self, key: tuple[pa.Scalar, ...], blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Sum blocks of partial counts that cover the same cells."""
        (tile, part, n_parts), legends = (value.as_py() for value in key), []
        counters = np.zeros(self.side**2, np.int64)
        for batch in blocks:
            # Merge legends eagerly, because holding a slice of a batch would keep all its counters in memory.
            legends = [
                _build_movie_dictionary(
                    pa.concat_arrays([*legends, batch["legend"].flatten()])
                )[0]
            ]
            for gaps, counts in zip(batch["gaps"], batch["counters"]):
                counters[np.cumsum(unpack_ints(gaps.as_py()))] += unpack_ints(
                    counts.as_py()
                )
        (legend,), nonzero = legends, np.flatnonzero(counters)
        ranks = (
            block * self.side + slots
            for block, slots in zip(
                divmod(tile, 1 << 32), np.divmod(nonzero, self.side)
            )
        )
        rows, columns = (
            np.searchsorted(legend.field("rank"), axis_ranks) for axis_ranks in ranks
        )
        cells = pa.record_batch([rows, columns, counters[nonzero]], schema=PAIR_SCHEMA)
        if n_parts == 1:
            cells = cells.filter(counters[nonzero] >= self._floors(legend)[rows])
        return self._outcome([cells], legend, part, n_parts)

    def _floors(self, legend: pa.StructArray) -> np.ndarray:
        return self.selection.floors(legend.field("support").to_numpy())

    def _outcome(
        self,
        cells: Iterable[pa.RecordBatch],
        legend: pa.StructArray,
        part: int,
        n_parts: int,
    ) -> Iterator[pa.RecordBatch]:
        """Yield selected pairs if counts are final, else blocks of partial counts. Cells hold legend indices."""
        if n_parts == 1:
            for pairs in self.selection.select(
                _decode_cells(batch, legend) for batch in cells
            ):
                offsets = run_offsets(np.arange(len(pairs)) // _PAIRS_PER_ROW)
                yield self._rows(
                    len(offsets) - 1,
                    pairs=list_column(pairs.to_struct_array(), offsets),
                )
            return
        block_idx, slots = np.divmod(
            legend.field("rank").to_numpy().astype(np.int64), self.side
        )
        for batch in coalesce_batches(cells, len, PAIRS_PER_STEP):
            rows, columns, counts = (column.to_numpy() for column in batch.columns)
            tiles, positions = (
                block_idx[rows] << 32 | block_idx[columns],
                slots[rows] * self.side + slots[columns],
            )
            order = np.lexsort((positions, tiles))
            for idx in (order[run] for run in run_slices(tiles[order])):
                movies = legend.take(_sorted_unique(np.append(rows[idx], columns[idx])))
                block = {
                    "gaps": [pack_ints(np.diff(positions[idx], prepend=0))],
                    "counters": [pack_ints(counts[idx])],
                }
                block["legend"] = list_column(movies, np.array([0, len(movies)]))
                yield self._rows(
                    1, tile=tiles[idx[:1]], part=[part], n_parts=[n_parts], **block
                )

    def _rows(self, n_rows: int, **columns: object) -> pa.RecordBatch:
        arrays = {
            field.name: columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in self.schema
        }
        return pa.record_batch(arrays).cast(self.schema)


def _chunk_packets(packets: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    return (
        [chunk]
        for chunk in rebalance_batches(
            packets, lambda batch: batch["n_listed"].to_numpy(), _LISTED_PER_STRETCH
        )
    )


def _merge_packets(
    packets: Iterable[pa.RecordBatch],
) -> tuple[pa.StructArray, pa.ListArray, np.ndarray]:
    """Return the packets' merged legend, their sub-baskets as indices into it, and each sub-basket's ``n_rows``.

    Packet legends can be larger than their sub-baskets and mostly overlap, so they are merged incrementally.
    """
    legend, decoded = pa.array([], MOVIE_TYPE), []
    for batch in packets:
        for chunk in chunk_slices(batch["n_listed"].to_numpy(), PAIRS_PER_STEP):
            legends = []
            for packet, low_bytes in zip(
                map(_decompress_packet, batch["content"][chunk].to_pylist()),
                batch["ranks"][chunk],
            ):
                codes = packet.upper_bytes << 8 | low_bytes.values.to_numpy().view(
                    np.uint8
                )
                ranks = np.cumsum(packet.rank_gaps, dtype=np.int32)
                legends.append((ranks, packet.movie_ids, packet.supports))
                decoded.append(
                    (
                        ranks[codes],
                        packet.lengths.astype(np.int32),
                        packet.n_rows.astype(np.int32),
                    )
                )
            movies = pa.StructArray.from_arrays(
                list(map(np.concatenate, zip(*legends))), MOVIE_TYPE.names
            )
            is_new = np.isin(movies.field("rank"), legend.field("rank"), invert=True)
            legend = pa.concat_arrays(
                [legend, _build_movie_dictionary(movies.filter(is_new))[0]]
            )
    (legend, _), (ranks, lengths, n_rows) = _build_movie_dictionary(legend), map(
        np.concatenate, zip(*decoded)
    )
    return (
        legend,
        list_column(
            pc.index_in(ranks, legend.field("rank")), lengths_to_offsets(lengths)
        ),
        n_rows,
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def _build_movie_dictionary(
    movies: pa.StructArray,
) -> tuple[pa.StructArray, np.ndarray]:
    """Return the distinct movies sorted by rank, and each input movie's index into them."""
    _, first_idx, codes = np.unique(
        movies.field("rank"), return_index=True, return_inverse=True
    )
    return movies.take(first_idx), codes


def _decode_cells(cells: pa.RecordBatch, legend: pa.StructArray) -> pa.RecordBatch:
    """Resolve each cell's legend indices to movie ids and supports, with the smaller id first."""
    rows, columns, counts = (column.to_numpy() for column in cells.columns)
    ids = legend.field("movie_id").to_numpy()
    supports = legend.field("support").to_numpy()
    left, right = np.where(ids[rows] < ids[columns], [rows, columns], [columns, rows])
    names = [*PAIR_SCHEMA.names, "size", "other_size"]
    return pa.record_batch(
        [ids[left], ids[right], counts, supports[left], supports[right]], names
    )


def _compress_packet(packet: _Packet) -> bytes:
    """Serialize a header of array shapes, then the arrays, byte-shuffled for better zstd compression."""
    downcast = [values.astype(np.min_scalar_type(values.max())) for values in packet]
    shapes = np.array([(values.itemsize, len(values)) for values in downcast], np.int32)
    planes = b"".join(
        values.view(np.uint8).reshape(len(values), -1).T.tobytes()
        for values in downcast
    )
    return shapes.tobytes() + pa.compress(planes, "zstd", asbytes=True)


def _decompress_packet(content: bytes) -> _Packet:
    shapes = np.frombuffer(content, np.int32, 2 * len(_Packet._fields)).reshape(-1, 2)
    offsets = lengths_to_offsets(shapes.prod(axis=1))
    data = np.frombuffer(
        pa.decompress(content[shapes.nbytes :], int(offsets[-1]), "zstd"), np.uint8
    )
    planes = (
        buffer.reshape(shape)
        for buffer, shape in zip(np.split(data, offsets[1:-1]), shapes)
    )
    return _Packet(
        *(
            matrix.T.ravel().view(f"u{len(matrix)}").astype(np.int64)
            for matrix in planes
        )
    )
