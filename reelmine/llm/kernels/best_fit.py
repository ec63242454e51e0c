"""Best-fit bin packing with a segment tree (Ding et al., "Fewer Truncations Improve Language Modeling", 2024)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


class OpenWindows:
    """Context windows indexed by free space. Each segment tree node stores the maximum free space in its subtree."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._n_leaves = 1 << (capacity - 1).bit_length()
        self._largest = [0] * (2 * self._n_leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]
        self._n_opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk in the best-fitting window, or a new one if none fits. Return the window id and offset."""
        if self._largest[1] >= length:
            free_space = self._tightest(length)
            window_id = self._with_room[free_space].pop()
            self._refresh(free_space)
        else:
            free_space = self._capacity
            window_id = self._n_opened
            self._n_opened += 1
        if free_space > length:
            self._with_room[free_space - length].append(window_id)
            self._refresh(free_space - length)
        return window_id, self._capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._n_leaves

    def _refresh(self, free_space: int) -> None:
        node = self._n_leaves + free_space
        subtree_max = free_space if self._with_room[free_space] else 0
        while node and self._largest[node] != subtree_max:
            self._largest[node] = subtree_max
            node, subtree_max = node // 2, max(subtree_max, self._largest[node ^ 1])


def place_pieces(
    batches: Iterable[pa.RecordBatch], capacity: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Add ``sequence_id`` and ``offset`` to chunks sorted by ``shard`` and then by descending ``length``."""
    current_shard, windows = None, None
    for batch in batches:
        placements = np.empty((len(batch), 2), np.int64)
        for row, (shard, length) in enumerate(
            zip(batch["shard"].to_pylist(), batch["length"].to_pylist())
        ):
            if shard != current_shard:
                current_shard = shard
                windows = OpenWindows(capacity)
            placements[row] = windows.place(length)
        with_ids = batch.append_column(
            "sequence_id",
            pa.array(placements[:, 0] * n_shards + batch["shard"].to_numpy()),
        )
        yield with_ids.append_column("offset", pa.array(placements[:, 1]))
