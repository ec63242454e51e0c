"""The ties of the nodes in one block of a symmetric graph to the communities around them.

A block lies in *pages*, each with all links into some of its nodes. A link names its source by a position among the
block's ``sources``, a list that is spread over the pages. *Packets* tell a block where those sources stand.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmine.kernels.counting import coalesce_batches
from reelmine.kernels.ragged import (
    pack_ints,
    run_offsets,
    run_slices,
    chunk_slices,
    unpack_ints,
)

LINKS_PER_PAGE = 100_000
_NODES_PER_BATCH = 50_000

LINK_SCHEMA = pa.schema({"src": pa.int64(), "dst": pa.int64(), "weight": pa.float64()})
# The ``readers`` of a node are block numbers of 32 bits each.
NODE_SCHEMA = pa.schema(
    {"node": pa.int64(), "degree": pa.float64(), "readers": pa.binary()}
)
MOVE_SCHEMA = pa.schema(
    dict(zip(NODE_SCHEMA.names, NODE_SCHEMA.types))
    | {
        "community": pa.int64(),
        "target": pa.int64(),
        "promise": pa.float64(),
        "modularity": pa.float64(),
    }
)
# The nodes of a page are the sources from position ``first`` on.
PAGE_SCHEMA = pa.schema(
    {"block": pa.int32(), "first": pa.int32()}
    | dict.fromkeys(
        ["sources", "nodes", "loops", "n_links", "positions", "weights"], pa.binary()
    )
)
PACKET_SCHEMA = pa.schema(
    {"block": pa.int32()}
    | dict.fromkeys(["members", "communities", "volumes"], pa.binary())
)

_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_SEED = 42


class _CommunityLinks(NamedTuple):
    """The ``nodes`` of a page with the weight of their ``loops``, and their ties to communities.

    A tie belongs to the node at its place in ``owners`` and weighs that node's links to other members. ``own`` is
    the place of each node's tie to its own community.
    """

    nodes: pa.RecordBatch
    loops: np.ndarray
    own: np.ndarray
    owners: np.ndarray
    communities: np.ndarray
    volumes: np.ndarray
    weights: np.ndarray


def hash_ids(ids: np.ndarray) -> np.ndarray:
    """XXH64 of each id, equal to the SQL function ``xxhash64``. No two ids share a hash."""
    mixed = ids.view(np.uint64) * _PRIMES[1]
    mixed = (_PRIMES[4] + _SEED + ids.itemsize) ^ (mixed << 31 | mixed >> 33) * _PRIMES[
        0
    ]
    mixed = (mixed << 27 | mixed >> 37) * _PRIMES[0] + _PRIMES[3]
    mixed = (mixed ^ mixed >> 33) * _PRIMES[1]
    mixed = (mixed ^ mixed >> 29) * _PRIMES[2]
    return (mixed ^ mixed >> 32).view(np.int64)


def all_readers(n_blocks: int) -> bytes:
    """The ``readers`` of a node that every block is told about."""
    return np.arange(n_blocks, dtype=np.int32).tobytes()


def paged(batches: Iterable[pa.RecordBatch], n_blocks: int) -> Iterator[pa.RecordBatch]:
    """The pages of a block, from all links whose target hashes to it. Weights are whole numbers."""
    links = pa.Table.from_batches(
        [batch.select(LINK_SCHEMA.names).cast(LINK_SCHEMA) for batch in batches],
        LINK_SCHEMA,
    )
    if not len(links):
        return
    nodes, owners = _dictionary_encode(links["dst"].chunks)
    # The block's own nodes come first among the sources, and each has a link to itself.
    sources, positions = _dictionary_encode([pa.array(nodes), *links["src"].chunks])
    cells = np.append(np.arange(len(nodes)), owners) << 32 | positions
    weights = np.append(
        np.zeros(len(nodes), np.int64), links["weight"].to_numpy().astype(np.int64)
    )
    del links, owners, positions
    cells, weights = _sum_by_cell(cells, weights)

    blocks = (hash_ids(sources) % n_blocks).astype(np.int32)
    offsets = run_offsets(cells >> 32)
    pages = chunk_slices(np.diff(offsets), LINKS_PER_PAGE)
    for page, some_sources in zip(pages, np.array_split(sources, len(pages))):
        own = slice(offsets[page.start], offsets[page.stop])
        (owners, positions), firsts = (
            np.divmod(cells[own], 1 << 32),
            offsets[page] - own.start,
        )
        degrees = np.add.reduceat(weights[own], firsts).astype(float)
        listed = pa.record_batch(
            [nodes[page], degrees, _encode_readers(owners, blocks[positions])],
            schema=NODE_SCHEMA,
        )
        row = {
            "block": blocks[0],
            "first": page.start,
            "sources": some_sources.tobytes(),
            "nodes": listed.serialize().to_pybytes(),
            "loops": pack_ints(weights[own][owners == positions]),
            "n_links": pack_ints(np.diff(firsts, append=len(owners))),
            "positions": pack_ints(positions),
            "weights": pack_ints(weights[own] * (owners != positions)),
        }
        yield pa.RecordBatch.from_pylist([row], PAGE_SCHEMA)


def listed_nodes(pages: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of some pages."""
    return (
        _deserialize_nodes(listed)
        for batch in pages
        for listed in batch["nodes"].to_pylist()
    )


def addressed(members: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packets that take the ``community`` of each ``node``, and that community's ``volume``, to its ``readers``."""
    for batch in coalesce_batches(filter(len, members), len, _NODES_PER_BATCH):
        nodes, communities, volumes = (
            batch[name].to_numpy() for name in ("node", "community", "volume")
        )
        blocks = _concat_buffers(batch["readers"], np.int32)
        rows = []
        order = np.argsort(blocks)
        senders = np.repeat(
            np.arange(len(batch)),
            pc.binary_length(batch["readers"]).to_numpy() // blocks.itemsize,
        )
        for run in run_slices(blocks[order]):
            own = senders[order[run]]
            columns = (
                nodes[own].tobytes(),
                communities[own].tobytes(),
                pack_ints(volumes[own].astype(np.int64)),
            )
            rows.append(
                dict(zip(PACKET_SCHEMA.names, (blocks[order[run.start]], *columns)))
            )
        yield pa.RecordBatch.from_pylist(rows, PACKET_SCHEMA)


def best_moves(pages: pa.Table, packets: pa.Table, total: int) -> pa.Table:
    """Each node's best ``target``. Among equally good ones its own community wins, and then the greatest hash."""
    found = []
    for ties in _iter_community_links(pages, packets):
        degrees = ties.nodes["degree"].to_numpy()
        own = ties.own
        firsts = run_offsets(ties.owners)[:-1]
        others = ties.volumes.astype(float)
        others[own] -= degrees
        pulls = ties.weights - degrees[ties.owners] * others / total
        strongest = np.maximum.reduceat(pulls, firsts)
        last_best = np.maximum.reduceat(
            np.arange(len(pulls)) * (pulls == strongest[ties.owners]), firsts
        )
        targets = ties.communities[np.where(pulls[own] == strongest, own, last_best)]
        promises = 2 * (strongest - pulls[own]) / total
        modularities = (
            ties.weights[own] + ties.loops - degrees * ties.volumes[own] / total
        ) / total
        columns = [
            *ties.nodes.columns,
            ties.communities[own],
            targets,
            promises,
            modularities,
        ]
        found.append(pa.record_batch(columns, schema=MOVE_SCHEMA))
    return pa.Table.from_batches(found, MOVE_SCHEMA)


def merged_links(pages: pa.Table, packets: pa.Table) -> pa.Table:
    """The links of a block with communities in the place of their ends, and parallel ones summed."""
    found = []
    for ties in _iter_community_links(pages, packets):
        weights = ties.weights.astype(float)
        weights[ties.own] += ties.loops
        columns = [ties.communities, ties.communities[ties.own][ties.owners], weights]
        found.append(pa.record_batch(columns, schema=LINK_SCHEMA).filter(weights > 0))
    links = pa.Table.from_batches(found, LINK_SCHEMA)
    if not len(links):
        return links
    (sources, rows), (targets, columns) = _dictionary_encode(
        links["src"].chunks
    ), _dictionary_encode(links["dst"].chunks)
    cells, weights = _sum_by_cell(
        columns.astype(np.int64) << 32 | rows, links["weight"].to_numpy()
    )
    columns, rows = np.divmod(cells, 1 << 32)
    return pa.table([sources[rows], targets[columns], weights], schema=LINK_SCHEMA)


def _iter_community_links(
    pages: pa.Table, packets: pa.Table
) -> Iterator[_CommunityLinks]:
    """The ties of each page, by node and then by the hash of the community."""
    if not len(pages):
        return
    sources = _concat_buffers(
        pages["sources"].take(pc.sort_indices(pages["first"])), np.int64
    )
    told = pc.index_in(
        sources, pa.array(_concat_buffers(packets["members"], np.int64))
    ).to_numpy()
    ids, codes = _dictionary_encode(
        [pa.array(_concat_buffers(packets["communities"], np.int64)[told])]
    )
    order = np.argsort(hash_ids(ids))
    volumes = np.empty(len(ids), np.int64)
    ids = ids[order]
    codes = np.argsort(order).astype(np.int32)[codes]
    volumes[codes] = np.concatenate(
        [unpack_ints(own) for own in packets["volumes"].to_pylist()]
    )[told]

    for number in range(len(pages)):
        (page,) = pages.slice(number, 1).to_pylist()
        nodes = _deserialize_nodes(page["nodes"])
        cells = (
            np.repeat(np.arange(len(nodes)) << 32, unpack_ints(page["n_links"]))
            | codes[unpack_ints(page["positions"])]
        )
        cells, weights = _sum_by_cell(cells, unpack_ints(page["weights"]))
        owners, met = cells >> 32, cells & 0xFFFFFFFF
        own = np.flatnonzero(met == codes[page["first"] + owners])
        yield _CommunityLinks(
            nodes,
            unpack_ints(page["loops"]),
            own,
            owners,
            ids[met],
            volumes[met],
            weights,
        )


def _encode_readers(owners: np.ndarray, blocks: np.ndarray) -> pa.Array:
    cells = np.sort(owners << 32 | blocks)
    owners, blocks = np.divmod(cells[run_offsets(cells)[:-1]], 1 << 32)
    blocks = blocks.astype(np.int32)
    offsets = run_offsets(owners).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets * blocks.itemsize), pa.py_buffer(blocks)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _sum_by_cell(
    cells: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(cells)
    firsts = run_offsets(cells[order])[:-1]
    return cells[order[firsts]], np.add.reduceat(weights[order], firsts)


def _dictionary_encode(chunks: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in the order in which they first occur, and the position of each value among them."""
    encoded = pa.concat_arrays(chunks).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _concat_buffers(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _deserialize_nodes(listed: bytes) -> pa.RecordBatch:
    return pa.ipc.read_record_batch(pa.py_buffer(listed), NODE_SCHEMA)
