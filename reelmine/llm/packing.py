"""Pack tokenized documents into training sequences using best-fit decreasing bin packing."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmine.llm.frames import flat_map
from reelmine.llm.kernels.best_fit import place_pieces
from reelmine.llm.kernels.bpe import cut_into_pieces
from reelmine.llm.token_counts import ENCODING_SLICE_BYTES, load_encoder
from reelmine.session import get_shuffle_partitions

# A random shard of this many documents matches the corpus length distribution, so it packs about as efficiently.
SHARD_DOCUMENTS = 16_384

_ID_BYTES = 4


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    keep_ids: bool = True,
) -> DataFrame:
    """Pack documents, returning ``(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids)`` per piece.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than ``capacity`` are split,
    into full windows and a remainder. Pieces are hash-partitioned into shards, and each shard assigns them, longest
    first, to the best-fitting open sequence. ``ids`` holds little-endian unsigned 32-bit values; if ``keep_ids`` is
    false, only their checksum is shuffled and returned. Sequence ids are unique but not consecutive.

    Null and empty texts encode to just ``end_id``. Duplicate rows and rows with a null id are each packed, and other
    columns are ignored. Length ties are broken by ``doc_id``, so the result does not depend on partitioning.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    n_shards = docs.count() // SHARD_DOCUMENTS + 1
    pieces = flat_map(
        docs.select("doc_id", F.make_valid_utf8("text").alias("text")),
        partial(
            cut_into_pieces,
            encoder=load_encoder(tokenizer_path),
            capacity=capacity,
            end_id=end_id,
        ),
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
        ENCODING_SLICE_BYTES,
    ).withColumn("ids_crc32", F.crc32("ids"))

    key_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    payload_cols = ["ids"] if keep_ids else []
    sharded = pieces.select(
        *key_cols,
        *payload_cols,
        F.pmod(F.xxhash64(*key_cols), F.lit(n_shards)).alias("shard"),
    )
    partitioned = sharded.repartitionById(
        min(n_shards, get_shuffle_partitions(docs.sparkSession)),
        F.col("shard").cast("int"),
    )
    ordered = partitioned.sortWithinPartitions("shard", F.desc("length"), *key_cols)
    schema = (
        StructType([*sharded.schema]).add("sequence_id", "long").add("offset", "long")
    )
    packed = ordered.mapInArrow(
        partial(place_pieces, capacity=capacity, n_shards=n_shards), schema
    )
    return packed.select(*key_cols, "sequence_id", "offset", *payload_cols)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble packed pieces into ``(sequence_id, n_tokens, boundaries, ids)``; ``boundaries`` holds piece offsets.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    n_tokens = F.col("n_tokens")
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    padded_bytes = _ID_BYTES * F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(
        capacity
    ).cast("int")
    padded = F.call_function(
        "rpad", ids, padded_bytes, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return grouped.select(
        "sequence_id",
        n_tokens,
        F.col("pieces.offset").alias("boundaries"),
        padded.alias("ids"),
    )
