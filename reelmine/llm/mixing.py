"""Mix corpus sources by target weight into equal-sized shards of shuffled blocks.

1. Each source is assigned a *target* word count, which determines an exact block quota.
2. Quotas are split down a binary tree over the shards: each node assigns a multivariate hypergeometric sample to its
   left child and the remainder to its right. Shard composition matches a global block shuffle, but only counts move.
3. Each source's documents are concatenated in random order and split into blocks. The tree assigns each shard a
   disjoint range of a permutation of those blocks, so no block is resampled until its source is exhausted.
4. Blocks are shuffled within each shard.

Only built-in Spark functions are used. Texts are read once to count words and are shuffled only if blocks are
assembled. Neither a source nor the list of sources is ever collected on a single node.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmine.llm.draws import (
    sample_multivariate_hypergeometric,
    permute_index,
    integer_divide,
)
from reelmine.operators.ranking import with_running_totals
from reelmine.session import get_shuffle_partitions
from reelmine.sources.scratch import Checkpoints, materialize, materialize_with_metrics

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Size and layout settings for a mix.

    The mix contains ``share`` times the corpus word count and reads each source at most ``max_epochs`` times. A block
    has up to ``block_words`` words and a shard up to ``shard_blocks`` blocks. The shard count is a multiple of
    ``n_readers``, so shards divide evenly among parallel trainers.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 512
    shard_blocks: int = 8_192
    n_readers: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks, self.n_readers)
            < 1
        ):
            raise ValueError(
                f"the share must not be negative, and all sizes must be at least 1: {self}"
            )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix. In every table, ``origin`` wraps ``source`` in a struct as a null-safe join key.

    ``documents`` has a ``row`` id and a ``size`` per input row, and ``sources`` has a ``source_size`` and a ``target``
    per source. Each row of ``pieces`` maps ``length`` words of a document, beginning at word ``start``, to ``offset``
    in the block identified by ``shard`` and ``slot``.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame
    n_shards: int

    def usage(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, source)`` per input row; ``taken`` includes repeats."""
        sampled_words = self.pieces.groupBy("row").agg(F.sum("length").alias("taken"))
        # Salt the join key to spread out skewed sources, replicating source stats to each salt their documents use.
        salt = F.pmod(
            F.xxhash64("row"),
            F.lit(get_shuffle_partitions(self.documents.sparkSession)),
        )
        salted = self.documents.withColumn("salt", salt)
        source_stats = (
            salted.select("origin", "salt").distinct().join(self.sources, "origin")
        )
        joined = (
            salted.join(source_stats, ["origin", "salt"])
            .join(sampled_words, "row", "left")
            .fillna(0, ["taken"])
        )
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Assemble ``(shard, slot, source, doc_ids, text)`` for each block from the documents used to plan the mix.

        Words are joined with spaces, and pieces of different documents with newlines.
        """
        piece_struct = F.struct(
            "shard", "slot", "origin", "offset", "doc_id", "start", "length"
        )
        doc_pieces = self.pieces.groupBy("row", "content").agg(
            F.collect_list(piece_struct).alias("pieces")
        )
        texts = docs.select(_content_key(), "text").dropDuplicates(["content"])
        # Use a generator (explode) so each text is split once rather than once per piece.
        tokenized = doc_pieces.join(texts, "content").select(
            "pieces", F.explode(F.array(_extract_words())).alias("words")
        )

        def with_text(piece: Column) -> Column:
            words = F.slice(
                "words", piece.start.cast("int") + 1, piece.length.cast("int")
            )
            return piece.withField("text", F.array_join(words, " "))

        sorted_pieces = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "text"))
        )
        return (
            tokenized.select(F.inline(F.transform("pieces", with_text)))
            .groupBy("shard", "slot", F.col("origin.source").alias("source"))
            .agg(
                sorted_pieces.doc_id.alias("doc_ids"),
                F.array_join(sorted_pieces.text, "\n").alias("text"),
            )
        )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``(doc_id, source, text)`` documents using the ``(source, weight)`` table ``weights``.

    Words are allocated to sources by weight. Each target is capped at ``max_epochs`` times the source size, and the
    excess is redistributed to the other sources. Each source contributes its target, rounded to a whole word, so
    documents may be truncated. The plan depends only on the rows and the config, not on row order or partitioning.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and multiple weights for
    a source are summed. Null or wordless texts have size 0 and are never sampled. Duplicate rows and rows with a null
    id are separate documents. Other columns are ignored, regardless of name. Empty input produces an empty mix.
    """
    size = F.zeroifnull(F.array_size(_extract_words())).cast("bigint").alias("size")
    doc_sizes = docs.select(
        _source_key(),
        "doc_id",
        _content_key(),
        size,
        F.monotonically_increasing_id().alias("row"),
    )
    documents = materialize(doc_sizes)
    sizes = documents.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources, totals = materialize_with_metrics(
        _with_quotas(_with_targets(sizes, weights, config), config),
        n_sources=F.count("*"),
        n_blocks=F.sum("quota"),
    )
    n_blocks = totals["n_blocks"] or 0
    n_shards = config.n_readers * max(
        1, math.ceil(n_blocks / (config.shard_blocks * config.n_readers))
    )
    quotas = split_quotas(
        sources.select("colour", "quota"),
        totals["n_sources"],
        n_blocks,
        n_shards,
        config.seed,
    )
    # Materialize the blocks, or Spark would estimate their size from the small quotas table and broadcast them.
    blocks = materialize(_sample_blocks(quotas, sources, config))
    return MixPlan(
        documents,
        sources,
        _join_blocks_to_documents(documents, blocks, config),
        n_shards,
    )


def split_quotas(
    quotas: DataFrame, n_sources: int, n_blocks: int, n_shards: int, seed: int
) -> DataFrame:
    """Split ``(colour, quota)`` rows, which sum to ``n_blocks``, across shards whose sizes differ by at most one.

    Returns ``(shard, colour, first_draw, quota)``. Each source's draws are numbered consecutively across shards.
    """

    def capacity_before(shard: Column) -> Column:
        return shard * (n_blocks // n_shards) + F.least(
            shard, F.lit(n_blocks % n_shards)
        )

    def make_node(first: Column, end: Column) -> Column:
        return F.struct(
            first.cast("bigint").alias("first"), end.cast("bigint").alias("end")
        )

    first = F.col("urn.first")
    end = F.col("urn.end")
    first_draw = F.col("first_draw")
    n_left = F.col("n_drawn")
    middle = F.shiftright(first + end, 1)
    left = make_node(first, middle), first_draw, n_left
    right = make_node(middle, end), first_draw + n_left, F.col("n_balls") - n_left
    columns = "colour", "urn", "first_draw", "n_balls"

    checkpoints = Checkpoints(quotas.sparkSession)
    nodes = quotas.select(
        "colour", make_node(F.lit(0), F.lit(n_shards)), F.lit(0).cast("bigint"), "quota"
    ).toDF(*columns)
    for _ in range((n_shards - 1).bit_length()):
        urns = nodes.filter(F.col("n_balls") > 0).withColumn(
            "n_draws", capacity_before(middle) - capacity_before(first)
        )
        children = sample_multivariate_hypergeometric(urns, n_sources, seed).select(
            "colour", F.stack(F.lit(2), *left, *right)
        )
        nodes = checkpoints.save(children.toDF(*columns))
    leaves = nodes.select(
        first.alias("shard"), "colour", first_draw, F.col("n_balls").alias("quota")
    )
    return leaves.filter(F.col("quota") > 0)


def _extract_words() -> Column:
    return F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)


def _source_key() -> Column:
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _content_key() -> Column:
    """Build a composite key from the id and text hash, since rows that share an id may have different texts."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("content")


def _with_targets(sizes: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` word count and numeric index (``colour``).

    Uses water-filling: repeatedly redistributing the excess converges to one words-per-weight level for all uncapped
    sources. Sources reach their limits in order of limit / weight, and the level is the maximum ratio of remaining
    words to remaining weight over all cutoffs in that order.
    """
    weight = F.col("weight")
    limit = config.max_epochs * F.col("source_size")
    valid_weights = (
        weights.filter((weight > 0) & (weight < math.inf))
        .groupBy(_source_key())
        .agg(F.sum(weight).alias("weight"))
    )
    weighted, totals = materialize_with_metrics(
        sizes.join(valid_weights, "origin", "left").withColumn(
            "weight", weight.cast("double")
        ),
        size=F.sum("source_size"),
        weight=F.sum(weight),
    )
    sort_keys = [F.asc_nulls_last(limit / weight), "origin"]
    ordered = with_running_totals(
        weighted,
        [],
        sort_keys,
        colour=F.lit(1),
        limits_before=limit,
        weight_before=weight,
    )
    remaining_words = config.share * (totals["size"] or 0) - F.col("limits_before")
    remaining_weight = F.greatest(
        (totals["weight"] or 0.0) - F.col("weight_before"), weight
    )
    level = (
        ordered.filter(weight.isNotNull())
        .agg(F.max(remaining_words / remaining_weight))
        .first()[0]
        or 0.0
    )
    target = F.least(level * F.zeroifnull(weight), limit.cast("double"))
    return ordered.select("origin", "colour", "source_size", target.alias("target"))


def _with_quotas(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add the words to sample (``n_words``), blocks per epoch (``epoch_blocks``) and block ``quota``."""

    def count_blocks(n_words: Column) -> Column:
        return integer_divide(n_words + config.block_words - 1, config.block_words)

    n_words = F.round("target").cast("bigint")
    size = F.greatest("source_size", F.lit(1))
    quota = integer_divide(n_words, size) * count_blocks(size) + count_blocks(
        n_words % size
    )
    return sources.withColumns(
        {"n_words": n_words, "epoch_blocks": count_blocks(size), "quota": quota}
    )


def _sample_blocks(
    quotas: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Sample blocks as ``(shard, slot, origin, epoch, block, n_allowed)``, where ``n_allowed`` caps the words used.

    Each epoch reshuffles the full blocks and puts the partial block last, so the final draw can meet the target.
    """
    n_partitions = get_shuffle_partitions(quotas.sparkSession)
    by_shard = quotas.join(sources.drop("quota"), "colour").repartition(
        n_partitions, "shard"
    )
    draws = by_shard.withColumn(
        "draw",
        F.explode(F.sequence("first_draw", F.col("first_draw") + F.col("quota") - 1)),
    )

    draw = F.col("draw")
    size = F.col("source_size")
    seed = F.lit(config.seed)
    epoch = integer_divide(draw, F.col("epoch_blocks"))
    index = draw % F.col("epoch_blocks")
    n_full = integer_divide(size, config.block_words)
    block = F.when(
        index < n_full, permute_index(index, n_full, F.xxhash64(seed, "colour", epoch))
    ).otherwise(index)
    remaining_words = F.col("n_words") - epoch * size - index * config.block_words
    shuffle_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(seed, "shard", "colour", draw), "colour", draw
    )
    return draws.select(
        "shard",
        (F.row_number().over(shuffle_window) - 1).alias("slot"),
        "origin",
        epoch.alias("epoch"),
        block.alias("block"),
        F.least(remaining_words, F.lit(config.block_words)).alias("n_allowed"),
    )


def _join_blocks_to_documents(
    documents: DataFrame, blocks: DataFrame, config: MixConfig
) -> DataFrame:
    """Return the spans where sampled blocks overlap each source's concatenated documents."""
    size = F.col("size")
    doc_start = F.col("first_word")
    block_words = config.block_words
    sort_keys = [F.xxhash64(F.lit(config.seed), "content"), "content", "row"]
    doc_offsets = with_running_totals(
        documents.filter(size > 0), ["origin"], sort_keys, first_word=size
    )
    block_ids = F.sequence(
        integer_divide(doc_start, block_words),
        integer_divide(doc_start + size - 1, block_words),
    )
    joined = doc_offsets.withColumn("block", F.explode(block_ids)).join(
        blocks, ["origin", "block"]
    )

    block_start = F.col("block") * block_words
    start = F.greatest(doc_start, block_start)
    end = F.least(doc_start + size, block_start + F.col("n_allowed"))
    spans = {
        "offset": start - block_start,
        "start": start - doc_start,
        "length": end - start,
    }
    overlaps = joined.filter(start < end).withColumns(spans)
    return overlaps.select(
        "shard", "slot", "origin", "epoch", "row", "doc_id", "content", *spans
    )
