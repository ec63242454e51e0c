"""An exact Jaccard self-join on word shingles, with near duplicates clustered into connected components.

Two shingle sets are *linked* if their Jaccard similarity meets the threshold.

1. Identical sets are deduplicated and weighted by their number of copies.
2. Prefix filtering: linked sets must share a shingle in their prefixes. Shingles are ordered by hashed corpus
   frequency, which keeps boilerplate out of the prefixes. All documents with a given prefix shingle are assigned to
   the candidate *group* of the smallest id among them, so near duplicates are compared in a few groups rather than
   once per shingle.
   Before any text is shuffled, signatures prune the small groups to the members that could be linked. This avoids
   shuffling a text that only shares passages with many others.
3. Each group is joined within a task using set-relation skipping. A large group is split into blocks, and each pair
   of blocks forms a *tile*. Tasks return link counts and a spanning forest, never the matching pairs.
4. Before a large group is split, each member is compared with one central set. Members of the resulting *core* are
   known to be linked to each other, so a huge group of near duplicates takes linear work.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmine.llm.bloom import materialize_with_bloom_filter
from reelmine.llm.frames import (
    ROW_KEY,
    annotate,
    bucket_counts,
    flat_map,
    flat_map_groups,
    with_row_key,
)
from reelmine.llm.kernels.batches import ROW_BYTES
from reelmine.llm.kernels.rarity import N_BUCKETS, RarestFirstOrder
from reelmine.llm.kernels.set_join import TILE_KEY, join_tiles
from reelmine.llm.kernels.shingles import SHINGLES_PER_EXTRA_TOKEN, Similarity
from reelmine.llm.kernels.signatures import regroup
from reelmine.operators.connectivity import find_connected_components
from reelmine.operators.skew import Salting, lookup_join
from reelmine.sources.scratch import Checkpoints, materialize, materialize_with_count

# Approximate limits on the text bytes and members per block. A task joins two blocks at a time.
BLOCK_BYTES = 2 << 20
BLOCK_MEMBERS = 256
# Groups of up to this many members are pruned by comparing signatures.
SCREENED_MEMBERS = 256

_DESCRIPTION = "n_shingles bigint, fingerprint binary, signature binary"
_LINKS = "fingerprint binary, node bigint, root bigint, n_links bigint"


def jaccard_join(
    docs: DataFrame, width: int = 5, percent: int = 75, count_links: bool = True
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_id, n_shingles, component_id, n_links)`` for every row.

    A text's shingle set holds its distinct runs of ``width`` words, with ASCII letters lowercased; a shorter text is
    one shingle. Shingles are compared by 64-bit hash. Two rows are linked if their intersection is at least
    ``percent`` percent of their union. ``component_id`` is the smallest id in the row's connected component, and
    ``n_links`` is the number of other rows it is linked to. ``count_links=False`` omits ``n_links`` and speeds up
    large groups.

    A null text or one without words has an empty set and no links. A row with a null id has no links and a null
    component. Rows with the same id are counted separately but belong to one component. Other columns are ignored
    regardless of their names. Empty input returns an empty DataFrame.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be at least 1 and percent from 1 to 100")
    similarity = Similarity(width, percent)
    texts = with_row_key(docs.select(F.col("doc_id").cast("bigint"), "text"))
    features = materialize(
        annotate(texts, similarity.describe, _DESCRIPTION).drop("text")
    )
    rows = features.drop("signature")
    can_link = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    by_fingerprint = features.filter(can_link).groupBy(
        "fingerprint", "n_shingles", "signature"
    )
    sets = by_fingerprint.agg(
        F.min(F.struct(*ROW_KEY)).alias("first"), F.count("*").alias("n_copies")
    )
    sets = materialize(
        sets.select("first.*", "fingerprint", "n_shingles", "n_copies", "signature")
    )

    links = materialize(
        _links(_members(texts, sets, similarity), similarity, count_links)
    )
    link_counts = links.groupBy("fingerprint").agg(F.sum("n_links").alias("n_links"))
    linked_sets = sets.join(link_counts, "fingerprint", "left").select(
        "fingerprint",
        F.col("doc_id").alias("node"),
        (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
    )
    linked_sets = materialize(linked_sets.filter(F.col("n_links") > 0))
    rows_with_counts = materialize(
        lookup_join(rows.filter(can_link), linked_sets, "fingerprint", "left")
    )

    edges = (
        links.select("node", "root")
        .union(rows_with_counts.select("doc_id", "node"))
        .toDF("src", "dst")
    )
    components = find_connected_components(
        materialize(edges.filter(F.col("src") != F.col("dst")).distinct())
    )
    all_rows = rows_with_counts.unionByName(
        rows.filter(~can_link), allowMissingColumns=True
    )
    return all_rows.join(
        components.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        *([F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`jaccard_join` component, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id have no links and are
    always kept.
    """
    components = jaccard_join(docs, width, percent, count_links=False).filter(
        F.col("doc_id").isNotNull()
    )
    is_first = F.bool_and(F.col("doc_id") == F.col("component_id"))
    id_stats = components.groupBy("doc_id").agg(
        is_first.alias("is_first"), F.count("*").alias("n_rows")
    )
    duplicate_ids, id_filter = materialize_with_bloom_filter(
        id_stats.filter(~F.col("is_first") | (F.col("n_rows") > 1)), "doc_id"
    )

    candidates, unaffected = id_filter.split(docs)
    tied_rows = candidates.join(duplicate_ids.filter("is_first"), "doc_id", "left_semi")
    deduped = (
        tied_rows.groupBy("doc_id")
        .agg(F.min_by(F.struct("*"), F.struct("text")).alias("row"))
        .select("row.*")
    )
    return unaffected.unionByName(
        candidates.join(duplicate_ids, "doc_id", "left_anti")
    ).unionByName(deduped)


def _members(texts: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``(node, fingerprint, n_copies, groups, text)`` for sets that share a candidate group with another."""
    prefix_fn = partial(
        similarity.prefixes,
        order=RarestFirstOrder(bucket_counts(texts, similarity.buckets, N_BUCKETS)),
    )
    checkpoints = Checkpoints(texts.sparkSession)
    postings = checkpoints.save(
        flat_map(
            texts.dropna().drop("_text_hash"),
            prefix_fn,
            "shingle bigint, doc_id bigint",
        )
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("doc_id").alias("group"), F.count("*").alias("n_holders")
    )
    shared_shingles, shingle_filter = materialize_with_bloom_filter(
        shingle_stats.filter(F.col("n_holders") > 1), "shingle"
    )
    candidate_postings, _ = shingle_filter.split(postings)
    # A shingle shared by many near duplicates is a hot join key. Salt it using the counts computed above.
    salting = Salting.for_counts(shared_shingles.select("shingle", "n_holders"))
    group_postings = lookup_join(
        candidate_postings, shared_shingles.drop("n_holders"), "shingle", probe=salting
    )
    ties = (
        group_postings.groupBy("doc_id", "group")
        .count()
        .join(sets.drop("signature"), "doc_id")
    )

    # A set's extra prefix tokens let it drop its lowest-overlap groups, which mostly come from coincidental phrases.
    overlap_window = Window.partitionBy("doc_id", "fingerprint").orderBy(
        "count", F.desc("group")
    )
    is_kept = F.sum("count").over(overlap_window) > F.floor(
        F.col("n_shingles") / SHINGLES_PER_EXTRA_TOKEN
    )
    ties = checkpoints.save(ties.withColumn("is_kept", is_kept).filter("is_kept"))
    groups = F.sort_array(F.collect_set("group")).alias("groups")
    members = (
        _refine_candidate_groups(ties.select("fingerprint", "group"), sets, similarity)
        .groupBy("fingerprint")
        .agg(groups)
    )
    members, member_filter = materialize_with_bloom_filter(
        members.join(sets.drop("signature"), "fingerprint"), "doc_id"
    )

    candidate_texts, _ = member_filter.split(texts)
    with_text = candidate_texts.dropDuplicates(ROW_KEY).join(
        members.hint("shuffle_hash"), ROW_KEY
    )
    return checkpoints.save(
        with_text.select(
            F.col("doc_id").alias("node"), "fingerprint", "n_copies", "groups", "text"
        )
    )


def _refine_candidate_groups(
    ties: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return refined ``(fingerprint, group)`` assignments. Linked sets that shared a group still share one."""
    group_sizes = materialize(ties.groupBy("group").count().filter(F.col("count") > 1))
    with_size = lookup_join(ties, group_sizes, "group")
    is_small = F.col("count") <= SCREENED_MEMBERS
    signatures = sets.select(
        "fingerprint", "doc_id", "n_shingles", F.col("signature").alias("text")
    )
    small_groups = with_size.filter(is_small).join(signatures, "fingerprint")
    kernel = partial(regroup, percent=similarity.percent)
    subgroups = flat_map_groups(
        small_groups, ["group"], kernel, "fingerprint binary, group bigint"
    )
    return subgroups.unionByName(with_size.filter(~is_small).drop("count"))


def _n_blocks(condition: Column) -> Column:
    """Return an aggregate for the number of blocks needed by the group members that satisfy ``condition``."""
    n_bytes = F.sum(F.when(condition, F.octet_length("text") + ROW_BYTES).otherwise(0))
    return F.ceil(
        F.greatest(n_bytes / BLOCK_BYTES, F.count_if(condition) / BLOCK_MEMBERS)
    )


def _links(members: DataFrame, similarity: Similarity, count_links: bool) -> DataFrame:
    """Return ``(fingerprint, node, root, n_links)``, counting each link of a set in exactly one of its rows."""
    members = _with_cores(
        members, similarity, "is_close" if count_links else "is_linked"
    )
    core_members = members.filter(F.col("core").isNotNull()).select(
        "fingerprint", "node", "n_copies", "core"
    )
    cores = materialize(
        core_members.groupBy("core").agg(
            F.min("node").alias("root"), F.sum("n_copies").alias("n_rows")
        )
    )
    core_links = lookup_join(core_members, cores, "core").withColumn(
        "n_links", F.col("n_rows") - F.col("n_copies")
    )
    tile_links = flat_map_groups(
        _tiles(members), TILE_KEY, partial(join_tiles, similarity=similarity), _LINKS
    )
    return tile_links.union(core_links.select(tile_links.columns))


def _with_cores(
    members: DataFrame, similarity: Similarity, match_col: str
) -> DataFrame:
    """Add ``core``: the first multi-block group whose centre the member matches according to ``match_col``, or null.

    A group's centre is the set with the most copies, with ties broken by the smallest node id.
    """
    exploded = members.withColumn("group", F.explode("groups"))
    centre = F.min_by(
        "fingerprint", F.struct(-F.col("n_copies"), "node", "fingerprint")
    )
    groups = exploded.groupBy("group").agg(
        centre.alias("fingerprint"), _n_blocks(F.lit(True)).alias("n_blocks")
    )
    large_groups, n_large_groups = materialize_with_count(
        groups.filter(F.col("n_blocks") > 1)
    )
    if not n_large_groups:
        return members.withColumn("core", F.lit(None).cast("bigint"))
    centres = materialize(
        large_groups.join(members, "fingerprint").select(
            "group", F.col("text").alias("centre")
        )
    )
    pairs = lookup_join(
        lookup_join(exploded, large_groups.select("group"), "group", "left_semi"),
        centres,
        "group",
    )
    compared = annotate(
        pairs,
        similarity.compare,
        "is_linked boolean, is_close boolean",
        ("text", "centre"),
    )
    cores = materialize(
        compared.filter(match_col)
        .groupBy("fingerprint")
        .agg(F.min("group").alias("core"))
    )
    return materialize(members.join(cores, "fingerprint", "left"))


def _tiles(members: DataFrame) -> DataFrame:
    """Replicate each member once per tile that includes its block.

    Members of a group's most common core go in its last blocks, which need not be compared with each other. Each
    member is tagged with its earlier groups and its core, so that a pair is counted only in its first common group,
    unless a core already covers it.
    """
    exploded = members.select("*", F.posexplode("groups").alias("n_earlier", "group"))
    core_sizes = (
        exploded.filter(F.col("core").isNotNull()).groupBy("group", "core").count()
    )
    main_cores = core_sizes.groupBy("group").agg(
        F.max_by("core", F.struct("count", "core")).alias("main_core")
    )
    exploded = lookup_join(exploded, materialize(main_cores), "group", "left")
    is_inner = F.coalesce(F.col("core") == F.col("main_core"), F.lit(False))
    layouts = exploded.groupBy("group").agg(
        _n_blocks(~is_inner).alias("n_outer"), _n_blocks(is_inner).alias("n_inner")
    )
    n_outer = F.col("n_outer")
    n_inner = F.col("n_inner")
    block = F.col("block")
    split_layouts = materialize(layouts.filter((n_outer > 1) | (n_inner > 0)))
    exploded = lookup_join(exploded, split_layouts, "group", "left").fillna(
        {"n_outer": 1, "n_inner": 0}
    )

    set_hash = F.xxhash64("fingerprint")
    block_id = F.when(is_inner, n_outer + F.pmod(set_hash, n_inner)).otherwise(
        F.pmod(set_hash, n_outer)
    )
    n_partners = F.when(is_inner, n_outer).otherwise(n_outer + n_inner)
    replicated = exploded.filter(n_outer > 0).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    earlier_group_tags = F.transform(
        F.slice("groups", 1, F.col("n_earlier")), lambda group: F.xxhash64(group)
    )
    core_tag = F.when(F.col("core").isNotNull(), F.xxhash64(F.lit("core"), "core"))
    return replicated.withColumn("block", block_id).select(
        "group",
        F.least(block, "partner").alias("row_block"),
        F.greatest(block, "partner").alias("column_block"),
        block,
        F.array_compact(F.array_append(earlier_group_tags, core_tag)).alias("tags"),
        "node",
        "fingerprint",
        "n_copies",
        "text",
    )
