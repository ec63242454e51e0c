"""Tests for source mixing: exact targets, sampling distributions and a round trip. All texts are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmine.llm import draws, queries
from reelmine.llm.mixing import MixConfig, mix_sources, split_quotas
from tests.helpers import physical_plan, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def allocate_capped_targets(source_sizes, weights, share=1, max_epochs=3):
    """Compute per-source word targets, redistributing the excess until no source exceeds its epoch cap."""
    capped, total = {}, Fraction(share) * sum(source_sizes.values())
    while True:
        uncapped = {
            name: Fraction(weights[name])
            for name in source_sizes
            if weights.get(name) and name not in capped
        }
        targets = {
            name: (total - sum(capped.values())) * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: max_epochs * source_sizes[name]
            for name in uncapped
            if targets[name] > max_epochs * source_sizes[name]
        }
        if not newly_capped:
            return dict.fromkeys(source_sizes, 0) | targets | capped
        capped |= newly_capped


def assert_meets_targets(usage, docs, weights, **mix_options):
    source_sizes, sampled_words = Counter(), Counter()
    for _, source, text in docs:
        source_sizes[source] += len(split_words(text))
    targets = allocate_capped_targets(source_sizes, weights, **mix_options)
    assert Counter((row[0], row[1], row[5]) for row in usage) == Counter(
        (i, len(split_words(t)), s) for i, s, t in docs
    )
    for _, doc_size, source_size, target, n_sampled, source in usage:
        assert (source_size, target) == (
            source_sizes[source],
            pytest.approx(float(targets[source])),
        )
        epochs = Fraction(targets[source], source_size or 1)
        assert (
            math.floor(epochs) * doc_size <= n_sampled <= math.ceil(epochs) * doc_size
        )
        sampled_words[source] += n_sampled
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def make_cyclic_weights(docs):
    sources = sorted(
        {source for _, source, _ in docs}, key=lambda name: (name is None, name)
    )
    return {name: i % 3 + 1 for i, name in enumerate(sources)}


def make_unique_word_docs(n_docs, sources, seed):
    rng = random.Random(seed)
    sizes = [int(rng.paretovariate(0.9)) % 300 for _ in range(n_docs)]
    return [
        (doc_id, rng.choice(sources), " ".join(f"{doc_id}.{k}" for k in range(size)))
        for doc_id, size in enumerate(sizes)
    ]


def test_edge_case_rows_meet_targets_with_jvm_only_plan(
    spark, frame, tmp_path, on_write
):
    docs = make_unique_word_docs(
        300, ["hot"] * 20 + ["B", "a", "é", "\uffff", "😀", "", None], seed=1
    )
    docs += (
        [(None, "odd", text) for text in EDGE_CASE_TEXTS]
        + [(7, "blank", None), (7, "long", "w " * 9_000)]
        + docs[:9]
    )
    conflicting_columns = dict.fromkeys(
        ["size", "row", "origin", "weight", "target", "taken", "_stretch"], F.lit("old")
    )
    frame(docs, DOCUMENTS_SCHEMA).withColumns(conflicting_columns).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    plans = on_write(physical_plan)
    usage_df = queries.source_mix(spark, str(tmp_path))
    assert_meets_targets(rows(usage_df), docs, make_cyclic_weights(docs))
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop",
        "".join([*plans, physical_plan(usage_df)]),
    )


def test_blocks_match_planned_usage_regardless_of_row_order(frame, setting):
    docs = make_unique_word_docs(
        400, ["web"] * 6 + ["books", "code", "unlisted", None], seed=2
    )
    weights = {"web": 1, None: 2}
    weights |= {"books": 9, "code": 0.5, "absent": 5}
    config = MixConfig(
        share=0.75, max_epochs=2, block_words=8, shard_blocks=40, n_readers=3
    )
    docs_df = frame(docs, DOCUMENTS_SCHEMA)
    weights_df = frame(
        [*weights.items(), ("unlisted", None), ("web", math.nan)], WEIGHTS_SCHEMA
    )
    mixture = mix_sources(docs_df, weights_df, config)
    usage = rows(mixture.usage())
    blocks = rows(mixture.blocks(docs_df))
    assert_meets_targets(usage, docs, weights, share=0.75, max_epochs=2)

    slots_by_shard = defaultdict(list)
    word_counts = Counter()
    for shard, slot, source, doc_ids, text in blocks:
        slots_by_shard[shard].append(slot)
        word_counts.update(text.split())
        assert len(text.split()) <= 8
        assert all(
            docs[doc_id][1] == source and piece in docs[doc_id][2]
            for doc_id, piece in zip(doc_ids, text.split("\n"))
        )
    assert Counter(int(word.split(".")[0]) for word in word_counts.elements()) == {
        row[0]: row[4] for row in usage if row[4]
    }
    assert max(word_counts.values()) == 2
    assert (
        list(slots_by_shard) == list(range(mixture.n_shards))
        and mixture.n_shards % 3 == 0
    )
    assert all(
        slots == list(range(len(slots)))
        and 0 <= len(slots_by_shard[0]) - len(slots) <= 1
        for slots in slots_by_shard.values()
    )
    assert (
        sum(block[2] != next_block[2] for block, next_block in zip(blocks, blocks[1:]))
        > len(blocks) / 2
    )

    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert (
        rows(
            mix_sources(
                frame(docs[::-1], DOCUMENTS_SCHEMA).repartition(5), weights_df, config
            ).blocks(docs_df)
        )
        == blocks
    )


@pytest.mark.parametrize("docs", [[], [(1, "a", None), (2, None, " ")]])
def test_corpus_without_words_returns_empty_mix(frame, docs):
    mixture = mix_sources(
        frame(docs, DOCUMENTS_SCHEMA),
        frame([("a", 1.0)], WEIGHTS_SCHEMA),
        MixConfig(n_readers=2),
    )
    assert rows(mixture.usage()) == [
        (doc_id, 0, 0, 0.0, 0, source) for doc_id, source, _ in docs
    ]


def test_split_quotas_preserves_source_totals_and_balances_shards(frame):
    quotas = [10**9, 0, *range(1, 300)]
    shard_quotas = rows(
        split_quotas(
            frame(enumerate(quotas), "colour long, quota long"),
            len(quotas),
            sum(quotas),
            7,
            1,
        )
    )
    shard_sizes, next_draw = Counter(), Counter()
    for shard, colour, first_draw, quota in shard_quotas:
        assert first_draw == next_draw[colour]
        shard_sizes[shard] += quota
        next_draw[colour] += quota
    assert [next_draw[colour] for colour in range(len(quotas))] == quotas
    assert (
        list(shard_sizes) == list(range(7))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


@pytest.mark.parametrize("bundle_colours", [64, 2])
def test_samples_follow_multivariate_hypergeometric_distribution(
    spark, monkeypatch, bundle_colours
):
    monkeypatch.setattr(draws, "BUNDLE_COLOURS", bundle_colours)
    ball_counts, n_urns = [5, 3, 2], 20_000
    colours = F.posexplode(F.lit(ball_counts).cast("array<bigint>")).alias(
        "colour", "n_balls"
    )
    urns_df = (
        spark.range(n_urns)
        .toDF("urn")
        .select("urn", F.lit(4).alias("n_draws"), colours)
    )
    samples_df = draws.sample_multivariate_hypergeometric(urns_df, n_colours=3, seed=0)
    counts = (
        samples_df.toArrow()
        .sort_by([("urn", "ascending"), ("colour", "ascending")])["n_drawn"]
        .to_numpy()
    )
    outcomes = Counter(map(tuple, counts.reshape(-1, 3).tolist()))
    assert len(outcomes) == 11
    for outcome, observed in outcomes.items():
        expected = (
            n_urns * math.prod(map(math.comb, ball_counts, outcome)) / math.comb(10, 4)
        )
        assert sum(outcome) == 4 and abs(observed - expected) <= 4 * math.sqrt(expected)


def test_hypergeometric_mean_and_std_for_large_population(spark):
    sample_col = draws.hypergeometric(
        F.lit(10**10), F.lit(40_000), F.lit(5 * 10**9), F.col("id")
    )
    sample = spark.range(1_000).select(sample_col).toArrow()[0].to_numpy()
    assert (sample.mean(), sample.std()) == (
        pytest.approx(20_000, abs=12),
        pytest.approx(100, abs=9),
    )


def test_permute_index_is_bijective_and_varies_by_key(spark):
    sizes_df = spark.range(2).select(
        F.col("id").alias("key"), F.explode(F.lit([1, 2, 7, 1_000])).alias("size")
    )
    indexed_df = sizes_df.withColumn(
        "index", F.explode(F.sequence(F.lit(0), F.col("size") - 1))
    )
    permutations = defaultdict(list)
    for key, size, _, value in rows(
        indexed_df.select(
            "*", draws.permute_index(F.col("index"), F.col("size"), F.col("key"))
        )
    ):
        permutations[key, size].append(value)
    assert all(
        sorted(permutation) == list(range(size))
        for (_, size), permutation in permutations.items()
    )
    assert (
        np.abs(
            np.corrcoef([range(1_000), permutations[0, 1_000], permutations[1, 1_000]])
            - np.eye(3)
        ).max()
        < 0.12
    )
