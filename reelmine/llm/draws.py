"""Random sampling without replacement, using only built-in Spark functions.

All randomness comes from hashing a ``key``, so results are deterministic across reruns, task retries and partitionings.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An urn's colours are sampled in bundles of this size, which bounds the length of the collected arrays.
BUNDLE_COLOURS = 64

_SHUFFLE_ROUNDS = 32


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact for all 64-bit values."""
    return F.call_function("div", dividend, F.lit(divisor))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a random permutation of ``0 .. size - 1`` without materializing the permutation.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012): each round pairs up all values, and one random
    bit per pair decides whether they are swapped.
    """

    def swap_or_not(value: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - value, size)
        return F.when(
            F.xxhash64(key, round_number, F.greatest(value, partner)) < 0, partner
        ).otherwise(value)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("bigint"), swap_or_not
    )


def hypergeometric(
    n_balls: Column, n_marked: Column, n_draws: Column, key: Column
) -> Column:
    """Sample the number of marked balls in ``n_draws`` draws without replacement from a non-empty urn.

    Uses the Gumbel-max trick: pick the outcome that maximizes log-probability plus Gumbel noise. Outcomes more than
    nine standard deviations plus 27 from the mean are skipped, since their total probability is below 1e-17 by
    Bernstein's inequality.
    """
    mean = n_draws * (n_marked / n_balls)
    tail_cutoff = 9 * F.sqrt(mean * (1 - n_marked / n_balls)) + 27
    min_k = F.greatest(
        F.floor(mean - tail_cutoff), n_draws + n_marked - n_balls, F.lit(0)
    )
    max_k = F.least(F.ceil(mean + tail_cutoff), n_draws, n_marked)

    def make_state(log_odds: Column, score: Column, outcome: Column) -> Column:
        return F.struct(
            log_odds.alias("log_odds"), score.alias("score"), outcome.alias("outcome")
        )

    def update_argmax(acc: Column, k: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, k), 12) + 0.5) / 2.0**52
        score = acc.log_odds - F.log(-F.log(uniform))
        pmf_ratio = (
            (n_marked - k)
            / (k + 1)
            * (n_draws - k)
            / (n_balls - n_marked - n_draws + k + 1)
        )
        outcome = F.when(score > acc.score, k).otherwise(acc.outcome)
        return make_state(
            acc.log_odds + F.log(pmf_ratio), F.greatest(score, acc.score), outcome
        )

    return F.aggregate(
        F.sequence(min_k, max_k),
        make_state(F.lit(0.0), F.lit(-math.inf), min_k),
        update_argmax,
    ).outcome


def sample_multivariate_hypergeometric(
    urns: DataFrame, n_colours: int, seed: int
) -> DataFrame:
    """Draw one multivariate hypergeometric sample per urn and add it as ``n_drawn``.

    Input rows are ``(urn, n_draws, colour, n_balls, ...)``. Colour ids must be below ``n_colours``, and each row must
    have at least one ball. Draws are first allocated recursively across bundles of colours, then sequentially across
    the colours within each bundle.
    """
    member = F.struct("colour", *(name for name in urns.columns if name != "colour"))
    bundles = urns.groupBy(
        "urn",
        "n_draws",
        integer_divide(F.col("colour"), BUNDLE_COLOURS).alias("bundle"),
    ).agg(
        F.sum("n_balls").alias("n_balls"),
        F.sort_array(F.collect_list(member)).alias("members"),
    )
    if n_colours > BUNDLE_COLOURS:
        totals = bundles.select(
            "urn", "n_draws", F.col("bundle").alias("colour"), "n_balls"
        )
        sampled = sample_multivariate_hypergeometric(
            totals, math.ceil(n_colours / BUNDLE_COLOURS), seed
        )
        draws_per_bundle = sampled.select("urn", "colour", "n_drawn").toDF(
            "urn", "bundle", "n_draws"
        )
        bundles = bundles.drop("n_draws").join(draws_per_bundle, ["urn", "bundle"])

    def make_state(n_balls: Column, n_draws: Column, drawn: Column) -> Column:
        return F.struct(
            n_balls.alias("n_balls"), n_draws.alias("n_draws"), drawn.alias("drawn")
        )

    def sample_colour(acc: Column, entry: Column) -> Column:
        remaining_draws = acc.n_draws - F.zeroifnull(
            F.try_element_at(acc.drawn, F.lit(-1))
        )
        key = F.xxhash64(F.lit(seed), F.lit(n_colours), "urn", entry.colour)
        n_drawn = hypergeometric(acc.n_balls, entry.n_balls, remaining_draws, key)
        return make_state(
            acc.n_balls - entry.n_balls,
            remaining_draws,
            F.array_append(acc.drawn, n_drawn),
        )

    initial_state = make_state(
        F.col("n_balls"),
        F.col("n_draws").cast("bigint"),
        F.array().cast("array<bigint>"),
    )
    outcomes = F.arrays_zip(
        "members", F.aggregate("members", initial_state, sample_colour).drawn
    )
    return bundles.select(F.inline(outcomes).alias("member", "n_drawn")).select(
        "member.*", "n_drawn"
    )
