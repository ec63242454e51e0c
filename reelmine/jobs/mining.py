"""Jobs that mine frequent itemsets, association rules and sequences and write them as text files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.text import join_with_commas
from reelmine.jobs.inputs import validate_baskets
from reelmine.jobs.reports import build_baskets
from reelmine.jobs.result import JobResult
from reelmine.operators.itemsets import (
    MinSupport,
    as_itemsets,
    mine_itemset_levels,
    union_levels,
)
from reelmine.operators.rules import mine_pairs, generate_pair_rules
from reelmine.operators.sequences import mine_sequence_levels
from reelmine.session import run_concurrently, in_background
from reelmine.sources.files import Location
from reelmine.sources.runs import list_completed_steps, open_run
from reelmine.sources.textfiles import (
    read_itemsets,
    read_output_lines,
    write_itemsets,
    write_lines,
    write_rules,
)


def save_itemsets_by_size(
    baskets: DataFrame, output: Location, min_support: int, max_size: int
) -> DataFrame:
    """Write the frequent itemsets of size n to ``output/n``, then read back and union all levels.

    Levels completed by a previous run are reloaded without being rewritten, and a partially written level is
    recomputed. Mining stops after the first empty level.
    """
    open_run(output, min_support=min_support)
    folders = list_completed_steps(output, max_size)
    with in_background(output.spark) as submit:
        for level in mine_itemset_levels(
            baskets, min_support, max_size, finished=tuple(map(read_itemsets, folders))
        ):
            folders.append(output / (len(folders) + 1))
            folders[-1].set_aside()
            submit(write_itemsets, level, folders[-1])
    return union_levels(map(read_itemsets, folders))


def frequent_itemsets(
    basket_lines: DataFrame,
    output: Location,
    support: MinSupport,
    max_size: int,
    resume: bool = False,
) -> JobResult:
    """Write ``movie,...,support`` lines for all frequent itemsets, one numbered folder per size."""
    if not resume:
        output.require_absent()
    baskets = validate_baskets(basket_lines, output)
    min_support = support.of(baskets.n_accepted)
    itemsets = save_itemsets_by_size(baskets.rows, output, min_support, max_size)
    return JobResult(
        itemsets, {**baskets.figures("baskets"), "min_support": min_support}
    )


def mine_association_rules(
    basket_lines: DataFrame, output: Location, support: MinSupport
) -> JobResult:
    """Write ``movie,support`` lines to ``output/movies`` and ``a->b,confidence`` lines to ``output/rules``."""
    output.require_absent()
    baskets = validate_baskets(basket_lines, output)
    min_support = support.of(baskets.n_accepted)
    mined = mine_pairs(baskets.rows, min_support)
    rules = generate_pair_rules(mined)
    run_concurrently(
        output.spark,
        lambda: write_itemsets(as_itemsets(mined.movies), output / "movies"),
        lambda: write_rules(rules, output / "rules"),
    )
    return JobResult(rules, {**baskets.figures("baskets"), "min_support": min_support})


def ratings_to_rules(
    rating_lines: DataFrame, output: Location, support: MinSupport
) -> JobResult:
    """Write per-user baskets to ``output/baskets``, then mine association rules from them into ``output/mined``."""
    output.require_absent()
    baskets = build_baskets(rating_lines, output / "baskets")
    rules = mine_association_rules(
        read_output_lines(output / "baskets"), output / "mined", support
    )
    return JobResult(rules.rows, {**baskets.figures, **rules.figures})


def mine_frequent_sequences(
    ratings: DataFrame, output: Location, support: MinSupport, max_size: int
) -> JobResult:
    """Write ``movie,...,support,confidence`` lines for the frequent sequences, one numbered folder per size."""
    output.require_absent()
    levels = dict(enumerate(mine_sequence_levels(ratings, support, max_size), 2))
    for size, level in levels.items():
        write_lines(
            level,
            output / size,
            join_with_commas(F.col("movie_ids")),
            ["support", "confidence"],
        )
    return JobResult(union_levels(levels.values()), {})
