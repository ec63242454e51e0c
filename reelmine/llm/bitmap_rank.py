"""Assign row numbers within each group, ordered by an integer id, using bitmap rank queries instead of sorting rows.

Each group's ids are stored as a compressed bitmap. A *container* covers 4,096 ids and stores only its non-zero 64-bit
words, a ``summary`` with one bit per stored word, and a ``directory`` of the cumulative population count before each
word. Ranking an id then takes two lookups and two population counts (Jacobson, 1989; Chambi et al., 2016).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.operators.ranking import with_running_totals
from reelmine.operators.skew import lookup_join
from reelmine.sources.scratch import materialize, materialize_with_metrics

# Each word covers 2 ** 6 ids, and each container covers 2 ** 6 words.
_SHIFT = 6
_LEAST_ID = -(1 << 63)


def with_positions(
    df: DataFrame, group_column: str, id_column: str, ties: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, a zero-based, gapless row number within each group, ascending by id. ``df`` is read twice.

    Null group keys form their own group, and null ids sort first. Duplicate ids are ordered by the ``ties`` columns.
    A bitmap cannot distinguish duplicates, so only the rows in words that contain duplicates are sorted explicitly.
    """
    row_id = F.coalesce(F.col(id_column).cast("bigint"), F.lit(_LEAST_ID))
    container_key = F.struct(
        F.col(group_column).alias("group"),
        F.shiftright(row_id, 2 * _SHIFT).alias("number"),
    )
    keyed_df = df.withColumn("_container", container_key)
    containers_df, has_duplicates = _build_containers(keyed_df, row_id)

    index = F.col("_index")
    slot = _count_below(index["summary"], F.shiftright(row_id, _SHIFT))
    ranked_df = lookup_join(keyed_df, containers_df, "_container").select(
        *df.columns,
        (index["n_before"] + index["directory"][slot]).alias("_word_start"),
        F.when(
            index["n_repeats"][slot] == 0, _count_below(index["words"][slot], row_id)
        ).alias("_in_word"),
    )
    if has_duplicates:
        needs_sort = F.col("_in_word").isNull()
        unsorted_df = materialize(
            ranked_df.filter(needs_sort).withColumn(
                "_copy", F.monotonically_increasing_id()
            )
        )
        sorted_df = with_running_totals(
            unsorted_df,
            [group_column, "_word_start"],
            [id_column, *ties, "_copy"],
            _in_word=F.lit(1),
        )
        ranked_df = ranked_df.filter(~needs_sort).unionByName(sorted_df.drop("_copy"))
    return ranked_df.select(
        *df.columns, (F.col("_word_start") + F.col("_in_word")).alias("position")
    )


def _build_containers(keyed_df: DataFrame, row_id: Column) -> tuple[DataFrame, bool]:
    """Merge per-task bitmaps into ``(_container, _index)`` rows, and report whether any id is duplicated."""
    words_df = keyed_df.groupBy(
        "_container", F.shiftright(row_id, _SHIFT).alias("word")
    ).agg(F.bit_or(_shift_bits(1, row_id)).alias("bits"), F.count("*").alias("n_rows"))
    word_struct = F.struct(
        "word", "bits", (F.col("n_rows") - F.bit_count("bits")).alias("n_repeats")
    )
    merged_df = words_df.groupBy("_container").agg(
        F.bit_or(_shift_bits(1, F.col("word"))).alias("summary"),
        F.sort_array(F.collect_list(word_struct)).alias("stored"),
    )

    def append_prefix_sum(acc: Column, word: Column) -> Column:
        return F.array_append(
            acc, F.element_at(acc, -1) + F.bit_count(word["bits"]) + word["n_repeats"]
        )

    directory = F.aggregate(
        "stored", F.array(F.lit(0).cast("bigint")), append_prefix_sum
    ).alias("directory")
    containers_df, metrics = materialize_with_metrics(
        merged_df.select("*", "_container.*", directory),
        has_repeats=F.bool_or(F.array_max("stored.n_repeats") > 0),
    )
    offsets_df = with_running_totals(
        containers_df, ["group"], ["number"], n_before=F.element_at("directory", -1)
    )
    offsets_df = offsets_df.withColumns(
        {"words": F.col("stored.bits"), "n_repeats": F.col("stored.n_repeats")}
    )
    index = F.struct("n_before", "summary", "directory", "words", "n_repeats")
    return materialize(offsets_df.select("_container", index.alias("_index"))), bool(
        metrics["has_repeats"]
    )


def _shift_bits(bits: int, bit_index: Column) -> Column:
    """Left-shift a 64-bit pattern by ``bit_index`` modulo 64, the bit's offset within its word."""
    return F.call_function(
        "shiftleft",
        F.lit(bits).cast("bigint"),
        bit_index.bitwiseAND((1 << _SHIFT) - 1).cast("int"),
    )


def _count_below(word: Column, bit_index: Column) -> Column:
    return F.bit_count(word.bitwiseAND(F.bitwise_not(_shift_bits(-1, bit_index))))
