"""Streaming jobs that incrementally update baskets and association rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.incremental import (
    TRACKED_SCHEMA,
    compute_exact_supports,
    track_supports,
)
from reelmine.operators.itemsets import MinSupport, as_movies, as_pairs, filter_frequent
from reelmine.operators.rules import MinedPairs, generate_pair_rules
from reelmine.operators.sittings import (
    find_changed_sessions,
    merge_partial_sessions,
    group_ratings_by_slot,
)
from reelmine.sources.files import Location
from reelmine.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from reelmine.sources.tables import Table
from reelmine.streaming.sink import (
    StreamJob,
    is_batch_committed,
    start_table_sink,
    upsert_updates,
)


def user_baskets(
    ratings: DataFrame, output: Location, interval: str | None = None
) -> StreamJob:
    """Maintain a ``(user_id, movie_ids)`` table with one basket per user.

    Baskets are held in the state store, keyed by user. Each batch looks up and upserts only its own users' baskets,
    without reading the table.
    """
    user_movies_df = ratings.select("user_id", "movie_id").dropna()
    baskets_df = user_movies_df.groupBy("user_id").agg(
        F.sort_array(F.collect_list("movie_id")).alias("movie_ids")
    )
    return upsert_updates(baskets_df, Table(output, ["user_id"]), interval)


def session_baskets(
    ratings: DataFrame,
    output: Location,
    interval: str | None = None,
    max_gap: int = 1_800,
) -> StreamJob:
    """Maintain one basket per user session. A session ends after more than ``max_gap`` seconds of inactivity.

    Spark's session windows must either evict old sessions or rewrite all of them in every batch. This job instead keys
    state by user and time slot, so the cost per rating does not grow with the user's history. Each batch upserts only
    changed sessions and deletes those that a late rating merged into an earlier one, without reading the table. The
    rare sessions that cross a slot boundary are also stored as partial sessions in an auxiliary table, which is only
    read by batches that change one of them.
    """
    keys = ["user_id", "first_ts"]
    table = Table(output, keys)
    partials_table = Table(output / "_parts", keys)
    # In a streaming query, current_timestamp() is the batch timestamp and is stable across retries.
    batch_ts = F.unix_millis(F.current_timestamp())
    changes_df = find_changed_sessions(
        group_ratings_by_slot(ratings, batch_ts, max_gap), batch_ts, max_gap
    )

    def upsert_sessions(
        target: Table, updates_df: DataFrame, batch_id: int, *drop_cols: str
    ) -> None:
        stale_keys_df = updates_df.select(
            "user_id", F.explode("replaces").alias("first_ts")
        )
        target.upsert(updates_df.drop(*drop_cols), stale_keys_df, batch=batch_id)

    def upsert_and_merge_partials(partials_df: DataFrame, batch_id: int) -> DataFrame:
        if not is_batch_committed(partials_table, batch_id):
            upsert_sessions(
                partials_table,
                partials_df.withColumn("batch", F.lit(batch_id).cast("bigint")),
                batch_id,
                "is_part",
            )
        user_partials_df = partials_table.read().join(
            partials_df.select("user_id"), "user_id", "left_semi"
        )
        return materialize(
            merge_partial_sessions(
                user_partials_df, F.col("batch") == batch_id, max_gap
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df, metrics = materialize_with_metrics(
            batch_df, n_parts=F.count_if("is_part")
        )
        sessions_df = updates_df.filter(~F.col("is_part")).drop("is_part")
        if metrics["n_parts"]:
            sessions_df = sessions_df.unionByName(
                upsert_and_merge_partials(updates_df.filter("is_part"), batch_id)
            )
        upsert_sessions(table, sessions_df, batch_id, "replaces")

    return start_table_sink(
        changes_df, table, process_batch, interval, output_mode="update"
    )


def association_rules(
    baskets: DataFrame,
    output: Location,
    support: MinSupport,
    interval: str | None = None,
) -> StreamJob:
    """Maintain pair rules over all baskets seen so far, adding and removing rules as the support threshold changes.

    The state tracks movies and pairs whose support may exceed half the threshold, and each batch is counted against
    that state only. Historical baskets are rescanned only when a previously pruned itemset may have become frequent.
    """
    rules_table = Table(output)
    history_table = Table(output / "_baskets")
    supports_table = Table(output / "_supports")

    def update_supports(batch_df: DataFrame, batch_id: int) -> None:
        new_baskets_df, n_new_baskets = materialize_with_count(batch_df)
        if not is_batch_committed(history_table, batch_id):
            history_table.append(new_baskets_df, batch=batch_id)
        n_baskets = supports_table.notes.get("n_baskets", 0) + n_new_baskets
        min_count = support.of(n_baskets)
        state_df = (
            supports_table.read()
            if supports_table.version
            else batch_df.sparkSession.createDataFrame([], TRACKED_SCHEMA)
        )
        needs_recount = (F.col("unseen") > 0) & (
            F.col("support") + F.col("unseen") >= min_count
        )
        tracked_df, metrics = materialize_with_metrics(
            track_supports(
                state_df,
                new_baskets_df,
                old_floor=supports_table.notes.get("floor", 0),
                new_floor=min_count // 2,
            ),
            n_in_doubt=F.count_if(needs_recount),
        )
        if metrics["n_in_doubt"]:
            tracked_df = compute_exact_supports(tracked_df, history_table.read())
        supports_table.replace(
            tracked_df, batch=batch_id, n_baskets=n_baskets, floor=min_count // 2
        )

    def update_rules(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(supports_table, batch_id):
            update_supports(batch_df, batch_id)
        frequent_df = filter_frequent(
            supports_table.read(), support.of(supports_table.notes["n_baskets"])
        )
        size = F.size("movie_ids")
        mined_pairs = MinedPairs(
            as_movies(frequent_df.filter(size == 1)),
            as_pairs(frequent_df.filter(size == 2)),
        )
        rules_table.replace(
            generate_pair_rules(mined_pairs).drop("antecedent_support"), batch=batch_id
        )

    return start_table_sink(
        baskets.select("movie_ids"), rules_table, update_rules, interval
    )
