"""Joins that handle data skew by salting hot keys."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.session import fits_broadcast, get_shuffle_partitions

# Keys with at most this many rows are never salted; hot keys are split into buckets of about this size.
HOT_KEY_ROWS = 250_000

_TEMP_COLUMNS = ("_hot_key", "_n_salts", "_salt")


@dataclass(frozen=True)
class Salting:
    """A plan for salting the hot keys on both sides of a many-to-one join.

    ``hot_keys`` has the columns ``_hot_key`` and ``_n_salts``, and is None if no key is hot.
    """

    key: str
    hot_keys: DataFrame | None

    @classmethod
    def for_facts(
        cls, facts: DataFrame, key: str, n_rows: int | None = None
    ) -> "Salting":
        """Detect hot keys on the join's large side in one aggregation, which is skipped if ``n_rows`` is small.

        Every hot key larger than half an average partition is detected. There cannot be more such keys than twice the
        number of partitions, which bounds the size of the broadcast table.
        """
        if n_rows is not None and n_rows <= HOT_KEY_ROWS:
            return cls(key, None)
        return cls.for_counts(facts.groupBy(key).count(), n_rows)

    @classmethod
    def for_counts(cls, counts: DataFrame, n_rows: int | None = None) -> "Salting":
        """Like :meth:`for_facts`, from a two-column table of keys and their row counts."""
        key = counts.columns[0]
        n_partitions = get_shuffle_partitions(counts.sparkSession)
        count = F.col("count")
        candidates = counts.toDF("_hot_key", "count").filter(count > HOT_KEY_ROWS)
        if n_rows is not None:
            candidates = candidates.filter(count > n_rows // (2 * n_partitions))
        n_salts = (
            F.least(F.ceil(count / HOT_KEY_ROWS), F.lit(4 * n_partitions))
            .cast("int")
            .alias("_n_salts")
        )
        hot_keys = (
            candidates.orderBy(count.desc())
            .limit(2 * n_partitions)
            .select("_hot_key", n_salts)
            .toArrow()
        )
        return cls(
            key,
            counts.sparkSession.createDataFrame(hot_keys) if len(hot_keys) else None,
        )

    @property
    def join_keys(self) -> list[str]:
        """The columns to join on. Without hot keys the salt is omitted, so it adds no overhead."""
        return [self.key] if self.hot_keys is None else [self.key, "_salt"]

    def scatter(self, facts: DataFrame) -> DataFrame:
        """Assign each row of a hot key to one of that key's salt buckets."""
        if self.hot_keys is None:
            return facts
        # Hashing the partition id spreads even duplicate rows; the column values spread the rows of one partition.
        hash_cols = (
            f"`{name}`"
            for name, dtype in facts.drop(*self.hot_keys.columns).dtypes
            if "map<" not in dtype
        )
        salt = F.pmod(F.hash(F.spark_partition_id(), *hash_cols), F.col("_n_salts"))
        return self._with_salt_count(facts).withColumn("_salt", salt).drop("_n_salts")

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup row once per salt value."""
        if self.hot_keys is None:
            return lookup
        salts = F.sequence(F.lit(0), F.col("_n_salts") - 1)
        return (
            self._with_salt_count(lookup)
            .withColumn("_salt", F.explode(salts))
            .drop("_n_salts")
        )

    def _with_salt_count(self, df: DataFrame) -> DataFrame:
        is_hot = F.col(self.key).eqNullSafe(F.col("_hot_key"))
        joined = df.drop(*self.hot_keys.columns).join(
            F.broadcast(self.hot_keys), is_hot, "left"
        )
        return joined.drop("_hot_key").fillna(1, ["_n_salts"])


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    probe: DataFrame | Salting | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Join ``facts`` to a lookup table with one row per ``key``. Supports inner, left, left_semi and left_anti joins.

    A lookup table known to be small enough is broadcast. Otherwise a shuffle join is used, with the hot keys salted
    and ``strategy`` as a join hint. Detecting the hot keys requires a scan of ``facts``, unless ``probe`` is a
    cheaper table with the same hot keys, or a precomputed :class:`Salting`.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key, how)
    salting = (
        probe
        if isinstance(probe, Salting)
        else Salting.for_facts(facts if probe is None else probe, key)
    )
    salted_lookup = (
        salting.replicate(lookup).hint(strategy)
        if strategy
        else salting.replicate(lookup)
    )
    temp_names = {
        name: uuid.uuid4().hex
        for name in facts.columns
        if name.lower() in _TEMP_COLUMNS
    }
    joined = (
        salting.scatter(facts.withColumnsRenamed(temp_names))
        .join(salted_lookup, salting.join_keys, how)
        .drop("_salt")
    )
    return joined.withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )
