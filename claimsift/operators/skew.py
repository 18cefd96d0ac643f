"""Skew-aware joins for tables dominated by one provider, patient, file or duplicated row."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from claimsift.sources.scratch import materialize

# Session config: a key with more rows than this is considered skewed and split across tasks.
HEAVY_KEY_SETTING = "spark.claimsift.heavyKeyRows"
DEFAULT_HEAVY_KEY_ROWS = 50_000

# Caps the broadcast table of skewed keys. Any key beyond the cap has under 1 / 100,000 of the
# rows and is processed as a regular key, with the same result.
MAX_HEAVY_KEYS = 100_000

# Maximum number of keys in a pushed-down IN filter, which lets the scan skip files and pages.
MAX_PUSHED_KEYS = 1_000

SALT = "_salt"
_PARTS = "_parts"
_HITS_PER_PART = 200

# Minimum size of a row in a broadcast hash table, regardless of on-disk compression.
_BYTES_PER_BROADCAST_ROW = 64


def is_within_broadcast_threshold(rows: DataFrame) -> bool:
    """Check whether the estimated size of ``rows`` is within the session's broadcast threshold."""
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= _get_broadcast_threshold(rows)


def can_broadcast(table: DataFrame) -> bool:
    """Check that both size and row count allow a broadcast; a small file may hold millions of rows."""
    max_rows = _get_broadcast_threshold(table) // _BYTES_PER_BROADCAST_ROW
    return is_within_broadcast_threshold(table) and (
        table.isLocal() or table.count() <= max_rows
    )


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def repartition_to_all_cores(rows: DataFrame) -> DataFrame:
    """Repartition a small DataFrame so that expensive per-row work does not run in a single task."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(n_cores) if is_within_broadcast_threshold(rows) else rows


@dataclass(frozen=True)
class HeavyKeys:
    """The skewed values of ``keys`` and the number of salt buckets each one needs."""

    keys: Sequence[str]
    parts: DataFrame

    @classmethod
    def listed(cls, bucket_counts: DataFrame) -> "HeavyKeys":
        """Build from a small DataFrame of keys whose last column is the number of salt buckets."""
        *keys, _ = bucket_counts.columns
        return cls(keys, bucket_counts.toDF(*keys, _PARTS))

    def heavy_rows(self, rows: DataFrame) -> DataFrame:
        return self._with_parts(rows).filter(col(_PARTS) > 1).drop(_PARTS)

    def light_rows(self, rows: DataFrame) -> DataFrame:
        return self._with_parts(rows).filter(col(_PARTS) == 1).drop(_PARTS)

    def spread(self, rows: DataFrame) -> DataFrame:
        """Add a salt that distributes each skewed key's rows across its buckets.

        The row hash spreads rows within a partition, and the input partition id spreads duplicates.
        Unlike a random salt, both are deterministic across task retries.
        """
        hashable_cols = [
            name for name, data_type in rows.dtypes if "map<" not in data_type
        ]
        return self.deal(
            rows, F.hash(*hashable_cols).cast("bigint") + spark_partition_id()
        )

    def deal(self, rows: DataFrame, salt_source: Column) -> DataFrame:
        """Salt each row with the integer ``salt_source`` modulo its key's bucket count."""
        salt = pmod(salt_source, col(_PARTS)).cast("int")
        return self._with_parts(rows).withColumn(SALT, salt).drop(_PARTS)

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each skewed key's rows once per salt bucket."""
        salts = sequence(lit(0), col(_PARTS) - 1)
        return self._with_parts(rows).withColumn(SALT, explode(salts)).drop(_PARTS)

    def _with_parts(self, rows: DataFrame) -> DataFrame:
        aliases = {key: f"_heavy_{key}" for key in self.keys}
        join_conditions = [
            col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
        ]
        joined = rows.join(
            broadcast(self.parts.withColumnsRenamed(aliases)), join_conditions, "left"
        )
        return joined.drop(*aliases.values()).fillna({_PARTS: 1})


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> HeavyKeys | None:
    """Detect skewed keys, including null keys. Return ``None`` if there are none.

    Frequencies are estimated from a small sample. They only affect the execution strategy for a
    key, never the result.
    """
    spark = rows.sparkSession
    rows_per_bucket = int(
        spark.conf.get(HEAVY_KEY_SETTING, str(DEFAULT_HEAVY_KEY_ROWS))
    )
    sample_fraction = min(1.0, _HITS_PER_PART / rows_per_bucket)
    bucket_counts = (
        rows.select(*keys)
        .sample(sample_fraction, seed=0)
        .groupBy(*keys)
        .agg(
            ceil(count("*") / (sample_fraction * rows_per_bucket))
            .cast("int")
            .alias(_PARTS)
        )
        .filter(col(_PARTS) > 1)
        .orderBy(desc(_PARTS))
        .limit(MAX_HEAVY_KEYS)
        .toArrow()
    )
    return (
        HeavyKeys(keys, spark.createDataFrame(bucket_counts))
        if bucket_counts.num_rows
        else None
    )


def salt_skewed_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt both sides of a join if ``rows`` is skewed, and return them with the join keys to use."""
    skewed_keys = find_skewed_keys(rows, keys)
    if skewed_keys is None:
        return rows, table, list(keys)
    return skewed_keys.spread(rows), skewed_keys.replicate(table), [*keys, SALT]


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has at most one row per key.

    A small table is broadcast; if its size estimate exceeds the threshold, it is materialized and
    measured first. A large table uses a sort-merge join with skewed keys salted. ``how`` is
    ``left``, ``inner``, ``left_semi`` or ``left_anti``. Null keys never match.
    """
    if not is_within_broadcast_threshold(table):
        table = materialize(table)
    if can_broadcast(table):
        return rows.join(broadcast(table), list(keys), how)
    rows, table, salted_keys = salt_skewed_keys(rows, table, keys)
    # Force a sort-merge join: going by file size, Spark would broadcast rows exploded from a small file.
    return rows.join(table.hint("merge"), salted_keys, how).drop(SALT)


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys appear in ``keys_df`` (left semi join). Null keys never match."""
    return lookup(rows, keys_df.select(*keys).distinct(), keys, "left_semi")


def filter_by_keys_with_pushdown(
    rows: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Like :func:`filter_by_keys`, but for a table that is stored sorted by ``key``.

    For a small set of keys, predicate pushdown skips the files and pages that cannot match.
    """
    distinct_keys = keys_df.select(key).dropna().distinct().take(MAX_PUSHED_KEYS + 1)
    if len(distinct_keys) > MAX_PUSHED_KEYS:
        return filter_by_keys(rows, keys_df, [key])
    return rows.filter(col(key).isin([row[0] for row in distinct_keys]))
