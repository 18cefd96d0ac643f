"""Row numbers, running totals and top-N queries that avoid single-task bottlenecks.

The input is range-partitioned by the sort key. Each partition is processed independently, and only
the totals at partition boundaries are collected to compute cross-partition offsets.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from claimsift.sources.scratch import create_local_df, materialize

Order = Sequence[Column | str]

_PARTITION_COLUMN = "_slice"


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle, so even a skewed group
    sends at most ``n`` rows per partition to its task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def number_rows(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a global, 1-based row number in the given sort order as ``output_col``."""
    partitioned = materialize(
        # Use the input partition id as the last range key so that many ties can span partitions.
        df.withColumn(_PARTITION_COLUMN, spark_partition_id())
        .repartitionByRange(*order_by, _PARTITION_COLUMN)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                _PARTITION_COLUMN: spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        )
    )
    # Ids are consecutive within a partition, so one offset per partition yields row numbers.
    stats = sorted(
        partitioned.groupBy(_PARTITION_COLUMN)
        .agg(F.min(output_col), count("*"))
        .collect()
    )
    starts = accumulate((size for _, _, size in stats), initial=1)
    offsets = [
        (partition_id, start - min_id)
        for (partition_id, min_id, _), start in zip(stats, starts)
    ]
    offsets_df = create_local_df(
        df.sparkSession, offsets, f"{_PARTITION_COLUMN} int, _shift bigint"
    )
    return (
        partitioned.join(broadcast(offsets_df), _PARTITION_COLUMN)
        .withColumn(output_col, col(output_col) + col("_shift"))
        .drop(_PARTITION_COLUMN, "_shift")
    )


def running_totals(
    df: DataFrame, order_by: Order, sum_cols: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute cumulative sums of integer columns, sorted by ``order_by`` within each ``by`` group.

    For each ``name: column`` in ``sum_cols``, add ``name``, the sum up to and including the
    current row, and ``name_total``, the group total. Rows must be unique on ``by`` and
    ``order_by`` combined, and ``by`` must not be null. A local DataFrame is processed in a
    single partition.
    """
    if df.isLocal():
        return df.coalesce(1).withColumns(running_total_columns(by, order_by, sum_cols))

    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            _PARTITION_COLUMN, spark_partition_id()
        )
    )
    offsets_df = _totals_in_other_partitions(partitioned, list(sum_cols.values()), by)
    totals = running_total_columns([_PARTITION_COLUMN, *by], order_by, sum_cols)
    for index, name in enumerate(sum_cols):
        totals[name] += coalesce(col("_before")[index], lit(0))
        totals[f"{name}_total"] += coalesce(col("_outside")[index], lit(0))
    joined = partitioned.join(
        broadcast(offsets_df), [_PARTITION_COLUMN, *by], "left"
    ).withColumns(totals)
    return joined.select(*df.columns, *totals)


def running_total_columns(
    partition_by: Sequence[str], order_by: Order, sum_cols: Mapping[str, str]
) -> dict[str, Column]:
    """Build the :func:`running_totals` columns as window expressions, for groups of bounded size."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name, column in sum_cols.items():
        totals[name] = F.sum(column).over(cumulative_window)
        totals[f"{name}_total"] = F.sum(column).over(full_window)
    return totals


def _totals_in_other_partitions(
    partitioned: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Sum each group over earlier partitions (``_before``) and all other partitions (``_outside``).

    Only a partition's first and last groups can cross its boundaries, so the result has at most
    two rows per partition.
    """
    subtotal_struct = struct(*by, _PARTITION_COLUMN, "sums")
    boundary_groups = (
        partitioned.groupBy(_PARTITION_COLUMN, *by)
        .agg(array(*(F.sum(column) for column in columns)).alias("sums"))
        .groupBy(_PARTITION_COLUMN)
        .agg(
            array_distinct(array(F.min(subtotal_struct), F.max(subtotal_struct))).alias(
                "edges"
            )
        )
        .select(inline("edges"))
    )
    subtotals_by_group = defaultdict(list)
    for *group, partition_id, sums in boundary_groups.collect():
        subtotals_by_group[tuple(group)].append((partition_id, sums))

    offsets = []
    for group, subtotals in subtotals_by_group.items():
        total = [sum(values) for values in zip(*(sums for _, sums in subtotals))]
        prefix_sums = [0] * len(columns)
        for partition_id, sums in sorted(subtotals):
            offsets.append(
                (
                    partition_id,
                    *group,
                    prefix_sums,
                    [t - s for t, s in zip(total, sums)],
                )
            )
            prefix_sums = [p + s for p, s in zip(prefix_sums, sums)]
    sum_fields = [
        StructField(name, ArrayType(LongType())) for name in ("_before", "_outside")
    ]
    schema = StructType(
        [*(partitioned.schema[key] for key in (_PARTITION_COLUMN, *by)), *sum_fields]
    )
    return create_local_df(partitioned.sparkSession, offsets, schema)
