"""Skew-tolerant top-k, row numbering and join helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    split,
)

from tastegrid.sources.workspace import checkpoint

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
ROW_INDEX_BITS = 33

MAX_BROADCAST_KEYS = 2_000_000


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark applies a window group limit before and after the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so each task shuffles at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {k}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group in the given sort order."""
    return top_k_per_group(df, keys, order_by, 1, "_place").drop("_place")


def join_aggregate(
    fact_df: DataFrame, agg_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``fact_df`` to a DataFrame that was just aggregated by the join key.

    AQE splits a skewed partition only if both join inputs come directly from a shuffle. Without the hint,
    the aggregate would keep its partitioning and a single task would process all rows of a hot key.
    Rebalancing re-enables skew handling and gives Spark the aggregate's actual size in time to broadcast it.
    """
    return fact_df.join(agg_df.hint("rebalance"), on, how)


def select_distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return distinct keys for filtering a large table. Counts ``df`` and broadcasts the keys if it is small."""
    keys_df = df.select(*keys).distinct()
    return (
        broadcast(keys_df)
        if df.count() <= MAX_BROADCAST_KEYS
        else keys_df.hint("rebalance")
    )


def repartition_round_robin(df: DataFrame, group_col: str, n_tasks: int) -> DataFrame:
    """Assign consecutively numbered groups to tasks round-robin, since hashing so few keys would cause skew.

    Grouping by the added ``task`` column and ``group_col`` then needs no further shuffle.
    """
    return df.withColumn(
        "task", pmod(group_col, lit(n_tasks)).cast("int")
    ).repartitionById(n_tasks, "task")


def cogroup(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> PandasCogroupedOps:
    """Cogroup two DataFrames, re-aliasing one so that Spark does not reject shared lineage as ambiguous."""
    return left.groupBy(*keys).cogroup(right.toDF(*right.columns).groupBy(*keys))


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number in the given sort order, without shuffling to a single partition.

    Rows are range-partitioned, sorted and numbered within each partition; only partition sizes are collected.
    """
    sorted_df = _sort_with_row_ids(df, order_by, output_col)
    partition_offset = _compute_partition_offset(sorted_df, output_col, count("*"))
    return sorted_df.withColumn(
        output_col, partition_offset + col(output_col) % (1 << ROW_INDEX_BITS) + 1
    )


def with_offsets(
    df: DataFrame, order_by: Sequence[Column | str], size_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``size_col`` in sort order, computed like :func:`with_global_row_number`."""
    sorted_df = _sort_with_row_ids(df, order_by, output_col)
    partition_offset = _compute_partition_offset(sorted_df, output_col, F.sum(size_col))
    running_sum = F.sum(size_col).over(
        Window.partitionBy(_extract_partition_id(output_col)).orderBy(output_col)
    )
    return sorted_df.withColumn(
        output_col, partition_offset + running_sum - col(size_col)
    )


def int_array_literal(values: Iterable[int]) -> Column:
    """Build an integer array literal, sent to the JVM in one call instead of one per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _sort_with_row_ids(
    df: DataFrame, order_by: Sequence[Column | str], row_id_col: str
) -> DataFrame:
    return checkpoint(
        df.orderBy(*order_by).withColumn(row_id_col, monotonically_increasing_id())
    )


def _extract_partition_id(row_id_col: str) -> Column:
    return shiftright(row_id_col, ROW_INDEX_BITS).cast("int")


def _compute_partition_offset(
    sorted_df: DataFrame, row_id_col: str, agg_expr: Column
) -> Column:
    totals = dict(
        sorted_df.groupBy(_extract_partition_id(row_id_col)).agg(agg_expr).collect()
    )
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return int_array_literal(offsets)[_extract_partition_id(row_id_col)]
