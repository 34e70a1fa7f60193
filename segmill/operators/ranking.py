"""Ranking within groups whose sizes may be heavily skewed."""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    dense_rank,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
)

from segmill.functions import sql
from segmill.sources.scratch import materialize, working_tables

# Maximum number of rows per group to sort in a single task.
WINDOW_ROWS = 2_000_000

# The quantile sketch's relative rank error is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 10_000


def rank_within_groups(
    df: DataFrame, group: str, order: Sequence[Column], output: str, largest_group: int
) -> DataFrame:
    """Add a zero-based row number within each group. Intended for a few groups of up to ``largest_group`` rows.

    Large groups are range-partitioned and sorted across many tasks. Each partition is numbered on its
    own, then offsets derived from the row counts per partition and group give the final ranks.
    """
    group_key = sql.column(group)
    if largest_group <= WINDOW_ROWS:
        row_number = F.row_number().over(Window.partitionBy(group_key).orderBy(*order))
        return df.withColumn(output, row_number.cast("bigint") - 1)
    partition_col, offset_col = sql.make_unique_names(
        ["piece", "shift"], [*df.columns, output]
    )
    id_exprs = {
        partition_col: spark_partition_id(),
        output: monotonically_increasing_id(),
    }
    numbered_df = materialize(
        df.orderBy(group_key, *order).withColumns(id_exprs), "ranks"
    )
    ranges_df = numbered_df.groupBy(group_key, partition_col).agg(
        F.count("*").alias("size"), F.min(output).alias("first")
    )
    preceding_rows = F.sum("size").over(
        Window.partitionBy(group_key).orderBy(partition_col)
    ) - col("size")
    offsets_df = ranges_df.select(
        group_key, partition_col, (preceding_rows - col("first")).alias(offset_col)
    )
    return (
        numbered_df.join(broadcast(offsets_df), [group, partition_col])
        .withColumn(output, col(output) + col(offset_col))
        .select(*map(sql.quoted, df.columns), output)
    )


def exact_quantile(values: DataFrame, quantile: float) -> float | None:
    """Return the ceil(quantile * n)-th smallest of n values in a one-column DataFrame, sorting only the lower tail."""
    with working_tables(values.sparkSession, "quantile") as store:
        values_df = store(values.toDF("value"))
        upper_quantile = min(1.0, quantile + 2 / _SKETCH_ACCURACY)
        count, upper_bound = values_df.agg(
            F.count("value"),
            percentile_approx("value", upper_quantile, _SKETCH_ACCURACY),
        ).first()
        tail_df = values_df.filter(col("value") < upper_bound).withColumn(
            "tail", lit(0)
        )
        ranked_df = rank_within_groups(
            tail_df, "tail", [col("value")], "place", ceil(upper_quantile * count)
        )
        quantile_row = ranked_df.filter(
            col("place") == ceil(Fraction(str(quantile)) * count) - 1
        ).first()
        return quantile_row.value if quantile_row else upper_bound


def top_n_distinct_per_group(
    df: DataFrame, group: str, order: Sequence[str], count: int, output: str
) -> DataFrame:
    """Return the first ``count`` distinct rows per group, ranked from 1. ``order`` must identify a distinct row.

    Each partition is first reduced to its top ``count`` per group, so the full table is never shuffled.
    """
    group_key = sql.column(group)
    order_cols = [sql.column(name) for name in order]
    partition_col = sql.make_unique_name("piece", [*df.columns, output])
    return (
        df.withColumn(partition_col, spark_partition_id())
        .withColumn(
            output,
            dense_rank().over(
                Window.partitionBy(group_key, partition_col).orderBy(*order_cols)
            ),
        )
        .filter(col(output) <= count)
        .drop(partition_col, output)
        .distinct()
        .withColumn(
            output,
            F.row_number().over(Window.partitionBy(group_key).orderBy(*order_cols)),
        )
        .filter(col(output) <= count)
    )
