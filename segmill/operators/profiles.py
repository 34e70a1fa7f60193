"""Segment profiles over the source columns. Every function takes a DataFrame with a segment column."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, struct

from segmill.functions import sql
from segmill.operators.levels import level_counts
from segmill.operators.moments import unpivot_numeric_columns
from segmill.operators.roles import UNKNOWN


def target_crosstab(df: DataFrame, segment_col: str, target_col: str) -> DataFrame:
    """Compute ``row_count``, ``segment_share`` and ``target_share`` per segment and target value, including null."""
    counts_df = df.groupBy(sql.quoted(segment_col), sql.quoted(target_col)).agg(
        count("*").alias("row_count")
    )
    target_total = F.sum("row_count").over(Window.partitionBy(sql.quoted(target_col)))
    return _with_totals(counts_df, [segment_col]).select(
        *map(sql.quoted, counts_df.columns),
        (col("row_count") / col("segment_rows")).alias("segment_share"),
        (col("row_count") / target_total).alias("target_share"),
    )


def category_profile(
    df: DataFrame, segment_col: str, columns: Sequence[str], fill_value: str = UNKNOWN
) -> DataFrame:
    """Compute ``row_count``, ``segment_share`` and ``lift`` over the overall share per segment, column and level."""
    counts_df = level_counts(df, columns, fill_value, by=[segment_col])
    segment_share = col("row_count") / col("segment_rows")
    overall_share = F.sum("row_count").over(
        Window.partitionBy("column_name", "level_text")
    ) / col("all_rows")
    return _with_totals(counts_df, [segment_col, "column_name"]).select(
        *map(sql.quoted, counts_df.columns),
        segment_share.alias("segment_share"),
        (segment_share / overall_share).alias("lift"),
    )


def numeric_profile(
    df: DataFrame, segment_col: str, columns: Sequence[str]
) -> DataFrame:
    """Summarize raw values per segment and column: row and missing counts, mean, sample stddev, min and max."""
    agg_exprs = {
        "row_count": "count(*)",
        "missing_rows": "count(*) - count(x)",
        "mean_value": "avg(x)",
        "deviation": "IF(min(x) = max(x), 0, 1) * stddev_samp(x)",
        "min_value": "min(x)",
        "max_value": "max(x)",
    }
    return _aggregate_by_segment_and_column(df, segment_col, columns, agg_exprs)


def quartile_profile(
    df: DataFrame, segment_col: str, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute ``value_count`` and approximate quartiles, within ``rank_error`` in rank, per segment and column."""
    quartiles_sql = (
        f"percentile_approx(x, array(0.25, 0.5, 0.75), {math.ceil(1 / rank_error)})"
    )
    agg_exprs = {"value_count": "count(x)"} | {
        f"q{25 * (idx + 1)}": f"{quartiles_sql}[{idx}]" for idx in range(3)
    }
    return _aggregate_by_segment_and_column(df, segment_col, columns, agg_exprs)


def segment_mix(
    df: DataFrame,
    segment_col: str,
    group_cols: Sequence[str],
    row_id_col: str,
    owner_col: str,
) -> DataFrame:
    """Compute distinct ``row_count`` and ``owner_count``, and within-group ``share``, per group and segment."""
    group_keys = [sql.quoted(name) for name in group_cols]
    return (
        df.select(*group_keys, *map(sql.quoted, [segment_col, row_id_col, owner_col]))
        .distinct()
        .groupBy(*group_keys, sql.quoted(segment_col))
        .agg(
            count("*").alias("row_count"),
            count_distinct(sql.column(owner_col)).alias("owner_count"),
        )
        .withColumn(
            "share",
            col("row_count") / F.sum("row_count").over(Window.partitionBy(*group_keys)),
        )
    )


def _aggregate_by_segment_and_column(
    df: DataFrame, segment_col: str, columns: Sequence[str], agg_exprs: dict[str, str]
) -> DataFrame:
    return (
        unpivot_numeric_columns(df, columns, segment_col)
        .groupBy(sql.quoted(segment_col), "position")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
        .selectExpr(
            sql.quoted(segment_col),
            f"{sql.name_at(columns, 'position')} AS column_name",
            *agg_exprs,
        )
    )


def _with_totals(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``segment_rows`` per ``group_cols`` (segment column first), and ``all_rows`` summed across segments.

    A segment may have any number of rows in ``counts_df``, so totals use a broadcast join rather than a
    window sum. The totals have at most one row per segment and column.
    """
    group_keys = [sql.quoted(name) for name in group_cols]
    totals_df = counts_df.groupBy(*group_keys).agg(
        F.sum("row_count").alias("segment_rows")
    )
    totals_df = totals_df.select(
        struct(*group_keys).alias("totals_key"),
        "segment_rows",
        F.sum("segment_rows")
        .over(Window.partitionBy(*group_keys[1:]))
        .alias("all_rows"),
    )
    return counts_df.join(
        broadcast(totals_df), struct(*group_keys) == col("totals_key")
    )
