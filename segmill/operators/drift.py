"""Measure drift in a new batch of data against a fitted encoding or model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr

from segmill.functions import sql
from segmill.operators.assembly import Scale
from segmill.operators.coding import FeatureCoding
from segmill.operators.levels import level_counts
from segmill.operators.moments import Moments, column_moments
from segmill.operators.vocabulary import Vocabulary
from segmill.runtime import create_local_df


def find_unseen_levels(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the unseen levels that would cause rows to be dropped during scoring.

    ``row_count`` counts the rows containing a level. ``only_cause_rows`` counts those with no
    other unseen level, which would be recovered by adding this level to the vocabulary.
    """
    indexed_df, index_cols = vocabulary.index(df)
    unseen_levels_expr = sql.array(
        f"IF({sql.quoted(index_col)} IS NULL, {sql.fill_missing_level(name, vocabulary.fill_value)}, NULL)"
        for name, index_col in zip(vocabulary.columns, index_cols)
    )
    unseen_count_expr = " + ".join(
        ["0", *(f"INT({sql.quoted(index_col)} IS NULL)" for index_col in index_cols)]
    )
    explode_expr = f"posexplode(CAST({unseen_levels_expr} AS ARRAY<STRING>)) AS (position, level_text)"
    return (
        indexed_df.selectExpr(f"{unseen_count_expr} AS causes", explode_expr)
        .filter("level_text IS NOT NULL")
        .groupBy(
            expr(sql.name_at(vocabulary.columns, "position")).alias("column_name"),
            "level_text",
        )
        .agg(
            count("*").alias("row_count"),
            expr("count_if(causes = 1) AS only_cause_rows"),
        )
    )


def slot_drift(df: DataFrame, coding: FeatureCoding) -> DataFrame:
    """Return each slot's ``old_mean`` over the training data and ``new_mean`` over ``df``.

    Unseen levels count as zeros. Both means are derived from counts and moments, so no vectors are
    built and the training data is not rescanned.
    """
    spark = df.sparkSession
    vocabulary = coding.vocabulary
    moments = column_moments(df, [scale.column for scale in coding.scales])
    row_count = next((stats.rows for stats in moments.values()), None) or df.count()
    new_counts_df = level_counts(df, vocabulary.columns, vocabulary.fill_value)
    levels_df = (
        vocabulary.table(spark)
        .filter("slot IS NOT NULL")
        .join(
            new_counts_df.withColumnRenamed("row_count", "new_rows"),
            ["column_name", "level_text"],
            "left",
        )
        .selectExpr(
            "slot",
            "column_name",
            "level_text",
            f"try_divide(row_count, {vocabulary.row_count}) AS old_mean",
            f"try_divide(coalesce(new_rows, 0), {row_count}) AS new_mean",
        )
    )
    numeric_rows = [
        (
            slot,
            scale.column,
            None,
            scale.of(scale.fill_mean),
            _scaled_mean(scale, moments[scale.column]),
        )
        for slot, scale in enumerate(coding.scales, vocabulary.width)
    ]
    schema = "slot int, column_name string, level_text string, old_mean double, new_mean double"
    return levels_df.unionByName(create_local_df(spark, numeric_rows, schema))


def population_shift(
    old_df: DataFrame, new_df: DataFrame, segment_col: str, distance_col: str
) -> DataFrame:
    """Return each segment's share of rows and mean distance in two scored DataFrames, and its ``shift``.

    The shifts sum to the population stability index (PSI); 0.25 is a common threshold for refitting.
    A segment that is empty in either DataFrame has a null shift.
    """

    def summarize_segments(df: DataFrame, prefix: str) -> DataFrame:
        stats_df = df.groupBy(sql.quoted(segment_col)).agg(
            count("*").alias("n"), avg(sql.column(distance_col)).alias("d")
        )
        return stats_df.selectExpr(
            sql.quoted(segment_col),
            f"n / sum(n) OVER () AS {prefix}_share",
            f"d AS {prefix}_distance",
        )

    joined_df = summarize_segments(old_df, "old").join(
        summarize_segments(new_df, "new"), segment_col, "full"
    )
    return joined_df.withColumn(
        "shift", expr("(new_share - old_share) * ln(new_share / old_share)")
    )


def _scaled_mean(scale: Scale, moments: Moments) -> float | None:
    if not moments.rows:
        return None
    mean_offset = (
        (moments.mean - scale.fill_mean) * moments.present / moments.rows
        if moments.present
        else 0.0
    )
    return scale.of(scale.fill_mean + mean_offset)
