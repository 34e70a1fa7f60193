"""Aggregate batches of events into one row per owner, so that owners can be clustered instead of events."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, datediff, lit, max_by, struct

from segmill.functions import sql
from segmill.sources.scratch import materialize


def get_latest_records(batches: Sequence[DataFrame], key_col: str) -> DataFrame:
    """Deduplicate by ``key_col``, keeping one row from the last batch that contains each key."""
    columns = [sql.quoted(name) for name in batches[0].columns]
    indexed_dfs = (
        df.select(
            sql.column(key_col).alias("key"),
            struct(*columns).alias("row"),
            lit(i).alias("delivery"),
        )
        for i, df in enumerate(batches)
    )
    versions_df = reduce(lambda acc, df: acc.union(df), indexed_dfs)
    return (
        versions_df.groupBy("key")
        .agg(max_by("row", "delivery").alias("row"))
        .select("row.*")
    )


def aggregate_owner_histories(
    events_df: DataFrame,
    owner_col: str,
    event_time_col: str,
    measure_cols: Sequence[str],
) -> DataFrame:
    """Return ``event_count``, ``idle_days`` and ``mean_<measure>`` per non-null owner. Means ignore null and NaN.

    ``idle_days`` is the number of calendar days from the owner's latest event to the latest event of any owner.
    """
    mean_exprs = {
        f"mean_{name}": avg(F.expr(sql.present_number(name))) for name in measure_cols
    }
    aggregated_df = (
        events_df.filter(sql.column(owner_col).isNotNull())
        .groupBy(sql.column(owner_col))
        .agg(
            count("*").alias("event_count"),
            F.max(sql.column(event_time_col)).cast("date").alias("last_day"),
            *(expr.alias(name) for name, expr in mean_exprs.items()),
        )
    )
    materialized_df = materialize(aggregated_df, "histories")
    idle_days = datediff(
        lit(materialized_df.agg(F.max("last_day")).first()[0]), "last_day"
    ).alias("idle_days")
    return materialized_df.select(
        sql.column(owner_col), "event_count", idle_days, *map(sql.column, mean_exprs)
    )
