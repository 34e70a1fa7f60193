"""Replay a static table through a streaming job in arrival order."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from segmill.functions import sql
from segmill.sources.scratch import create_scratch_folder


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split ``df`` by ``arrival_col`` into ``num_batches`` batches of similar size, with nulls in the first."""
    arrival_time = sql.column(arrival_col)
    time_type = df.schema[arrival_col].dataType
    probabilities = [i / num_batches for i in range(1, num_batches)]
    ((quantiles,),) = df.select(
        percentile_approx(arrival_time, probabilities, 1000).cast("array<string>")
    ).collect()
    if not quantiles:
        return [df]
    boundaries = [lit(quantile).cast(time_type) for quantile in quantiles]
    range_predicates = [
        (arrival_time > start) & (arrival_time <= end)
        for start, end in pairwise(boundaries)
    ]
    return [
        df.filter(predicate)
        for predicate in [
            arrival_time.isNull() | (arrival_time <= boundaries[0]),
            *range_predicates,
            arrival_time > boundaries[-1],
        ]
    ]


def replay(
    df: DataFrame,
    arrival_col: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Write batches to a landing folder one at a time, running the query to completion after each write."""
    inbox = create_scratch_folder(df.sparkSession, "inbox")
    stream = df.sparkSession.readStream.schema(df.schema).parquet(inbox)
    for batch_df in split_by_arrival_time(df, arrival_col, num_batches):
        batch_df.write.mode("append").parquet(inbox)
        start_query(stream).awaitTermination()
