"""Count segment transitions between each owner's consecutive rows."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from segmill.functions import sql
from segmill.sources.scratch import materialize


def count_segment_transitions(
    df: DataFrame, segment_col: str, owner_col: str, time_col: str, row_id_col: str
) -> DataFrame:
    """Return ``move_count`` per segment pair, and ``from_share``, its fraction of the source segment's transitions.

    Each owner's rows are ordered by ``time_col``, then ``row_id_col``. Rows with the same ID are duplicates
    and count once; rows with a null owner or time are dropped.

    A window would put all of an owner's rows in one task. Instead, the table is range-partitioned and sorted,
    which may split an owner or even a run of duplicates. Each task counts the transitions within its
    partition and emits its first and last rows, which give the transitions across partition boundaries.
    """
    events_df = df.select(
        *map(sql.quoted, [owner_col, time_col, row_id_col, segment_col])
    ).toDF("owner", "time", "row_id", "segment")
    sorted_df = (
        events_df.dropna(subset=["owner", "time"])
        .withColumn("origin", spark_partition_id())
        .orderBy("owner", "time", "row_id", "origin")
        .select(
            "owner", "row_id", "segment", monotonically_increasing_id().alias("place")
        )
    )
    schema = sorted_df.selectExpr(
        "*", "segment AS previous", "0L AS moves"
    ).schema.toNullable()
    summaries_df = materialize(
        sorted_df.mapInArrow(_count_partition_transitions, schema), "moves"
    )

    owner_window = Window.partitionBy("owner").orderBy("place", desc("moves"))
    is_transition = lag("row_id").over(owner_window) != col("row_id")
    boundary_transitions_df = (
        summaries_df.filter("place IS NOT NULL")
        .withColumn("previous", when(is_transition, lag("segment").over(owner_window)))
        .filter("moves = 1")
    )
    from_col = f"from_{segment_col}"
    to_col = f"to_{segment_col}"
    return (
        summaries_df.unionByName(boundary_transitions_df)
        .filter("previous IS NOT NULL")
        .groupBy(col("previous").alias(from_col), col("segment").alias(to_col))
        .agg(F.sum("moves").alias("move_count"))
        .withColumn(
            "from_share",
            col("move_count")
            / F.sum("move_count").over(Window.partitionBy(sql.quoted(from_col))),
        )
    )


def _count_partition_transitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's first row (which may end a boundary transition), last row and transition counts."""
    first_row, last_row, batch_counts = None, [], []
    for batch in batches:
        table = pa.Table.from_batches([*last_row, batch])
        previous, current = table[:-1], table[1:]
        is_transition = pc.and_(
            pc.equal(previous["owner"], current["owner"]),
            pc.not_equal(previous["row_id"], current["row_id"]),
        )
        transitions = pa.table(
            {"segment": current["segment"], "previous": previous["segment"]}
        ).filter(is_transition)
        batch_counts.append(
            transitions.group_by(transitions.column_names, use_threads=False).aggregate(
                [([], "count_all")]
            )
        )
        first_row = first_row or [batch[:1]]
        last_row = [batch[-1:]]
    if first_row:
        boundary_rows = pa.Table.from_batches([*first_row, *last_row])
        boundary_rows = boundary_rows.append_column(
            "previous", pa.nulls(2)
        ).append_column("count_all", pa.array([1, 0]))
        summary = pa.concat_tables(
            [boundary_rows, *batch_counts], promote_options="default"
        )
        yield from summary.rename_columns(
            {"count_all": "moves"}
        ).combine_chunks().to_batches()
