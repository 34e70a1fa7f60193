"""Assign incoming rows to segments and maintain the derived segment tables incrementally.

All jobs score with the snapshot of the feature encoding and centres saved at ``model_path``, and
skip rows with a categorical level that the encoding has not seen.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from segmill.functions import sql
from segmill.operators.segmenter import DISTANCE, SEGMENT
from segmill.sources.incremental import Delivery, IncrementalTable
from segmill.sources.saved import load_segmenter
from segmill.streaming.sinks import append_to_table, merge_batches
from segmill.streaming.state import state_settings


def start_scoring(
    stream: DataFrame,
    model_path: str,
    result_path: str,
    keep: Sequence[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Append each row's ``keep`` columns, segment and squared distance to a Parquet table."""
    return append_to_table(
        _score_stream(stream, model_path, keep), result_path, interval
    )


@dataclass(frozen=True)
class DailySegmentCounts:
    """A table of row counts and mean squared distances by segment and event date (from ``happened``).

    Rows are deduplicated by ``row_id`` and counted on their event date. There is no watermark, so late
    data is never dropped. The trade-off is that IDs stay in the on-disk state store indefinitely. The
    store has ``state_partitions`` partitions, defaulting to the session's shuffle partition count.
    """

    path: str
    row_id: str
    happened: str
    state_partitions: int | None = None

    def start(
        self, stream: DataFrame, model_path: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that updates the table after each micro-batch."""
        valid_stream = stream.filter(sql.column(self.happened).isNotNull())
        deduplicated_stream = _score_stream(
            valid_stream, model_path, [self.row_id, self.happened]
        ).dropDuplicates([self.row_id])
        with state_settings(stream.sparkSession, self.state_partitions):
            return merge_batches(deduplicated_stream, self.path, self._merge, interval)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return ``row_count`` and ``mean_squared_distance`` for each ``day`` and segment."""
        mean_expr = "distance_sum / row_count AS mean_squared_distance"
        return (
            self._table(spark).read().selectExpr("day", SEGMENT, "row_count", mean_expr)
        )

    def _merge(self, delivery: Delivery, batch_df: DataFrame) -> bool:
        day_expr = f"CAST({sql.quoted(self.happened)} AS DATE) AS day"
        metrics_df = batch_df.selectExpr(
            day_expr, SEGMENT, "1L AS row_count", f"{DISTANCE} AS distance_sum"
        )
        return self._table(batch_df.sparkSession).merge(
            delivery, self._added_up(metrics_df)
        )

    def _table(self, spark: SparkSession) -> IncrementalTable:
        return IncrementalTable(spark, self.path, self._added_up)

    @staticmethod
    def _added_up(metrics_df: DataFrame) -> DataFrame:
        return metrics_df.groupBy("day", SEGMENT).agg(
            *(F.sum(name).alias(name) for name in ("row_count", "distance_sum"))
        )


@dataclass(frozen=True)
class CurrentSegments:
    """A table with the segment of the latest row per ``owner``, ordered by ``happened`` and then ``row_id``.

    The latest row is selected with a max aggregation, so out-of-order and duplicate rows do not affect
    the result, and the stream needs no state besides the table.
    """

    path: str
    owner: str
    row_id: str
    happened: str

    def start(
        self, stream: DataFrame, model_path: str, interval: str | None = None
    ) -> StreamingQuery:
        """Upsert each micro-batch. Rows with a null owner or event time are skipped."""
        valid_stream = stream.filter(
            sql.column(self.owner).isNotNull() & sql.column(self.happened).isNotNull()
        )
        scored_stream = _score_stream(
            valid_stream, model_path, [self.owner, self.happened, self.row_id]
        )
        return merge_batches(scored_stream, self.path, self._merge, interval)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the event time, ID and segment of the latest row for each owner."""
        return self._table(spark).read()

    def _merge(self, delivery: Delivery, batch_df: DataFrame) -> bool:
        return self._table(batch_df.sparkSession).merge(
            delivery, self._latest(batch_df)
        )

    def _table(self, spark: SparkSession) -> IncrementalTable:
        return IncrementalTable(spark, self.path, self._latest)

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_expr = F.max(
            struct(*map(sql.quoted, [self.happened, self.row_id, SEGMENT]))
        ).alias("latest")
        return (
            df.groupBy(sql.quoted(self.owner))
            .agg(latest_expr)
            .select(sql.quoted(self.owner), "latest.*")
        )


def _score_stream(stream: DataFrame, model_path: str, keep: Sequence[str]) -> DataFrame:
    segmenter = load_segmenter(stream.sparkSession, model_path)
    return segmenter.nearest(stream, skip_unseen=True).select(
        *map(sql.quoted, keep), SEGMENT, DISTANCE
    )
