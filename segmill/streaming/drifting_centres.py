"""Streaming k-means with exponential decay of older data."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from segmill.operators.centres import Centres
from segmill.operators.segmenter import Segmenter
from segmill.sources.incremental import Delivery
from segmill.sources.journal import Journal
from segmill.sources.saved import load_segmenter
from segmill.streaming.sinks import merge_batches


@dataclass(frozen=True)
class CentreState:
    """The model after a micro-batch, with the decayed row count of each cluster."""

    segmenter: Segmenter
    weights: np.ndarray
    batch_number: int


@dataclass(frozen=True)
class StreamingCentres:
    """Cluster centres stored at ``path``, initialized from the model at ``model_path`` and reusing its encoding.

    Before each batch, the weight of all earlier rows is multiplied by ``decay``. New rows are assigned
    to their nearest centre, and each centre is updated to the weighted mean of its old and new rows.
    """

    path: str
    model_path: str
    decay: float = 0.5

    def __post_init__(self) -> None:
        if not 0 <= self.decay <= 1:
            raise ValueError(f"decay must lie between 0 and 1, not {self.decay!r}")

    def prime(self, history_df: DataFrame) -> bool:
        """Warm-start the centres from historical data. Return ``False`` if they have already been updated."""
        return self._merge(Delivery("history", -1), history_df)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Update the centres exactly once per micro-batch. Rows with an unseen categorical level are skipped."""
        return merge_batches(stream, self.path, self._merge, interval)

    def read(self, spark: SparkSession) -> CentreState:
        """Load the current state."""
        return self._state(spark, Journal(spark, self.path))

    def _state(self, spark: SparkSession, journal: Journal) -> CentreState:
        base_segmenter = load_segmenter(spark, self.model_path)
        entry = journal.latest()
        if entry is None:
            return CentreState(
                base_segmenter, np.zeros(len(base_segmenter.centres.points)), -2
            )
        updated_segmenter = base_segmenter.with_centres(
            Centres.from_document(entry["centres"])
        )
        return CentreState(
            updated_segmenter, np.array(entry["weights"]), entry["batch_number"]
        )

    def _merge(self, delivery: Delivery, batch_df: DataFrame) -> bool:
        journal = Journal(batch_df.sparkSession, self.path)
        state = self._state(batch_df.sparkSession, journal)
        if delivery.number <= state.batch_number:
            return False
        centres = state.segmenter.centres
        points = centres.points.copy()
        weights = state.weights * self.decay
        for label, summary in state.segmenter.summarize(
            batch_df, skip_unseen=True
        ).items():
            index = centres.labels.index(label)
            weights[index] += summary.row_count
            points[index] += (summary.mean - points[index]) * (
                summary.row_count / weights[index]
            )
        updated_centres = Centres(points, centres.ids).to_document()
        journal.append(
            {
                "centres": updated_centres,
                "weights": weights.tolist(),
                "batch_number": delivery.number,
            }
        )
        return True
