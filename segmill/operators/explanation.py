"""Explain each row's cluster assignment by its top contributing feature."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from segmill.functions import sql
from segmill.functions.blocks import Block
from segmill.functions.lloyd import squared_norms
from segmill.functions.vectors import to_arrow_input
from segmill.operators.lookup import Lookup
from segmill.operators.manifest import Manifest
from segmill.operators.segmenter import Segmenter

_CELLS_PER_BATCH = 2**20


def explain_predictions(
    features: DataFrame, segmenter: Segmenter, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns with ``prediction``, ``runner_up``, ``column_name`` and ``level_text``.

    The runner-up is the other cluster with the nearest mean. The reported feature is the one whose
    squared difference from that mean most exceeds its squared difference from the assigned cluster's mean.
    Its level is null if it is numeric. If all rows are in one cluster, the last three columns are null.
    """
    spark = features.sparkSession
    manifest = Manifest.of(features)
    vector_col, cluster_col, reason_col, slot_name_col = sql.make_unique_names(
        ["coded", "own_cluster", "reason", "slot_name"], features.columns
    )
    # Copy the vector column, because a model with principal axes overwrites it.
    assigned_df = segmenter.model.assign(
        features.select(sql.column(manifest.vector).alias(vector_col), "*"), cluster_col
    )
    mean_rows = sorted(
        assigned_df.groupBy(cluster_col)
        .agg(Summarizer.mean(col(vector_col)))
        .collect(),
        key=lambda row: row[0],
    )
    labels = np.array([label for label, _ in mean_rows])
    broadcast_means = spark.sparkContext.broadcast(
        np.array([mean.toArray() for _, mean in mean_rows])
    )
    width = manifest.width
    level_slots = manifest.level_slots

    @arrow_udf("struct<runner_up: int, slot: int>")
    def explain_batch(vectors: pa.Array, clusters: pa.Array) -> pa.Array:
        block = Block.of(vectors, width, level_slots)
        assigned_idx = np.searchsorted(labels, clusters.to_numpy())
        chunk_size = max(1, _CELLS_PER_BATCH // width)
        chunks = (
            slice(start, start + chunk_size)
            for start in range(0, len(assigned_idx), chunk_size)
        )
        runner_up_idx, slots = np.hstack(
            [
                _find_runner_up_and_slot(
                    block.take(chunk).dense(),
                    assigned_idx[chunk],
                    broadcast_means.value,
                )
                for chunk in chunks
            ]
        )
        columns = [labels[runner_up_idx].astype(np.int32), slots.astype(np.int32)]
        return pa.StructArray.from_arrays(
            columns, ["runner_up", "slot"], mask=pa.array(runner_up_idx == assigned_idx)
        )

    explained_df = assigned_df.withColumn(
        reason_col, explain_batch(to_arrow_input(vector_col), cluster_col)
    )
    slot = col(f"{reason_col}.slot")
    coding = segmenter.coding
    max_name_length = max(
        [*(block.longest_bytes for block in coding.vocabulary.blocks), 0]
    ) + max(map(len, features.columns))
    slot_names_df = coding.layout(spark).select(
        "slot", struct("column_name", "level_text")
    )
    enriched_df = Lookup(
        slot_names_df, width, 2 * max_name_length, explained_df.groupBy(slot).count()
    ).attach(explained_df, slot, slot_name_col)
    output_cols = sql.make_unique_names(
        ["prediction", "runner_up", "column_name", "level_text"], keep
    )
    exprs = [
        cluster_col,
        f"{reason_col}.runner_up",
        f"{slot_name_col}.column_name",
        f"{slot_name_col}.level_text",
    ]
    return enriched_df.selectExpr(
        *map(sql.quoted, keep),
        *(f"{expr} AS {alias}" for expr, alias in zip(exprs, output_cols)),
    )


def _find_runner_up_and_slot(
    points: np.ndarray, assigned_idx: np.ndarray, means: np.ndarray
) -> np.ndarray:
    """Return a ``(2, n)`` array of each point's runner-up index in ``means`` and its top contributing slot."""
    distances = np.column_stack([squared_norms(points - mean) for mean in means])
    distances[np.arange(len(points)), assigned_idx] = np.inf
    runner_up_idx = distances.argmin(axis=1)
    return np.stack(
        [
            runner_up_idx,
            (
                (points - means[runner_up_idx]) ** 2
                - (points - means[assigned_idx]) ** 2
            ).argmax(axis=1),
        ]
    )
