"""Fit a separate k-means model for each group of a DataFrame, regardless of group size."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, count, expr, struct
from pyspark.sql.types import IntegerType, StructField, StructType

from segmill.functions import sql
from segmill.functions.blocks import Block
from segmill.functions.lloyd import nearest_centres
from segmill.operators.kmeans import KMEANS_STOPPING, seeded_kmeans
from segmill.operators.points import (
    FitCoroutine,
    Stopping,
    cached_blocks,
    fit_single_block,
    run_grouped_fits,
)

# Maximum number of values across the models of all large groups, which are broadcast together.
_MOST_SHARED_CELLS = 2**21


@dataclass(frozen=True)
class GroupedKMeans:
    """Clusters every ``group`` by the numeric ``columns``, imputed and scaled within that group.

    A group with at most ``task_rows`` rows is fitted in a single task. Larger groups stay distributed
    and are fitted together, sharing passes over the data. Both paths run the same algorithm, so
    ``task_rows`` does not affect the cluster assignments.
    """

    group: str
    columns: Sequence[str]
    k: int
    seed: int
    stopping: Stopping = KMEANS_STOPPING
    task_rows: int = 200_000

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` from the model of each row's group. Null keys form their own group."""
        prediction_col, stats_col = sql.make_unique_names(
            ["prediction", "large_group"], df.columns
        )
        max_groups = _MOST_SHARED_CELLS // (self.k * len(self.columns))
        large_groups = (
            self._group_scales(df)
            .filter(col("row_count") > self.task_rows)
            .limit(max_groups + 1)
            .toArrow()
        )
        if len(large_groups) > max_groups:
            raise ValueError(
                f"over {max_groups:,} groups have more than {self.task_rows:,} rows; raise task_rows"
            )
        if not len(large_groups):
            return self._fit_in_tasks(df, prediction_col)
        large_groups_df = df.sparkSession.createDataFrame(
            large_groups.append_column("number", [np.arange(len(large_groups))])
        )
        join_condition = sql.column(self.group).eqNullSafe(col(f"{stats_col}.key"))
        joined_df = df.join(
            broadcast(large_groups_df.select(struct("*").alias(stats_col))),
            join_condition,
            "left",
        )
        small_predictions_df = self._fit_in_tasks(
            joined_df.filter(col(stats_col).isNull()).drop(stats_col), prediction_col
        )
        return small_predictions_df.union(
            self._fit_spread(
                joined_df.filter(col(stats_col).isNotNull()),
                stats_col,
                len(large_groups),
                prediction_col,
            )
        )

    def _fitting(self) -> FitCoroutine:
        return seeded_kmeans(
            np.zeros(len(self.columns)), 1.0, self.k, self.seed, self.stopping
        )

    def _fit_in_tasks(self, df: DataFrame, prediction_col: str) -> DataFrame:
        def cluster_group(table: pa.Table) -> pa.Table:
            values = np.column_stack(
                [
                    table[name].cast(pa.float64(), safe=False).to_numpy()
                    for name in self.columns
                ]
            )
            points = _standardize(values)
            centres, *_ = fit_single_block(Block.of_numbers(points), self._fitting())
            return table.append_column(
                prediction_col, pa.array(nearest_centres(points, centres), pa.int32())
            )

        schema = StructType([*df.schema, StructField(prediction_col, IntegerType())])
        return df.groupBy(sql.column(self.group)).applyInArrow(cluster_group, schema)

    def _fit_spread(
        self, df: DataFrame, stats_col: str, group_count: int, prediction_col: str
    ) -> DataFrame:
        group_id_expr = col(f"{stats_col}.number")
        point_expr = expr(self._standardized(f"{stats_col}.scales"))

        def split_by_group(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, Block]]:
            for batch in batches:
                yield from (
                    (group_id, Block.of_numbers(points))
                    for group_id, _, points in _iter_groups(*batch.columns)
                )

        with cached_blocks(
            df.select(group_id_expr, point_expr.alias("point")), split_by_group
        ) as blocks:
            coroutines = [self._fitting() for _ in range(group_count)]
            fits = run_grouped_fits(
                blocks,
                coroutines,
                range(group_count),
                8 * group_count * self.k * len(self.columns),
            )
        broadcast_centres = df.sparkSession.sparkContext.broadcast(
            [centres for centres, *_ in fits]
        )

        @arrow_udf("int")
        def predict_by_group(group_ids: pa.Array, vectors: pa.Array) -> pa.Array:
            predictions = np.zeros(len(group_ids), np.int32)
            for group_id, row_indices, points in _iter_groups(group_ids, vectors):
                predictions[row_indices] = nearest_centres(
                    points, broadcast_centres.value[group_id]
                )
            return pa.array(predictions)

        return df.withColumn(
            prediction_col, predict_by_group(group_id_expr, point_expr)
        ).drop(stats_col)

    def _group_scales(self, df: DataFrame) -> DataFrame:
        """Return ``row_count`` and ``scales`` (each column's mean and post-imputation stddev) per group ``key``."""
        scale_exprs = []
        for x in map(sql.present_number, self.columns):
            stddev_expr = f"IF(min({x}) < max({x}), sqrt(var_pop({x}) * count({x}) / (count(*) - 1)), 0D)"
            scale_exprs.append(
                f"named_struct('mean', avg({x}), 'deviation', {stddev_expr})"
            )
        return df.groupBy(sql.column(self.group).alias("key")).agg(
            count("*").alias("row_count"), expr(sql.array(scale_exprs)).alias("scales")
        )

    def _standardized(self, scales_col: str) -> str:
        return sql.array(
            f"coalesce(try_divide({sql.present_number(name)} - {scales_col}[{i}].mean, {scales_col}[{i}].deviation), 0D)"
            for i, name in enumerate(self.columns)
        )


def _iter_groups(
    group_ids: pa.Array, vectors: pa.Array
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(group_id, row_indices, points)`` for each group in a batch."""
    groups = group_ids.to_numpy()
    points = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    order = np.argsort(groups, kind="stable")
    for row_indices in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
        yield int(groups[row_indices[0]]), row_indices, points[row_indices]


def _standardize(values: np.ndarray) -> np.ndarray:
    """Impute, centre and scale each column. Centring shifts all points equally, so it does not affect clusters."""
    is_present = ~np.isnan(values)
    has_variance = np.fmin.reduce(values) < np.fmax.reduce(values)
    means = np.nansum(values, axis=0) / np.maximum(is_present.sum(axis=0), 1)
    centred = np.where(is_present & has_variance, values - means, 0)
    stddevs = np.sqrt((centred**2).sum(axis=0) / max(len(values) - 1, 1))
    return centred / np.where(stddevs > 0, stddevs, 1)
