"""K-means model that assigns rows to their nearest cluster centre."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from segmill.functions import sql
from segmill.functions.lloyd import squared_norms
from segmill.functions.vectors import (
    to_arrow_input,
    apply_in_slices,
    to_list_array,
    to_coo_entries,
)
from segmill.operators.scoring import (
    cluster_label,
    as_non_nullable,
    should_use_codegen,
    with_slot_columns,
)
from segmill.operators.vocabulary import Vocabulary
from segmill.runtime import create_df_from_arrays


@dataclass(frozen=True, eq=False)
class Centres:
    """Cluster centres, one per row of ``points``.

    Clusters are numbered from 0 unless ``ids`` is set. Ties go to the first centre.
    """

    points: np.ndarray
    ids: tuple[int, ...] | None = None

    @classmethod
    def from_document(cls, document: dict) -> "Centres":
        """Deserialize centres from the output of :meth:`to_document`."""
        return cls(
            np.array(document["points"]), document["ids"] and tuple(document["ids"])
        )

    def to_document(self) -> dict:
        """Return the model as a JSON-serializable dict."""
        return {"points": self.points.tolist(), "ids": self.ids}

    @property
    def labels(self) -> Sequence[int]:
        """The prediction label of each cluster."""
        return self.ids or range(len(self.points))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the ``centre`` coordinates in long format, one row per ``cluster`` and ``slot``."""
        cluster_indices, slots = np.indices(self.points.shape, np.int32, sparse=True)
        columns = np.array(self.labels)[cluster_indices], slots, self.points
        return create_df_from_arrays(
            spark, columns, "cluster bigint, slot int, centre double"
        )

    def assign(
        self,
        df: DataFrame,
        vector_col: str,
        prediction: str = "prediction",
        distance: str | None = None,
    ) -> DataFrame:
        """Add the nearest cluster and, if ``distance`` names a column, the squared distance to it."""
        distances_col = sql.make_unique_name(
            "distances", [*df.columns, prediction, distance or ""]
        )
        return self.pick_nearest(
            self.with_distances(df, vector_col, distances_col),
            distances_col,
            prediction,
            distance,
        )

    def pick_nearest(
        self, df: DataFrame, distances_col: str, prediction: str, distance: str | None
    ) -> DataFrame:
        """Replace the array column ``distances_col`` with the output columns of :meth:`assign`."""
        min_distance = f"array_min({sql.quoted(distances_col)})"
        output_exprs = [
            f"{cluster_label(distances_col, min_distance, self.ids)} AS {sql.quoted(prediction)}"
        ]
        if distance:
            output_exprs.append(
                f"{as_non_nullable(min_distance)} AS {sql.quoted(distance)}"
            )
        return df.selectExpr("*", *output_exprs).drop(distances_col)

    def with_distances(
        self, df: DataFrame, vector_col: str, output_col: str
    ) -> DataFrame:
        """Add an array column of squared distances from ``vector_col`` to each centre."""
        if not should_use_codegen(*self.points.shape):
            return df.withColumn(output_col, self._batched_distances(vector_col))
        unpacked_df, slot_cols = with_slot_columns(
            df, vector_col, self.points.shape[1], avoid=output_col
        )
        distances_expr = self.distances_expression(Vocabulary(), [], slot_cols)
        return unpacked_df.selectExpr(
            "*", f"{distances_expr} AS {sql.quoted(output_col)}"
        ).drop(*slot_cols)

    def distances_expression(
        self,
        vocabulary: Vocabulary,
        index_cols: Sequence[str],
        numeric_cols: Sequence[str],
    ) -> str:
        """Build SQL for the array of squared distances from category index columns and scaled numeric columns.

        A one-hot block's contribution depends only on the category level, so it is precomputed and looked up.
        """
        distance_exprs = []
        for centre in self.points:
            terms = ["0D"]
            for index_col, block, offset in zip(
                index_cols, vocabulary.blocks, vocabulary.offsets, strict=True
            ):
                coords = np.append(centre[offset : offset + block.slots], 0)
                level_distances = coords @ coords - coords**2 + (1 - coords) ** 2
                lookup = sql.array(
                    map(sql.double, [*level_distances[:-1], coords @ coords])
                )
                terms.append(
                    f"coalesce(get({lookup}, {sql.quoted(index_col)}), {sql.double(coords @ coords)})"
                )
            for numeric_col, value in zip(
                numeric_cols, centre[vocabulary.width :], strict=True
            ):
                diff = f"({sql.quoted(numeric_col)} - {sql.double(value)})"
                terms.append(f"{diff} * {diff}")
            distance_exprs.append(" + ".join(terms))
        return sql.computed_array(distance_exprs, len(index_cols) + len(numeric_cols))

    def _batched_distances(self, vector_col: str) -> Column:
        """Compute squared distances using only each vector's stored entries.

        Coordinates are taken relative to the mean of the centres for numerical stability.
        """
        origin = self.points.mean(axis=0)
        shifted_centres = self.points - origin
        constants = squared_norms(shifted_centres) + 2 * shifted_centres @ origin
        origin_sq_norm = origin @ origin

        def compute_distances(vectors: pa.Array) -> pa.Array:
            row_indices, slots, values = to_coo_entries(vectors)

            def sum_by_row(terms: np.ndarray) -> np.ndarray:
                return np.bincount(row_indices, terms, len(vectors))

            implicit_zero_terms = np.maximum(
                origin_sq_norm - sum_by_row(origin[slots] ** 2), 0
            )
            origin_sq_distances = (
                sum_by_row((values - origin[slots]) ** 2) + implicit_zero_terms
            )
            dot_products = np.column_stack(
                [sum_by_row(values * centre[slots]) for centre in shifted_centres]
            )
            return to_list_array(
                np.maximum(
                    origin_sq_distances[:, None] + (constants - 2 * dot_products), 0
                )
            )

        @arrow_udf("array<double>")
        def centre_distances(vectors: pa.Array) -> pa.Array:
            return apply_in_slices(
                compute_distances,
                len(vectors.field("values").flatten()) // max(len(vectors), 1),
                vectors,
            )

        return centre_distances(to_arrow_input(vector_col))
