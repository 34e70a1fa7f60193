"""Gaussian mixture models with full or diagonal covariances, and DataFrame scoring."""

import base64
import zlib
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg

from segmill.functions import sql
from segmill.functions.blocks import Block
from segmill.functions.gaussians import (
    Component,
    pruned_log_scores,
    diagonal_log_scores,
    factored,
    symmetric_from_lower_triangle,
)
from segmill.functions.vectors import (
    to_arrow_input,
    apply_in_slices,
    to_list_array,
    to_matrix,
)
from segmill.operators.scoring import (
    cluster_label,
    as_non_nullable,
    should_use_codegen,
    with_slot_columns,
)
from segmill.runtime import create_df_from_arrays, collect_bounded

PARAMETERS_SCHEMA = "component bigint, slot_i int, slot_j int, weight double, centre double, covariance double"

_MAX_INPUT_COMPONENTS = 10_000


class _BaseMixture(ABC):
    """Base class that derives predictions from per-component log scores."""

    weights: np.ndarray
    ids: tuple[int, ...] | None = None

    def assign(
        self,
        df: DataFrame,
        vector_col: str,
        prediction: str = "prediction",
        probability: str | None = None,
        log_density: str | None = None,
    ) -> DataFrame:
        """Add the most likely component and, if their columns are named, the posterior array and log density.

        Scores are shifted by the row maximum (log-sum-exp), so posteriors stay accurate for extreme outliers.
        """
        output_cols = [name for name in (prediction, probability, log_density) if name]
        scores_col, max_col, exp_col, sum_col = sql.make_unique_names(
            ["scores", "best", "odds", "total"], [*df.columns, *output_cols]
        )
        component_indices = range(len(self.weights))
        exprs_by_col = {
            prediction: cluster_label(scores_col, max_col, self.ids),
            probability: sql.array(
                f"{exp_col}[{idx}] / {sum_col}" for idx in component_indices
            ),
            log_density: as_non_nullable(f"{max_col} + ln({sum_col})"),
        }
        scored_df = self._with_scores(df, vector_col, scores_col).selectExpr(
            "*", f"array_max({scores_col}) AS {max_col}"
        )
        if probability or log_density:
            exp_sql = sql.computed_array(
                [f"exp({scores_col}[{idx}] - {max_col})" for idx in component_indices]
            )
            sum_sql = " + ".join(f"{exp_col}[{idx}]" for idx in component_indices)
            scored_df = scored_df.selectExpr("*", f"{exp_sql} AS {exp_col}").selectExpr(
                "*", f"{sum_sql} AS {sum_col}"
            )
        output_exprs = (
            f"{exprs_by_col[name]} AS {sql.quoted(name)}" for name in output_cols
        )
        return scored_df.selectExpr("*", *output_exprs).drop(
            scores_col, max_col, exp_col, sum_col
        )

    @abstractmethod
    def _with_scores(
        self, df: DataFrame, vector_col: str, output_col: str
    ) -> DataFrame:
        """Add an array column holding log(weight * density) for each component."""


@dataclass(frozen=True, eq=False)
class Mixture(_BaseMixture):
    """Full-covariance mixture. Components are numbered from 0 unless ``ids`` is set; ties go to the first."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    ids: tuple[int, ...] | None = None

    @classmethod
    def from_table(cls, components_df: DataFrame) -> "Mixture":
        """Load from ``component_id``, ``weight``, ``centre`` and row-major ``covariance`` columns, ordered by id."""
        params_df = components_df.select(
            "component_id", "weight", "centre", "covariance"
        )
        ids, weights, means, covariances = zip(
            *sorted(collect_bounded(params_df, _MAX_INPUT_COMPONENTS, "components"))
        )
        width = len(means[0])
        return cls(
            np.array(weights),
            np.array(means),
            np.reshape(covariances, (len(ids), width, width)),
            ids,
        )

    @classmethod
    def from_document(cls, document: dict) -> "Mixture":
        """Deserialize a mixture from the output of :meth:`to_document`."""
        means = np.array(document["means"])
        triangles = np.frombuffer(
            zlib.decompress(base64.b64decode(document["lower_triangles"])), "<f8"
        )
        covariances = np.array(
            [
                symmetric_from_lower_triangle(triangle, means.shape[1])
                for triangle in triangles.reshape(len(means), -1)
            ]
        )
        return cls(
            np.array(document["weights"]),
            means,
            covariances,
            document["ids"] and tuple(document["ids"]),
        )

    def to_document(self) -> dict:
        """Return the model as a JSON-serializable dict. Covariances can be large, so they are compressed."""
        triangles = (
            self.covariances[:, np.tri(self.means.shape[1], dtype=bool)]
            .astype("<f8")
            .tobytes()
        )
        return {
            "weights": self.weights.tolist(),
            "means": self.means.tolist(),
            "lower_triangles": base64.b64encode(zlib.compress(triangles, 1)).decode(),
            "ids": self.ids,
        }

    @property
    def labels(self) -> Sequence[int]:
        """The prediction label of each component."""
        return self.ids or range(len(self.weights))

    @property
    def free_parameters(self) -> int:
        """The number of free parameters in the model."""
        k, width = self.means.shape
        return k * (1 + width + width * (width + 1) // 2) - 1

    def components(self) -> list[Component]:
        """Return the components, factorized for scoring."""
        return list(map(factored, self.weights, self.means, self.covariances))

    def parameters(self) -> Iterator[tuple]:
        """Yield one ``PARAMETERS_SCHEMA`` record per component and pair of slots."""
        for (idx, i, j), covariance in np.ndenumerate(self.covariances):
            yield self.labels[idx], i, j, self.weights[idx], self.means[
                idx, i
            ], covariance

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the :meth:`parameters` as a DataFrame."""
        idx, i, j = np.indices(self.covariances.shape, np.int32, sparse=True)
        columns = (
            np.array(self.labels)[idx],
            i,
            j,
            self.weights[idx],
            self.means[idx, i],
            self.covariances,
        )
        return create_df_from_arrays(spark, columns, PARAMETERS_SCHEMA)

    def _with_scores(
        self, df: DataFrame, vector_col: str, output_col: str
    ) -> DataFrame:
        k, width = self.means.shape
        terms_per_component = width * (width + 3) // 2
        if not should_use_codegen(k, terms_per_component):
            return df.withColumn(output_col, self._batched_scores(vector_col))
        unpacked_df, slot_cols = with_slot_columns(
            df, vector_col, width, avoid=output_col
        )
        scores_sql = sql.computed_array(
            [
                _score_expression(component, slot_cols)
                for component in self.components()
            ],
            terms_per_component,
        )
        return unpacked_df.selectExpr("*", f"{scores_sql} AS {output_col}").drop(
            *slot_cols
        )

    def _batched_scores(self, vector_col: str) -> Column:
        components = [tuple(component) for component in self.components()]
        width = self.means.shape[1]

        def score_slice(vectors: pa.Array) -> pa.Array:
            return to_list_array(
                pruned_log_scores(to_matrix(vectors, width), components).T
            )

        @arrow_udf("array<double>")
        def component_scores(vectors: pa.Array) -> pa.Array:
            return apply_in_slices(score_slice, width, vectors)

        return component_scores(to_arrow_input(vector_col))


@dataclass(frozen=True, eq=False)
class DiagonalMixture(_BaseMixture):
    """Diagonal-covariance mixture. The leading ``level_slots`` slots are one-hot; ties go to the first component."""

    weights: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    level_slots: int

    @classmethod
    def from_document(cls, document: dict) -> "DiagonalMixture":
        """Deserialize a mixture from the output of :meth:`to_document`."""
        return cls(
            *(np.array(document[name]) for name in ("weights", "means", "variances")),
            document["level_slots"],
        )

    def to_document(self) -> dict:
        """Return the model as a JSON-serializable dict."""
        return {name: np.asarray(value).tolist() for name, value in vars(self).items()}

    @property
    def free_parameters(self) -> int:
        """The number of free parameters in the model."""
        return self.weights.size + self.means.size + self.variances.size - 1

    def factors(self) -> tuple[np.ndarray, ...]:
        """Precompute the model arguments for :func:`diagonal_log_scores`."""
        level_means, numeric_means = np.hsplit(self.means, [self.level_slots])
        level_precisions, numeric_precisions = np.hsplit(
            1 / self.variances, [self.level_slots]
        )
        constant_terms = np.log(2 * np.pi * self.variances).sum(axis=1) + (
            level_means**2 * level_precisions
        ).sum(axis=1)
        return (
            np.log(self.weights) - constant_terms / 2,
            (0.5 - level_means) * level_precisions,
            numeric_means,
            numeric_precisions,
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return ``weight``, ``centre`` and ``variance`` per ``component`` and ``slot``."""
        idx, slot = np.indices(self.means.shape, np.int32, sparse=True)
        columns = idx, slot, self.weights[idx], self.means, self.variances
        return create_df_from_arrays(
            spark,
            columns,
            "component int, slot int, weight double, centre double, variance double",
        )

    def _with_scores(
        self, df: DataFrame, vector_col: str, output_col: str
    ) -> DataFrame:
        broadcast_factors = df.sparkSession.sparkContext.broadcast(self.factors())
        width = self.means.shape[1]
        level_slots = self.level_slots

        @arrow_udf("array<double>")
        def component_scores(vectors: pa.Array) -> pa.Array:
            return to_list_array(
                diagonal_log_scores(
                    Block.of(vectors, width, level_slots), *broadcast_factors.value
                ).T
            )

        return df.withColumn(output_col, component_scores(to_arrow_input(vector_col)))


def mean_log_densities(
    df: DataFrame, vector_col: str, mixtures: Sequence[_BaseMixture]
) -> list[float | None]:
    """Compute each mixture's mean log density in a single scan; each is ``None`` if ``df`` is empty."""
    scored_df = df.select(sql.column(vector_col).alias("vector"))
    for idx, mixture in enumerate(mixtures):
        scored_df = mixture.assign(
            scored_df, "vector", log_density=f"density_{idx}"
        ).drop("prediction")
    return list(
        scored_df.agg(*(avg(f"density_{idx}") for idx in range(len(mixtures)))).first()
    )


def _score_expression(component: Component, slot_cols: Sequence[str]) -> str:
    """Build SQL for one component's log score, as a quadratic form in the deviations from its mean."""
    precision = np.diag(component.precisions)
    precision[np.ix_(component.linked, component.linked)] = (
        component.whitener.T @ component.whitener
    )
    deltas = [
        f"({slot_col} - {sql.double(mean)})"
        for slot_col, mean in zip(slot_cols, component.mean)
    ]
    coefficients = np.tril(precision) - np.diag(precision.diagonal() / 2)
    terms = [
        f"{delta} * ({' + '.join(f'{sql.double(coefficients[i, j])} * {deltas[j]}' for j in range(i + 1))})"
        for i, delta in enumerate(deltas)
    ]
    return f"{sql.double(component.log_scale)} - ({' + '.join(terms)})"
