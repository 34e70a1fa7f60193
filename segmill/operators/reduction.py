"""Dimensionality reduction of feature vectors with principal component analysis (PCA)."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from segmill.functions.blocks import Block
from segmill.functions.vectors import to_arrow_input, to_dense_vectors, to_matrix
from segmill.operators.manifest import Manifest
from segmill.operators.points import AggregationPass, cached_points

MAX_SCATTER_MATRIX_DIM = 4096


@dataclass(frozen=True, eq=False)
class PrincipalAxes:
    """A PCA model: the mean, one unit-length row of ``axes`` per component, and the total explained variance ratio."""

    mean: np.ndarray
    axes: np.ndarray
    kept_variance: float

    @classmethod
    def fit(cls, features: DataFrame, num_components: int) -> "PrincipalAxes":
        """Compute the exact scatter matrix over all rows and take its leading eigenvectors."""
        manifest = Manifest.of(features)
        if manifest.width > MAX_SCATTER_MATRIX_DIM:
            raise ValueError(
                f"a scatter matrix of {manifest.width:,} slots is too large; set max_levels"
            )
        with cached_points(features, row_cost=manifest.width) as points:
            (scatter,) = points.aggregate(
                AggregationPass(_compute_scatter_matrix, (points.extent.mean,)),
                8 * manifest.width**2,
            )
        eigenvalues, eigenvectors = np.linalg.eigh(scatter)
        axes = eigenvectors.T[::-1][:num_components]
        signs = np.sign(
            np.take_along_axis(axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1)
        )
        explained_variance_ratio = (
            eigenvalues[::-1][:num_components].sum() / scatter.trace()
            if scatter.trace()
            else 1.0
        )
        return cls(points.extent.mean, axes * signs, float(explained_variance_ratio))

    @classmethod
    def from_document(cls, document: dict) -> "PrincipalAxes":
        """Deserialize a model from the output of :meth:`to_document`."""
        return cls(
            np.array(document["mean"]),
            np.array(document["axes"]),
            document["kept_variance"],
        )

    def to_document(self) -> dict:
        """Return the model as a JSON-serializable dict."""
        return {
            "mean": self.mean.tolist(),
            "axes": self.axes.tolist(),
            "kept_variance": self.kept_variance,
        }

    def project(self, features: DataFrame) -> DataFrame:
        """Replace each feature vector with its centred, unscaled projection onto the principal axes."""
        mean, axes = self.mean, self.axes

        @arrow_udf(VectorUDT())
        def project_vectors(vectors: pa.Array) -> pa.Array:
            return to_dense_vectors((to_matrix(vectors, len(mean)) - mean) @ axes.T)

        manifest = replace(Manifest.of(features), width=len(axes), level_slots=0)
        projected_df = features.withColumn(
            manifest.vector, project_vectors(to_arrow_input(manifest.vector))
        )
        return projected_df.withMetadata(manifest.vector, manifest.metadata())


def _compute_scatter_matrix(block: Block, mean: np.ndarray) -> tuple[np.ndarray]:
    centred = block.dense() - mean
    return (centred.T @ centred,)
