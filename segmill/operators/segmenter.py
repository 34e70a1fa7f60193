"""Combine a feature encoding and a clustering model to assign raw rows to segments."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from segmill.functions import sql
from segmill.operators.centres import Centres
from segmill.operators.clustering import ClusterModel, ModelSettings
from segmill.operators.coding import FeatureCoding, FeatureSettings
from segmill.operators.levels import PERMISSIVE_LEVEL_GATE
from segmill.operators.manifest import Manifest
from segmill.operators.scoring import should_use_codegen, with_expressions
from segmill.runtime import collect_bounded

SEGMENT = "segment_id"
DISTANCE = "squared_distance"

_MAX_PERSONA_CELLS = 2**24


@dataclass(frozen=True, eq=False)
class SegmentSummary:
    """A segment's row count and per-slot mean and variance in the encoded feature space."""

    row_count: int
    mean: np.ndarray
    variances: np.ndarray

    @property
    def spread(self) -> float:
        """The mean squared distance of the rows from their mean."""
        return self.variances.sum()


@dataclass(frozen=True)
class Segmenter:
    """Scores batch or streaming DataFrames containing the columns the encoding was fitted on."""

    coding: FeatureCoding
    model: ClusterModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        model: ModelSettings,
        features: FeatureSettings = FeatureSettings(),
    ) -> "Segmenter":
        """Fit the encoding on all of ``df`` and the model on the sample defined by its settings."""
        coding = FeatureCoding.fit(df, features)
        sample_df = coding.encode(model.sample_of(df), skip_unseen=False)
        return cls(coding, ClusterModel.fit(sample_df, replace(model, sample_share=1)))

    @classmethod
    def from_personas(
        cls, df: DataFrame, personas_df: DataFrame, id_col: str = SEGMENT
    ) -> "Segmenter":
        """Build a segmenter whose centres are personas (manually defined representative rows).

        The encoding covers the columns common to both DataFrames, regardless of cardinality, and is
        fitted on ``df`` only. Ties between equidistant personas go to the lower ID.
        """
        common_cols = [
            sql.quoted(name)
            for name in df.columns
            if name in personas_df.columns and name != id_col
        ]
        coding = FeatureCoding.fit(
            df.select(*common_cols), FeatureSettings(gate=PERMISSIVE_LEVEL_GATE)
        )
        encoded_df = coding.encode(personas_df, skip_unseen=False)
        vectors_df = encoded_df.select(
            sql.quoted(id_col), sql.quoted(Manifest.of(encoded_df).vector)
        )
        persona_rows = collect_bounded(
            vectors_df, _MAX_PERSONA_CELLS // max(coding.width, 256), "personas"
        )
        if not persona_rows:
            raise ValueError("there are no personas")
        persona_rows.sort(key=lambda row: row[0])
        points = np.array([vector.toArray() for _, vector in persona_rows])
        return cls(
            coding,
            ClusterModel(
                Centres(points, tuple(segment_id for segment_id, _ in persona_rows))
            ),
        )

    @property
    def centres(self) -> Centres:
        """The centres in the encoded feature space. Only available for k-means models without a projection."""
        if not self.model.has_coded_centres:
            raise TypeError("this needs k-means centres in the units of the coding")
        return self.model.clusters

    def with_centres(self, centres: Centres) -> "Segmenter":
        """Return a segmenter with the same encoding and the given centres."""
        return Segmenter(self.coding, ClusterModel(centres))

    def predict(
        self,
        df: DataFrame,
        prediction_col: str = "prediction",
        *,
        skip_unseen: bool = True,
    ) -> DataFrame:
        """Add each row's predicted cluster. Supports all model types."""
        if self.model.has_coded_centres:
            return self.nearest(df, prediction_col, None, skip_unseen=skip_unseen)
        features_df = self.coding.encode(df, skip_unseen=skip_unseen)
        return self.model.assign(features_df, prediction_col).drop(
            Manifest.of(features_df).vector
        )

    def nearest(
        self,
        df: DataFrame,
        segment_col: str = SEGMENT,
        distance_col: str | None = DISTANCE,
        *,
        skip_unseen: bool = False,
    ) -> DataFrame:
        """Add each row's nearest centre and the squared distance to it in the encoded feature space."""
        all_distances_col = sql.make_unique_name(
            "distances", [*df.columns, segment_col, distance_col or ""]
        )
        distances_df = self.with_distances(
            df, all_distances_col, skip_unseen=skip_unseen
        )
        return self.centres.pick_nearest(
            distances_df, all_distances_col, segment_col, distance_col
        )

    def summarize(
        self, df: DataFrame, *, skip_unseen: bool = False
    ) -> dict[int, SegmentSummary]:
        """Group rows by nearest centre and return summary statistics for each non-empty segment."""
        segment_col = sql.make_unique_name(SEGMENT, df.columns)
        features_df = self.coding.encode(
            self.nearest(df, segment_col, None), skip_unseen=skip_unseen
        )
        metrics = Summarizer.metrics("count", "mean", "variance").summary(
            sql.column(Manifest.of(features_df).vector)
        )
        return {
            segment_id: SegmentSummary(
                count, mean.toArray(), variances.toArray() * (count - 1) / count
            )
            for segment_id, (count, mean, variances) in features_df.groupBy(segment_col)
            .agg(metrics)
            .collect()
        }

    def with_distances(
        self, df: DataFrame, output_col: str, *, skip_unseen: bool = False
    ) -> DataFrame:
        """Add an array of squared distances to all centres. Small models skip building the feature vector."""
        vocabulary = self.coding.vocabulary
        scales = self.coding.scales
        use_codegen = should_use_codegen(
            len(self.centres.points), len(vocabulary.blocks) + len(scales)
        )
        if not use_codegen or vocabulary.long_levels is not None:
            features_df = self.coding.encode(df, skip_unseen=skip_unseen)
            vector_col = Manifest.of(features_df).vector
            return self.centres.with_distances(
                features_df, vector_col, output_col
            ).drop(vector_col)
        indexed_df, index_cols = vocabulary.index(df, skip_unseen=skip_unseen)
        scaled_df, scaled_cols = with_expressions(
            indexed_df, [scale.expression for scale in scales], avoid=output_col
        )
        distances_expr = self.centres.distances_expression(
            vocabulary, index_cols, scaled_cols
        )
        return scaled_df.selectExpr(
            "*", f"{distances_expr} AS {sql.quoted(output_col)}"
        ).drop(*index_cols, *scaled_cols)
