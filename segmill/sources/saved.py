"""Persist fitted feature encodings and models so that later batches can be scored without refitting.

Saving to an existing path atomically commits a new version; loading reads the latest version.
"""

from dataclasses import asdict, astuple

from pyspark.sql import SparkSession

from segmill.operators.assembly import Scale
from segmill.operators.clustering import ClusterModel
from segmill.operators.coding import FeatureCoding
from segmill.operators.roles import ColumnRoles
from segmill.operators.segmenter import Segmenter
from segmill.operators.vocabulary import LEVELS_SCHEMA, Vocabulary
from segmill.sources.files import join
from segmill.sources.journal import Journal


def save_coding(spark: SparkSession, coding: FeatureCoding, path: str) -> None:
    """Save a feature encoding as a self-contained artifact at ``path``."""
    _save_artifacts(spark, coding, None, path)


def save_segmenter(spark: SparkSession, segmenter: Segmenter, path: str) -> None:
    """Save a feature encoding together with its model."""
    _save_artifacts(spark, segmenter.coding, segmenter.model.to_document(), path)


def load_coding(spark: SparkSession, path: str) -> FeatureCoding:
    """Load the feature encoding at ``path``, whether it was saved alone or with a model."""
    return _load_artifacts(spark, path)[0]


def load_segmenter(spark: SparkSession, path: str) -> Segmenter:
    """Load the feature encoding and model saved at ``path``."""
    coding, model = _load_artifacts(spark, path)
    if model is None:
        raise ValueError(f"{path} holds a coding but no model")
    return Segmenter(coding, ClusterModel.from_document(model))


def _save_artifacts(
    spark: SparkSession, coding: FeatureCoding, model: dict | None, path: str
) -> None:
    journal = Journal(spark, path)
    long_levels_folder = None
    if coding.vocabulary.long_levels is not None:
        long_levels_folder = journal.new_data_name()
        coding.vocabulary.long_levels.write.parquet(join(path, long_levels_folder))
    journal.append(
        {
            "roles": asdict(coding.roles),
            "scales": [astuple(scale) for scale in coding.scales],
            "vocabulary": coding.vocabulary.to_document(),
            "long_levels": long_levels_folder,
            "model": model,
        }
    )


def _load_artifacts(
    spark: SparkSession, path: str
) -> tuple[FeatureCoding, dict | None]:
    entry = Journal(spark, path).latest()
    if entry is None:
        raise FileNotFoundError(f"nothing has been saved in {path}")
    long_levels_df = entry["long_levels"] and spark.read.schema(LEVELS_SCHEMA).parquet(
        join(path, entry["long_levels"])
    )
    coding = FeatureCoding(
        ColumnRoles.from_document(entry["roles"]),
        Vocabulary.from_document(entry["vocabulary"], long_levels_df),
        tuple(Scale(*scale) for scale in entry["scales"]),
    )
    return coding, entry["model"]
