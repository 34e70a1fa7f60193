"""Schema-driven feature encoding and clustering of tables on Apache Spark."""

import sys

from pyspark import cloudpickle

from segmill.operators.clustering import (
    ClusterModel,
    ModelSettings,
    cluster_features,
    cluster_table,
)
from segmill.operators.coding import FeatureCoding, FeatureSettings, featurize
from segmill.operators.levels import LevelGate
from segmill.operators.points import Stopping
from segmill.operators.segmenter import Segmenter
from segmill.plans.job import JobPaths, run_job
from segmill.plans.receipts import UnfinishedError
from segmill.plans.scoring import explain_result, load_trained, score_stage
from segmill.plans.stages import feature_stage, ingest_stage, read_result, train_stage
from segmill.sources.saved import (
    load_coding,
    load_segmenter,
    save_coding,
    save_segmenter,
)

# Pickle the few functions that run in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "ClusterModel",
    "FeatureCoding",
    "FeatureSettings",
    "JobPaths",
    "LevelGate",
    "ModelSettings",
    "Segmenter",
    "Stopping",
    "UnfinishedError",
    "cluster_features",
    "cluster_table",
    "explain_result",
    "feature_stage",
    "featurize",
    "ingest_stage",
    "load_coding",
    "load_segmenter",
    "load_trained",
    "read_result",
    "run_job",
    "save_coding",
    "save_segmenter",
    "score_stage",
    "train_stage",
]
