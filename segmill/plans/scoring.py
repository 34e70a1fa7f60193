"""Score new batches and explain cluster assignments using a completed job's saved artifacts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from segmill.functions import sql
from segmill.operators.centres import Centres
from segmill.operators.clustering import ClusterModel
from segmill.operators.explanation import explain_predictions
from segmill.operators.segmenter import Segmenter
from segmill.plans.receipts import (
    StageReport,
    require_disjoint_paths,
    require_receipt,
    run_stage,
)
from segmill.plans.stages import (
    CODING_DIR,
    MODEL_FILE,
    export_result,
    read_staged,
    rounded_log_density,
)
from segmill.sources.csv_files import read_csv_with_schema
from segmill.sources.files import Folder, join
from segmill.sources.saved import load_coding
from segmill.sources.tables import read_table


def load_trained(spark: SparkSession, feature_path: str, result_path: str) -> Segmenter:
    """Load the encoding and model saved by the feature and train stages. Both must come from the same run."""
    if (
        require_receipt(spark, result_path)["source_version"]
        != require_receipt(spark, feature_path)["run_id"]
    ):
        raise ValueError(
            f"the model in {result_path} was not fitted on the features now in {feature_path}"
        )
    model = ClusterModel.from_document(Folder(spark, result_path).read_json(MODEL_FILE))
    return Segmenter(load_coding(spark, join(feature_path, CODING_DIR)), model)


def score_stage(
    spark: SparkSession,
    feature_path: str,
    result_path: str,
    batch_path: str,
    scored_path: str,
    *,
    staged: bool = False,
    csv_options: Mapping[str, str] | None = None,
    reuse: bool = False,
) -> StageReport:
    """Score a batch with a job's saved encoding and model, and export human-readable rows with their cluster.

    The batch is either CSV files matching the job's input schema or a ``staged`` table.
    Rows with unseen categories are dropped. A mixture model also outputs each component's
    probability, ``log_density`` and, if the train stage saved a cutoff, ``is_unlikely``.
    """
    require_disjoint_paths(spark, feature_path, result_path, scored_path)
    feature_receipt = require_receipt(spark, feature_path)
    train_receipt = require_receipt(spark, result_path)

    def score_batch() -> dict:
        segmenter = load_trained(spark, feature_path, result_path)
        if staged:
            df = read_staged(spark, batch_path)
        else:
            schema = StructType.fromJson(feature_receipt["facts"]["input_schema"])
            df = read_csv_with_schema(spark, batch_path, schema, **(csv_options or {}))
        return export_result(
            _score_rows(df, segmenter, train_receipt["facts"]["density_cutoff"]),
            scored_path,
        )

    stage_settings = {
        "model": train_receipt["run_id"],
        "staged": staged,
        "options": dict(csv_options or {}),
    }
    return run_stage(spark, batch_path, scored_path, stage_settings, score_batch, reuse)


def explain_result(
    spark: SparkSession, feature_path: str, result_path: str
) -> DataFrame:
    """Run :func:`explain_predictions` on every row of a job's feature table, using its saved model."""
    segmenter = load_trained(spark, feature_path, result_path)
    return explain_predictions(
        read_table(spark, feature_path),
        segmenter,
        segmenter.coding.roles.result_columns,
    )


def _score_rows(df: DataFrame, segmenter: Segmenter, cutoff: float | None) -> DataFrame:
    features = segmenter.coding.transform(df)
    model = segmenter.model
    if isinstance(model.clusters, Centres):
        return model.result(features)
    base_names = ["prediction", "log_density", "is_unlikely", "shares"]
    base_names += [f"probability_{i}" for i in range(len(model.clusters.weights))]
    prediction_col, density_col, flag_col, prob_array_col, *prob_cols = (
        sql.make_unique_names(base_names, features.columns)
    )
    scored_df = model.assign(
        features, prediction_col, probability=prob_array_col, log_density=density_col
    ).selectExpr(
        *map(sql.quoted, segmenter.coding.roles.result_columns),
        *(f"{prob_array_col}[{i}] AS {name}" for i, name in enumerate(prob_cols)),
        prediction_col,
        f"{rounded_log_density(density_col)} AS {density_col}",
    )
    return (
        scored_df
        if cutoff is None
        else scored_df.selectExpr(
            "*", f"{density_col} < {sql.double(cutoff)} AS {flag_col}"
        )
    )
