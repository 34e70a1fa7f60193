"""The ingest, feature and train stages of the clustering job, which share state only through their folders.

Each stage overwrites its output and marks it complete once fully written. With ``reuse``, a stage is
skipped if its output is complete and its input and settings are unchanged. If the upstream stage did
not finish, the stage raises an error and leaves its own output untouched.
"""

import logging
from collections.abc import Mapping
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from segmill.functions import sql
from segmill.operators.centres import Centres
from segmill.operators.clustering import ClusterModel, ModelSettings
from segmill.operators.coding import FeatureCoding, FeatureSettings
from segmill.operators.manifest import Manifest
from segmill.operators.ranking import exact_quantile
from segmill.operators.roles import ColumnRoles
from segmill.plans.receipts import (
    StageReport,
    UnfinishedError,
    require_receipt,
    run_stage,
)
from segmill.sources.csv_files import (
    has_line_break,
    read_csv,
    read_csv_with_schema,
    read_exported_csv,
    overwrite_csv,
)
from segmill.sources.files import Folder, join
from segmill.sources.saved import save_coding
from segmill.sources.tables import read_table, replace_table

log = logging.getLogger(__name__)

# The encoding is saved in the feature folder and the model in the result folder; Spark readers ignore both.
CODING_DIR = "_coding"
MODEL_FILE = "_model.json"

# Column metadata key that distinguishes an incomplete ingest from a plain Parquet table, as neither has a receipt.
_INGESTED_INTO_KEY = "segmill.ingested_into"


def ingest_stage(
    spark: SparkSession,
    csv_path: str,
    staged_path: str,
    *,
    schema: StructType | None = None,
    misfits: str | None = None,
    csv_options: Mapping[str, str] | None = None,
    reuse: bool = False,
) -> StageReport:
    """Load CSV files into a Parquet table and report its ``record_count``.

    Types are inferred unless a ``schema`` is provided; see :func:`read_csv_with_schema` for ``misfits``.
    """
    options = dict(csv_options or {})

    def ingest_csv() -> dict:
        if schema is None:
            df = read_csv(spark, csv_path, **options)
        else:
            df = read_csv_with_schema(
                spark, csv_path, schema, misfits=misfits, **options
            )
        first_col = df.columns[0]
        metadata = {_INGESTED_INTO_KEY: Folder(spark, staged_path).qualified()}
        tagged_df = df.withColumn(
            first_col, sql.column(first_col).alias(first_col, metadata=metadata)
        )
        record_count = replace_table(tagged_df, staged_path).count()
        log.info("staged %d records of %s", record_count, csv_path)
        return {"record_count": record_count}

    stage_settings = {
        "schema": schema and schema.json(),
        "misfits": misfits,
        "options": options,
    }
    return run_stage(spark, csv_path, staged_path, stage_settings, ingest_csv, reuse)


def feature_stage(
    spark: SparkSession,
    staged_path: str,
    feature_path: str,
    settings: FeatureSettings = FeatureSettings(),
    *,
    keep_intermediate: bool = False,
    reuse: bool = False,
) -> StageReport:
    """Write every staged row with its feature vector, and report the vector ``width``.

    The ordered column lists, input schema and fitted encoding are saved in the same folder.
    """

    def write_features() -> dict:
        df = read_staged(spark, staged_path)
        coding = FeatureCoding.fit(df, settings)
        features = coding.transform(
            df, skip_unseen=False, keep_intermediate=keep_intermediate
        )
        manifest = Manifest.of(features)
        replace_table(
            features.withMetadata(
                manifest.vector, manifest.metadata(coding.slot_names())
            ),
            feature_path,
        )
        save_coding(spark, coding, join(feature_path, CODING_DIR))
        return asdict(manifest) | {"input_schema": df.schema.jsonValue()}

    stage_settings = asdict(settings) | {"keep_intermediate": keep_intermediate}
    return run_stage(
        spark, staged_path, feature_path, stage_settings, write_features, reuse
    )


def train_stage(
    spark: SparkSession,
    feature_path: str,
    result_path: str,
    settings: ModelSettings = ModelSettings(),
    *,
    target: str | None = None,
    single_file: bool = False,
    unlikely_share: float | None = None,
    reuse: bool = False,
) -> StageReport:
    """Fit a model on a saved feature table and export human-readable rows with their cluster as CSV.

    ``target`` is the column exported alongside the predictions and defaults to the feature table's target.
    The model is saved in the same folder. For a mixture model with ``unlikely_share`` set, that quantile
    of the log density is also saved as the outlier cutoff. The report includes ``cluster_rows``.
    """

    def train_and_export() -> dict:
        require_receipt(spark, feature_path)
        features = read_table(spark, feature_path)
        roles = _with_target(Manifest.of(features).roles, target, features.columns)
        model = ClusterModel.fit(features, settings)
        cutoff = _density_cutoff(features, model, unlikely_share)
        metadata = export_result(
            model.result(features, roles), result_path, single_file
        )
        Folder(spark, result_path).create_json(MODEL_FILE, model.to_document())
        return metadata | {
            "cluster_rows": list(model.cluster_rows),
            "density_cutoff": cutoff,
        }

    stage_settings = asdict(settings) | {
        "target": target,
        "single_file": single_file,
        "unlikely_share": unlikely_share,
    }
    return run_stage(
        spark, feature_path, result_path, stage_settings, train_and_export, reuse
    )


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Read any Parquet table, raising an error if ingest or another Spark job has not finished writing it."""
    folder = Folder(spark, path)
    if folder.has("_temporary"):
        raise UnfinishedError(f"{path} is being written, or its writer was stopped")
    df = read_table(spark, path)
    if df.schema[0].metadata.get(_INGESTED_INTO_KEY) == folder.qualified():
        require_receipt(spark, path)
    return df


def export_result(result: DataFrame, path: str, single_file: bool = False) -> dict:
    """Overwrite a folder with CSV output and return the metadata that :func:`read_result` needs."""
    observation = Observation()
    overwrite_csv(
        result.observe(observation, has_line_break(result).alias("line_breaks")),
        path,
        single_file=single_file,
    )
    return {
        "schema": result.schema.jsonValue(),
        "line_breaks": bool(observation.get["line_breaks"]),
    }


def read_result(spark: SparkSession, result_path: str) -> DataFrame:
    """Read a completed result folder using its saved schema. Files without multiline fields are splittable."""
    metadata = require_receipt(spark, result_path)["facts"]
    return read_exported_csv(
        spark,
        result_path,
        StructType.fromJson(metadata["schema"]),
        line_breaks=metadata["line_breaks"],
    )


def rounded_log_density(column: str) -> str:
    """Return SQL rounding a log density to six decimals, so float error cannot split equal rows across a cutoff."""
    return f"rint({column} * 1e6) / 1e6"


def _density_cutoff(
    features: DataFrame, model: ClusterModel, quantile: float | None
) -> float | None:
    if quantile is None or isinstance(model.clusters, Centres):
        return None
    prediction_col, density_col = sql.make_unique_names(
        ["prediction", "log_density"], features.columns
    )
    scored_df = model.assign(features, prediction_col, log_density=density_col)
    return exact_quantile(
        scored_df.selectExpr(rounded_log_density(density_col)), quantile
    )


def _with_target(
    roles: ColumnRoles, target: str | None, columns: list[str]
) -> ColumnRoles:
    if not target:
        return roles
    if target not in columns:
        raise ValueError(f"the feature table has no column named {target!r}")
    if target in roles.numeric + roles.categorical:
        raise ValueError(
            f"{target!r} cannot be the target: the feature table counts it among its features"
        )
    return replace(
        roles,
        target=target,
        passthrough=tuple(name for name in roles.passthrough if name != target),
    )
