"""Queries that run the file-based clustering job end to end or by stage and return its persisted output."""

from pyspark.sql import DataFrame, SparkSession

from segmill.functions.vectors import explode_nonzero_slots
from segmill.operators.clustering import ModelSettings
from segmill.operators.coding import FeatureSettings
from segmill.operators.manifest import Manifest
from segmill.operators.roles import cast_ints_to_double, fill_missing_strings
from segmill.plans.job import DEFAULT_TARGET, JobPaths, run_job
from segmill.plans.requests import CHECKS, check_requests, run_requests
from segmill.plans.scoring import explain_result, score_stage
from segmill.plans.stages import feature_stage, ingest_stage, read_result, train_stage
from segmill.queries.common import (
    SETTINGS,
    load_contacts_and_personas,
    union_table_reports,
    select_and_cast,
    write_scratch_features,
    write_uploaded_csv_files,
)
from segmill.runtime import create_local_df
from segmill.sources.csv_files import read_exported_csv, overwrite_csv
from segmill.sources.scratch import create_scratch_folder
from segmill.sources.tables import load_table, read_table, table_path

MARKETING_SETTINGS = FeatureSettings("subscribed", ("contact_id",))

# ID columns of the uploaded datasets. Most fit in 32 bits, so their type would otherwise make them features.
_DATASET_ID_COLUMNS = {
    "accounts": ["account_id"],
    "digits": ["image_id"],
    "flowers": ["SampleId"],
    "marketing": ["contact_id"],
    "passengers": ["PassengerId"],
}

# Map each exported column of an uploaded dataset to its output name and type.
MARKETING_RESULT_COLUMNS = {
    "contact_id": "contact_id bigint",
    **{
        name: f"{name} double"
        for name in ("balance", "yearly_spend", "age", "duration_s", "earlier_contacts")
    },
    **{
        name: f"{name} string"
        for name in ("job", "marital", "education", "channel", "note", "subscribed")
    },
    "prediction": "prediction int",
}
_PASSENGER_RESULT_COLUMNS = {
    "PassengerId": "passenger_id bigint",
    "Age": "age double",
    "Fare": "fare double",
    "Pclass": "pclass double",
    "SibSp": "sib_sp double",
    "Parch": "parch double",
    "Name": "full_name string",
    "Sex": "sex string",
    "Ticket": "ticket string",
    "Cabin": "cabin string",
    "Embarked": "embarked string",
    "Survived": "survived double",
    "prediction": "prediction int",
}
FLOWER_RESULT_COLUMNS = {
    "SampleId": "sample_id bigint",
    "Sepal.Length": "sepal_length double",
    "Sepal.Width": "sepal_width double",
    "Petal.Length": "petal_length double",
    "Petal.Width": "petal_width double",
    "Species": "species string",
    "prediction": "prediction int",
}


def prepare_job_paths(spark: SparkSession, sf_dir: str, dataset: str) -> JobPaths:
    """Write an uploaded dataset's CSV files and return job paths with fresh output directories."""
    return JobPaths.under(
        create_scratch_folder(spark, "job"),
        write_uploaded_csv_files(spark, sf_dir, dataset),
    )


def cluster_csv_one_shot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the passenger CSVs with a GMM (k=3) in one job call that writes a single result file."""
    paths = prepare_job_paths(spark, sf_dir, "passengers")
    run_job(
        spark,
        paths,
        ModelSettings("GMM", k=3),
        FeatureSettings("Survived", ("PassengerId",)),
        single_file=True,
    )
    return select_and_cast(read_result(spark, paths.result), _PASSENGER_RESULT_COLUMNS)


def cluster_csv_separate_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the marketing CSVs with a GMM (k=6) in three stages that could run as separate applications."""
    paths = prepare_job_paths(spark, sf_dir, "marketing")
    ingest_stage(spark, paths.csv, paths.staged)
    feature_stage(spark, paths.staged, paths.features, MARKETING_SETTINGS)
    train_stage(
        spark,
        paths.features,
        paths.result,
        ModelSettings("GMM", k=6),
        target=MARKETING_SETTINGS.target,
    )
    return select_and_cast(read_result(spark, paths.result), MARKETING_RESULT_COLUMNS)


def cluster_csv_task_chain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the flower CSVs (k=3) twice in resume mode: the first run executes all stages, the second skips them."""
    paths = prepare_job_paths(spark, sf_dir, "flowers")
    for _ in range(2):
        run_job(
            spark,
            paths,
            ModelSettings("GMM", k=3),
            FeatureSettings("Species", ("SampleId",)),
            resume=True,
        )
    return select_and_cast(read_result(spark, paths.result), FLOWER_RESULT_COLUMNS)


def cluster_csv_default_digits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the uploaded 784-pixel images with the default model, a full-covariance GMM (k=10)."""
    paths = prepare_job_paths(spark, sf_dir, "digits")
    run_job(spark, paths, features=FeatureSettings(DEFAULT_TARGET, ("image_id",)))
    result_columns = {
        "image_id": "image_id bigint",
        "label": "label double",
        "prediction": "prediction int",
    }
    return select_and_cast(read_result(spark, paths.result), result_columns)


def explain_csv_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each uploaded contact's cluster (k=6), its runner-up and the feature that most separates the two."""
    paths = prepare_job_paths(spark, sf_dir, "marketing")
    run_job(spark, paths, ModelSettings("KMeans", k=6), MARKETING_SETTINGS)
    return explain_result(spark, paths.features, paths.result).selectExpr(
        "BIGINT(contact_id) AS contact_id",
        "prediction",
        "runner_up",
        "column_name",
        "level_text",
    )


def score_with_saved_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score existing and new contacts with a saved GMM, flagging rows below the 1st percentile of training density."""
    settings = ModelSettings("GMM", k=6)
    feature_path = write_scratch_features(spark, sf_dir, "campaign_contacts")
    result_path = create_scratch_folder(spark, "result")
    train_stage(spark, feature_path, result_path, settings, unlikely_share=0.01)

    def score_table(table: str) -> DataFrame:
        path = create_scratch_folder(spark, "scored")
        score_stage(
            spark,
            feature_path,
            result_path,
            table_path(sf_dir, table),
            path,
            staged=True,
        )
        scored_df = read_result(spark, path)
        probability_columns = [f"probability_{i}" for i in range(settings.k)]
        probability_exprs = (
            name if name in scored_df.columns else f"0D AS {name}"
            for name in probability_columns
        )
        return scored_df.selectExpr(
            "contact_id", *probability_exprs, "prediction", "log_density", "is_unlikely"
        )

    return union_table_reports(
        spark, ["campaign_contacts", "new_contacts"], score_table
    )


def build_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the contact feature table and return the non-zero slots of the stored vectors."""
    features_df = read_table(
        spark, write_scratch_features(spark, sf_dir, "campaign_contacts")
    )
    return explode_nonzero_slots(features_df, "features", "contact_id")


def train_export_gmm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a GMM (k=3) on the stored passenger features and export the unencoded rows with predictions."""
    return _trained(spark, sf_dir, "voyage_passengers", ModelSettings("GMM", k=3))


def train_export_kmeans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means (k=6) on the stored contact features and export the unencoded rows with predictions."""
    return _trained(spark, sf_dir, "campaign_contacts", ModelSettings("KMeans", k=6))


def recluster_stored_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export GMM results for the flowers, then overwrite them with k-means (k=6) on the same stored features."""
    return _trained(
        spark,
        sf_dir,
        "flower_samples",
        ModelSettings("GMM", k=3),
        ModelSettings("KMeans", k=6),
    )


def feature_manifest_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write two feature tables, then reload each one's column lists, row count and vector width from its files."""
    paths = {
        table: write_scratch_features(spark, sf_dir, table)
        for table in ("voyage_passengers", "campaign_contacts")
    }

    def build_manifest_report(table: str) -> DataFrame:
        features_df = read_table(spark, paths[table])
        manifest = Manifest.of(features_df)
        row_count = features_df.count()
        records = [
            (list_name, position, name, row_count, manifest.width)
            for list_name in ("numeric", "categorical")
            for position, name in enumerate(getattr(manifest.roles, list_name))
        ]
        return create_local_df(
            spark,
            records,
            "list_name string, list_position int, column_name string, row_count bigint, width int",
        )

    return union_table_reports(spark, list(paths), build_manifest_report)


def export_result_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export contacts and their nearest persona to one CSV file, with raw numeric values and missing strings filled."""
    contacts_df, personas = load_contacts_and_personas(spark, sf_dir)
    roles = SETTINGS["campaign_contacts"].roles(contacts_df.schema)
    filled_df = fill_missing_strings(
        cast_ints_to_double(contacts_df, exempt=roles.passthrough), roles.categorical
    )
    result_df = personas.nearest(
        filled_df.select(*roles.result_columns), "prediction", None
    )
    path = create_scratch_folder(spark, "result")
    overwrite_csv(result_df, path, single_file=True)
    return read_exported_csv(spark, path, result_df.schema)


def validate_job_settings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each job request, returning one flag per setting and an overall ``runnable`` flag."""
    validation_df = check_requests(
        load_table(spark, sf_dir, "job_settings"),
        load_table(spark, sf_dir, "csv_lines"),
    )
    return validation_df.select("request_id", *CHECKS, "runnable")


def run_job_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run each valid job request in its own directories and report the outcome of every request."""
    requests_df = load_table(spark, sf_dir, "job_settings")
    csv_lines_df = load_table(spark, sf_dir, "csv_lines")
    return run_requests(
        requests_df,
        csv_lines_df,
        create_scratch_folder(spark, "requests"),
        _DATASET_ID_COLUMNS,
    )


def _trained(
    spark: SparkSession, sf_dir: str, table: str, *model_settings: ModelSettings
) -> DataFrame:
    """Write a table's features once, train and export each model to the same path, and return the final result."""
    feature_path = write_scratch_features(spark, sf_dir, table)
    result_path = create_scratch_folder(spark, "result")
    for settings in model_settings:
        train_stage(
            spark,
            feature_path,
            result_path,
            settings,
            target=SETTINGS[table].target,
            reuse=True,
        )
    return read_result(spark, result_path)
