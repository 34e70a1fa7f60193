"""Validate and run a table of user-entered requests to cluster uploaded datasets.

Each request has a ``request_id`` and the string columns in ``DEFAULTS``. Nulls fall back to the default.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import IntegerType, LongType

from segmill.functions import csv_fields
from segmill.operators.clustering import ALGORITHMS, LEAST_K, ModelSettings
from segmill.operators.coding import FeatureSettings
from segmill.plans.job import DEFAULT_TARGET, JobPaths, run_job
from segmill.runtime import collect_bounded, run_concurrently, create_local_df
from segmill.sources import uploads
from segmill.sources.files import join

log = logging.getLogger(__name__)

DEFAULTS = {
    "dataset": "digits",
    "algorithm": ModelSettings.algorithm,
    "k": str(ModelSettings.k),
    "random_state": str(ModelSettings.seed),
    "target_column": DEFAULT_TARGET,
}
CHECKS = ("dataset_ok", "algorithm_ok", "k_ok", "random_state_ok", "target_ok")

_MAX_REQUESTS = 100_000


def check_requests(requests_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return the requests with defaults applied, one flag per check, and ``runnable`` set if all checks pass.

    Strings must match exactly, and an empty target means no target. Only the uploads' headers are parsed.
    """
    first_files_df = lines_df.groupBy("dataset").agg(F.min("file_id").alias("file_id"))
    datasets_df = first_files_df.join(
        uploads.dataset_headers(lines_df), ["dataset", "file_id"], "left"
    )
    conditions = (
        col("file_id").isNotNull(),
        col("algorithm").isin(*ALGORITHMS),
        csv_fields.parse_field(col("k"), IntegerType()) >= LEAST_K,
        csv_fields.parse_field(col("random_state"), LongType()).isNotNull(),
        expr("target_column = '' OR array_contains(column_names, target_column)"),
    )
    return (
        requests_df.fillna(DEFAULTS)
        .join(datasets_df, "dataset", "left")
        .select(
            "request_id",
            *DEFAULTS,
            *(
                cond.eqNullSafe(True).alias(name)
                for name, cond in zip(CHECKS, conditions)
            ),
        )
        .withColumn("runnable", expr(" AND ".join(CHECKS)))
    )


def run_requests(
    requests_df: DataFrame,
    lines_df: DataFrame,
    output_dir: str,
    ids: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Run the job for each valid request, with bounded concurrency, in ``<output_dir>/request-<request_id>``.

    ``ids`` maps each dataset to its passthrough columns, which are never used as features. Returns one
    row per request whose ``status`` is ``refused`` or ``failed`` with a ``reason``, or ``done`` with
    ``result_path`` and ``cluster_rows``. A failed run is logged and does not stop the others.
    """
    spark = lines_df.sparkSession
    checked_requests = sorted(
        collect_bounded(
            check_requests(requests_df, lines_df), _MAX_REQUESTS, "requests"
        )
    )
    required_datasets = {
        request.dataset for request in checked_requests if request.runnable
    }
    csv_paths = uploads.write_csv_folders(
        lines_df.filter(col("dataset").isin(required_datasets))
    )

    def run_request(request: Row) -> tuple:
        request_fields = (request.request_id, request.dataset, request.algorithm)
        null_results = [None] * 4
        if not request.runnable:
            failed_checks = [
                name.removesuffix("_ok") for name in CHECKS if not request[name]
            ]
            return (
                *request_fields,
                "refused",
                f"bad {', '.join(failed_checks)}",
                *null_results,
            )
        if request.dataset not in csv_paths:
            return (
                *request_fields,
                "failed",
                "the dataset has no file with a header line",
                *null_results,
            )
        paths = JobPaths.under(
            join(output_dir, f"request-{request.request_id}"),
            csv_paths[request.dataset],
        )
        try:
            report = run_job(
                spark,
                paths,
                ModelSettings(
                    request.algorithm, int(request.k), int(request.random_state)
                ),
                FeatureSettings(
                    request.target_column, (ids or {}).get(request.dataset, ())
                ),
            )
        except Exception as error:
            log.exception("request %s failed", request.request_id)
            return (
                *request_fields,
                "failed",
                str(error).strip().partition("\n")[0],
                *null_results,
            )
        shape = report.record_count, report.features.facts["width"]
        return (
            *request_fields,
            "done",
            None,
            *shape,
            paths.result,
            report.train.facts["cluster_rows"],
        )

    return create_local_df(
        spark,
        run_concurrently(
            spark, [partial(run_request, request) for request in checked_requests]
        ),
        "request_id bigint, dataset string, algorithm string, status string, reason string, "
        "record_count bigint, width int, result_path string, cluster_rows array<bigint>",
    )
