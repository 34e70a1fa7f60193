"""Cluster CSV files from the command line: the whole job, or one stage per application."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from segmill.operators.clustering import ALGORITHMS, COVARIANCES, ModelSettings
from segmill.operators.coding import FeatureSettings
from segmill.operators.levels import LevelGate
from segmill.operators.roles import ALL_NUMBER_TYPES, DEFAULT_NUMBER_TYPES
from segmill.plans.job import DEFAULT_TARGET, JobPaths, run_job
from segmill.plans.scoring import score_stage
from segmill.plans.stages import feature_stage, ingest_stage, train_stage
from segmill.runtime import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print a one-line JSON summary."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "algorithm" in args:
        try:
            model_args = (
                args.algorithm,
                args.k,
                args.seed,
                args.principal_components,
                args.sample_share,
            )
            args.model = ModelSettings(*model_args, covariance=args.covariance)
        except ValueError as exc:
            parser.error(str(exc))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("segmill").setLevel(logging.INFO)
    spark = (
        SparkSession.getActiveSession()
        or session_builder(f"segmill {args.command}").getOrCreate()
    )
    print(json.dumps(args.action(spark, args)))


def _run(spark: SparkSession, given: Namespace) -> dict:
    """Run all three stages."""
    paths = JobPaths(
        given.csv_path, given.staged_path, given.feature_path, given.result_path
    )
    feature_settings = _build_feature_settings(given)
    report = run_job(
        spark,
        paths,
        given.model,
        feature_settings,
        single_file=given.single_file,
        resume=given.resume,
    )
    return {"stages_run": report.stages_run, "record_count": report.record_count}


def _ingest(spark: SparkSession, given: Namespace) -> dict:
    """Load CSV files into a Parquet table."""
    schema = given.schema and StructType.fromDDL(given.schema)
    report = ingest_stage(
        spark, given.csv_path, given.staged_path, schema=schema, reuse=given.resume
    )
    return {"ran": report.ran, "record_count": report.facts["record_count"]}


def _features(spark: SparkSession, given: Namespace) -> dict:
    """Turn a Parquet table into a feature table."""
    report = feature_stage(
        spark,
        given.staged_path,
        given.feature_path,
        _build_feature_settings(given),
        keep_intermediate=given.keep_intermediate,
        reuse=given.resume,
    )
    return {"ran": report.ran, "width": report.facts["width"]}


def _train(spark: SparkSession, given: Namespace) -> dict:
    """Cluster a feature table and export the rows as CSV."""
    report = train_stage(
        spark,
        given.feature_path,
        given.result_path,
        given.model,
        target=given.target,
        single_file=given.single_file,
        unlikely_share=given.unlikely_share,
        reuse=given.resume,
    )
    return {"ran": report.ran}


def _score(spark: SparkSession, given: Namespace) -> dict:
    """Assign clusters to a new batch using the outputs of a completed job."""
    paths = (
        given.feature_path,
        given.result_path,
        given.delivery_path,
        given.scored_path,
    )
    return {
        "ran": score_stage(spark, *paths, staged=given.staged, reuse=given.resume).ran
    }


def _build_feature_settings(given: Namespace) -> FeatureSettings:
    numeric_types = ALL_NUMBER_TYPES if given.all_number_types else DEFAULT_NUMBER_TYPES
    cardinality_limit = LevelGate(given.max_level_share, given.max_levels)
    return FeatureSettings(
        given.target or None, tuple(given.passthrough), numeric_types, cardinality_limit
    )


def _build_parser() -> ArgumentParser:
    encoding_parser = ArgumentParser(add_help=False)
    encoding_parser.add_argument(
        "--target",
        default=DEFAULT_TARGET,
        help="column kept out of the features; '' for none",
    )
    encoding_parser.add_argument(
        "--passthrough",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="ids to carry along",
    )
    encoding_parser.add_argument(
        "--all-number-types",
        action="store_true",
        help="use bigint, float and decimal too",
    )
    encoding_parser.add_argument(
        "--max-level-share",
        type=float,
        default=LevelGate.max_share,
        help="levels per row",
    )
    encoding_parser.add_argument(
        "--max-levels", type=int, help="leave out string columns with more levels"
    )

    model_parser = ArgumentParser(add_help=False)
    model_parser.add_argument(
        "--algorithm", choices=ALGORITHMS, default=ModelSettings.algorithm
    )
    model_parser.add_argument(
        "--k", type=int, default=ModelSettings.k, help="number of clusters"
    )
    model_parser.add_argument("--seed", type=int, default=ModelSettings.seed)
    model_parser.add_argument(
        "--covariance",
        choices=COVARIANCES,
        default=ModelSettings.covariance,
        help="of a mixture",
    )
    model_parser.add_argument(
        "--principal-components", type=int, help="fit on this many leading components"
    )
    model_parser.add_argument(
        "--sample-share",
        type=float,
        default=1.0,
        help="fit on a random share of the rows",
    )
    model_parser.add_argument(
        "--single-file", action="store_true", help="write the result as one file"
    )

    parser = ArgumentParser(prog="segmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action, path_names: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        for path in path_names.split():
            subparser.add_argument(f"{path}_path")
        subparser.add_argument(
            "--resume",
            action="store_true",
            help="keep outputs that are complete and current",
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("run", _run, "csv staged feature result", encoding_parser, model_parser)
    ingest = add_command("ingest", _ingest, "csv staged")
    ingest.add_argument(
        "--schema", help="declared columns, such as 'id bigint, x double'"
    )
    features = add_command("features", _features, "staged feature", encoding_parser)
    features.add_argument(
        "--keep-intermediate",
        action="store_true",
        help="store the result of every step",
    )
    train = add_command("train", _train, "feature result", model_parser)
    train.add_argument("--target", help="column to export beside the clusters")
    train.add_argument(
        "--unlikely-share",
        type=float,
        help="let scoring flag rows as rare as this share",
    )
    score = add_command("score", _score, "feature result delivery scored")
    score.add_argument(
        "--staged",
        action="store_true",
        help="the delivery is a Parquet table, not CSV files",
    )
    return parser
