"""End-to-end job that reads CSV files and writes a staged table, a feature table and cluster assignments."""

from dataclasses import astuple, dataclass

from pyspark.sql import SparkSession

from segmill.operators.clustering import ModelSettings
from segmill.operators.coding import FeatureSettings
from segmill.plans.receipts import StageReport, require_disjoint_paths
from segmill.plans.stages import feature_stage, ingest_stage, train_stage
from segmill.sources.files import join

DEFAULT_TARGET = "label"


@dataclass(frozen=True)
class JobPaths:
    """The job's input path and the three output directories it overwrites."""

    csv: str
    staged: str
    features: str
    result: str

    @classmethod
    def under(cls, output_dir: str, csv_path: str) -> "JobPaths":
        """Build job paths with all outputs under ``output_dir``."""
        return cls(
            csv_path,
            join(output_dir, "staged"),
            join(output_dir, "features"),
            join(output_dir, "result"),
        )


@dataclass(frozen=True)
class JobReport:
    """The per-stage reports of a job run."""

    ingest: StageReport
    features: StageReport
    train: StageReport

    @property
    def record_count(self) -> int:
        """The number of CSV records, which is also the number of result rows."""
        return self.ingest.facts["record_count"]

    @property
    def stages_run(self) -> list[str]:
        """The names of the stages that were not skipped."""
        return [name for name, stage in vars(self).items() if stage.ran]


def run_job(
    spark: SparkSession,
    paths: JobPaths,
    model: ModelSettings = ModelSettings(),
    features: FeatureSettings = FeatureSettings(target=DEFAULT_TARGET),
    *,
    single_file: bool = False,
    resume: bool = False,
) -> JobReport:
    """Run the ingest, feature and train stages in this session, each reading the previous stage's output.

    With ``resume``, a stage runs only if its output is missing, incomplete or stale.
    """
    require_disjoint_paths(spark, *astuple(paths))
    return JobReport(
        ingest_stage(spark, paths.csv, paths.staged, reuse=resume),
        feature_stage(spark, paths.staged, paths.features, features, reuse=resume),
        train_stage(
            spark,
            paths.features,
            paths.result,
            model,
            single_file=single_file,
            reuse=resume,
        ),
    )
