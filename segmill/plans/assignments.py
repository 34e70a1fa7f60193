"""A persisted table of segment assignments, updated by incremental upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from segmill.functions import sql
from segmill.operators.segmenter import DISTANCE, SEGMENT, Segmenter
from segmill.sources.files import join
from segmill.sources.incremental import Delivery, IncrementalTable
from segmill.sources.saved import load_segmenter, save_segmenter

_INITIAL_DELIVERY = Delivery("original")


class AssignmentTable:
    """One segment assignment per ``key``, stored with the encoding and centres that produced it."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self._spark = spark
        self._key = sql.quoted(key)
        self._model_path = join(path, "model")
        self._table = IncrementalTable(
            spark, join(path, "assignments"), self._newest_per_key
        )

    def create(self, df: DataFrame, segmenter: Segmenter) -> bool:
        """Save ``segmenter`` and write the initial assignments. Return ``False`` if they already exist."""
        if self._table.has(_INITIAL_DELIVERY):
            return False
        save_segmenter(self._spark, segmenter, self._model_path)
        return self._store(_INITIAL_DELIVERY, segmenter.nearest(df), version=0)

    def merge(self, delivery: Delivery, df: DataFrame) -> bool:
        """Score only ``df`` with the saved model and upsert the results into the stored assignments.

        Rows with an unseen level are skipped, leaving any existing assignment unchanged. The merge
        is atomic. Return ``False`` if the delivery was already applied.
        """
        if not self._table.has(_INITIAL_DELIVERY):
            raise FileNotFoundError("the assignment table has not been created")
        scored_df = load_segmenter(self._spark, self._model_path).nearest(
            df, skip_unseen=True
        )
        return self._store(
            delivery, scored_df, version=self._table.summary["version"] + 1
        )

    def read(self) -> DataFrame:
        """Return each key's segment, squared distance and ``origin`` (``original``, ``corrected`` or ``added``)."""
        origin_expr = "CASE WHEN last_version = 0 THEN 'original' WHEN first_version = 0 THEN 'corrected' ELSE 'added' END"
        return self._table.read().selectExpr(
            self._key, SEGMENT, DISTANCE, f"{origin_expr} AS origin"
        )

    def _store(self, delivery: Delivery, scored_df: DataFrame, version: int) -> bool:
        version_exprs = f"{version} AS first_version", f"{version} AS last_version"
        deduplicated_df = self._newest_per_key(
            scored_df.selectExpr(self._key, SEGMENT, DISTANCE, *version_exprs)
        )
        return self._table.merge(delivery, deduplicated_df, {"version": version})

    def _newest_per_key(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self._key).agg(
            *(max_by(name, "last_version").alias(name) for name in (SEGMENT, DISTANCE)),
            F.min("first_version").alias("first_version"),
            F.max("last_version").alias("last_version"),
        )
