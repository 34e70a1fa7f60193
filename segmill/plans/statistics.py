"""Persisted feature statistics, updated incrementally with each batch."""

from dataclasses import asdict, astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from segmill.operators.coding import FeatureCoding, FeatureSettings
from segmill.operators.levels import CardinalityStats, extend_sketches, level_counts
from segmill.operators.moments import Moments, column_moments
from segmill.operators.roles import ColumnRoles
from segmill.operators.vocabulary import Vocabulary
from segmill.sources.incremental import Delivery, IncrementalTable


class FeatureStatistics:
    """Incremental statistics that produce the same encoding as a full refit, without rereading earlier batches.

    Categories are also counted for columns that fail the cardinality check, since its result can change with new rows.
    Counts are partitioned by column name, and saved cardinality sketches determine which partitions to read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: FeatureSettings = FeatureSettings(),
    ):
        self._settings = settings
        self._table = IncrementalTable(
            spark, path, _sum_level_counts, partition_by=["column_name"]
        )

    def add(self, delivery: Delivery, df: DataFrame) -> bool:
        """Merge in the statistics of ``df``. Return False without reading it if the batch was already added."""
        if self._table.has(delivery):
            return False
        roles = self._settings.roles(df.schema)
        moments, previous = column_moments(df, roles.numeric), self._table.summary or {
            "row_count": 0,
            "sketches": {},
        }
        if self._table.summary:
            stored_roles, stored_moments = self._stored()
            if roles != stored_roles:
                raise ValueError(
                    f"delivery {delivery.source!r} has other feature columns than the stored statistics"
                )
            moments = {
                name: stored_moments[name] + stats for name, stats in moments.items()
            }
        summary = {
            "roles": asdict(roles),
            "moments": {name: astuple(stats) for name, stats in moments.items()},
            "row_count": previous["row_count"] + df.count(),
            "sketches": extend_sketches(
                df, roles.categorical, previous["sketches"], self._settings.fill_value
            ),
        }
        return self._table.merge(
            delivery,
            level_counts(df, roles.categorical, self._settings.fill_value),
            summary,
        )

    def coding(self) -> FeatureCoding:
        """Return the encoding that fitting on all rows added so far would produce."""
        counts = self._table.read()
        summary = self._table.summary
        roles, moments = self._stored()
        vocabulary = Vocabulary.from_counts(
            lambda names: counts.filter(col("column_name").isin(names)),
            roles.categorical,
            CardinalityStats(
                summary["row_count"],
                {
                    name: sketch["estimate"]
                    for name, sketch in summary["sketches"].items()
                },
            ),
            self._settings.gate,
            self._settings.fill_value,
        )
        return FeatureCoding.from_statistics(roles, moments, vocabulary)

    def _stored(self) -> tuple[ColumnRoles, dict[str, Moments]]:
        summary = self._table.summary
        moments = {
            name: Moments(*values) for name, values in summary["moments"].items()
        }
        return ColumnRoles.from_document(summary["roles"]), moments


def _sum_level_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("column_name", "level_text").agg(
        F.sum("row_count").alias("row_count")
    )
