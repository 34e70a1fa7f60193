"""Encode any flat DataFrame as feature vectors, inferring the feature columns from its schema."""

import logging
import math
import warnings
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from segmill.functions import sql
from segmill.operators.assembly import Scale, assemble
from segmill.operators.levels import LevelGate, estimated_gate_report
from segmill.operators.manifest import Manifest
from segmill.operators.moments import Moments, column_moments, impute
from segmill.operators.roles import (
    DEFAULT_NUMBER_TYPES,
    UNKNOWN,
    ColumnRoles,
    cast_ints_to_double,
    fill_missing_strings,
)
from segmill.operators.vocabulary import Vocabulary
from segmill.runtime import run_concurrently, create_local_df

log = logging.getLogger(__name__)


class ColumnLeftOutWarning(UserWarning):
    """Issued when a column of an eligible type is excluded from the features."""


@dataclass(frozen=True)
class FeatureSettings:
    """Feature encoding settings. The ``target`` and ``passthrough`` columns never become features."""

    target: str | None = None
    passthrough: Sequence[str] = ()
    number_types: Sequence[type[DataType]] = DEFAULT_NUMBER_TYPES
    gate: LevelGate = LevelGate()
    fill_value: str = UNKNOWN

    def roles(self, schema: StructType) -> ColumnRoles:
        """Assign roles to the columns of ``schema`` according to these settings."""
        return ColumnRoles.of(schema, self.target, self.passthrough, self.number_types)


@dataclass(frozen=True)
class FeatureCoding:
    """A fitted encoding: one-hot blocks for the accepted string columns, then one slot per scaled numeric column."""

    roles: ColumnRoles
    vocabulary: Vocabulary
    scales: tuple[Scale, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, settings: FeatureSettings = FeatureSettings()
    ) -> "FeatureCoding":
        """Learn levels, means and standard deviations. The number of scans is independent of the column count."""
        roles = settings.roles(df.schema)
        moments, vocabulary = run_concurrently(
            df.sparkSession,
            [
                lambda: column_moments(df, roles.numeric),
                lambda: Vocabulary.fit(
                    df, roles.categorical, settings.gate, settings.fill_value
                ),
            ],
        )
        coding = cls.from_statistics(roles, moments, vocabulary)
        _report_unencoded(df, coding.unencoded, settings)
        return coding

    @classmethod
    def from_statistics(
        cls, roles: ColumnRoles, moments: Mapping[str, Moments], vocabulary: Vocabulary
    ) -> "FeatureCoding":
        """Build an encoding from precomputed statistics, skipping numeric columns whose values are all missing."""
        scales = []
        for name in roles.numeric:
            stats = moments[name]
            if not stats.present:
                warnings.warn(
                    f"column {name!r} has no value and is left out",
                    ColumnLeftOutWarning,
                    stacklevel=2,
                )
            elif math.isfinite(stats.fill_mean) and math.isfinite(stats.deviation):
                scales.append(Scale(name, stats.fill_mean, stats.deviation))
            else:
                raise ValueError(
                    f"column {name!r} cannot be scaled: it holds infinite values"
                )
        return cls(roles, vocabulary, tuple(scales))

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return self.vocabulary.width + len(self.scales)

    @property
    def unencoded(self) -> list[str]:
        """The string columns rejected by the cardinality filter."""
        encoded_cols = set(self.vocabulary.columns)
        return [name for name in self.roles.categorical if name not in encoded_cols]

    def unscaled(self) -> "FeatureCoding":
        """Return a copy of this encoding that imputes numeric columns without scaling them."""
        return replace(
            self, scales=tuple(replace(scale, deviation=1.0) for scale in self.scales)
        )

    def transform(
        self,
        df: DataFrame,
        *,
        skip_unseen: bool = True,
        keep_intermediate: bool = False,
    ) -> DataFrame:
        """Return ``df`` with the feature vector added, ints cast to double and missing strings filled.

        A row with a level not seen during fitting is dropped, or gets zeros in that column's block
        if ``skip_unseen`` is false. ``keep_intermediate`` adds the output of each intermediate step.
        """
        encoded_df = self.encode(
            df, skip_unseen=skip_unseen, keep_intermediate=keep_intermediate
        )
        cast_df = cast_ints_to_double(encoded_df, exempt=self.roles.passthrough)
        return fill_missing_strings(
            cast_df, self.roles.categorical, self.vocabulary.fill_value
        )

    def encode(
        self,
        df: DataFrame,
        *,
        skip_unseen: bool = True,
        keep_intermediate: bool = False,
    ) -> DataFrame:
        """Like :meth:`transform`, but without casting ints or filling missing strings in ``df``.

        The vector column is named ``features`` unless that name is taken; use :meth:`Manifest.of` to find it.
        """
        indexed_df, index_cols = self.vocabulary.index(df, skip_unseen=skip_unseen)
        if keep_intermediate:
            indexed_df = self._with_steps(indexed_df, index_cols)
        manifest = Manifest(
            sql.make_unique_name("features", indexed_df.columns),
            self.width,
            self.vocabulary.width,
            self.roles,
        )
        vector = assemble(indexed_df, self.vocabulary, index_cols, self.scales)
        encoded_df = indexed_df.select(
            "*", vector.alias(manifest.vector, metadata=manifest.metadata())
        )
        return (
            encoded_df
            if keep_intermediate or not index_cols
            else encoded_df.drop(*index_cols)
        )

    def layout(self, spark: SparkSession) -> DataFrame:
        """Return one row per slot, with its source column and either a level or a mean and standard deviation."""
        levels_df = (
            self.vocabulary.table(spark)
            .filter("slot IS NOT NULL")
            .select("slot", "column_name", "level_text")
        )
        numeric_df = create_local_df(
            spark,
            [
                (slot, scale.column, scale.fill_mean, scale.deviation)
                for slot, scale in enumerate(self.scales, self.vocabulary.width)
            ],
            "slot int, column_name string, fill_mean double, deviation double",
        )
        return levels_df.unionByName(numeric_df, allowMissingColumns=True)

    def slot_names(self) -> Iterator[tuple[int, str]]:
        """Yield ``(slot, name)`` for numeric and low-cardinality columns. Use :meth:`layout` to get all slots."""
        for block, offset in zip(self.vocabulary.blocks, self.vocabulary.offsets):
            yield from enumerate(
                (f"{block.column}={level}" for level in list(block.levels or ())[:-1]),
                offset,
            )
        yield from enumerate(
            (scale.column for scale in self.scales), self.vocabulary.width
        )

    def decode(self, slot_values_df: DataFrame, value_col: str) -> DataFrame:
        """Add each ``slot``'s column and level, and convert ``value_col`` to original units or a level proportion."""
        quoted_col = sql.quoted(value_col)
        decode_expr = f"CASE WHEN deviation = 0 THEN fill_mean ELSE {quoted_col} * coalesce(deviation, 1) END AS {quoted_col}"
        other_cols = [
            sql.quoted(name) for name in slot_values_df.columns if name != value_col
        ]
        joined_df = slot_values_df.join(
            self.layout(slot_values_df.sparkSession), "slot"
        )
        return joined_df.selectExpr(
            *other_cols, "column_name", "level_text", decode_expr
        )

    def _with_steps(
        self, indexed_df: DataFrame, index_cols: Sequence[str]
    ) -> DataFrame:
        imputed_df = impute(
            indexed_df, {scale.column: scale.fill_mean for scale in self.scales}
        )
        scaled_vector = assemble(indexed_df, Vocabulary(), [], self.scales)
        intermediate_cols = {
            "imputed": assemble(indexed_df, Vocabulary(), [], self.unscaled().scales),
            "scaled": scaled_vector,
            "numeric": scaled_vector,
            **{
                f"{index_col}_encoded": assemble(
                    indexed_df, Vocabulary((block,)), [index_col], []
                )
                for index_col, block in zip(index_cols, self.vocabulary.blocks)
            },
            "category": assemble(indexed_df, self.vocabulary, index_cols, []),
        }
        return imputed_df.withColumns(
            dict(
                zip(
                    sql.make_unique_names(intermediate_cols, imputed_df.columns),
                    intermediate_cols.values(),
                )
            )
        )


def featurize(
    df: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    *,
    keep_intermediate: bool = False,
) -> DataFrame:
    """Fit an encoding on ``df`` and return its feature table. No rows are dropped."""
    return FeatureCoding.fit(df, settings).transform(
        df, skip_unseen=False, keep_intermediate=keep_intermediate
    )


def _report_unencoded(
    df: DataFrame, columns: list[str], settings: FeatureSettings
) -> None:
    """Log columns whose distinct-value ratio is too high, and warn about those excluded only by ``max_levels``."""
    ratio_filter, over_limit_cols = replace(settings.gate, max_levels=None), []
    if columns and settings.gate.max_levels is not None:
        report_rows = estimated_gate_report(
            df, columns, ratio_filter, settings.fill_value
        ).collect()
        over_limit_cols = [row.column_name for row in report_rows if row.kept]
    if rejected_cols := [name for name in columns if name not in over_limit_cols]:
        log.info(
            "not encoded, since a column must have %s: %s",
            ratio_filter,
            ", ".join(rejected_cols),
        )
    if over_limit_cols:
        message = f"left out by the limit of {settings.gate.max_levels} levels: {', '.join(over_limit_cols)}"
        warnings.warn(message, ColumnLeftOutWarning, stacklevel=3)
