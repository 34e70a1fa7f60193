"""Means and standard deviations of numeric columns, in a form that can be merged across batches."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmill.functions import sql


@dataclass(frozen=True)
class Moments:
    """A column's row count, and the count, mean, sum of squared deviations and range of its non-missing values."""

    rows: int = 0
    present: int = 0
    mean: float | None = None
    squares: float | None = None
    low: float | None = None
    high: float | None = None

    @classmethod
    def of_zeros(cls, count: int) -> "Moments":
        """Return the moments of ``count`` zeros."""
        return cls(count, count, 0.0, 0.0, 0.0, 0.0) if count else cls()

    @property
    def fill_mean(self) -> float | None:
        """The mean used for imputation. A constant column uses its exact value to avoid rounding error."""
        return self.low if self.low == self.high else self.mean

    @property
    def deviation(self) -> float | None:
        """The sample standard deviation after imputation. Imputed rows increase only the denominator."""
        if not self.present:
            return None
        return (
            0.0 if self.low == self.high else math.sqrt(self.squares / (self.rows - 1))
        )

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        row_count = self.rows + other.rows
        value_count = self.present + other.present
        if not self.present or not other.present:
            source = self if self.present else other
            return Moments(
                row_count,
                value_count,
                source.mean,
                source.squares,
                source.low,
                source.high,
            )
        delta = other.mean - self.mean
        return Moments(
            row_count,
            value_count,
            self.mean + delta * other.present / value_count,
            self.squares
            + other.squares
            + delta * delta * self.present * other.present / value_count,
            min(self.low, other.low),
            max(self.high, other.high),
        )


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of each column in a single scan, treating null and NaN as missing.

    Values are grouped by column position, so the generated code is equally small for five columns
    and for a thousand, and each task shuffles one row per column. Zeros, which dominate wide tables,
    are not aggregated: their count is derived from the row count, taken from the first column.
    """
    if not columns:
        return {}
    stats_sql = (
        "struct(count(*), count(x), avg(x), var_pop(x) * count(x), min(x), max(x))"
    )
    unpivoted_df = unpivot_numeric_columns(df, columns).filter(
        "position = 0 OR NOT x <=> 0"
    )
    stats_by_position = dict(
        unpivoted_df.groupBy("position").agg(F.expr(stats_sql)).collect()
    )
    partials = [
        Moments(*stats_by_position.get(position, ()))
        for position in range(len(columns))
    ]
    return {
        name: partial + Moments.of_zeros(partials[0].rows - partial.rows)
        for name, partial in zip(columns, partials)
    }


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], *keep: str
) -> DataFrame:
    """Unpivot to one row per value: the ``keep`` columns, column ``position`` and value ``x`` (null if missing)."""
    id_cols = [sql.quoted(name) for name in keep]
    return (
        df.selectExpr(*id_cols, f"{as_doubles(df, columns)} AS cells")
        .selectExpr(*id_cols, "posexplode_outer(cells) AS (position, cell)")
        .selectExpr(*id_cols, "position", "nanvl(cell, NULL) AS x")
    )


def as_doubles(df: DataFrame, columns: Sequence[str]) -> str:
    """Build SQL that combines ``columns`` into an array of doubles, with a single cast if all have the same type."""
    dtypes, exprs = dict(df.dtypes), [sql.quoted(name) for name in columns]
    if len({dtypes[name] for name in columns}) > 1:
        exprs = [f"CAST({expr} AS DOUBLE)" for expr in exprs]
    return f"CAST({sql.array(exprs)} AS ARRAY<DOUBLE>)"


def imputed(column: str, fill_mean: float | None) -> str:
    """Build SQL that replaces missing values with ``fill_mean``, or with null if it is ``None``."""
    value_sql = sql.present_number(column)
    return (
        value_sql
        if fill_mean is None
        else f"coalesce({value_sql}, {sql.double(fill_mean)})"
    )


def impute(df: DataFrame, means: Mapping[str, float | None]) -> DataFrame:
    """Add ``<column>_imputed`` for each column in ``means``, leaving the source columns unchanged."""
    output_cols = sql.make_unique_names(
        (f"{name}_imputed" for name in means), df.columns
    )
    imputed_exprs = (
        f"{imputed(name, means[name])} AS {sql.quoted(output_col)}"
        for name, output_col in zip(means, output_cols)
    )
    return df.selectExpr("*", *imputed_exprs)
