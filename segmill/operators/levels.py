"""Level counts for string columns, and the cardinality filter that excludes near-unique columns from the features."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from segmill.functions import sql
from segmill.operators.roles import UNKNOWN
from segmill.runtime import create_local_df

# With 2**16 registers a HyperLogLog estimate has a standard error of 0.4%, so an estimate that is
# 10% away from the cardinality limit is 25 standard errors away from changing the filter result.
_SKETCH_BITS = 16
ESTIMATE_MARGIN = 0.1

_DIGEST_BYTES = 32


@dataclass(frozen=True)
class LevelGate:
    """Cardinality filter: requires fewer levels than ``max_share`` of the row count, and at most ``max_levels``."""

    max_share: float | None = 0.15
    max_levels: int | None = None

    def __str__(self) -> str:
        rules = (
            []
            if self.max_share is None
            else [f"fewer levels than {100 * self.max_share:g}% of the rows"]
        )
        if self.max_levels is not None:
            rules.append(f"at most {self.max_levels} levels")
        return " and ".join(rules) or "any number of levels"

    def most_levels(self, row_count: int) -> float:
        """Return the maximum allowed cardinality. Exact fractions ensure a column at ``max_share`` is excluded."""
        limits = [] if self.max_levels is None else [self.max_levels]
        if self.max_share is not None:
            limits.append(math.ceil(Fraction(str(self.max_share)) * row_count) - 1)
        return min(limits, default=math.inf)


PERMISSIVE_LEVEL_GATE = LevelGate(max_share=None)


@dataclass(frozen=True)
class CardinalityStats:
    """A table's exact row count and the cardinality of selected columns."""

    row_count: int
    levels: dict[str, int]


def level_counts(
    rows: DataFrame,
    columns: Sequence[str],
    fill_value: str = UNKNOWN,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``row_count`` per ``by`` group, ``column_name`` and imputed ``level_text`` in a single scan."""
    group_cols = [sql.quoted(name) for name in by]
    levels_sql = f"CAST({sql.array(sql.fill_missing_level(name, fill_value) for name in columns)} AS ARRAY<STRING>)"
    return (
        rows.selectExpr(
            *group_cols, f"posexplode({levels_sql}) AS (position, level_text)"
        )
        .groupBy(*group_cols, "position", "level_text")
        .count()
        .selectExpr(
            *group_cols,
            f"{sql.name_at(columns, 'position')} AS column_name",
            "level_text",
            "count AS row_count",
        )
    )


def count_levels(
    rows: DataFrame, columns: Sequence[str], fill_value: str = UNKNOWN
) -> CardinalityStats:
    """Return the row count and each column's exact cardinality. Long strings are shuffled as SHA-256 digests."""
    if not columns:
        return CardinalityStats(rows.count(), {})
    levels_sql = sql.array(sql.fill_missing_level(name, fill_value) for name in columns)
    key_sql = f"IF(octet_length(level) < {_DIGEST_BYTES}, CAST(level AS BINARY), unhex(sha2(level, 256)))"
    counts_df = (
        rows.selectExpr(f"posexplode({levels_sql}) AS (position, level)")
        .groupBy("position", expr(key_sql))
        .count()
    )
    column_stats = (
        counts_df.groupBy("position").agg(F.count("*"), F.sum("count")).collect()
    )
    row_count = max((total for _, _, total in column_stats), default=0)
    return CardinalityStats(
        row_count,
        dict.fromkeys(columns, 0)
        | {columns[idx]: distinct for idx, distinct, _ in column_stats},
    )


def estimate_levels(
    rows: DataFrame, columns: Sequence[str], fill_value: str = UNKNOWN
) -> CardinalityStats:
    """Approximate :func:`count_levels` with HyperLogLog, shuffling one small sketch per task instead of strings."""
    estimate_exprs = (
        f"hll_sketch_estimate({_hll_sketch_sql(name, fill_value)})" for name in columns
    )
    ((row_count, *estimates),) = rows.selectExpr("count(*)", *estimate_exprs).collect()
    return CardinalityStats(row_count, dict(zip(columns, estimates)))


def extend_sketches(
    rows: DataFrame,
    columns: Sequence[str],
    previous_sketches: Mapping[str, dict],
    fill_value: str = UNKNOWN,
) -> dict[str, dict]:
    """Merge the levels in ``rows`` with ``previous_sketches``; return each column's ``sketch`` and ``estimate``."""
    sketch_exprs = []
    for name in columns:
        sketch_sql = _hll_sketch_sql(name, fill_value)
        sketch_exprs.append(
            f"hll_union({sketch_sql}, X'{previous_sketches[name]['sketch']}')"
            if previous_sketches
            else sketch_sql
        )
    to_struct_sql = "sketch -> named_struct('sketch', hex(sketch), 'estimate', hll_sketch_estimate(sketch))"
    ((sketches,),) = rows.agg(
        expr(
            f"transform(CAST({sql.array(sketch_exprs)} AS ARRAY<BINARY>), {to_struct_sql})"
        )
    ).collect()
    return {name: entry.asDict() for name, entry in zip(columns, sketches)}


def gate_report(
    rows: DataFrame,
    columns: Sequence[str],
    gate: LevelGate = LevelGate(),
    fill_value: str = UNKNOWN,
) -> DataFrame:
    """Report each column's ``row_count``, exact ``level_count`` and whether it passes the filter (``kept``)."""
    return _build_cardinality_report(
        rows, count_levels(rows, columns, fill_value), gate, "level_count"
    )


def estimated_gate_report(
    rows: DataFrame,
    columns: Sequence[str],
    gate: LevelGate = LevelGate(),
    fill_value: str = UNKNOWN,
) -> DataFrame:
    """Like :func:`gate_report`, but use a ``level_estimate``; only columns near the limit are counted exactly."""
    stats = estimate_levels(rows, columns, fill_value)
    limit = gate.most_levels(stats.row_count)
    if borderline_cols := [
        name
        for name, estimate in stats.levels.items()
        if abs(estimate - limit) <= ESTIMATE_MARGIN * estimate + 1
    ]:
        stats = CardinalityStats(
            stats.row_count,
            stats.levels | count_levels(rows, borderline_cols, fill_value).levels,
        )
    return _build_cardinality_report(rows, stats, gate, "level_estimate")


def frequent_levels(
    rows: DataFrame,
    columns: Sequence[str],
    share: float = 0.01,
    fill_value: str = UNKNOWN,
) -> DataFrame:
    """Return a ``row_estimate`` for all levels with a frequency of at least ``share``, and none below half of it.

    A single scan builds a frequent-items sketch per column. A sketch of m items has an error of at most
    3.5 / m of the row count; the size used here keeps that below a quarter of ``share``.
    """
    max_items_tracked = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    sketches_sql = sql.array(
        f"approx_top_k({sql.fill_missing_level(name, fill_value)}, {top_k}, {max_items_tracked})"
        for name in columns
    )
    result_type = "ARRAY<ARRAY<STRUCT<item STRING, count BIGINT>>>"
    return (
        rows.selectExpr(
            "count(*) AS total", f"CAST({sketches_sql} AS {result_type}) AS tops"
        )
        .selectExpr("total", "posexplode(tops) AS (position, top)")
        .selectExpr("total", "position", "inline(top) AS (level_text, row_estimate)")
        .filter(col("row_estimate") >= 0.75 * share * col("total"))
        .selectExpr(
            f"{sql.name_at(columns, 'position')} AS column_name",
            "level_text",
            "row_estimate",
        )
    )


def _hll_sketch_sql(column: str, fill_value: str) -> str:
    return f"hll_sketch_agg(xxhash64({sql.fill_missing_level(column, fill_value)}), {_SKETCH_BITS})"


def _build_cardinality_report(
    rows: DataFrame, stats: CardinalityStats, gate: LevelGate, count_col: str
) -> DataFrame:
    limit = gate.most_levels(stats.row_count)
    return create_local_df(
        rows.sparkSession,
        [
            (name, stats.row_count, count, count <= limit)
            for name, count in stats.levels.items()
        ],
        f"column_name string, row_count bigint, {count_col} bigint, kept boolean",
    )
