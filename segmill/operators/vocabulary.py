"""Frequency-ranked vocabularies for encoded categorical columns.

Levels are indexed by descending frequency, with ties broken by UTF-8 byte order. Low-cardinality
vocabularies are held in memory and inlined into the query. High-cardinality ones, which may grow with
the data, stay in a distributed lookup table and are joined.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, octet_length

from segmill.functions import sql
from segmill.operators.levels import (
    ESTIMATE_MARGIN,
    PERMISSIVE_LEVEL_GATE,
    CardinalityStats,
    LevelGate,
    estimate_levels,
    level_counts,
)
from segmill.operators.lookup import Lookup
from segmill.operators.ranking import rank_within_groups
from segmill.operators.roles import UNKNOWN
from segmill.runtime import create_local_df
from segmill.sources.scratch import materialize

# Maximum number of levels per column to hold in memory.
INLINE_LEVELS = 128

LEVELS_SCHEMA = (
    "column_name string, level_text string, row_count bigint, level_index int"
)

# MLlib vector indices are 32-bit integers.
_MAX_SLOTS = 2**31 - 1


@dataclass(frozen=True)
class Block:
    """One encoded column. If inlined, ``levels`` maps each level to its row count, in rank order."""

    column: str
    level_count: int
    longest_bytes: int
    levels: dict[str, int] | None = None

    @property
    def slots(self) -> int:
        """The width of the column's one-hot block, with the last level dropped."""
        return self.level_count - 1


@dataclass(frozen=True)
class Vocabulary:
    """One block per column within the cardinality limit, in schema order, fitted on ``row_count`` rows."""

    blocks: tuple[Block, ...] = ()
    row_count: int = 0
    fill_value: str = UNKNOWN
    long_levels: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        gate: LevelGate = LevelGate(),
        fill_value: str = UNKNOWN,
    ) -> "Vocabulary":
        """Filter ``columns`` by cardinality and rank their levels in two scans, or one if ``gate`` is permissive."""
        estimate = (
            estimate_levels(df, columns, fill_value)
            if columns and gate != PERMISSIVE_LEVEL_GATE
            else None
        )
        return cls.from_counts(
            lambda names: level_counts(df, names, fill_value),
            columns,
            estimate,
            gate,
            fill_value,
        )

    @classmethod
    def from_counts(
        cls,
        get_level_counts: Callable[[Sequence[str]], DataFrame],
        columns: Sequence[str],
        estimate: CardinalityStats | None,
        gate: LevelGate,
        fill_value: str,
    ) -> "Vocabulary":
        """Build a vocabulary from a callback that returns :func:`level_counts` for a subset of ``columns``.

        ``estimate`` prunes columns far above the cardinality limit, so free text is never shuffled.
        The remaining columns are filtered and ranked using exact counts.
        """
        if estimate:
            prune_threshold = (1 + ESTIMATE_MARGIN) * gate.most_levels(
                estimate.row_count
            ) + 1
            columns = [
                name for name in columns if estimate.levels[name] <= prune_threshold
            ]
        if not columns:
            return cls(fill_value=fill_value)
        counts_df = get_level_counts(columns)
        if not estimate or all(
            estimate.levels[name] <= INLINE_LEVELS for name in columns
        ):
            max_inline_rows = INLINE_LEVELS * len(columns)
            blocks = _build_inline_blocks(
                counts_df.limit(max_inline_rows + 1).collect()
            )
            # If the limit truncated the result, at least one column must exceed INLINE_LEVELS.
            if all(block.level_count <= INLINE_LEVELS for block in blocks.values()):
                row_count = max(
                    (sum(block.levels.values()) for block in blocks.values()), default=0
                )
                return cls(
                    _filter_by_cardinality(blocks, columns, gate, row_count),
                    row_count,
                    fill_value,
                )
        counts_df.persist()
        try:
            return cls._from_cached_counts(counts_df, columns, gate, fill_value)
        finally:
            counts_df.unpersist()

    @classmethod
    def _from_cached_counts(
        cls,
        counts_df: DataFrame,
        columns: Sequence[str],
        gate: LevelGate,
        fill_value: str,
    ) -> "Vocabulary":
        aggregations = (
            F.count("*"),
            F.max(octet_length("level_text")),
            F.sum("row_count"),
        )
        column_stats = counts_df.groupBy("column_name").agg(*aggregations).collect()
        row_count = max((total for *_, total in column_stats), default=0)
        blocks = {
            name: Block(name, level_count, longest_bytes)
            for name, level_count, longest_bytes, _ in column_stats
        }
        selected_blocks = _filter_by_cardinality(blocks, columns, gate, row_count)
        if sum(block.slots for block in selected_blocks) > _MAX_SLOTS:
            raise ValueError(
                "the encoded columns have more levels than a vector has slots; set max_levels"
            )
        lookup_blocks = [
            block for block in selected_blocks if block.level_count > INLINE_LEVELS
        ]
        if inline_cols := [
            block.column for block in selected_blocks if block not in lookup_blocks
        ]:
            blocks |= _build_inline_blocks(
                counts_df.filter(col("column_name").isin(inline_cols)).collect()
            )
        long_levels = (
            _materialize_ranked_levels(counts_df, lookup_blocks)
            if lookup_blocks
            else None
        )
        return cls(
            _filter_by_cardinality(blocks, columns, gate, row_count),
            row_count,
            fill_value,
            long_levels,
        )

    @classmethod
    def from_document(
        cls, document: dict, long_levels: DataFrame | None
    ) -> "Vocabulary":
        """Rebuild a vocabulary from :meth:`to_document` output and its high-cardinality lookup table."""
        blocks = tuple(Block(**block) for block in document["blocks"])
        return cls(blocks, document["row_count"], document["fill_value"], long_levels)

    def to_document(self) -> dict:
        """Return all fields except ``long_levels`` as a JSON-serializable dict."""
        blocks = [asdict(block) for block in self.blocks]
        return {
            "blocks": blocks,
            "row_count": self.row_count,
            "fill_value": self.fill_value,
        }

    @property
    def columns(self) -> list[str]:
        """The names of the encoded columns."""
        return [block.column for block in self.blocks]

    @property
    def offsets(self) -> list[int]:
        """The starting slot of each block."""
        return list(accumulate((block.slots for block in self.blocks), initial=0))[:-1]

    @property
    def width(self) -> int:
        """The total number of slots across all blocks."""
        return sum(block.slots for block in self.blocks)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return ``row_count``, ``level_index`` and ``slot`` (null for the dropped last level) per column and level."""
        inline_rows = [
            (block.column, level, count, index)
            for block in self.blocks
            for index, (level, count) in enumerate((block.levels or {}).items())
        ]
        levels_df = create_local_df(spark, inline_rows, LEVELS_SCHEMA)
        if self.long_levels is not None:
            levels_df = levels_df.unionByName(self.long_levels)
        when_clauses = (
            f"WHEN column_name = {sql.string(name)} THEN {slot_expr}"
            for name, slot_expr in zip(
                self.columns, self.hot_slots(["level_index"] * len(self.blocks))
            )
        )
        return levels_df.selectExpr(
            "*", f"CASE WHEN false THEN 0 {' '.join(when_clauses)} END AS slot"
        )

    def index(
        self, df: DataFrame, *, skip_unseen: bool = False
    ) -> tuple[DataFrame, list[str]]:
        """Add an integer level index column per block. Return the DataFrame and the new column names.

        Levels not seen during fitting get a null index; ``skip_unseen`` drops those rows instead.
        """
        index_cols = sql.make_unique_names(
            (f"{name}_indexed" for name in self.columns), df.columns
        )
        inline_exprs = []
        for block, output_col in zip(self.blocks, index_cols):
            level_expr = sql.fill_missing_level(block.column, self.fill_value)
            if block.levels is None:
                df = self._lookup(block).attach(df, expr(level_expr), output_col)
            else:
                map_entries = ", ".join(
                    f"{sql.string(level)}, {index}"
                    for index, level in enumerate(block.levels)
                )
                inline_exprs.append(
                    f"try_element_at(map({map_entries}), {level_expr}) AS {sql.quoted(output_col)}"
                )
        if inline_exprs:
            df = df.selectExpr("*", *inline_exprs)
        if skip_unseen and index_cols:
            df = df.dropna(subset=[sql.quoted(name) for name in index_cols])
        return df, index_cols

    def hot_slots(self, index_cols: Sequence[str]) -> list[str]:
        """Build SQL mapping each block's index column to its active one-hot slot, or null if the block is all zeros."""
        return [
            f"IF({sql.quoted(index_col)} < {block.slots}, {offset} + {sql.quoted(index_col)}, NULL)"
            for index_col, block, offset in zip(
                index_cols, self.blocks, self.offsets, strict=True
            )
        ]

    def coded_cells(self, df: DataFrame, *keep: str) -> DataFrame:
        """Unpivot the encoded columns into rows of ``keep``, ``column_name``, ``level_index`` and ``hot_slot``."""
        indexed_df, index_cols = self.index(df)
        cells_expr = sql.array(
            f"struct({sql.string(name)} AS name, {sql.quoted(index_col)} AS rank, {slot_expr} AS slot)"
            for name, index_col, slot_expr in zip(
                self.columns, index_cols, self.hot_slots(index_cols)
            )
        )
        array_type = (
            "ARRAY<STRUCT<column_name STRING, level_index DOUBLE, hot_slot INT>>"
        )
        return indexed_df.selectExpr(
            *map(sql.quoted, keep), f"inline(CAST({cells_expr} AS {array_type}))"
        )

    def _lookup(self, block: Block) -> Lookup:
        levels_df = self.long_levels.filter(col("column_name") == block.column)
        return Lookup(
            pairs=levels_df.select("level_text", "level_index"),
            entries=block.level_count,
            entry_bytes=2 * block.longest_bytes,
            key_counts=levels_df.select("level_text", "row_count"),
        )


def _build_inline_blocks(count_rows: Iterable[Row]) -> dict[str, Block]:
    levels_by_column = defaultdict(dict)
    for name, level, count in sorted(
        count_rows, key=lambda row: (-row.row_count, row.level_text.encode())
    ):
        levels_by_column[name][level] = count
    return {
        name: Block(
            name, len(levels), max(len(level.encode()) for level in levels), levels
        )
        for name, levels in levels_by_column.items()
    }


def _filter_by_cardinality(
    blocks: dict[str, Block], columns: Sequence[str], gate: LevelGate, row_count: int
) -> tuple[Block, ...]:
    max_levels = gate.most_levels(row_count)
    return tuple(
        blocks[name]
        for name in columns
        if name in blocks and blocks[name].level_count <= max_levels
    )


def _materialize_ranked_levels(
    counts_df: DataFrame, blocks: Sequence[Block]
) -> DataFrame:
    ranked_df = rank_within_groups(
        counts_df.filter(col("column_name").isin([block.column for block in blocks])),
        group="column_name",
        order=[desc("row_count"), asc("level_text")],
        output="level_index",
        largest_group=max(block.level_count for block in blocks),
    )
    return materialize(
        ranked_df.withColumn("level_index", col("level_index").cast("int")),
        "vocabulary",
    )
