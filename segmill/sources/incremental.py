"""An incremental Parquet table that merges batches one at a time with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from segmill.functions import sql
from segmill.sources.files import join
from segmill.sources.journal import Journal


@dataclass(frozen=True)
class Delivery:
    """A batch identifier: ``source`` alone for a one-off load, plus ``number`` for a streaming micro-batch."""

    source: str
    number: int = 0


class IncrementalTable:
    """A keyed table whose merge cost scales with the batch size rather than the table size.

    ``combine`` reduces rows to one per key and must be associative, like a sum or a maximum. Each
    batch is written as one part, and parts are merged on read. Once there are ``max_parts``, the newest
    parts of similar size are compacted on write, so large, older parts are rarely rewritten.
    Each part is partitioned by the ``partition_by`` columns. Superseded parts are retained for
    in-flight readers until the next compaction, which deletes those written by this process.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        max_parts: int = 8,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._combine = combine
        self._max_parts = max_parts
        self._partition_by = list(partition_by)
        self._journal = Journal(spark, path)
        self._state = self._journal.latest() or {
            "parts": [],
            "superseded": [],
            "merged": {},
            "summary": None,
        }

    @property
    def summary(self) -> Any:
        """The summary metadata committed with the latest merge."""
        return self._state["summary"]

    def has(self, delivery: Delivery) -> bool:
        """Return whether this batch has already been merged."""
        return delivery.number <= self._state["merged"].get(delivery.source, -1)

    def merge(self, delivery: Delivery, df: DataFrame, summary: Any = None) -> bool:
        """Atomically merge ``df``, which must have one row per key. Return ``False`` if the batch was already merged."""
        if self.has(delivery):
            return False
        retained_parts, parts_to_compact = self._split_parts()
        if parts_to_compact:
            df = self._combine(self._scan(parts_to_compact).unionByName(df))
        part_name = self._journal.new_data_name()
        df.write.partitionBy(self._partition_by).parquet(join(self._path, part_name))
        expired_parts = self._state["superseded"] if parts_to_compact else []
        state = {
            "schema": df.schema.jsonValue(),
            "parts": [
                *retained_parts,
                {"name": part_name, "bytes": self._journal.folder.size_of(part_name)},
            ],
            "superseded": parts_to_compact or self._state["superseded"],
            "merged": self._state["merged"] | {delivery.source: delivery.number},
            "summary": summary,
        }
        self._journal.append(state)
        self._state = state
        for part in expired_parts:
            self._journal.folder.remove_own(part["name"])
        return True

    def read(self) -> DataFrame:
        """Read the table, combining its parts into one row per key."""
        if not self._state["parts"]:
            raise FileNotFoundError(f"nothing has been stored in {self._path}")
        df = self._scan(self._state["parts"])
        return df if len(self._state["parts"]) == 1 else self._combine(df)

    def _split_parts(self) -> tuple[list[dict], list[dict]]:
        """Return the parts to retain and the parts to compact in the next merge."""
        retained_parts = list(self._state["parts"])
        parts_to_compact = (
            [retained_parts.pop()] if len(retained_parts) >= self._max_parts else []
        )
        while (
            parts_to_compact
            and retained_parts
            and retained_parts[-1]["bytes"]
            <= 2 * sum(part["bytes"] for part in parts_to_compact)
        ):
            parts_to_compact.append(retained_parts.pop())
        return retained_parts, parts_to_compact

    def _scan(self, parts: list[dict]) -> DataFrame:
        schema = StructType.fromJson(self._state["schema"])
        part_dfs = (
            self._spark.read.schema(schema).parquet(join(self._path, part["name"]))
            for part in parts
        )
        return reduce(
            DataFrame.union,
            (df.select(*map(sql.quoted, schema.names)) for df in part_dfs),
        )
