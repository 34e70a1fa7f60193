"""Exact maximum inner product search using a pivot-distance index (Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot, and the keys are range-partitioned
into shards. A query first searches its home shard, the one it would be indexed in, and then progressively
wider ranges of shards on both sides. Shards that the triangle inequality rules out are pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_first,
    col,
    desc,
    expr,
    row_number,
    spark_partition_id,
    xxhash64,
)

from segmill.functions.lloyd import weighted_kmeans
from segmill.llm.annuli import Annuli, PivotSpace, Shard, augment_vectors
from segmill.llm.arrays import run_starts
from segmill.llm.corpus import deduplicate_by_key
from segmill.runtime import collect_bounded, create_local_df
from segmill.sources.scratch import materialize, working_tables

_RESULTS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_MAX_DIRECTORY_ROWS = 2**22
_PIVOT_ITERATIONS = 10
_QUERIES_PER_BATCH = 512
_BOUNDS_PER_BATCH = 2**21
_EXPANSION_FACTOR = 8


@dataclass(frozen=True)
class IndexSettings:
    """``pivots`` are k-means centres of at most ``sample_rows`` vectors; a shard holds about ``shard_cells`` values.

    These settings affect only search performance, not the results.
    """

    pivots: int = 64
    sample_rows: int = 4096
    shard_cells: int = 2**22


@dataclass(frozen=True, eq=False)
class PivotIndex:
    """Materialized ``entries`` with their keys, and a broadcast ``directory`` of the annuli that each shard spans."""

    entries: DataFrame
    space: PivotSpace
    directory: Broadcast
    shards: int

    @classmethod
    def build(
        cls, df: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "PivotIndex":
        """Index every row with a ``vec_id`` and a ``vector`` of finite values; other rows are dropped.

        Shorter vectors are zero-padded, ids are deduplicated, and other columns are ignored.
        """
        spark = df.sparkSession
        vectors = _clean_vectors(df)
        norm_expr = "sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))"
        count, dim, max_norm = vectors.selectExpr(
            "count(*)", "max(size(vector))", f"max({norm_expr})"
        ).first()
        dim, max_norm = dim or 1, max_norm or 0.0
        vectors = _pad_or_truncate(vectors, dim)
        sample_table = (
            vectors.orderBy(xxhash64("vec_id")).limit(settings.sample_rows).toArrow()
        )
        sample = augment_vectors(
            (
                _to_matrix(sample_table["vector"].combine_chunks())
                if count
                else np.zeros((1, dim))
            ),
            max_norm,
        )
        pivots = weighted_kmeans(
            sample,
            np.ones(len(sample)),
            settings.pivots,
            0,
            _PIVOT_ITERATIONS,
            tolerance=0,
        )
        space = PivotSpace(pivots, max_norm)

        @arrow_udf("struct<pivot: bigint, distance: double>")
        def compute_index_key(column: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                space.keys(_to_matrix(column)), ["pivot", "distance"]
            )

        n_partitions = max(
            spark.sparkContext.defaultParallelism,
            -(-count * dim // settings.shard_cells),
        )
        keyed = vectors.withColumn("key", compute_index_key("vector")).select(
            "vec_id", "vector", "key.*"
        )
        partitioned = keyed.repartitionByRange(
            n_partitions, "pivot", "distance", "vec_id"
        )
        entries = materialize(
            partitioned.withColumn("shard", spark_partition_id()), "pivot-index"
        )
        ranges = entries.groupBy("shard", "pivot").agg(
            F.min("distance"), F.max("distance")
        )
        directory_rows = sorted(
            collect_bounded(
                ranges, _MAX_DIRECTORY_ROWS, "shards and pivots; raise shard_cells"
            )
        )
        directory = spark.sparkContext.broadcast(
            [np.array(column) for column in zip(*directory_rows)]
        )
        return cls(
            entries,
            space,
            directory,
            directory_rows[-1].shard + 1 if directory_rows else 0,
        )

    def search(self, df: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` inner products as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

        Queries are cleaned like indexed rows and can be just as numerous. The entry with the query's own id is
        excluded, and ties go to the smaller id. With fewer than ``k`` entries, all are returned; an empty index
        returns no rows.
        """
        if k < 1:
            raise ValueError(f"k must be positive, not {k}")
        spark = df.sparkSession
        top_k = _select_top_k(create_local_df(spark, [], _RESULTS_SCHEMA), k)
        if not self.shards:
            return top_k
        with working_tables(spark, "search") as store:
            queries = store(
                self._with_homes(
                    _pad_or_truncate(_clean_vectors(df), self.space.pivots.shape[1] - 1)
                )
            )
            hops = range(1)
            while hops.start < self.shards:
                min_scores = top_k.filter(col("rank") == k).selectExpr(
                    "query_id AS vec_id", "score AS floor"
                )
                probes = self._visits(
                    queries.join(min_scores, "vec_id", "left").fillna(
                        {"floor": -np.inf}
                    ),
                    hops,
                )
                top_k = store(
                    _select_top_k(top_k.drop("rank").union(self._found(probes, k)), k)
                )
                hops = range(hops.stop, hops.stop * _EXPANSION_FACTOR + 1)
            return materialize(top_k, "neighbours")

    def _with_homes(self, queries: DataFrame) -> DataFrame:
        space, directory = self.space, self.directory

        def assign_home_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shards, *annuli = directory.value
            for batch in _split_batches(batches, _BOUNDS_PER_BATCH // len(shards)):
                pivot_distances, gaps = space.gaps(
                    _to_matrix(batch["vector"]), Annuli(*annuli)
                )
                yield batch.append_column(
                    "home", pa.array(shards[(pivot_distances + gaps).argmin(axis=1)])
                )

        return queries.mapInArrow(
            assign_home_shards, "vec_id bigint, vector array<double>, home bigint"
        )

    def _visits(self, queries: DataFrame, hops: range) -> DataFrame:
        """Replicate each query to every shard, ``hops`` away from its home, whose score bound reaches its ``floor``."""
        space, directory = self.space, self.directory

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shards, *annuli = directory.value
            for batch in _split_batches(batches, _BOUNDS_PER_BATCH // len(shards)):
                n_hops = np.abs(shards - batch["home"].to_numpy()[:, None])
                upper_bounds = space.ceilings(
                    _to_matrix(batch["vector"]), Annuli(*annuli)
                )
                is_candidate = upper_bounds >= batch["floor"].to_numpy()[:, None]
                query_idx, annulus_idx = np.nonzero(
                    is_candidate & (n_hops >= hops.start) & (n_hops < hops.stop)
                )
                distinct = run_starts(query_idx, shards[annulus_idx])
                for start in range(0, len(distinct), _QUERIES_PER_BATCH):
                    chunk = distinct[start : start + _QUERIES_PER_BATCH]
                    yield batch.take(query_idx[chunk]).append_column(
                        "shard", pa.array(shards[annulus_idx[chunk]], pa.int32())
                    )

        return queries.mapInArrow(
            route,
            "vec_id bigint, vector array<double>, home bigint, floor double, shard int",
        )

    def _found(self, probes: DataFrame, k: int) -> DataFrame:
        """Return the top matches for each probe. A task holds one shard in memory at a time and streams its probes."""
        space = self.space

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer, shard = [], None
            for run in _runs(batches):
                if not run["floor"][0].is_valid:
                    buffer = (
                        [*buffer, run]
                        if buffer and buffer[0]["shard"][0] == run["shard"][0]
                        else [run]
                    )
                    continue
                if buffer:
                    entries, buffer = pa.concat_batches(buffer), []
                    keys = entries["pivot"].to_numpy(), entries["distance"].to_numpy()
                    shard = Shard(
                        space,
                        entries["vec_id"].to_numpy(),
                        _to_matrix(entries["vector"]),
                        *keys,
                    )
                for batch in _split_batches([run], _QUERIES_PER_BATCH):
                    query_ids = batch["vec_id"].to_numpy()
                    min_scores = batch["floor"].to_numpy()
                    matches = shard.search(
                        query_ids, _to_matrix(batch["vector"]), min_scores, k
                    )
                    yield pa.record_batch(
                        list(matches), names=["query_id", "vec_id", "score"]
                    )

        combined = self.entries.unionByName(
            probes, allowMissingColumns=True
        ).repartitionById(self.shards, "shard")
        ordered = combined.sortWithinPartitions(
            "shard", asc_nulls_first("home"), "pivot", "distance"
        )
        return ordered.mapInArrow(search_shards, _RESULTS_SCHEMA)


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed = df.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id", "CAST(vector AS ARRAY<DOUBLE>) AS vector"
    )
    return deduplicate_by_key(
        typed.filter("forall(vector, x -> abs(x) < DOUBLE('Infinity'))"),
        "vec_id",
        "vector",
    )


def _pad_or_truncate(vectors: DataFrame, dim: int) -> DataFrame:
    return vectors.withColumn(
        "vector", expr(f"slice(concat(vector, array_repeat(0D, {dim})), 1, {dim})")
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _split_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    max_rows = max(1, max_rows)
    return (
        batch[start : start + max_rows]
        for batch in batches
        for start in range(0, batch.num_rows, max_rows)
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches wherever the shard changes or the rows switch from index entries to probes."""
    for batch in batches:
        starts = run_starts(
            batch["shard"].to_numpy(), batch["floor"].is_valid().to_numpy(False)
        )
        yield from (
            batch[start:end]
            for start, end in pairwise([*starts.tolist(), batch.num_rows])
        )
