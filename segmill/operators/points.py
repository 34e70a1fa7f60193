"""Cached feature vectors for iterative fits that make many passes over the data.

The cache is an RDD of NumPy blocks, since each pass is vectorized arithmetic and needs no query planning.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import iadd
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from segmill.functions.blocks import Block
from segmill.functions.lloyd import squared_norms
from segmill.functions.vectors import to_arrow_input
from segmill.functions.wire import pack, unpack
from segmill.operators.manifest import Manifest

# Partial results are merged by tree reduction; these limit the count and total size of each node's inputs.
FAN_IN = 256
_FAN_IN_BYTES = 128 * 2**20

# Maximum total size of the unmerged partial results that one pass collects to the driver.
_COLLECTED_BYTES = 2**21

_BLOCK_CELLS = 2**21
_MIN_BLOCK_ROWS = 1024
_INLINE_PARAMETER_BYTES = 2**19

# A stored model is re-read for every cache record it is paired with, so blocks are bundled into fewer records.
_BUNDLE_BYTES = 2**23

# After freeing an untouched array of this size, glibc reuses the pages of smaller allocations across blocks.
_REUSED_BYTES = 2**24

# Each block requires a scan of the whole model, so its row count must scale with the number of one-hot slots.
_MAX_SLOTS_PER_BLOCK_ROW = 8

# Fewer tasks return fewer partial results, but enough must remain for a cluster to scale out.
_TASKS_PER_CORE = 4
_MAX_SPLITS_PER_TASK = 32

# Number of values a pass must process to justify an additional task.
_CELLS_PER_TASK = 2**21


def added(left: Sequence, right: Sequence) -> tuple:
    """Add two tuples of scalars and arrays element-wise. Arrays in ``left`` are modified in place."""
    return tuple(map(iadd, left, right))


class AggregationPass(NamedTuple):
    """A request to run ``kernel(block, *parameters)`` on every block and reduce the results with ``merge``."""

    kernel: Callable
    parameters: tuple
    merge: Callable = added


# A fit as a coroutine: it yields aggregation passes, receives their results over all rows, and returns its model.
FitCoroutine = Generator[AggregationPass, Any, Any]


@dataclass(frozen=True)
class Stopping:
    """Stopping criteria: a fit ends when its change is within the absolute ``tolerance``, or at ``max_iterations``."""

    max_iterations: int
    tolerance: float


class PointStats(NamedTuple):
    """The count, mean, sum of squared deviations and range of a set of points."""

    rows: int
    mean: np.ndarray
    squares: float
    low: np.ndarray
    high: np.ndarray


@dataclass(frozen=True)
class Points:
    """The cached vectors of a feature table. Passes return only small aggregates, so rows are never collected."""

    blocks: RDD
    level_slots: int
    extent: PointStats

    @property
    def origin(self) -> np.ndarray:
        """The mean vector with one-hot slots set to 0. Centring on it keeps distances numerically accurate."""
        return np.where(
            np.arange(len(self.extent.mean)) < self.level_slots, 0, self.extent.mean
        )

    @property
    def unit(self) -> float:
        """The root-mean-square distance from the mean, or 1 if that is zero."""
        return math.sqrt(self.extent.squares / self.extent.rows) or 1.0

    def aggregate(self, request: AggregationPass, result_bytes: int) -> Any:
        """Run one aggregation pass over all points."""
        return _run_passes(self.blocks, {0: request}, [0], result_bytes)[0]

    def fit_together(
        self, coroutines: Sequence[FitCoroutine], result_bytes: int
    ) -> list:
        """Run several fits with one shared pass per iteration, and return their models in order."""
        return run_grouped_fits(
            self.blocks, coroutines, [0] * len(coroutines), result_bytes
        )


def run_grouped_fits(
    blocks: RDD,
    coroutines: Sequence[FitCoroutine],
    groups: Sequence[int],
    result_bytes: int,
) -> list:
    """Run fits in shared passes, each on its own group's blocks. ``result_bytes`` estimates a task's result size."""
    models = [None] * len(coroutines)
    pending = {idx: next(coroutine) for idx, coroutine in enumerate(coroutines)}
    while pending:
        results = _run_passes(blocks, pending, groups, result_bytes)
        for idx in list(pending):
            try:
                pending[idx] = coroutines[idx].send(results[idx])
            except StopIteration as stop:
                models[idx] = stop.value
                del pending[idx]
    return models


def fit_single_block(block: Block, coroutine: FitCoroutine) -> Any:
    """Run a fit locally on a single block and return its model."""
    request = next(coroutine)
    try:
        while True:
            request = coroutine.send(request.kernel(block, *request.parameters))
    except StopIteration as stop:
        return stop.value


@contextmanager
def cached_blocks(
    rows: DataFrame,
    split: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[int, Block]]],
    bundle_bytes: int = 0,
) -> Iterator[RDD]:
    """Cache the (group, block) pairs that ``split`` yields per partition; read them with :func:`unpack_bundles`.

    Lost partitions are recomputed from the source.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = (pack((group, tuple(block))) for group, block in split(batches))
        for bundle in _runs(packed, len, bundle_bytes):
            yield pa.record_batch({"packed": [bundle]})

    # Cache the rows as is: any transformation before the cache would hold an extra Python worker per core.
    blocks = rows.mapInArrow(pack_blocks, "packed array<binary>").rdd
    num_partitions = blocks.getNumPartitions()
    num_cores = blocks.context.defaultParallelism
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield blocks.coalesce(
            max(_TASKS_PER_CORE * num_cores, num_partitions // _MAX_SPLITS_PER_TASK)
        )
    finally:
        blocks.unpersist()


def unpack_bundles(bundles: Iterable[tuple]) -> Iterator[tuple[int, Block]]:
    """Lazily deserialize cached bundles into (group, block) pairs."""
    np.empty(_REUSED_BYTES, np.uint8)
    for (bundle,) in bundles:
        for group, fields in map(unpack, bundle):
            yield group, Block(*fields)


@contextmanager
def cached_points(
    features: DataFrame, row_cost: int = 0, *, bundled: bool = False
) -> Iterator[Points]:
    """Cache the vectors of a feature table.

    ``row_cost`` estimates how many values a pass processes per row. If the source has fewer partitions
    than there are cores, it determines whether to repartition and into how many partitions. ``bundled``
    stores several blocks per cache record.
    """
    manifest = Manifest.of(features)
    width = manifest.width
    level_slots = manifest.level_slots
    if not width:
        raise ValueError("the table has no column that gives a feature")
    rows_per_slice = max(
        _MIN_BLOCK_ROWS, _BLOCK_CELLS // max(row_cost, width - level_slots, 1)
    )

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, Block]]:
        slices = (
            vector_slice
            for batch in batches
            for vector_slice in _even_slices(batch[0], rows_per_slice)
        )
        for chunk in _runs(slices, len, level_slots // _MAX_SLOTS_PER_BLOCK_ROW):
            yield 0, Block.joined(
                [Block.of(vector_slice, width, level_slots) for vector_slice in chunk]
            )

    vectors_df = features.select(to_arrow_input(manifest.vector).alias("vector"))
    bundle_bytes = _BUNDLE_BYTES if bundled else 0
    with ExitStack() as stack:
        blocks = stack.enter_context(
            cached_blocks(vectors_df, split_into_blocks, bundle_bytes)
        )
        results = _run_passes(
            blocks,
            {0: AggregationPass(_compute_extent, (), _merge_extents)},
            [0],
            24 * width,
        )
        if not results:
            raise ValueError("there are no rows to fit")
        stats = PointStats(*results[0])
        target_partitions = min(
            blocks.context.defaultParallelism, stats.rows * row_cost // _CELLS_PER_TASK
        )
        if target_partitions > blocks.getNumPartitions():
            blocks = stack.enter_context(
                cached_blocks(
                    vectors_df.repartition(target_partitions),
                    split_into_blocks,
                    bundle_bytes,
                )
            )
        yield Points(blocks, level_slots, stats)


def _run_passes(
    blocks: RDD,
    requests: dict[int, AggregationPass],
    groups: Sequence[int],
    result_bytes: int,
) -> dict[int, Any]:
    """Run all requests in one scan. Requests whose group has no blocks are omitted from the result."""
    funcs_by_request = {idx: (req.kernel, req.merge) for idx, req in requests.items()}
    params_by_group = defaultdict(dict)
    for idx, request in requests.items():
        params_by_group[groups[idx]][idx] = request.parameters
    broadcast_params = (
        blocks.context.broadcast(params_by_group)
        if result_bytes > _INLINE_PARAMETER_BYTES
        else None
    )
    inline_params = None if broadcast_params else params_by_group

    def merge_partials(acc: dict, partials: dict) -> dict:
        for idx, partial in partials.items():
            acc[idx] = (
                funcs_by_request[idx][1](acc[idx], partial) if idx in acc else partial
            )
        return acc

    def accumulate_block(acc: dict, keyed_block: tuple) -> dict:
        group_params = (
            broadcast_params.value if broadcast_params else inline_params
        ).get(keyed_block[0], {})
        return merge_partials(
            acc,
            {
                idx: funcs_by_request[idx][0](keyed_block[1], *args)
                for idx, args in group_params.items()
            },
        )

    sums = blocks.mapPartitions(
        lambda bundles: [reduce(accumulate_block, unpack_bundles(bundles), {})]
    )
    try:
        if sums.getNumPartitions() * result_bytes <= _COLLECTED_BYTES:
            return reduce(merge_partials, sums.collect(), {})
        (compressed,) = (
            merged(sums, merge_partials, result_bytes)
            .map(lambda totals: zlib.compress(pack(totals), 1))
            .collect()
        )
        return unpack(zlib.decompress(compressed))
    finally:
        if broadcast_params:
            broadcast_params.destroy()


def merged(sums: RDD, merge: Callable[[dict, dict], dict], result_bytes: int) -> RDD:
    """Tree-reduce one dict per partition into a single partition. The final merge also runs on an executor."""
    fan_in = max(2, min(FAN_IN, _FAN_IN_BYTES // result_bytes))
    while (num_partitions := sums.getNumPartitions()) > 1:
        keyed_rdd = sums.mapPartitionsWithIndex(
            lambda partition_id, partials: (
                (partition_id, pack(partial)) for partial in partials
            )
        )
        shuffled_rdd = keyed_rdd.partitionBy(
            math.ceil(num_partitions / fan_in)
        ).values()
        sums = shuffled_rdd.mapPartitions(
            lambda partials: [reduce(merge, map(unpack, partials), {})]
        )
    return sums


def _even_slices(vectors: pa.Array, target_rows: int) -> Iterator[pa.Array]:
    """Split ``vectors`` into even slices of about ``target_rows`` rows, avoiding a short final slice."""
    slice_rows = (
        math.ceil(len(vectors) / max(1, round(len(vectors) / target_rows))) or 1
    )
    return (
        vectors.slice(offset, slice_rows)
        for offset in range(0, len(vectors), slice_rows)
    )


def _runs(
    items: Iterable, size_of: Callable[[Any], int], min_size: int
) -> Iterator[list]:
    """Group consecutive items into chunks, yielding each once it reaches ``min_size``. The last may be smaller."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_of(item)
        if size >= min_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _compute_extent(block: Block) -> tuple:
    """Compute a block's :class:`PointStats` fields as a plain tuple, so executors do not need this package."""
    numeric_values = block.numbers
    row_count = len(block.numbers)
    level_means = block.level_sums(np.ones((1, row_count)))[0] / row_count
    numeric_means = numeric_values.mean(axis=0)
    sum_squares = squared_norms(
        numeric_values - numeric_means
    ).sum() + row_count * level_means @ (1 - level_means)
    mins = np.append(np.floor(level_means), numeric_values.min(axis=0))
    maxs = np.append(np.ceil(level_means), numeric_values.max(axis=0))
    return row_count, np.append(level_means, numeric_means), sum_squares, mins, maxs


def _merge_extents(first: tuple, second: tuple) -> tuple:
    left = PointStats(*first)
    right = PointStats(*second)
    delta = right.mean - left.mean
    right_weight = right.rows / (left.rows + right.rows)
    return (
        left.rows + right.rows,
        left.mean + delta * right_weight,
        left.squares + right.squares + delta @ delta * left.rows * right_weight,
        np.minimum(left.low, right.low),
        np.maximum(left.high, right.high),
    )
