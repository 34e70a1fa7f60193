"""Iteratively fit models that are too large to collect to the driver after every pass.

Each pass cross joins the cached blocks with the stored parameters and tree-reduces the partial sums. The
final task updates the models and stores them for the next pass. Only finished models are collected.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from segmill.functions.wire import pack, unpack
from segmill.operators.points import Points, added, merged, unpack_bundles
from segmill.runtime import create_local_df
from segmill.sources.scratch import working_tables

# A fit's state in plain containers, and the parameters for its next pass (``None`` once it has finished).
Step = tuple[Any, tuple | None]

_STEPS_SCHEMA = "states binary, parameters binary, pending boolean"

# Serialized models do not benefit from dictionary encoding or compression.
_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}


def fit_with_stored_state(
    spark: SparkSession,
    points: Points,
    initial_steps: Sequence[Step],
    kernel: Callable,
    update_state: Callable[[Any, tuple], Step],
    result_bytes: int,
) -> list:
    """Run multiple fits in shared passes over the data and return their final states.

    ``update_state`` receives a fit's state and the sum of ``kernel(block, *parameters)`` over all blocks.
    """

    def aggregate_partition(pairs: Iterator[tuple]) -> Iterator[dict]:
        totals, params_by_fit = {}, None
        for bundle, (serialized_params,) in pairs:
            params_by_fit = params_by_fit or unpack(serialized_params)
            for _, block in unpack_bundles([bundle]):
                _accumulate_totals(
                    totals,
                    {i: kernel(block, *params) for i, params in params_by_fit.items()},
                )
        yield totals

    def update_all_states(pair: tuple) -> tuple:
        totals, (serialized_states,) = pair
        states = enumerate(unpack(serialized_states))
        return _serialize_steps(
            [
                update_state(state, totals[i]) if i in totals else (state, None)
                for i, state in states
            ]
        )

    def run_pass(steps_df: DataFrame, cleanup_stack: ExitStack) -> DataFrame:
        params_rdd = steps_df.select("parameters").coalesce(1).rdd.cache()
        try:
            totals_rdd = merged(
                points.blocks.cartesian(params_rdd).mapPartitions(aggregate_partition),
                _accumulate_totals,
                result_bytes,
            )
            next_steps_rdd = totals_rdd.cartesian(
                steps_df.select("states").coalesce(1).rdd
            ).map(update_all_states)
            store_table = cleanup_stack.enter_context(
                working_tables(spark, "fit", **_UNCOMPRESSED_WRITE_OPTIONS)
            )
            return store_table(spark.createDataFrame(next_steps_rdd, _STEPS_SCHEMA))
        finally:
            params_rdd.unpersist()

    steps_df = create_local_df(spark, [_serialize_steps(initial_steps)], _STEPS_SCHEMA)
    with ExitStack() as cleanup_stack:
        while steps_df.select("pending").first().pending:
            # Delete the previous pass's table as soon as the next one is written.
            with cleanup_stack.pop_all():
                steps_df = run_pass(steps_df, cleanup_stack)
        return unpack(steps_df.select("states").first().states)


def _serialize_steps(steps: Sequence[Step]) -> tuple:
    params_by_fit = {
        i: params for i, (_, params) in enumerate(steps) if params is not None
    }
    return pack([state for state, _ in steps]), pack(params_by_fit), bool(params_by_fit)


def _accumulate_totals(totals: dict, parts: dict) -> dict:
    for i, partial_sum in parts.items():
        totals[i] = added(totals[i], partial_sum) if i in totals else partial_sum
    return totals
