"""Filter URLs with explicit allow/block rules, falling back to logistic regression on character n-grams."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    ifnull,
    lit,
    regexp_extract,
    when,
)

from segmill.llm.arrays import Ragged, mix64, uint64_windows, concat_ranges
from segmill.llm.corpus import ascii_lower
from segmill.llm.learning import bounded_sample, minimize_adam, sigmoid
from segmill.llm.tasks import iter_text_slices

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_NGRAM_SIZES = (3, 4, 5)
_BUCKET_BITS = 18
_BLOCK_BYTES = 2**17
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.1


class Rule(NamedTuple):
    """An allow or block ``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True, eq=False)
class UrlClassifier:
    """Logistic regression that predicts blocking from hashed character n-grams of the host and path."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        examples_df: DataFrame,
        most_examples: int = 50_000,
        l2_penalty: float = 1e-4,
    ) -> "UrlClassifier":
        """Train on at most ``most_examples`` distinct rows with a ``url`` and a boolean ``blocked`` label.

        Unlabelled rows are ignored. With no training examples, every URL gets probability 0.5.
        """
        labelled_df = examples_df.selectExpr(
            "url", "CAST(blocked AS BOOLEAN) AS blocked"
        ).filter("blocked IS NOT NULL")
        sample = (
            bounded_sample(labelled_df.distinct(), most_examples)
            .select(*_extract_host_and_path(), "blocked")
            .toArrow()
        )
        weights = np.zeros(2**_BUCKET_BITS)
        bias = np.zeros(1)
        num_rows = sample.num_rows
        if num_rows:
            hosts, paths, blocked = (
                column.combine_chunks() for column in sample.columns
            )
            row_indices, buckets, values = _hash_ngram_features(hosts, paths)
            active_buckets, features = np.unique(buckets, return_inverse=True)
            coefs = np.zeros(len(active_buckets))
            labels = blocked.to_numpy(False)

            def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
                errors = (
                    sigmoid(
                        np.bincount(row_indices, coefs[features] * values, num_rows)
                        + bias
                    )
                    - labels
                ) / num_rows
                return (
                    np.bincount(
                        features, errors[row_indices] * values, len(active_buckets)
                    )
                    + l2_penalty * coefs,
                    errors.sum(),
                )

            minimize_adam(
                [coefs, bias], compute_gradients, _TRAINING_STEPS, _LEARNING_RATE
            )
            weights[active_buckets] = coefs
        return cls(weights, float(bias[0]))

    def block_probability(
        self, spark: SparkSession, host: Column, path: Column
    ) -> Column:
        """Return the probability that a URL should be blocked. ``host`` and ``path`` must not be null."""
        broadcast_weights = spark.sparkContext.broadcast(self.weights)
        bias = self.bias

        @arrow_udf("double")
        def url_probability(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            logits = np.full(len(hosts), bias)
            for chunk in iter_text_slices(
                pc.binary_join_element_wise(hosts, paths, pa.scalar("", hosts.type)),
                _BLOCK_BYTES,
            ):
                row_indices, buckets, values = _hash_ngram_features(
                    hosts[chunk], paths[chunk]
                )
                logits[chunk] += np.bincount(
                    row_indices,
                    broadcast_weights.value[buckets] * values,
                    len(logits[chunk]),
                )
            return pa.array(sigmoid(logits))

        return url_probability(host, path)


def classify_urls(
    df: DataFrame,
    rules: Sequence[Rule],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` columns derived from ``url``.

    The longest matching rule applies, and block rules win ties. If no rule matches, a URL is blocked
    when its probability exceeds ``threshold``. Null URLs and URLs without ``://`` get an empty host
    and path. URLs are never truncated. All rows are preserved, including duplicates, and existing
    columns with the same names are overwritten. No shuffle is required.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("the verdict of a rule must be allow or block")
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host.lower()}")
            & path.startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    model_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return (
        df.withColumns(dict(zip(("host", "path"), _extract_host_and_path())))
        .withColumn("rule", best_match[0])
        .withColumn(
            "block_probability",
            classifier.block_probability(df.sparkSession, host, path),
        )
        .withColumn("verdict", coalesce(best_match[1], model_verdict))
    )


def _extract_host_and_path() -> tuple[Column, Column]:
    url = ifnull("url", lit(""))
    return ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)), regexp_extract(
        url, _HOST_AND_PATH_PATTERN, 2
    )


def _hash_ngram_features(hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each n-gram's row index, bucket and value. Host and path are hashed and L2-normalized separately."""
    entries = []
    for field_index, field in enumerate([hosts, paths]):
        anchored = Ragged.of_bytes(
            pc.binary_join_element_wise(b"^", field.cast(pa.binary()), b"$", b"")
        )
        counts = [np.maximum(anchored.lengths - size + 1, 0) for size in _NGRAM_SIZES]
        for size, count in zip(_NGRAM_SIZES, counts):
            row_indices = np.repeat(np.arange(len(field)), count)
            ngrams = (
                uint64_windows(anchored.values)[
                    concat_ranges(anchored.offsets[:-1], count)
                ]
                << 64 - 8 * size
            )
            buckets = mix64(ngrams + 2 * size + field_index) >> 64 - _BUCKET_BITS
            entries.append(
                (row_indices, buckets.view(np.int64), sum(counts)[row_indices] ** -0.5)
            )
    return tuple(map(np.concatenate, zip(*entries)))
