"""Exact corpus word counts and a unigram language model with add-one (Laplace) smoothing."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, length, log10

from segmill.functions import sql
from segmill.llm.corpus import prepare_documents
from segmill.llm.tasks import iter_text_blocks
from segmill.llm.words import LOWER_CASE, Words
from segmill.sources.scratch import materialize

# Each distinct word is processed once per block, so larger blocks benefit more from repeated words.
WORD_BLOCK_BYTES = 2**22

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = b""

_MAX_COMMON_WORD_LENGTH = 24


@dataclass(frozen=True)
class WordCounts:
    """A materialized ``table`` of ``word`` and ``count`` columns, with its totals.

    Texts are split on ASCII whitespace, with A-Z lowercased. Each text also contributes one ``END_TOKEN``.
    """

    table: DataFrame
    tokens: int
    distinct: int
    texts: int

    @classmethod
    def of(cls, df: DataFrame) -> "WordCounts":
        """Count all words in a corpus. Map-side aggregation keeps frequent words from becoming hot keys."""
        block_counts_df = prepare_documents(df).mapInArrow(
            _count_words_per_block, "word binary, count bigint"
        )
        counts_df = materialize(
            block_counts_df.groupBy("word").agg(F.sum("count").alias("count")),
            "word-counts",
        )
        totals = counts_df.selectExpr(
            "sum(count)", "count(*)", "sum(count) FILTER (WHERE length(word) = 0)"
        ).first()
        return cls(counts_df, *(total or 0 for total in totals))

    def score(self, df: DataFrame, max_common_words: int = 2**21) -> DataFrame:
        """Return ``n_tokens``, the in-vocabulary count ``n_known`` and ``log10_probability`` per ``doc_id``.

        A token with count c has probability (c + 1) / (tokens + distinct + 1). Null or empty text
        contains only the end token. Rows with a null id are dropped and duplicate ids yield one row.

        Short words with a relative frequency above 1 / ``max_common_words`` are broadcast; there are
        fewer than ``max_common_words`` of them. Only the remaining words are joined to the count table.
        """
        is_common = (col("count") > self.tokens // max_common_words) & (
            length("word") <= _MAX_COMMON_WORD_LENGTH
        )
        broadcast_counts = df.sparkSession.sparkContext.broadcast(
            self.table.filter(is_common).toArrow()
        )
        end_token_count = self.texts

        def score_common_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _sum_common_words(block, broadcast_counts.value, end_token_count)
                for block in iter_text_blocks(batches, WORD_BLOCK_BYTES)
            )

        schema = "doc_id bigint, n_tokens bigint, n_known bigint, logs double, rare array<binary>"
        partial_scores_df = materialize(
            prepare_documents(df).mapInArrow(score_common_words, schema), "word-scores"
        )
        rare_scores_df = (
            partial_scores_df.select("doc_id", explode("rare").alias("word"))
            .join(self.table.filter(~is_common), "word")
            .groupBy("doc_id")
            .agg(
                count("*").alias("rare_known"),
                F.sum(log10(col("count") + 1)).alias("rare_logs"),
            )
        )
        log_total = sql.double(np.log10(self.tokens + self.distinct + 1))
        return partial_scores_df.join(rare_scores_df, "doc_id", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + ifnull(rare_known, 0) AS n_known",
            f"logs + ifnull(rare_logs, 0) - n_tokens * {log_total} AS log10_probability",
        )


def _count_words_per_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, WORD_BLOCK_BYTES):
        words, word_indices = Words.of(block["text"], LOWER_CASE).numbered()
        counts = np.append(np.bincount(word_indices.values), block.num_rows)
        yield pa.record_batch(
            {"word": pa.concat_arrays([words, pa.array([END_TOKEN])]), "count": counts}
        )


def _sum_common_words(
    block: pa.RecordBatch, common_counts: pa.Table, end_token_count: int
) -> pa.RecordBatch:
    """Compute each text's partial score from its common words and end token, and list its remaining words."""
    words, word_indices = Words.of(block["text"], LOWER_CASE).numbered()
    lookup_indices = (
        pc.index_in(words, common_counts["word"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    counts = np.append(common_counts["count"].to_numpy(), 0)[lookup_indices]
    rare_positions = np.flatnonzero(counts[word_indices.values] == 0)
    rare_offsets = np.searchsorted(rare_positions, word_indices.offsets)
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_tokens": word_indices.lengths + 1,
            "n_known": word_indices.lengths
            - np.diff(rare_offsets)
            + (end_token_count > 0),
            "logs": word_indices.sums(np.log10(counts + 1)[word_indices.values])
            + np.log10(end_token_count + 1),
            "rare": pa.ListArray.from_arrays(
                pa.array(rare_offsets, pa.int32()),
                words.take(word_indices.values[rare_positions]),
            ),
        }
    )
