"""Compute exact token statistics for a corpus from a single histogram of document lengths.

Texts are tokenized once and only per-length counts are shuffled. A corpus of T tokens has at most sqrt(2T) + 1
distinct lengths, so the histogram stays small, and its suffix sums answer later queries without a corpus scan.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from stallmark.llm.arrays import rebatch_by_text_size
from stallmark.llm.corpus import limit_text_buffers, null_to_empty, broadcast_with_code
from stallmark.llm.tokenizer import TOKEN_ID_DTYPE, WordTokenizer
from stallmark.operators.ranking import running_totals
from stallmark.sources.scratch import materialize


def _count_documents_by_length(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    limit_text_buffers(docs.sparkSession)
    tokenizer = broadcast_with_code(docs, WordTokenizer(tokenizer_path))

    def count_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            byte_lengths = (
                pc.binary_length(tokenizer.value.encode(batch["text"]))
                .to_numpy()
                .astype(np.int64)
            )
            yield pa.record_batch(
                list(
                    np.unique(
                        byte_lengths // TOKEN_ID_DTYPE.itemsize, return_counts=True
                    )
                ),
                ["n_tokens", "documents"],
            )

    partial_counts = docs.select(null_to_empty("text").alias("text")).mapInArrow(
        count_lengths, "n_tokens long, documents long"
    )
    return partial_counts.groupBy("n_tokens").agg(F.sum("documents").alias("documents"))


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Build a histogram with one row per distinct document length in tokens (`n_tokens`).

    * `documents` counts documents of exactly this length.
    * `documents_at_least` and `tokens_at_least` count documents of at least this length and their tokens.
    * `truncated_tokens` is the number of tokens remaining if this length is used as the context limit.
    * The length is the q-quantile for `quantile_from` < q <= `quantile_to`.
    * `total_documents` and `total_tokens` are the same in all rows.

    Every row of `docs` is counted in full, without deduplication, and only `text` is read. A null or empty text
    has length 0. Empty input returns no rows.
    """
    length_counts = materialize(_count_documents_by_length(docs, tokenizer_path))
    unpivoted = length_counts.selectExpr(
        "*",
        "stack(2, 'documents', documents, 'tokens', documents * n_tokens) AS (unit, size)",
    )
    cumulative = running_totals(unpivoted, ["unit"], [desc("n_tokens")], "size")
    agg_exprs = []
    for unit in ("documents", "tokens"):
        matches_unit = col("unit") == unit
        agg_exprs.append(
            F.max(when(matches_unit, expr("weight_before + size"))).alias(
                f"{unit}_at_least"
            )
        )
        agg_exprs.append(
            F.max(when(matches_unit, col("weight_total"))).alias(f"total_{unit}")
        )
    by_length = cumulative.groupBy("n_tokens", "documents").agg(*agg_exprs)
    return by_length.selectExpr(
        "n_tokens",
        "documents",
        "documents_at_least",
        "tokens_at_least",
        "total_tokens - tokens_at_least + n_tokens * documents_at_least AS truncated_tokens",
        "(total_documents - documents_at_least) / total_documents AS quantile_from",
        "(total_documents - documents_at_least + documents) / total_documents AS quantile_to",
        "total_documents",
        "total_tokens",
    )


def truncation_stats(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `documents_cut`, `tokens_lost` and `tokens_kept` when truncating to each `context_limit`."""
    with_limits = histogram.withColumn(
        "context_limit", explode(lit(sorted(set(limits))).cast("array<long>"))
    )
    over_limit_totals = with_limits.groupBy("context_limit", "total_tokens").agg(
        expr(
            "max(if(n_tokens > context_limit, documents_at_least, 0)) AS documents_cut"
        ),
        expr("max(if(n_tokens > context_limit, tokens_at_least, 0)) AS their_tokens"),
    )
    return over_limit_totals.selectExpr(
        "context_limit",
        "documents_cut",
        "their_tokens - context_limit * documents_cut AS tokens_lost",
        "total_tokens - tokens_lost AS tokens_kept",
    )


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """For each `quantile` in [0, 1], return the smallest `n_tokens` covering at least that fraction of documents."""
    ratios = {
        float(quantile): Fraction(quantile).limit_denominator(1_000_000)
        for quantile in quantiles
    }
    quantile_structs = [
        struct(*map(lit, (quantile, *ratio.as_integer_ratio())))
        for quantile, ratio in ratios.items()
    ]
    with_quantiles = histogram.select(
        "*",
        inline(array(*quantile_structs)).alias("quantile", "numerator", "denominator"),
    )
    cumulative_count = expr("total_documents - documents_at_least + documents")
    candidates = with_quantiles.filter(
        cumulative_count * col("denominator") >= expr("total_documents * numerator")
    )
    return candidates.groupBy("quantile").agg(F.min("n_tokens").alias("n_tokens"))
