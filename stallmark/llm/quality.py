"""A quality classifier that scores each line in the context of its neighbours.

A conditional random field (`crf`) predicts the probability that each line is good, from the features of that line and
the two adjacent ones (`line_features`). A document's score is the mean of these probabilities, weighted by line length.
Training collects a bounded sample to the driver; scoring needs no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, regexp_count, xxhash64

from stallmark.llm.arrays import (
    expand_runs,
    unpack_cells,
    lists,
    rebatch_by_text_size,
    text_slices,
    to_cells,
)
from stallmark.llm.corpus import null_to_empty, prepare_texts
from stallmark.llm.crf import ChainModel
from stallmark.llm.line_features import LineFeatures, extract_line_features

QUALITY_THRESHOLD = 0.7
MAX_SAMPLE_DOCUMENTS = 8000
MAX_SAMPLE_LINES = 200_000


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, most_documents: int, most_lines: int
) -> DataFrame:
    """Sample labelled texts deterministically, in order of their id hashes, up to the document and line limits."""
    texts = prepare_texts(docs)
    valid_labels = labels.filter("quality IN (0, 1)").groupBy(
        col("doc_id").cast("long").alias("doc_id")
    )
    valid_labels = valid_labels.agg(F.min("quality").cast("int").alias("label")).join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = (
        valid_labels.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(most_documents)
    )
    labelled = texts.join(broadcast(sampled_labels), "doc_id")
    line_counts = labelled.select(
        "draw", (regexp_count("text", lit("\n")) + 1).alias("lines")
    )
    # Exclude very long texts so that no single one dominates the sample.
    line_counts = (
        line_counts.filter(col("lines") <= max(1, most_lines // 100))
        .toArrow()
        .sort_by("draw")
    )
    sample_keys = line_counts.filter(
        np.cumsum(line_counts["lines"].to_numpy()) <= most_lines
    ).select(["draw"])
    return labelled.join(
        broadcast(docs.sparkSession.createDataFrame(sample_keys)), "draw"
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    most_documents: int = MAX_SAMPLE_DOCUMENTS,
    most_lines: int = MAX_SAMPLE_LINES,
) -> ChainModel:
    """Train on `labels` (`doc_id`, `quality` 0 or 1), using at most `most_documents` texts and `most_lines` total lines.

    Labels that are null, invalid or have no matching document are ignored. If a document has several labels, the lowest
    is used. With no labels, the model predicts 0.5 for every line.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            lines = extract_line_features(batch["text"])
            features = to_cells(
                lines.features.ravel(), lines.counts * lines.features.shape[1]
            )
            rows = batch.select(["draw", "label"]).append_column("features", features)
            yield rows.append_column(
                "lengths", to_cells(lines.lengths.astype(np.int32), lines.counts)
            )

    sample = _sample_labelled_texts(docs, labels, most_documents, most_lines)
    sample = sample.mapInArrow(
        featurize_batches, "draw long, label int, features binary, lengths binary"
    ).toArrow()
    sample = sample.sort_by("draw")
    num_features = extract_line_features(pa.array([""])).features.shape[1]
    features = unpack_cells(sample["features"], np.float32)[0].reshape(-1, num_features)
    lines = LineFeatures(features, *unpack_cells(sample["lengths"], np.int32))
    return ChainModel.fit(
        lines.with_neighbours(),
        lines.counts,
        lines.shares(),
        sample["label"].to_numpy(),
    )


def _predict_line_probabilities(
    texts: pa.Array, model: ChainModel
) -> Iterator[tuple[LineFeatures, np.ndarray]]:
    for row_slice in text_slices(texts):
        lines = extract_line_features(texts[row_slice])
        yield lines, model.good(lines.with_neighbours(), lines.counts)


def line_scores(text: Column | str, model: ChainModel) -> Column:
    """Return the probability that each line of a text is good. A null text is treated as one empty line."""

    @arrow_udf("array<double>")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                lists(probs, lines.counts)
                for lines, probs in _predict_line_probabilities(texts, model)
            ]
        )

    return scores(null_to_empty(text))


def quality_score(text: Column | str, model: ChainModel) -> Column:
    """Return the expected fraction of a text that is in good lines, from 0 to 1. Null, empty or blank texts score 0."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        sums = [
            np.bincount(expand_runs(lines.counts)[0], lines.shares() * probs)
            for lines, probs in _predict_line_probabilities(texts, model)
        ]
        return pa.array(np.concatenate(sums).clip(0, 1))

    return score(null_to_empty(text))


def classify(
    docs: DataFrame, model: ChainModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add `score` and `predicted` columns; `predicted` is 1 if the score is at least `threshold` and 0 otherwise.

    Only `text` is read. Rows are scored independently, including duplicates, and other columns are preserved.
    """
    scored = docs.withColumn("score", quality_score("text", model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: ChainModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows for which `classify` predicts 1, unchanged."""
    return docs.filter(quality_score("text", model) >= threshold)
