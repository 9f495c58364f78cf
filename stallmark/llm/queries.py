"""The corpus operators on a folder that holds `documents.parquet`, `labels.parquet` and `embeddings.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    crc32,
    sha2,
    size,
    split,
)

from stallmark.llm import (
    backoff,
    bpe,
    jaccard_join,
    packing,
    quality,
    token_counts,
    vector_search,
)
from stallmark.llm.corpus import null_to_empty, read_table
from stallmark.llm.crf import ChainModel
from stallmark.llm.substring_dedup import remove_repeats
from stallmark.llm.tokenizer import resolve_tokenizer_path
from stallmark.llm.words import WHITESPACE_PATTERN

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

QUERY_SAMPLE_INTERVAL = 50


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training to evaluate the classifier."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def quality_model(spark: SparkSession, folder: str) -> ChainModel:
    """Fit the quality classifier on the folder's labelled documents, excluding the held-out set."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return quality.fit_quality_model(read_table(spark, folder, "documents"), labels)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th embedding, find the five other embeddings with the highest integer inner product."""
    vectors = read_table(spark, folder, "embeddings").withColumn(
        "vector", vector_search.quantize_vector("embedding")
    )
    queries = vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0).selectExpr(
        "vec_id AS query_id", "vector"
    )
    return vector_search.top_k(vectors, queries, k=5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and predicted label, and whether it was held out from training."""
    predictions = quality.classify(
        read_table(spark, folder, "documents"), quality_model(spark, folder)
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.encode(
        read_table(spark, folder, "documents"),
        resolve_tokenizer_path(WORD_TOKENIZER),
        and_decode=True,
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the packed 1024-token sequences, with a checksum of its token ids."""
    chunks = packing.tokenize_and_chunk(
        read_table(spark, folder, "documents"), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    return packing.pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of matches at 75% Jaccard similarity or higher."""
    return jaccard_join.find_near_duplicates(read_table(spark, folder, "documents"))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """For each length in tokens, return the document count, quantiles and the amount retained if truncated to it."""
    return token_counts.length_histogram(
        read_table(spark, folder, "documents"), resolve_tokenizer_path(BYTE_TOKENIZER)
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram language model built from all other documents."""
    return backoff.backoff_scores(read_table(spark, folder, "documents"))


def deduplicated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of 20+ words and return each document's removed word count and a digest of the rest."""
    deduplicated = remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn(
        "kept", array_remove(split(null_to_empty("text"), WHITESPACE_PATTERN), "")
    ).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )
