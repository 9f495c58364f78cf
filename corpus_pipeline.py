"""Prepare training sequences from raw documents: quality filtering, near-duplicate and substring dedup, packing.

Each stage takes a session, the previous stage's output, and the corpus directory. All but the last preserve
their input columns, regardless of name, and all accept an empty DataFrame.
The quality filter evaluates each row independently. From the second stage on, rows with a null `doc_id` are
dropped, and rows are deduplicated by `doc_id`, keeping the one with the maximum text value.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from stallmark.llm import jaccard_join, packing, quality, substring_dedup
from stallmark.llm.corpus import WIDE_ROW_WRITE_OPTIONS, read_table
from stallmark.llm.queries import BYTE_TOKENIZER, quality_model
from stallmark.llm.tokenizer import resolve_tokenizer_path
from stallmark.session import build_session
from stallmark.sources.scratch import Scratch, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the corpus labels, and those with null or blank text."""
    return quality.filter_by_quality(docs, quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each group of near duplicates. Documents with no words never count as duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 20 or more words and recompute `n_chars`. The text may end up empty."""
    cleaned_df = substring_dedup.remove_repeats(docs, counted_in=None)
    updated_columns = {
        name: length("text").cast(dtype)
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return cleaned_df.withColumns(updated_columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token `ids` and position in a 1024-token sequence. Empty text yields only the EOS token."""
    chunks_df = packing.tokenize_and_chunk(docs, resolve_tokenizer_path(BYTE_TOKENIZER))
    return packing.pack_chunks(chunks_df.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Each output is materialized as Parquet and deleted once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for name, stage in STAGES:
        scratch = Scratch(spark, name)
        with scratch_scope():
            docs = scratch.store(stage(spark, docs, sf_dir), **WIDE_ROW_WRITE_OPTIONS)
        if previous_scratch:
            previous_scratch.discard()
        previous_scratch = scratch
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and write its packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    folders = parser.parse_args()
    packing.build_sequences(run(build_session(), folders.corpus)).write.parquet(
        folders.output
    )
