"""Partition the word-level suffixes of a corpus by variable-length prefix into groups that fit in memory.

Suffixes with a common prefix form a subtree of the suffix tree. A hot prefix (one shared by too many suffixes) is
split into longer prefixes, and the resulting small subtrees are hash-partitioned by prefix. This is the
vertical partitioning of Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction" (2011).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stallmark.llm.arrays import (
    search_sorted,
    unpack_cells,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from stallmark.llm.corpus import BYTES_PER_WORD
from stallmark.llm.words import Words, extend_ngram_hashes, hash_to_partition
from stallmark.sources.scratch import Scratch

# A prefix is hot once it fills a quarter of a group. At that size it is sampled about EXPECTED_SAMPLE_COUNT times.
SUBTREES_PER_GROUP = 4
EXPECTED_SAMPLE_COUNT = 12
SNIPPET_BYTES_PER_WORD = 24

# Caps the size of the broadcast table of hot prefixes (eight bytes each).
MOST_CROWDED_PREFIXES = 4_000_000


def _extend_prefix_hashes(
    prefixes: np.ndarray,
    hashes: np.ndarray,
    places: np.ndarray,
    length: int,
    next_length: int,
) -> np.ndarray:
    for depth in range(length, next_length):
        prefixes = extend_ngram_hashes(prefixes, hashes[places + depth])
    return prefixes


@dataclass(frozen=True)
class SuffixPartitioner:
    """Assigns suffixes to `count` groups by prefix hash.

    `lengths` lists the prefix lengths to try in order. `crowded` holds the sorted hashes of the hot prefixes, which
    must be extended to the next length.
    """

    lengths: list[int]
    crowded: np.ndarray
    count: int

    def of(self, hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Return the group id of each suffix, given all word `hashes` and the suffix start positions in `places`."""
        prefixes = np.zeros(len(places), np.uint64)
        active_indices = np.arange(len(places))
        for length, next_length in pairwise([0, *self.lengths]):
            prefixes[active_indices] = extended = _extend_prefix_hashes(
                prefixes[active_indices],
                hashes,
                places[active_indices],
                length,
                next_length,
            )
            active_indices = active_indices[search_sorted(self.crowded, extended)[1]]
        return hash_to_partition(prefixes, self.count)


def _sample_snippets(
    batch: pa.RecordBatch, sample_rate: float, depth: int
) -> pa.StringArray:
    """Sample about `sample_rate` snippets per word at random offsets. Each snippet's second word starts a suffix."""
    data, _ = unpack_cells(batch["text"], np.uint8)
    rng = np.random.default_rng(abs(batch["doc_id"][0].as_py()))
    offsets = rng.integers(
        len(data) + 1,
        size=rng.poisson(min(sample_rate, 1) * len(data) / BYTES_PER_WORD),
    )
    snippets = [
        data[offset : offset + SNIPPET_BYTES_PER_WORD * (depth + 1)].tobytes()
        for offset in offsets
    ]
    return pa.array(
        [snippet.decode(errors="replace") for snippet in snippets], pa.string()
    )


def plan_suffix_groups(
    texts: DataFrame, depth: int, suffixes: int, count: int
) -> SuffixPartitioner:
    """Plan `count` balanced groups for about `suffixes` suffixes, using prefixes of 1, 2, 4, ... up to `depth` words.

    Prefix frequencies are estimated from a sample of all suffixes; a bad estimate enlarges a group but loses no data.
    If there are too many hot prefixes to broadcast, the shortest lengths are skipped for every suffix.
    """
    lengths = [*(1 << power for power in range((depth - 1).bit_length())), depth]
    sample_rate = EXPECTED_SAMPLE_COUNT * SUBTREES_PER_GROUP * count / max(suffixes, 1)

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = Words.split(_sample_snippets(batch, sample_rate, depth))
            positions = (
                lengths_to_offsets(words.lengths)[:-1][words.lengths > depth] + 1
            )
            hashes = words.hashes()
            prefixes = np.zeros(len(positions), np.uint64)
            for length, next_length in pairwise([0, *lengths[:-1]]):
                prefixes = _extend_prefix_hashes(
                    prefixes, hashes, positions, length, next_length
                )
                yield pa.record_batch(
                    {
                        "length": np.full(len(positions), next_length),
                        "prefix": prefixes.view(np.int64),
                    }
                )

    prefix_counts = (
        texts.mapInArrow(sample_prefixes, "length long, prefix long")
        .groupBy("length", "prefix")
        .count()
    )
    with Scratch(texts.sparkSession, "prefixes") as scratch:
        hot_prefixes = scratch.store(
            prefix_counts.filter(col("count") >= EXPECTED_SAMPLE_COUNT)
        )
        counts_by_length = dict(hot_prefixes.groupBy("length").count().collect())
        while (
            sum(counts_by_length.get(length, 0) for length in lengths)
            > MOST_CROWDED_PREFIXES
        ):
            lengths = lengths[1:]
        prefixes = (
            hot_prefixes.filter(col("length") >= lengths[0])
            .select("prefix")
            .toArrow()["prefix"]
            .to_numpy()
        )
    return SuffixPartitioner(lengths, np.sort(prefixes.view(np.uint64)), count)
