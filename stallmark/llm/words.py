"""Tokenization and n-gram hashing for batches of texts. Words are split on ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stallmark.llm.arrays import change_mask, expand_runs, lengths_to_offsets, run_sums

# ASCII whitespace as a Spark regular expression, matching the separators used here.
WHITESPACE_PATTERN = r"[ \t-\r]+"

# The odd multipliers of the SplitMix64 generator.
GOLDEN, MIX_A, MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: `codes` index into `vocabulary`, and `lengths` holds each text's word count."""

    vocabulary: pa.BinaryArray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def coded(cls, words: pa.Array, lengths: np.ndarray) -> "Words":
        encoded = words.cast(pa.binary()).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts into words. `texts` must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        return cls.coded(
            tokens.flatten().filter(is_word),
            run_sums(is_word, tokens.value_lengths().to_numpy()),
        )

    def vocabulary_hashes(self) -> np.ndarray:
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        return self.vocabulary_hashes()[self.codes]


def ngram_positions(
    lengths: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each n-gram's word offset in the batch, text index and offset in that text. N-grams never span texts."""
    text_indices, starts = expand_runs(np.maximum(lengths - n + 1, 0))
    return lengths_to_offsets(lengths)[text_indices] + starts, text_indices, starts


def extend_ngram_hashes(
    prefix_hashes: np.ndarray, suffix_hashes: np.ndarray
) -> np.ndarray:
    """Combine each n-gram hash with the hash of the word or n-gram that follows it."""
    mixed = prefix_hashes * GOLDEN + suffix_hashes
    mixed ^= mixed >> 32
    mixed *= MIX_A
    return mixed


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every full sliding window of `n` words."""
    hashes, window_size = word_hashes, 1
    while shift := min(window_size, n - window_size):
        hashes = extend_ngram_hashes(hashes[:-shift], hashes[shift:])
        window_size = window_size + shift
    return hashes


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that sort the hashes, breaking ties by index.

    Sorting values is several times faster than argsort, so each index is packed into the low bits of its hash. A
    second, cheap sort of the nearly sorted result then corrects for the overwritten bits.
    """
    bits = len(hashes).bit_length()
    approx_order = (
        np.sort(hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)).view(
            np.int64
        )
        & (1 << bits) - 1
    )
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def first_and_duplicate_masks(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: the first occurrence of each hash, and all occurrences of duplicated hashes."""
    order = stable_argsort(hashes)
    is_first = np.ones(len(hashes), bool)
    is_duplicate = np.zeros(len(hashes), bool)
    repeat_indices = np.flatnonzero(~change_mask(hashes[order]))
    is_first[order[repeat_indices]] = False
    is_duplicate[order[repeat_indices]] = is_duplicate[order[repeat_indices - 1]] = True
    return is_first, is_duplicate


def hash_to_partition(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Map each hash to one of `num_partitions` equal ranges of the hash space, preserving sort order."""
    return ((hashes >> 32) * np.uint64(num_partitions) >> 32).astype(np.int64)


def rehash(values: np.ndarray) -> np.ndarray:
    """Hash arbitrary 64-bit integers. Rehashed hashes are uncorrelated with their original partitions."""
    mixed = extend_ngram_hashes(values.view(np.uint64), GOLDEN)
    return (mixed ^ mixed >> 29) * MIX_B
