"""Language-independent line features for the quality model: composition, shape and repetition."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stallmark.llm.arrays import (
    factorize,
    expand_runs,
    unpack_cells,
    is_duplicated,
    lengths_to_offsets,
    run_sums,
)
from stallmark.llm.words import (
    Words,
    extend_ngram_hashes,
    first_and_duplicate_masks,
    hash_ngrams,
    rehash,
    ngram_positions,
)

BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "stop": b".,",
    "symbol": string.punctuation.encode().translate(None, b".,"),
    "wide": bytes(range(0x80, 0x100)),
}
SENTENCE_END_BYTES = b".?!\"'"
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 20
REPEAT_NGRAM_SIZE = 4


def _in_byte_class(data: np.ndarray, byte_class: bytes) -> np.ndarray:
    return np.isin(np.arange(0x100), list(byte_class))[data]


@dataclass(frozen=True)
class LineFeatures:
    """Per-line `features` and `lengths` (in characters) for a batch of texts, with the line `counts` per text."""

    features: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def with_neighbours(self) -> np.ndarray:
        """Concatenate each line's features with those of the previous and next lines, zero-padded at text boundaries."""
        doc_indices, line_numbers = expand_runs(self.counts)
        prev_features = np.roll(self.features, 1, axis=0) * (line_numbers > 0)[:, None]
        next_features = (
            np.roll(self.features, -1, axis=0)
            * (line_numbers + 1 < self.counts[doc_indices])[:, None]
        )
        return np.hstack([self.features, prev_features, next_features])

    def shares(self) -> np.ndarray:
        """Return each line's length as a fraction of its text's length."""
        return self.lengths / np.repeat(
            np.maximum(run_sums(self.lengths, self.counts), 1), self.counts
        )


def _composition_features(words: Words) -> dict[str, np.ndarray]:
    """Compute the fraction of each line's bytes and words in each class."""
    data, sizes = unpack_cells(words.vocabulary, np.uint8)
    offsets = lengths_to_offsets(sizes)
    has_words = words.lengths > 0

    def sum_per_line(word_values: np.ndarray) -> np.ndarray:
        return run_sums(word_values[words.codes], words.lengths)

    class_counts = {
        name: run_sums(_in_byte_class(data, byte_class), sizes)
        for name, byte_class in BYTE_CLASSES.items()
    }
    word_flags = {
        "short": sizes <= SHORT_WORD_BYTES,
        "long": sizes >= LONG_WORD_BYTES,
        "letterless": class_counts["lower"]
        + class_counts["upper"]
        + class_counts["wide"]
        == 0,
        "with_symbol": class_counts["symbol"] > 0,
        "capitalised": _in_byte_class(data[offsets[:-1]], BYTE_CLASSES["upper"]),
        "closing": _in_byte_class(data[offsets[1:] - 1], SENTENCE_END_BYTES),
    }
    ends_sentence = np.zeros(len(has_words), bool)
    ends_sentence[has_words] = word_flags["closing"][
        words.codes[np.cumsum(words.lengths)[has_words] - 1]
    ]
    n_bytes = np.maximum(sum_per_line(sizes), 1)
    n_words = np.maximum(words.lengths, 1)
    return {
        **{name: sum_per_line(count) / n_bytes for name, count in class_counts.items()},
        **{name: sum_per_line(flags) / n_words for name, flags in word_flags.items()},
        "closed": ends_sentence,
        "word_length": np.log(n_bytes / n_words) / 2,
    }


def _repetition_features(
    words: Words, doc_indices: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute word repetition ratios for each line.

    These are the fractions of words that occur earlier in the line, repeat the previous word, or start an n-gram
    that is duplicated within the text.
    """
    line_indices, _ = expand_runs(words.lengths)
    line_word_keys = line_indices << 32 | words.codes
    positions, rows, _ = ngram_positions(words.lengths, REPEAT_NGRAM_SIZE)
    ngram_hashes = extend_ngram_hashes(
        hash_ngrams(words.codes.astype(np.uint64), REPEAT_NGRAM_SIZE)[positions],
        doc_indices[rows].view(np.uint64),
    )
    flagged_lines = {
        "seen_words": line_indices[
            ~first_and_duplicate_masks(rehash(line_word_keys))[0]
        ],
        "doubled_words": line_indices[1:][line_word_keys[1:] == line_word_keys[:-1]],
        "echoes": rows[first_and_duplicate_masks(ngram_hashes)[1]],
    }
    return {
        name: np.bincount(indices, minlength=len(doc_indices))
        / np.maximum(words.lengths, 1)
        for name, indices in flagged_lines.items()
    }


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on line feeds and compute per-line features, scaled to roughly [0, 1]. Texts must not be null."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    counts = line_lists.value_lengths().to_numpy()
    words = Words.split(lines)
    doc_indices = expand_runs(counts)[0]
    features = {
        "present": np.ones(len(lines)),
        "blank": words.lengths == 0,
        "line_words": np.log1p(words.lengths) / 5,
        "text_words": np.log1p(run_sums(words.lengths, counts))[doc_indices] / 8,
        "text_brevity": (1 + run_sums(words.lengths, counts) / 10)[doc_indices] ** -1,
        "repeated_line": is_duplicated(factorize(doc_indices << 32 | factorize(lines))),
        **_composition_features(words),
        **_repetition_features(words, doc_indices),
    }
    return LineFeatures(
        np.column_stack(list(features.values())).astype(np.float32),
        pc.utf8_length(lines).to_numpy(),
        counts,
    )
