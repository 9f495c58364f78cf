"""Apply a BPE tokenizer from the `tokenizers` library word by word.

In these tokenizers, no token spans a visible character and the whitespace after it. Text can therefore be split at
those boundaries and each distinct word encoded once, giving exactly the same ids as encoding the whole text.
"""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stallmark.llm.arrays import unpack_cells, lists, lengths_to_offsets, to_cells
from stallmark.llm.words import Words

# Token ids are packed into binary values as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Approximate size limit of each Python worker's word-to-ids cache. Entries are never evicted.
REMEMBERED_BYTES = 32 << 20

WORDS_PER_CALL = 2000
NOT_FOUND = -1

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
MULTIBYTE_WHITESPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]

# Synthetic text with every kind of word boundary, used to check that word-by-word and whole-text encoding match.
PROBE_TEXT = " It's  a naïve\ttest,\n\n don't\u00a0 STOP... 12 345 \u2003 e\u0301 \u0301x 世界 of the\r\nend \n"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def pretokenize(texts: pa.Array) -> Words:
    """Split texts losslessly before each ASCII whitespace character that is known to follow a visible character."""
    data, byte_lengths = unpack_cells(texts, np.uint8)
    offsets = lengths_to_offsets(byte_lengths)
    is_word_start = np.zeros(len(data), bool)
    is_word_start[1:] = ((data[1:] == 0x20) | (data[1:] - 0x09 <= 4)) & (
        data[:-1] > 0x20
    )
    multibyte_indices = np.flatnonzero(is_word_start[2:] & (data[1:-1] >= 0x80))
    is_word_start[
        multibyte_indices[np.isin(data[multibyte_indices], MULTIBYTE_WHITESPACE_BYTES)]
        + 2
    ] = False
    is_word_start[offsets[:-1][byte_lengths > 0]] = True
    starts = np.flatnonzero(is_word_start)
    return Words.coded(
        to_cells(data, np.diff(starts, append=len(data))),
        np.diff(np.searchsorted(starts, offsets)),
    )


def lookup_word_indices(vocabulary: pa.Array, known_words: pa.Array) -> np.ndarray:
    """Return the index of each `vocabulary` word in the distinct `known_words`, or `NOT_FOUND`.

    The hash table is built only on `vocabulary`, the smaller side.
    """
    vocab_indices = pc.index_in(known_words, vocabulary)
    indices = np.full(len(vocabulary), NOT_FOUND, np.int32)
    indices[vocab_indices.drop_null().to_numpy()] = pc.indices_nonzero(
        vocab_indices.is_valid()
    ).to_numpy()
    return indices


class WordTokenizer:
    """Encodes text without special tokens, truncation or padding. When broadcast, it is built once per worker."""

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")
        expected_ids = self.library.encode(PROBE_TEXT, add_special_tokens=False).ids
        if (
            unpack_cells(self.encode(pa.array([PROBE_TEXT])), TOKEN_ID_DTYPE)[
                0
            ].tolist()
            != expected_ids
        ):
            raise ValueError(
                f"{path} does not encode words independently of their neighbours"
            )

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    @cached_property
    def library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _known(self) -> pa.RecordBatch:
        return pa.record_batch([pa.array([], pa.binary())] * 2, ["word", "ids"])

    def encode_words(self, words: pa.Array) -> pa.BinaryArray:
        """Return the packed token ids of each word."""
        encoded = [pa.array([], pa.binary())]
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL].to_numpy(zero_copy_only=False)
            texts = [word.decode(errors="replace") for word in batch]
            encoding = self.library.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            token_counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(texts)
            )
            encoded.append(
                to_cells(np.array(encoding.ids, TOKEN_ID_DTYPE), token_counts)
            )
        return pa.concat_arrays(encoded)

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the packed token ids of each text. `texts` must not contain nulls."""
        words, cache = pretokenize(texts), self._known
        cache_indices = lookup_word_indices(words.vocabulary, cache["word"])
        is_new = cache_indices == NOT_FOUND
        new_words = words.vocabulary.filter(is_new)
        new_entries = pa.record_batch(
            [new_words, self.encode_words(new_words)], cache.schema
        )
        ids = pc.replace_with_mask(
            cache["ids"].take(pa.array(cache_indices, mask=is_new)),
            is_new,
            new_entries["ids"],
        )
        if cache.nbytes + new_entries.nbytes <= REMEMBERED_BYTES:
            self._known = pa.concat_batches([cache, new_entries])
        return pc.binary_join(lists(ids.take(words.codes), words.lengths), b"")

    def pieces(self) -> tuple[pa.BinaryArray, bytes]:
        """Return the decoded bytes of each token id and the separator used to join them."""
        decoder = (json.loads(self.definition)["decoder"] or {}).get("type")
        id_to_token = {
            token_id: token for token, token_id in self.library.get_vocab().items()
        }
        tokens = [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        if decoder is None:
            return pa.array(tokens, pa.string()).cast(pa.binary()), b" "
        if decoder != "ByteLevel":
            raise ValueError(f"a {decoder} decoder cannot be applied piece by piece")
        return (
            pa.array(
                [token and _decode_byte_level_token(token) for token in tokens],
                pa.binary(),
            ),
            b"",
        )


def _build_byte_alphabet() -> dict[str, int]:
    """Build the character-to-byte mapping for byte-level vocabularies.

    Visible Latin-1 bytes represent themselves; the rest are assigned consecutive code points from U+0100.
    """
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    non_printable = sorted(set(range(0x100)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + index): byte for index, byte in enumerate(non_printable)
    }


BYTE_ALPHABET = _build_byte_alphabet()


def _decode_byte_level_token(token: str) -> bytes:
    return (
        bytes(map(BYTE_ALPHABET.get, token))
        if BYTE_ALPHABET.keys() >= set(token)
        else token.encode()
    )
