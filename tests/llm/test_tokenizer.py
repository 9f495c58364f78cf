"""Tests that per-word encoding produces the same token IDs as full-text encoding, regardless of cache size."""

import pyarrow as pa
import pytest

from stallmark.llm import tokenizer
from stallmark.llm.arrays import unpack_cells, lists


@pytest.mark.parametrize("remembered_bytes", [0, 600, tokenizer.REMEMBERED_BYTES])
def test_full_cache_does_not_change_token_ids(monkeypatch, remembered_bytes):
    monkeypatch.setattr(tokenizer, "REMEMBERED_BYTES", remembered_bytes)
    word_tokenizer = tokenizer.WordTokenizer(
        tokenizer.resolve_tokenizer_path("byte_bpe_50k.json")
    )
    long_text = " ".join(f"word{i}" for i in range(200))
    for texts in (
        ["one two", ""],
        ["two one two"],
        [""],
        [long_text, "one more"],
        ["one two", long_text],
    ):
        expected = [
            word_tokenizer.library.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert (
            lists(
                *unpack_cells(
                    word_tokenizer.encode(pa.array(texts)), tokenizer.TOKEN_ID_DTYPE
                )
            ).to_pylist()
            == expected
        )
