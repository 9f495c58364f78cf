"""Test word-by-word encoding and decoding against the tokenizers library applied to whole texts."""

import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallmark.llm import bpe
from stallmark.llm.arrays import unpack_cells
from stallmark.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from stallmark.llm.tokenizer import (
    TOKEN_ID_DTYPE,
    WordTokenizer,
    resolve_tokenizer_path,
)
from tests.llm.samples import (
    reference_token_ids,
    library_tokenizer,
    make_messy_documents,
    assign_doc_ids,
    prose,
)
from tests.tables import make_df

TOKENIZERS = [BYTE_TOKENIZER, WORD_TOKENIZER]

WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()]
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *" \n" * 8,
    *"aZé7.,'!Σ\u0301\u180e\u200b\x00",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@cache
def word_tokenizer(name: str) -> WordTokenizer:
    return WordTokenizer(resolve_tokenizer_path(name))


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        max_size=4,
    )
)
def test_splitting_texts_into_words_preserves_token_ids(name, texts):
    encoded = word_tokenizer(name).encode(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert unpack_cells(encoded[i : i + 1], TOKEN_ID_DTYPE)[
            0
        ].tolist() == reference_token_ids(name, text)


def test_rejects_context_dependent_tokenizer(tmp_path):
    config = json.loads(Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="independently"):
        WordTokenizer(str(tmp_path / "prefixed.json"))


@pytest.mark.parametrize(
    "name, broadcast_bytes",
    [
        (WORD_TOKENIZER, 0),
        (WORD_TOKENIZER, 5000),
        (BYTE_TOKENIZER, bpe.MAX_BROADCAST_BYTES),
    ],
)
def test_round_trip_matches_library_regardless_of_broadcast_limit(
    cluster, name, broadcast_bytes
):
    texts = assign_doc_ids(
        [prose(seed, 200) for seed in (1, 1, 2)] + [prose("long", 60_000)]
    )
    path = resolve_tokenizer_path(name)
    rows = bpe.decode(
        bpe.encode(make_messy_documents(cluster, texts), path, broadcast_bytes), path
    ).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert row.ids == reference_token_ids(name, texts[row.doc_id])
        assert row.decoded == library_tokenizer(name).decode(
            row.ids, skip_special_tokens=False
        )
        assert name == WORD_TOKENIZER or row.decoded == (texts[row.doc_id] or "")


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    partial_char_ids = reference_token_ids(BYTE_TOKENIZER, "世")[:1]
    ids = [None, [64, None, -1, 10**9, 65], partial_char_ids]
    df = make_df(spark, "ids array<int>, decoded int", zip(ids, range(3)))
    assert [
        row.decoded
        for row in bpe.decode(df, resolve_tokenizer_path(BYTE_TOKENIZER)).collect()
    ] == ["", "ab", "\ufffd"]
