"""Tests that tree-merged BPE chunks match the tokenizers library's encoding of the full text."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from depotcast.llm import bpe
from tests.llm.corpora import TextGenerator, documents, table, to_sorted_tuples

# Synthetic fragments that merge, normalise or split differently at chunk boundaries.
FRAGMENTS = [
    *"a e s t ' 's 'll ! . 1 23 the ing Σ İ 中 😀 \u0301 \u0316 \u1100 \u1161 \u11a8".split(),
    *[
        " ",
        "  ",
        "\n",
        "\u00a0",
        "\x1c",
        "<|endoftext|>",
        "<|",
        "a" * 150,
        "!" * 90,
        " " * 200,
    ],
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


def encode_by_tree(tokenizer, text, leaf_chars):
    encoder = bpe.Encoder(tokenizer)
    leaves = [
        bpe.EncodedChunk(leaf, encoder.ids(leaf))
        for leaf in bpe.split_into_leaves(text, leaf_chars)
    ]
    return bpe.merge_chunks(encoder, leaves).ids.tolist()


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=30, max_size=200),
    st.integers(20, 600),
)
def test_encoding_is_independent_of_chunk_boundaries(tokenizer, fragments, leaf_chars):
    text = "".join(fragments)
    assert encode_by_tree(tokenizer, text, leaf_chars) == tokenizer.encode(text).ids


@pytest.mark.parametrize(
    "text",
    [
        "a" * 5003,
        "x" + "ab" * 2500,
        "'" * 2001 + "s",
        "e" + "\u0316" * 1500 + "\u0301 and on",
        "<|endoftext|>" * 201,
        "".join(TextGenerator(1).words(1500)),
    ],
    ids=["run", "period", "quotes", "marks", "special", "unspaced"],
)
def test_merge_window_expands_for_long_unbroken_text(tokenizer, text):
    assert encode_by_tree(tokenizer, text, 700) == tokenizer.encode(text).ids


def test_encode_and_decode_match_tokenizers_library(spark, tokenizer, tokenizer_file):
    long_text = TextGenerator(2).prose(1500)
    other_text = TextGenerator(3).prose(40)
    rows = [
        (1, "It's Été, 2024!"),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, long_text),
        (5, long_text),
    ]
    rows += [
        (5, other_text),
        (None, other_text),
        (None, "short"),
        (6, "a<|endoftext|>b"),
        (7, " " * 3000),
    ]
    encoded_df = bpe.encode_documents(
        documents(spark, rows), tokenizer_file, leaf_chars=500
    )
    actual = [
        (
            row.doc_id,
            np.frombuffer(row.token_ids, bpe.TOKEN_ID_DTYPE).tolist(),
            row.text,
        )
        for row in bpe.decode_documents(encoded_df, tokenizer_file).collect()
    ]
    expected_ids = [(doc_id, tokenizer.encode(text or "").ids) for doc_id, text in rows]
    expected = [
        (*row, tokenizer.decode(row[1], skip_special_tokens=False))
        for row in expected_ids
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_ignores_truncation_and_padding_in_tokenizer_file(
    spark, tokenizer_file, tmp_path
):
    truncating_tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = truncating_tokenizer.encode("unmistakably lengthier").ids
    truncating_tokenizer.enable_truncation(1)
    truncating_tokenizer.enable_padding(length=20)
    truncating_tokenizer.save(path := str(tmp_path / "limited.json"))
    encoded_row = bpe.encode_documents(
        documents(spark, ["unmistakably lengthier"]), path
    ).first()
    assert np.frombuffer(encoded_row.token_ids, bpe.TOKEN_ID_DTYPE).tolist() == expected


def test_empty_table_and_null_token_ids(spark, tokenizer_file):
    assert bpe.encode_documents(documents(spark, []), tokenizer_file).count() == 0
    null_tokens_df = table(spark, [(1, None)], "doc_id long, token_ids binary")
    assert bpe.decode_documents(null_tokens_df, tokenizer_file).first().text == ""
