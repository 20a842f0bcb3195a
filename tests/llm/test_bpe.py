"""Test the tokenization automaton against naive BPE and the `tokenizers` library."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.checks import collect_rows, sorted_tuples
from tests.llm import invented
from tests.llm.invented import EDGE_CASE_TEXTS, make_document, generate_text
from tillsight.llm import bpe
from tillsight.llm.token_automaton import TokenAutomaton
from tillsight.session import create_small_dataframe

TEXT_FRAGMENTS = [
    *" \n\t'sStrevmld1!é中🙂\xa0\x1c\x85",
    "  ",
    "'re",
    "'ll",
    "<|endoftext|>",
    "<|",
    "the",
    "---",
]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer()


@pytest.fixture(scope="module")
def expected_ids():
    reference = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{bpe.DEFAULT_FILE}"
    )
    return lambda text: reference.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(30))
def test_automaton_matches_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    vocab = [bytes([byte]) for byte in range(256)]
    merges = []
    while len(merges) < 12:
        left, right = rng.choices([*b"ab" * 3, *range(256, len(vocab))], k=2)
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    words = [rng.choices(b"aab", k=length) for length in [*range(1, 40), 300, 700]]
    data = np.concatenate(words).astype(np.uint8)
    offsets = np.cumsum([0, *map(len, words)])
    tokens, offsets = TokenAutomaton(vocab, merges).encode(data, offsets)
    for word, start, end in zip(words, offsets, offsets[1:]):
        for left, right, merged in merges:
            for i in range(len(word)):
                if word[i : i + 2] == [left, right]:
                    word[i : i + 2] = [merged]
        assert tokens[start:end].tolist() == word


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_encoding_matches_reference_and_round_trips(tokenizer, expected_ids, texts):
    token_ids = tokenizer.encode(pa.array(texts))
    assert token_ids.to_pylist() == [expected_ids(text) for text in texts]
    assert tokenizer.decode(token_ids).to_pylist() == texts


def test_encoding_matches_reference_across_unicode_planes(tokenizer, expected_ids):
    code_points = [
        *range(0, 0xD800, 3),
        *range(0xE000, 0x34000, 11),
        *range(0x34000, 0x110000, 997),
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert tokenizer.encode(pa.array([text]))[0].as_py() == expected_ids(text)


def test_edge_case_and_long_texts_round_trip(spark, tokenizer, expected_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 50_000),
        generate_text(2, 3_000).replace(" ", "").replace(".", ""),
    ]
    rows = [
        make_document(n or None, text, None, None) for n, text in enumerate(texts)
    ] * 2
    docs = invented.with_conflicting_columns(invented.create_df(spark, rows))
    decoded_df = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    actual_rows = collect_rows(bpe.encode_with_digests(decoded_df, tokenizer))
    assert len(actual_rows) == len(rows)
    for row in actual_rows:
        ids, text = expected_ids(row["text"]), row["text"] or ""
        assert (row["token_ids"], row["n_tokens"], row["decoded"]) == (
            ids,
            len(ids),
            text,
        )
        assert (
            row["ids_sha256"]
            == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        )
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(
    spark, tokenizer, expected_ids
):
    partial_char_ids = expected_ids("🙂")[:1]
    id_lists = [None, [], [None, -1, 10**6, *expected_ids("ok")], partial_char_ids]
    decoded_df = bpe.decode(
        create_small_dataframe(
            spark, enumerate(id_lists), "n int, token_ids array<int>"
        ),
        tokenizer,
    )
    assert [text for _, text in sorted_tuples(decoded_df, "n", "decoded")] == [
        "",
        "",
        "ok",
        "�",
    ]
    assert (
        sorted_tuples(bpe.encode_with_digests(invented.create_df(spark, []), tokenizer))
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="only byte-level BPE"):
        bpe.Tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
