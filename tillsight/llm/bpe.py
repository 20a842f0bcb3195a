"""Byte-level BPE encoding and decoding of a corpus, using a compiled `token_automaton`.

The automaton is built once from a tokenizer file and broadcast; its size depends only on the
vocabulary. Each task splits its texts into words, runs the distinct words through the automaton
and reassembles the tokens in order. No shuffle is required.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from tillsight.llm.arrays import find_runs, slice_by_bytes
from tillsight.llm.corpus import with_struct_fields
from tillsight.llm.token_automaton import TokenAutomaton
from tillsight.session import add_library_to_worker_path

DEFAULT_FILE = "byte_bpe_50k.json"
BYTES_PER_SLICE = 2**20
TOKENS_PER_SLICE = 2**19

OTHER, LETTER, NUMBER, SPACE = range(4)
# Unicode has no letters, numbers or spaces at or above this code point.
FIRST_UNCLASSIFIED_CODE_POINT = 0x40000
# Suffixes that end a word when they follow an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class Tokenizer:
    """A byte-level BPE tokenizer, compiled from a `tokenizers` JSON file.

    The file is read on the machine that submits the job, by default from TOKENIZER_DIR. Its added
    tokens are recognised in the input. No truncation, padding or special token insertion is done.
    """

    def __init__(self, path: str | None = None) -> None:
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), "rb"
        ) as file:
            spec = json.load(file)
        _require_plain_byte_level(spec)
        vocabulary = spec["model"]["vocab"]
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        token_bytes = [b""] * (max([*vocabulary.values(), *added_tokens.values()]) + 1)
        byte_table = _byte_table()
        for token, token_id in vocabulary.items():
            token_bytes[token_id] = (
                b""
                if token in added_tokens
                else token.translate(byte_table).encode("latin-1")
            )
        for token, token_id in added_tokens.items():
            token_bytes[token_id] = token.encode()
        raw_merges = spec["model"]["merges"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]

        self._automaton = TokenAutomaton(
            token_bytes, merges, list(added_tokens.values())
        )
        self._classes = _character_classes()
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = (
            re.compile("|".join(map(re.escape, longest_first)))
            if added_tokens
            else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for null."""
        words, word_offsets = self._split(texts.fill_null("").to_pylist())
        words = words.dictionary_encode()
        _, offsets, data = words.dictionary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(words.dictionary) + 1)
        tokens, offsets = self._automaton.encode(
            np.frombuffer(data, np.uint8, offsets[-1]), offsets
        )
        word_tokens = pa.ListArray.from_arrays(offsets.astype(np.int32), tokens).take(
            words.indices
        )
        return pa.ListArray.from_arrays(
            word_tokens.offsets.take(word_offsets), word_tokens.values
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, replacing invalid UTF-8 with U+FFFD."""
        counts = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        token_bytes = self._automaton.labels(token_ids.flatten())
        bytes_by_row = pa.LargeListArray.from_arrays(
            np.append(0, np.cumsum(counts)), token_bytes
        )
        joined = pc.binary_join(
            bytes_by_row, pa.scalar(b"", pa.large_binary())
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of UTF-8 words and each text's offset into that array."""
        text_starts = np.cumsum([0, *map(len, texts)])
        joined = "".join(texts)
        added_spans = [
            (start + match.start(), start + match.end())
            for text, start in zip(texts if self._added else (), text_starts.tolist())
            for match in self._added.finditer(text)
        ]
        boundaries = np.append(text_starts, np.array(added_spans, np.int64))
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        word_starts = _word_starts(code_points, self._classes, boundaries)
        for start, end in added_spans:
            word_starts[start + 1 : end] = False

        word_starts = np.flatnonzero(word_starts)
        data = (joined + " ").encode()
        offsets = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)[
            word_starts
        ]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_starts) - 1, buffers)
        return words, np.searchsorted(word_starts, text_starts)


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode each row's full `text` as `token_ids`, replacing any column of that name.

    Null text is treated as empty and has no tokens. Rows are processed independently, so duplicate
    rows, nulls in other columns and empty DataFrames all pass through.
    """
    ids = _apply_in_slices(
        docs, tokenizer, "text", _text_slices, Tokenizer.encode, "array<int>"
    )
    return docs.withColumn("token_ids", ids)


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` into a `decoded` column. Nulls and unknown ids decode to empty strings."""
    text = _apply_in_slices(
        df, tokenizer, "token_ids", _token_slices, Tokenizer.decode, "string"
    )
    return df.withColumn("decoded", text)


def encode_with_digests(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Like `encode`, but also add `n_tokens` and two checksums for verifying the result.

    `ids_sha256` covers the ids as little-endian 32-bit integers, and `decoded_sha256` covers the
    decoded text as UTF-8.
    """
    schema = (
        "n_tokens long, ids_sha256 string, decoded_sha256 string, token_ids array<int>"
    )
    return with_struct_fields(
        docs,
        _apply_in_slices(docs, tokenizer, "text", _text_slices, _round_trip, schema),
    )


def _apply_in_slices(
    df: DataFrame,
    tokenizer: Tokenizer,
    column: str,
    slice_fn: Callable[[pa.Array], Iterator[slice]],
    transform_fn: Callable[[Tokenizer, pa.Array], pa.Array],
    result_type: str,
) -> Column:
    add_library_to_worker_path(df.sparkSession)
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)

    @arrow_udf(result_type)
    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_fn(batch):
                yield transform_fn(broadcast_tokenizer.value, batch[row_slice])

    return convert(column)


def _text_slices(texts: pa.Array) -> Iterator[slice]:
    return slice_by_bytes(texts, BYTES_PER_SLICE)


def _token_slices(token_ids: pa.ListArray) -> Iterator[slice]:
    starts, lengths = find_runs(token_ids.offsets.to_numpy()[:-1] // TOKENS_PER_SLICE)
    return map(slice, starts.tolist(), (starts + lengths).tolist())


def _round_trip(tokenizer: Tokenizer, texts: pa.Array) -> pa.StructArray:
    token_ids = tokenizer.encode(texts)
    offsets = token_ids.offsets.to_numpy()
    ids = token_ids.values.to_numpy().astype("<u4")
    decoded = tokenizer.decode(token_ids).cast(pa.binary()).to_pylist()
    fields = {
        "n_tokens": np.diff(offsets).astype(np.int64),
        "ids_sha256": [
            hashlib.sha256(ids[a:b]).hexdigest() for a, b in zip(offsets, offsets[1:])
        ],
        "decoded_sha256": [hashlib.sha256(text).hexdigest() for text in decoded],
        "token_ids": token_ids,
    }
    return pa.record_batch(fields).to_struct_array()


def _word_starts(
    code_points: np.ndarray, classes: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Return a word-start mask with one entry per code point, plus one for the end of the input.

    A word is a contraction, a run of one character class with an optional leading space, or a run
    of whitespace (minus its last character if a word follows). Words never cross `boundaries`.
    """
    padded = np.append(code_points, np.zeros(3, code_points.dtype))
    char_class = classes[np.minimum(padded, len(classes) - 1)]
    same_segment = np.ones(len(padded), bool)
    same_segment[boundaries] = False

    before_word = (
        (char_class[:-1] == SPACE) & (char_class[1:] != SPACE) & same_segment[1:]
    )
    is_start = ~same_segment
    is_start[1:] |= (char_class[1:] != char_class[:-1]) & (padded[:-1] != ord(" "))
    is_start[:-1] |= before_word

    apostrophes = np.flatnonzero(is_start & (padded == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (padded[matches + offset] == ord(letter))
                & same_segment[matches + offset]
            ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start[: len(code_points) + 1]


@cache
def _character_classes() -> np.ndarray:
    """Return the character class of each code point according to the `tokenizers` library.

    Python's own tables use a different Unicode version and would split some words differently.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    classes = np.full(FIRST_UNCLASSIFIED_CODE_POINT + 1, OTHER, np.uint8)
    blocks = [range(code_point, code_point + 1) for code_point in range(0x80)]
    blocks += [
        range(max(base, 0x80), base + 0x800)
        for base in range(0, FIRST_UNCLASSIFIED_CODE_POINT, 0x800)
    ]
    for block in blocks:
        if block.start == 0xD800:
            continue
        for _, (start, end) in pre_tokenize("".join(map(chr, block))):
            for char_class, example in ((LETTER, "a"), (NUMBER, "1"), (SPACE, "\n")):
                if len(pre_tokenize(example + chr(block[start]))) == 1:
                    classes[block.start + start : block.start + end] = char_class
    return classes


def _byte_table() -> dict[int, int]:
    """Map placeholder code points (U+0100 and up, in order) back to non-printable bytes."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return dict(
        enumerate((byte for byte in range(256) if byte not in printable), 0x100)
    )


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "only byte-level BPE without normalising, prefixes or suffixes is supported"
        )
