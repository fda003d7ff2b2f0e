"""Encode text to token ids and decode it back, using byte-level BPE files from the ``tokenizers`` library.

Text is preprocessed with the file's own normaliser and pre-tokenizer. A bounded-lookahead transducer applies
the merges, and a streaming decoder processes ids incrementally. No shuffle is required.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keelstar.llm.arrays import (
    to_list_array,
    bounded_slices,
    from_list_array,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)
from keelstar.llm.tasks import ship_package, make_text_udf
from keelstar.llm.text import encode_by_piece, encode_distinct
from keelstar.llm.transducer import MergeTransducer
from keelstar.llm.vocabulary import ENCODING_SLICE_BYTES, broadcast_tokenizer

_IDS_PER_DECODE_CHUNK = 4096
_IDS_PER_BATCH = 1 << 20
# Byte-level vocabularies map these bytes to their own code points, and all other bytes to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + n): byte for n, byte in enumerate(_NON_PRINTABLE_BYTES)
}
# Each added token is passed to the transducer as a one-character placeholder word outside the byte-level alphabet.
_FIRST_PLACEHOLDER_CODE_POINT = 0x10000
_PROBE_PIECES = ("a", " b", "\nc.", " d.", "\n1", " 2", "\n")


def encode_texts(
    docs: DataFrame, tokenizer_file: str, text_column: str = "text"
) -> DataFrame:
    """Add ``ids``, the token ids of each full text, matching ``tokenizers`` with ``add_special_tokens=False``.

    Null and empty texts produce no ids. Merges of equal rank are applied left to right. An existing ``ids``
    column is replaced; other columns and duplicate rows are preserved.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def encode(texts: pa.Array) -> pa.Array:
        return _get_codec(definition.value).encode(texts)

    encode_udf = make_text_udf(
        docs.sparkSession, encode, "array<int>", ENCODING_SLICE_BYTES
    )
    return docs.withColumn("ids", encode_udf(text_column))


def decode_ids(
    df: DataFrame, tokenizer_file: str, ids_column: str = "ids", readable: bool = False
) -> DataFrame:
    """Add or replace ``decoded``, the text decoded from each row's token ids, including special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.

    Args:
        readable: restore bytes and word boundaries even if the file defines no decoder. By default, such a
            file decodes to raw vocabulary tokens joined by spaces, matching the ``tokenizers`` library.
    """
    ship_package(df.sparkSession)
    definition = broadcast_tokenizer(df.sparkSession, tokenizer_file)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in bounded_slices(
                from_list_array(id_lists)[1], _IDS_PER_BATCH
            ):
                yield _get_codec(definition.value).decode(id_lists[row_slice], readable)

    ids = F.array_compact(F.col(ids_column).cast("array<bigint>"))
    return df.withColumn("decoded", F.arrow_udf(decode, "string")(ids))


def round_trip(
    docs: DataFrame,
    tokenizer_file: str,
    text_column: str = "text",
    readable: bool = False,
) -> DataFrame:
    """Encode and decode in one pass, to audit how well a tokenizer preserves a corpus.

    Adds or replaces ``id_bytes`` (the ids as little-endian uint32) and ``decoded``. Edge cases are handled as
    in ``encode_texts`` and ``decode_ids``.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        codec = _get_codec(definition.value)
        id_lists = codec.encode(texts)
        ids, offsets = from_list_array(id_lists)
        columns = [
            pack_binary(ids.astype("<u4"), offsets),
            codec.decode(id_lists, readable),
        ]
        return pa.StructArray.from_arrays(columns, ["id_bytes", "decoded"])

    return_type = "struct<id_bytes: binary, decoded: string>"
    result = make_text_udf(
        docs.sparkSession, encode_and_decode, return_type, ENCODING_SLICE_BYTES
    )(text_column)
    return docs.withColumns({"id_bytes": result.id_bytes, "decoded": result.decoded})


class StreamDecoder:
    """Incremental decoder from token ids to text.

    Its only state is the bytes of an incomplete UTF-8 character and whether a space is pending before the next token.
    """

    def __init__(self, token_bytes: pa.Array, has_trailing_space: np.ndarray):
        self._spellings = token_bytes
        self._ends_in_break = has_trailing_space
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        self._owed = b""

    def feed(self, ids: np.ndarray) -> str:
        """Decode the next chunk of ids and return the newly completed characters."""
        ids = ids[(ids >= 0) & (ids < len(self._spellings))]
        if not len(ids):
            return ""
        content = self._owed + unpack_binary(self._spellings.take(ids))[0].tobytes()
        self._owed = b" " if self._ends_in_break[ids[-1]] else b""
        return self._utf8.decode(content.removesuffix(self._owed))

    def finish(self) -> str:
        """Flush the decoder, returning U+FFFD if the input ended mid-character."""
        return self._utf8.decode(b"", final=True)


class Codec:
    """Batch encoder and decoder for a single tokenizer definition."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        _validate_tokenizer_settings(settings)
        model = settings["model"]
        vocabulary = model["vocab"]
        self._suffix = model["end_of_word_suffix"] or ""
        added_tokens = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | added_tokens).items()
        }
        self._tokens = [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ]
        self._has_decoder = settings["decoder"] is not None

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self.transducer = MergeTransducer(merges, len(self._tokens))

        self._stand_ins = {
            content: chr(_FIRST_PLACEHOLDER_CODE_POINT + i)
            for i, content in enumerate(added_tokens)
        }
        self._added = re.compile(
            f"({'|'.join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or '(?!)'})"
        )
        # Maps each code point to its symbol ids: column 0 within a word, column 1 at the end of a word.
        self._symbols = np.zeros(
            (_FIRST_PLACEHOLDER_CODE_POINT + len(added_tokens), 2), np.int32
        )
        for character in _CHAR_TO_BYTE:
            self._symbols[ord(character)] = (
                vocabulary[character],
                vocabulary[character + self._suffix],
            )
        for content, placeholder in self._stand_ins.items():
            self._symbols[ord(placeholder)] = added_tokens[content]

        empty_model_overrides = {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(json.dumps(settings | empty_model_overrides))
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        if self._words("".join(_PROBE_PIECES)) != [
            word for piece in _PROBE_PIECES for word in self._words(piece)
        ]:
            raise ValueError(
                "Tokenizers whose words run on into white space are not supported."
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return encode_by_piece(texts, self._encode_pieces)

    def decode(self, id_lists: pa.Array, readable: bool = False) -> pa.Array:
        ids, offsets = from_list_array(id_lists)
        texts = []
        for start, end in zip(offsets, offsets[1:]):
            decoder = self.stream_decoder(readable)
            chunks = (
                ids[i : min(i + _IDS_PER_DECODE_CHUNK, end)]
                for i in range(start, end, _IDS_PER_DECODE_CHUNK)
            )
            texts.append(
                ("".join(map(decoder.feed, chunks)) + decoder.finish()).encode()
            )
        return pa.array(texts, pa.binary()).view(pa.string())

    def stream_decoder(self, readable: bool = False) -> StreamDecoder:
        return StreamDecoder(
            *(self._as_bytes if readable or self._has_decoder else self._as_listed)
        )

    @cached_property
    def _as_listed(self) -> tuple[pa.Array, np.ndarray]:
        return _build_decode_table(
            [token.encode() for token in self._tokens],
            [bool(token) for token in self._tokens],
        )

    @cached_property
    def _as_bytes(self) -> tuple[pa.Array, np.ndarray]:
        def token_to_bytes(token: str) -> bytes:
            is_added = token in self._stand_ins
            return (
                token.encode()
                if is_added
                else bytes(map(_CHAR_TO_BYTE.get, token.removesuffix(self._suffix)))
            )

        ends_word = [
            bool(self._suffix) and token.endswith(self._suffix)
            for token in self._tokens
        ]
        return _build_decode_table(list(map(token_to_bytes, self._tokens)), ends_word)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        words, offsets = [], [0]
        for piece in pieces.to_numpy(zero_copy_only=False):
            for part in self._added.split(piece):
                words += (
                    [self._stand_ins[part]]
                    if part in self._stand_ins
                    else self._words(part)
                )
            offsets.append(len(words))
        return encode_distinct(
            pa.array(words, pa.string()), np.array(offsets), self._encode_words
        )

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self._split(self._normalize(text))]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        code_points = np.frombuffer(
            str(unpack_binary(words)[0], "utf-8").encode("utf-32-le"), np.uint32
        )
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        symbols = self._symbols[code_points, 0]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._symbols[code_points[last_indices], 1]
        tokens, offsets = self.transducer.encode(symbols, offsets)
        return to_list_array(tokens.astype(np.int32), offsets)


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> Codec:
    return Codec(definition)


def _build_decode_table(
    token_bytes: list[bytes], has_trailing_space: list[bool]
) -> tuple[pa.Array, np.ndarray]:
    entries = [
        token + b" " * has_space
        for token, has_space in zip(token_bytes, has_trailing_space)
    ]
    return pa.array(entries, pa.large_binary()), np.array(has_trailing_space)


def _validate_tokenizer_settings(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if model["type"] != "BPE" or last_step.get("type") != "ByteLevel":
        raise ValueError("Only byte-level BPE tokenizers are supported.")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for token in settings["added_tokens"]:
        unsupported += [
            name for name in ("single_word", "lstrip", "rstrip") if token[name]
        ]
    if last_step["add_prefix_space"]:
        unsupported.append("add_prefix_space")
    if settings["decoder"] and settings["decoder"]["type"] != "ByteLevel":
        unsupported.append("decoder")
    if unsupported:
        raise ValueError(
            f"These tokenizer settings are not supported: {', '.join(unsupported)}"
        )
