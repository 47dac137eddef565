"""Byte-level BPE using tiktoken and a rank file: encode text to token ids, decode ids to bytes."""

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from cohortwatch.functions.text import column_named
from cohortwatch.llm.frames import BatchFunction, sanitise_text, with_batch_columns
from cohortwatch.llm.vocabularies import broadcast_vocabulary

CHUNK_CHARS = 32_768

# Ids are stored in the format that a trainer memory-maps: little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")

_IDS_PER_DECODE = 1 << 16


@dataclass(frozen=True)
class PretokenizerConfig:
    """A vocabulary's pre-tokenizer ``pattern``, and the chunk boundaries that preserve its matches.

    ``safe_cut`` is a Python ``re`` pattern; text can be split at the end of any of its matches.
    """

    pattern: str
    safe_cut: str


# These boundaries are safe because no match extends from a non-whitespace character into
# whitespace, or from a letter or digit into punctuation. The pattern has no lookbehind, and its
# only lookahead follows whitespace.
GPT2_PRETOKENIZER = PretokenizerConfig(
    pattern=r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""",
    safe_cut=r"\S(?=[ \t\r\n])|[^\W_](?=[!-/:-@\[-`{-~、。，])",
)


def iter_safe_chunks(
    text: str, boundary_pattern: re.Pattern, chunk_chars: int
) -> Iterator[str]:
    """Yield chunks of text, each ending at the first safe boundary at or after ``chunk_chars``."""
    start = 0
    while len(text) - start > chunk_chars and (
        boundary := boundary_pattern.search(text, start + chunk_chars - 1)
    ):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


class ByteCodec:
    """Encoder and decoder for a rank file, which has one base64 token and its rank per line."""

    def __init__(
        self, content: bytes, pretokenizer: PretokenizerConfig = GPT2_PRETOKENIZER
    ):
        entries = (line.split() for line in content.splitlines() if line.strip())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._pattern = pretokenizer.pattern
        self._safe_cut = re.compile(pretokenizer.safe_cut)
        self._encoding = self._with_pattern(pretokenizer.pattern)

    def encode(self, text: str, chunk_chars: int = CHUNK_CHARS) -> bytes:
        """Encode the full text as packed token ids, treating special tokens as ordinary text."""
        packed_ids = []
        for chunk in iter_safe_chunks(text, self._safe_cut, chunk_chars):
            if len(chunk) <= 2 * chunk_chars:
                encoding, pieces = self._encoding, [chunk]
            else:
                # tiktoken's regex engine overflows its stack on very long runs of whitespace.
                encoding = self._unsplit
                pieces = regex.findall(self._pattern, chunk)
            for piece in pieces:
                ids = encoding.encode_to_numpy(piece, disallowed_special=())
                packed_ids.append(ids.astype(TOKEN_DTYPE, copy=False).tobytes())
        return b"".join(packed_ids)

    def decode(self, packed_ids: bytes | None) -> bytes | None:
        """Decode packed ids to bytes; return None if they are null, truncated or unknown."""
        if packed_ids is None or len(packed_ids) % TOKEN_DTYPE.itemsize:
            return None
        ids = np.frombuffer(packed_ids, TOKEN_DTYPE)
        batches = (
            ids[offset : offset + _IDS_PER_DECODE]
            for offset in range(0, len(ids), _IDS_PER_DECODE)
        )
        try:
            return b"".join(
                self._encoding.decode_bytes(batch.tolist()) for batch in batches
            )
        except KeyError:
            return None

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._with_pattern(r"(?s).+")

    def _with_pattern(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def encode_texts(
    documents: DataFrame,
    ranks_path: str,
    text_column: str = "text",
    pretokenizer: PretokenizerConfig = GPT2_PRETOKENIZER,
    chunk_chars: int = CHUNK_CHARS,
    decode_again: bool = False,
) -> DataFrame:
    """Tokenize each text in full, adding ``token_ids`` (packed ``TOKEN_DTYPE``) and ``n_tokens``.

    Null and empty texts have no tokens. All rows are preserved, including duplicates, and existing
    output columns are overwritten. No shuffle is needed. ``decode_again`` also adds the output of
    ``decode_tokens`` in the same pass, which avoids a second Python worker per task.
    """
    vocabulary_broadcast = broadcast_vocabulary(documents.sparkSession, ranks_path)

    def make_encoder() -> BatchFunction:
        codec = ByteCodec(vocabulary_broadcast.value, pretokenizer)

        def encode_batch(texts: pa.Array) -> list[list]:
            packed_ids = [codec.encode(text, chunk_chars) for text in texts.to_pylist()]
            columns = [
                packed_ids,
                [len(ids) // TOKEN_DTYPE.itemsize for ids in packed_ids],
            ]
            return (
                [*columns, list(map(codec.decode, packed_ids))]
                if decode_again
                else columns
            )

        return encode_batch

    output_schema = "token_ids binary, n_tokens bigint" + (
        ", decoded binary" if decode_again else ""
    )
    return with_batch_columns(
        documents, sanitise_text(text_column), output_schema, make_encoder
    )


def decode_tokens(
    rows: DataFrame, ranks_path: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode packed token ids into a ``decoded`` column of raw bytes, which may end mid-character.

    The result is null if the ids are null, truncated or out of vocabulary. All rows are preserved,
    and an existing ``decoded`` column is overwritten.
    """
    vocabulary_broadcast = broadcast_vocabulary(rows.sparkSession, ranks_path)

    def make_decoder() -> BatchFunction:
        codec = ByteCodec(vocabulary_broadcast.value)
        return lambda packed_ids: (
            [codec.decode(ids) for ids in packed_ids.to_pylist()],
        )

    return with_batch_columns(
        rows, column_named(ids_column), "decoded binary", make_decoder
    )
