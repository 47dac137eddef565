"""Exact token counts for texts of any length, using overlap resynchronisation.

Tokenizing a text takes many times its size in memory, so long texts are encoded in overlapping
chunks with offsets. Tokens near a chunk's edges can differ from those of the full text, so
adjacent chunks are spliced within their overlap, at a shared boundary that no token can span. The
two sides of such a stable boundary are encoded independently, so the spliced tokens match those
of the full text. If an overlap has no such boundary, it is doubled until one is found.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from cohortwatch.llm.frames import BatchFunction, sanitise_text, with_batch_columns
from cohortwatch.llm.vocabularies import broadcast_vocabulary

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

# How far from a chunk edge normalisation or split-pattern lookahead can affect tokenization.
_CONTEXT_CHARS = 16


@dataclass(frozen=True)
class Chunk:
    """The tokens of ``text[start:end]``, with offsets relative to ``start``.

    ``is_stable(i)`` returns True if no token could span the boundary before token ``i``.
    """

    start: int
    end: int
    ids: list[int]
    offsets: list[tuple[int, int]]
    is_stable: Callable[[int], bool]

    def stable_boundaries(self, low: int, high: int) -> dict[tuple[int, int], int]:
        """Map (text offset, next token id) to token index for stable boundaries in [low, high)."""
        first, last = (
            bisect_left(self.offsets, (bound - self.start,)) for bound in (low, high)
        )
        return {
            (self.start + self.offsets[index][0], self.ids[index]): index
            for index in range(max(first, 1), last)
            if self.is_stable(index)
        }


class PieceTokenizer:
    """SentencePiece wrapper. A boundary is stable if no piece contains the bigram that spans it."""

    margin = _CONTEXT_CHARS

    def __init__(self, model_bytes: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        pieces = self._model.id_to_piece(list(range(self._model.vocab_size())))
        self._joined = {
            piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)
        }

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)

    def chunk(self, text: str, start: int, end: int) -> Chunk:
        encoded = self._model.encode_as_offset_mapping(text[start:end])
        pieces = encoded["pieces"]
        offsets = encoded["offsets"]

        def is_stable(index: int) -> bool:
            # All but the last byte-fallback token of an unknown character have an empty span.
            ends_character = offsets[index - 1][0] < offsets[index - 1][1]
            return (
                ends_character
                and pieces[index - 1][-1] + pieces[index][0] not in self._joined
            )

        return Chunk(start, end, encoded["ids"], offsets, is_stable)


class WordTokenizer:
    """``tokenizers`` wrapper. Words are encoded independently, so word boundaries are stable."""

    def __init__(self, model_bytes: bytes):
        self._model = tokenizers.Tokenizer.from_buffer(model_bytes)
        self._model.no_truncation()
        self._model.no_padding()
        added_tokens = self._model.get_added_tokens_decoder().values()
        self.margin = _CONTEXT_CHARS + max(
            (len(token.content) for token in added_tokens), default=0
        )

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text, add_special_tokens=False).ids

    def chunk(self, text: str, start: int, end: int) -> Chunk:
        encoded = self._model.encode(text[start:end], add_special_tokens=False)
        word_ids = encoded.word_ids
        return Chunk(
            start,
            end,
            encoded.ids,
            encoded.offsets,
            lambda i: word_ids[i - 1] != word_ids[i],
        )


def iter_token_ids(
    tokenizer: PieceTokenizer | WordTokenizer,
    text: str,
    chunk_chars: int,
    overlap_chars: int,
) -> Iterator[list[int]]:
    """Yield the full text's token ids in consecutive batches, keeping two chunks in memory."""
    if len(text) <= chunk_chars:
        yield tokenizer.encode(text)
        return

    left = tokenizer.chunk(text, 0, chunk_chars)
    emit_from = 0
    overlap = overlap_chars
    while left.end < len(text):
        start = left.end - overlap
        right = tokenizer.chunk(text, start, start + max(chunk_chars, 2 * overlap))
        window = (start + tokenizer.margin, left.end - tokenizer.margin)
        left_boundaries = left.stable_boundaries(*window)
        right_boundaries = right.stable_boundaries(*window)
        if common := left_boundaries.keys() & right_boundaries.keys():
            splice_point = min(common)
            yield left.ids[emit_from : left_boundaries[splice_point]]
            left = right
            emit_from = right_boundaries[splice_point]
            overlap = overlap_chars
        else:
            left = tokenizer.chunk(text, left.start, left.end + overlap)
            overlap *= 2
    yield left.ids[emit_from:]


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns for each full text, without a shuffle.

    ``tokenizer_path`` is a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file. BOS, EOS
    and padding tokens are not counted. Null and empty texts have zero counts. All rows are
    preserved, including duplicates, and existing columns with the output names are overwritten.
    """
    if not 0 < 2 * overlap_chars <= chunk_chars:
        raise ValueError(
            "overlap_chars must be positive and at most half of chunk_chars"
        )
    tokenizer_cls = (
        WordTokenizer if tokenizer_path.endswith(".json") else PieceTokenizer
    )
    model_broadcast = broadcast_vocabulary(documents.sparkSession, tokenizer_path)

    def make_batch_function() -> BatchFunction:
        tokenizer = tokenizer_cls(model_broadcast.value)

        def count(text: str) -> int:
            return sum(
                map(len, iter_token_ids(tokenizer, text, chunk_chars, overlap_chars))
            )

        return lambda texts: (
            pc.binary_length(texts).to_numpy(),
            [count(text) for text in texts.to_pylist()],
        )

    output_schema = "n_bytes bigint, n_tokens bigint"
    return with_batch_columns(
        documents, sanitise_text(text_column), output_schema, make_batch_function
    )
