import base64
import re
import struct
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwatch.llm import queries
from cohortwatch.llm.byte_bpe import (
    GPT2_PRETOKENIZER,
    ByteCodec,
    decode_tokens,
    encode_texts,
    iter_safe_chunks,
)
from cohortwatch.llm.vocabularies import vocabulary_path
from cohortwatch.operators.reshaping import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, load

CHARACTERS = " \n\t\r'stl7.,_é中，。²\x1c\x85\xa0\u2003\u0301"
FRAGMENTS = [*CHARACTERS, "  ", "\n\n", "'ll", "the", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)


@pytest.fixture(scope="module")
def ranks_path():
    return vocabulary_path(queries.BPE_RANKS_FILE)


@pytest.fixture(scope="module")
def codec(ranks_path):
    return ByteCodec(Path(ranks_path).read_bytes())


@pytest.fixture(scope="module")
def packed_ids(ranks_path):
    """Return a tiktoken encoder that packs a whole text's IDs as little-endian 32-bit integers."""
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    encoding = tiktoken.Encoding(
        "whole",
        pat_str=GPT2_PRETOKENIZER.pattern,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in lines},
        special_tokens={},
    )
    return lambda text: b"".join(
        struct.pack("<I", i) for i in encoding.encode_ordinary(text or "")
    )


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(text=TEXTS, part_chars=st.integers(1, 12))
def test_chunking_at_safe_boundaries_preserves_tokens(
    codec, packed_ids, text, part_chars
):
    assert codec.encode(text, part_chars) == packed_ids(text)
    assert codec.decode(packed_ids(text)) == text.encode()


@pytest.mark.parametrize(
    "text", ["some words " * 500, "没有空格的句子，" * 500, "a=1;" * 500]
)
def test_chunk_size_is_bounded_with_or_without_spaces(text):
    chunks = list(iter_safe_chunks(text, re.compile(GPT2_PRETOKENIZER.safe_cut), 100))
    assert "".join(chunks) == text and max(map(len, chunks)) < 110


def test_encodes_whitespace_run_too_long_for_tiktoken(codec, packed_ids):
    assert codec.encode(" " * 1_200_000 + "x") == packed_ids(
        " "
    ) * 1_199_999 + packed_ids(" x")


def test_edge_case_rows_round_trip(spark, ranks_path, packed_ids):
    df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_TEXTS))
    result = decode_tokens(encode_texts(df.union(df), ranks_path), ranks_path)
    expected = [
        (doc_id, packed_ids(text), len(packed_ids(text)) // 4, (text or "").encode())
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_same_rows(
        result.select("doc_id", "token_ids", "n_tokens", "decoded"), expected * 2
    )
    assert queries.token_round_trip(df.limit(0)).isEmpty()


def test_decode_returns_raw_bytes_or_null(spark, ranks_path, packed_ids):
    # Synthetic input: the first token of a multi-byte character, then unknown, truncated, null IDs.
    ids = [packed_ids("𓀀")[:4], struct.pack("<I", 4_000_000_000), b"\x01\x00", None]
    df = create_literal_df(spark, [(value,) for value in ids], "token_ids binary")
    decoded = [row.decoded for row in decode_tokens(df, ranks_path).collect()]
    assert decoded == [b"\xf0", None, None, None]


def test_query_matches_tiktoken(spark, sample_dir, packed_ids):
    def compute_digests(text):
        ids = packed_ids(text)
        return len(ids) // 4, sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()

    expected = [
        (r.doc_id, *compute_digests(r.text))
        for r in load(sample_dir, "documents").itertuples()
    ]
    assert_same_rows(queries.document_token_digests(spark, sample_dir), expected)
