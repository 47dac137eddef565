from functools import cache
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwatch.errors import CohortWatchError
from cohortwatch.llm import queries
from cohortwatch.llm.token_counts import (
    PieceTokenizer,
    WordTokenizer,
    count_tokens,
    iter_token_ids,
)
from cohortwatch.llm.vocabularies import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, load, get_physical_plan

TOKENIZER_FILES = [
    queries.SENTENCEPIECE_MODEL_FILE,
    "byte_bpe_50k.json",
    "word_bpe_49k.json",
]

# Build synthetic texts from repeated fragments that exercise merges, byte fallback and special tokens.
FRAGMENTS = [*" \na'=7é中𓀀▁", "  ", "ab", "the", "'ll", "<|endoftext|>"]
REPEATED_FRAGMENTS = st.builds(
    str.__mul__, st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 50, 301])
)
TEXTS = st.lists(REPEATED_FRAGMENTS, min_size=10, max_size=80).map("".join)


@cache
def tokenizer_for(name):
    tokenizer_cls = WordTokenizer if name.endswith(".json") else PieceTokenizer
    return tokenizer_cls(Path(vocabulary_path(name)).read_bytes())


def encode_in_chunks(tokenizer, text, chunk_chars, overlap_chars):
    return [
        i
        for token_ids in iter_token_ids(tokenizer, text, chunk_chars, overlap_chars)
        for i in token_ids
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(text=TEXTS, overlap=st.integers(1, 80), extra=st.integers(0, 100))
def test_chunked_encoding_matches_full_text_encoding(name, text, overlap, extra):
    tokenizer = tokenizer_for(name)
    assert encode_in_chunks(
        tokenizer, text, 2 * overlap + extra, overlap
    ) == tokenizer.encode(text)


@pytest.mark.parametrize(("middle", "widens"), [("", False), ("a" * 3_000, True)])
def test_chunks_grow_only_when_no_boundary_is_stable(monkeypatch, middle, widens):
    tokenizer = tokenizer_for(TOKENIZER_FILES[0])
    chunk_sizes = []
    original_chunk = PieceTokenizer.chunk

    def spy_chunk(self, text, start, end):
        chunk_sizes.append(end - start)
        return original_chunk(self, text, start, end)

    monkeypatch.setattr(PieceTokenizer, "chunk", spy_chunk)
    text = "plain words here. " * 500 + middle + " more plain words." * 2_000
    assert encode_in_chunks(tokenizer, text, 500, 64) == tokenizer.encode(text)
    assert (
        (max(chunk_sizes) > 500) == widens
        and max(chunk_sizes) < 10_000
        and chunk_sizes[-1] == 500
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES[:2])
def test_count_tokens_handles_edge_cases_and_preserves_rows(spark, name):
    df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_TEXTS))
    counts_df = count_tokens(df.union(df), vocabulary_path(name))
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(tokenizer_for(name).encode(text or "")),
            "extra",
        )
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "label"), expected * 2
    )
    assert count_tokens(df.limit(0), vocabulary_path(name)).isEmpty()


def test_filter_on_token_count_evaluates_udf_once_without_shuffle(spark):
    counts_df = count_tokens(
        create_documents_df(spark, ["a b"]), vocabulary_path(TOKENIZER_FILES[0])
    )
    plan = get_physical_plan(counts_df.filter("n_tokens > 1"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_query_matches_sentencepiece(spark, larger_dir):
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=vocabulary_path(TOKENIZER_FILES[0])
    )
    documents_pdf = load(larger_dir, "documents")
    counts = map(len, reference_tokenizer.encode(documents_pdf.text.tolist()))
    expected = [
        (doc_id, len(text.encode()), count, count > 4096)
        for doc_id, text, count in zip(
            documents_pdf.doc_id, documents_pdf.text, counts, strict=True
        )
    ]
    assert_same_rows(queries.document_token_counts(spark, larger_dir), expected)


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(CohortWatchError, match="TOKENIZER_DIR"):
        vocabulary_path(TOKENIZER_FILES[0])
