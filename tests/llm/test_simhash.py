import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from cohortwatch.llm import queries, simhash
from cohortwatch.operators.reshaping import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, evaluate, load

UINT64_MASK = 2**64 - 1


def compute_reference_fingerprint(text, shingle_size=3):
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_text)
    shingle_starts = range(max(len(words) - shingle_size + 1, 1 if words else 0))
    hashes = [
        xxhash.xxh64(" ".join(words[start : start + shingle_size]).encode(), 42)
        for start in shingle_starts
    ]
    digests = [hasher.intdigest() for hasher in hashes]
    return sum(
        1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in digests) > len(digests)
    )


def compute_reference_groups(texts_by_id):
    fingerprints = {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in texts_by_id
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = find_connected_components(fingerprints, edges)
    return [
        (doc_id, f"{bits:016x}", component_ids[doc_id])
        for doc_id, bits in fingerprints.items()
    ]


def signed(bits):
    return bits - (bits >> 63 << 64)


@pytest.mark.parametrize("length", [1, 3, 5])
@pytest.mark.parametrize("block_bytes", [1, 7, 1 << 18])
def test_fingerprint_is_independent_of_block_size(monkeypatch, length, block_bytes):
    monkeypatch.setattr(simhash, "_BYTES_AT_ONCE", block_bytes)
    for text in [
        *EDGE_CASE_TEXTS[1:-1],
        EDGE_CASE_TEXTS[-1][:2_000],
        "a b c d",
        "a     b      c   ",
    ]:
        assert simhash.fingerprint(text.encode(), length) == signed(
            compute_reference_fingerprint(text, length)
        )


@pytest.mark.parametrize("segment_bits", [2, 8, 32])
def test_segment_popcounts_are_unary_encoded(spark, segment_bits):
    values = [
        0,
        UINT64_MASK,
        1 << 63,
        *(random.Random(n).getrandbits(64) for n in range(20)),
    ]
    encoded_col = simhash.encode_segment_popcounts(F.col("bits"), segment_bits)
    encoded_values = evaluate(
        spark, encoded_col, "bits bigint", [signed(value) for value in values]
    )
    for value, encoded in zip(values, encoded_values, strict=True):
        for start in range(0, 64, segment_bits):
            segment = (value >> start) % 2**segment_bits
            assert (encoded >> start) % 2**segment_bits == 2 ** segment.bit_count() - 1


@pytest.mark.parametrize("rows", [10, 10**6, 10**9, 5 * 10**10])
def test_every_bit_pair_is_excluded_by_some_grid_mask_at_any_scale(rows):
    grid_masks = simhash.choose_grid_masks(rows, 2, simhash.SEGMENT_BITS)
    assert len(grid_masks) <= 128
    assert all(
        rows * simhash._collision_probability(mask, 2) < 1 for mask in grid_masks
    )
    for first_bit, second_bit in combinations(range(64), 2):
        assert any(not mask & (1 << first_bit | 1 << second_bit) for mask in grid_masks)


@pytest.mark.parametrize(("distance", "segment_bits"), [(0, 2), (2, 2), (2, 8), (5, 4)])
def test_grid_join_finds_each_near_duplicate_pair_exactly_once(
    spark, distance, segment_bits
):
    rng, fingerprints = random.Random(7), set()
    for base in [0, UINT64_MASK, *(rng.getrandbits(64) for _ in range(8))]:
        for _ in range(60):
            fingerprints.add(
                base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
            )
    fingerprints = sorted(map(signed, fingerprints))
    pairs = combinations(fingerprints, 2)
    expected = [
        (a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= distance
    ]
    fingerprints_df = create_literal_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    assert_same_rows(
        simhash.find_near_duplicate_pairs(fingerprints_df, distance, segment_bits),
        expected,
    )


def test_simhash_groups_handles_edge_cases(spark):
    df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_TEXTS))
    expected = compute_reference_groups(enumerate(EDGE_CASE_TEXTS))
    assert [component for *_, component in expected[:3]] == [0, 0, 0]
    assert_same_rows(simhash.simhash_groups(df.union(df)), expected * 2)
    assert simhash.simhash_groups(df.limit(0)).isEmpty()


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    long_text = " ".join(f"w{n}" for n in range(5_000))
    assert (
        compute_reference_fingerprint(long_text)
        ^ compute_reference_fingerprint(long_text + " end")
    ).bit_count() <= 2
    expected_rows = [
        (3, long_text + " end"),
        (5, "a copy"),
        (5, "same id, other text"),
        (None, "no id"),
    ]
    duplicate_rows = [(4, long_text), (5, "a copy"), (6, "A  COPY"), (None, "a copy")]
    df = with_conflicting_columns(
        create_literal_df(
            spark, duplicate_rows + expected_rows, "doc_id bigint, text string"
        )
    )
    result_df = simhash.drop_near_duplicates(df)
    assert result_df.columns == df.columns
    assert_same_rows(result_df.select("doc_id", "text"), expected_rows)


def test_query_matches_brute_force_comparison(spark, larger_dir):
    documents_pdf = load(larger_dir, "documents")
    expected = compute_reference_groups(
        zip(documents_pdf.doc_id, documents_pdf.text, strict=True)
    )
    assert_same_rows(queries.near_duplicate_documents(spark, larger_dir), expected)
