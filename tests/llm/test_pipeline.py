from hashlib import sha256

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortwatch.llm.frames import materialise
from cohortwatch.llm.simhash import simhash_groups
from cohortwatch.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tables(spark, sample_dir):
    """Return the input (plus edge-case, duplicate and unlabelled rows) and each stage's output."""
    documents_df = read_table(spark, sample_dir, "documents")
    edge_case_df = create_documents_df(spark, EDGE_CASE_TEXTS).withColumn(
        "doc_id", -1 - F.col("doc_id")
    )
    input_df = documents_df.union(documents_df.where("doc_id < 5")).unionByName(
        edge_case_df, allowMissingColumns=True
    )
    results = [materialise(with_conflicting_columns(input_df), "input")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialise(stage(spark, results[-1], sample_dir), name))
    return results


def test_non_final_stages_preserve_schema_and_row_values(tables):
    for input_df, output_df in zip(tables, tables[1:-1]):
        assert output_df.dtypes == input_df.dtypes
        assert set(output_df.collect()) <= set(input_df.collect())


def test_filter_drops_texts_without_letters_and_keeps_prose(tables):
    input_pdf = tables[0].toPandas()
    filtered_pdf = tables[1].toPandas()
    is_retained = input_pdf.doc_id.isin(filtered_pdf.doc_id)
    has_letters = input_pdf.text.map(lambda text: any(map(str.isalpha, text or "")))
    assert (
        not is_retained[~has_letters].any()
        and is_retained[has_letters & input_pdf.lang.notna()].mean() > 0.99
    )


def test_deduplication_keeps_only_first_document_per_group(tables):
    groups_pdf = simhash_groups(tables[1]).toPandas()
    assert sorted(tables[2].toPandas().doc_id) == sorted(set(groups_pdf.component_id))
    assert tables[2].count() < tables[1].distinct().count()


def test_mixing_upsamples_some_documents_and_drops_others(tables):
    copy_counts = tables[3].toPandas().doc_id.value_counts()
    assert 2 <= copy_counts.max() <= 3 and len(copy_counts) < tables[2].count()


def test_every_mixed_row_is_encoded(tables):
    expected = [
        (r.doc_id, sha256(r.text.encode()).hexdigest()) for r in tables[3].collect()
    ]
    assert sorted((r.doc_id, r.decoded_sha256) for r in tables[4].collect()) == sorted(
        expected
    )


def test_sequence_numbers_follow_curriculum_order(spark, sample_dir, tables):
    mixed_rows = corpus_pipeline.mix_sources(spark, tables[2], sample_dir).collect()
    actual = sorted((row.sequence, row.doc_id) for row in tables[4].collect())
    assert actual == list(enumerate(row.doc_id for row in mixed_rows))


def test_empty_corpus_returns_empty_result(spark, sample_dir, tmp_path):
    empty_df = read_table(spark, sample_dir, "documents").limit(0)
    empty_df.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.columns[:2] == ["doc_id", "n_tokens"]
