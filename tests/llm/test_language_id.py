import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortwatch.llm import byte_network, language_id, queries
from cohortwatch.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from cohortwatch.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import load, collect_tuples


@pytest.fixture(scope="module")
def documents(spark, sample_dir):
    return read_table(spark, sample_dir, "documents")


@pytest.fixture(scope="module")
def model(documents):
    return fit_language_model(documents, steps=120)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        k: v.astype(float) for k, v in vars(byte_network.init_network(3, rng)).items()
    }
    network = byte_network.ByteNetwork(**weights)
    windows = rng.integers(0, 256, (6, byte_network.WINDOW_BYTES), np.uint8)
    classes = np.arange(6) % 3

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), classes]).mean()

    for name, gradient in network.gradients(windows, classes).items():
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        weights[name][index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient[index], rel=1e-3
        )


def test_identifies_languages_of_held_out_documents(spark, larger_dir):
    result = queries.document_languages(spark, larger_dir).toPandas()
    result = result.merge(
        load(larger_dir, "documents"), on="doc_id", validate="1:1", how="outer"
    )
    assert (
        result.held_out == result.doc_id.map(lambda n: zlib.crc32(b"%d" % n) % 5 == 0)
    ).all()
    has_letters = result.text.map(lambda text: any(map(str.isalpha, text)))
    assert ((result.lang_pred == "und") == ~has_letters).all() and result.score.between(
        0, 1
    ).all()
    assert (result.lang_pred == result.lang)[
        result.held_out & has_letters
    ].mean() >= 0.95


def test_prediction_uses_full_text_and_is_independent_of_batch(model, documents):
    texts = documents.toPandas().groupby("lang").text.agg(" ".join)
    mixed_text = (texts["en"][:5_000] + texts["de"][:20_000]).encode()
    (language,), (score,) = model.identify([mixed_text])
    assert language == "de" and 0.6 < score < 0.9
    languages, scores = model.identify(
        [b"x" * 124, b"", mixed_text, texts["fr"].encode()]
    )
    assert languages[1:] == ["und", "de", "fr"] and scores[2] == pytest.approx(
        score, rel=1e-6
    )


def test_sample_is_bounded_and_invariant_to_duplicates_and_partitioning(documents):
    labelled = documents.select(
        F.col("lang").alias("language"), F.encode("text", "utf-8")
    )
    labelled = labelled.toDF("language", "bytes")
    sample = language_id._sample_windows(labelled, 20, seed=1)
    assert 20 <= len(sample) <= 80 and len({language for language, _ in sample}) == 4
    assert (
        language_id._sample_windows(labelled.union(labelled).repartition(3), 20, 1)
        == sample
    )


def test_handles_edge_case_rows(spark, model):
    df = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_TEXTS, "😀 … ²"])
    )
    predictions = identify_languages(df.union(df), model).collect()
    assert len(predictions) == 2 * (len(EDGE_CASE_TEXTS) + 1)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    rows_with_letters = [
        row for row in collect_tuples(df) if any(map(str.isalpha, row[1] or ""))
    ]
    assert (
        collect_tuples(filter_by_language_score(df, model, min_score=0.0))
        == rows_with_letters
    )
    assert identify_languages(df.limit(0), model).isEmpty()


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    df = create_documents_df(spark, [None, "", "42", "some text", "中文"])
    model = fit_language_model(df.withColumn("lang", F.lit(None)))
    assert collect_tuples(filter_by_language_score(df, model, min_score=0.4)) == [
        (3, "some text"),
        (4, "中文"),
    ]


@pytest.mark.parametrize(
    ("label", "expected"), [(None, ("und", 0.0)), ("xx", ("xx", 1.0))]
)
def test_handles_training_with_zero_or_one_label(spark, label, expected):
    df = create_documents_df(spark, ["some text"]).withColumn(
        "lang", F.lit(label).cast("string")
    )
    predictions = identify_languages(df, fit_language_model(df, steps=2))
    assert collect_tuples(predictions.select("lang_pred", "score")) == [expected]
