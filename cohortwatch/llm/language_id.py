"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled texts. At inference it scores every window
of every text, and a text's window predictions are averaged, weighted by their letter byte counts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.execution import collect_bounded
from cohortwatch.functions.text import column_named, translate
from cohortwatch.llm.byte_network import (
    PADDING,
    WINDOW_BYTES,
    WINDOW_STRIDE,
    ByteNetwork,
    train_network,
)
from cohortwatch.llm.frames import sanitise_text, with_batch_columns

UNDETERMINED = "und"
MAX_SAMPLE_TEXTS = 12_000
TRAINING_STEPS = 600
MAX_LANGUAGES = 2_000

_WINDOWS_PER_SAMPLE = 4
_INFERENCE_BATCH_SIZE = 32
# Matches ASCII letters and the bytes of all multibyte UTF-8 characters.
_LETTER_BYTE_MASK = np.array(
    [0x80 <= byte < 0xF8 or bytes([byte]).isalpha() for byte in range(256)]
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its ``languages``; None and empty if there was no training data."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def identify(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """Return the most likely language of each UTF-8 text and its share of the weighted votes."""
        if self.network is None or not any(texts):
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))

        # A window starts at each stride. An extra stride of padding stops it reaching the next text.
        stride_counts = [-(-len(text) // WINDOW_STRIDE) + 1 for text in texts]
        padded = b"".join(
            text.ljust(n * WINDOW_STRIDE, PADDING)
            for text, n in zip(texts, stride_counts)
        )
        windows = sliding_window_view(np.frombuffer(padded, np.uint8), WINDOW_BYTES)[
            ::WINDOW_STRIDE
        ]
        text_indices = np.repeat(np.arange(len(texts)), stride_counts)
        valid_indices = np.flatnonzero(windows[:, 0] != PADDING[0])

        votes = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(valid_indices), _INFERENCE_BATCH_SIZE):
            batch_indices = valid_indices[start : start + _INFERENCE_BATCH_SIZE]
            batch = windows[batch_indices]
            letter_counts = _LETTER_BYTE_MASK.take(batch[:, :WINDOW_STRIDE]).sum(
                axis=1, keepdims=True
            )
            np.add.at(
                votes,
                text_indices[batch_indices],
                self.network.probabilities(batch) * letter_counts,
            )

        totals = votes.sum(axis=1)
        predictions = zip(votes.argmax(axis=1), totals, strict=True)
        labels = [
            self.languages[class_id] if total else UNDETERMINED
            for class_id, total in predictions
        ]
        return labels, np.divide(
            votes.max(axis=1), totals, out=np.zeros(len(texts)), where=totals > 0
        )


def _bytes_if_has_letter(text_column: str) -> Column:
    """Return the text as bytes, or empty bytes if it contains no letters."""
    text = sanitise_text(text_column)
    return F.when(text.rlike(r"\p{L}"), text).otherwise("").cast("binary")


def _sample_windows(
    labelled_df: DataFrame, max_texts: int, seed: int
) -> list[tuple[str, bytes]]:
    """Sample evenly spaced windows from each language's quota of lowest-hash distinct texts."""
    uniform_hash = F.xxhash64(F.lit(seed), "bytes") / 2.0**64 + 0.5
    hashed_df = labelled_df.withColumn("draw", uniform_hash)
    counts_df = hashed_df.groupBy("language").agg(F.approx_count_distinct("draw"))
    text_counts = dict(
        collect_bounded(counts_df, min(MAX_LANGUAGES, max_texts), "languages")
    )
    if not text_counts:
        return []

    # Pre-filter with a loose cutoff so that only about twice the quota is shuffled per language.
    quota = max_texts // len(text_counts)
    cutoffs = {
        language: (2 * quota + 50) / count for language, count in text_counts.items()
    }
    num_windows = F.ceil(F.length("bytes") / WINDOW_STRIDE)
    fractions = (
        (index + 0.5) / _WINDOWS_PER_SAMPLE for index in range(_WINDOWS_PER_SAMPLE)
    )
    starts = F.array(
        *(
            (num_windows * fraction).cast("int") * WINDOW_STRIDE + 1
            for fraction in fractions
        )
    )
    windows = F.transform(
        F.array_distinct(starts),
        lambda start: F.substring("bytes", start, WINDOW_BYTES),
    )
    sample_df = (
        hashed_df.filter(F.col("draw") <= translate(F.col("language"), cutoffs))
        .select("language", "draw", windows.alias("windows"))
        .distinct()
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("language").orderBy("draw"))
        )
        .filter(F.col("place") <= quota)
    )
    return sorted(
        map(tuple, sample_df.select("language", F.explode("windows")).collect())
    )


def fit_language_model(
    labelled_df: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    sample_texts: int = MAX_SAMPLE_TEXTS,
    steps: int = TRAINING_STEPS,
    seed: int = 42,
) -> LanguageModel:
    """Train a model on at most ``sample_texts`` texts, with an equal quota per language.

    Up to four windows are taken from each text, so the default sample is at most 6 MB. Rows with no
    label or no letters are skipped, and texts are deduplicated. The sample depends only on the
    texts, labels and seed, not on partitioning or row order.
    """
    valid_df = labelled_df.select(
        column_named(label_column).cast("string").alias("language"),
        _bytes_if_has_letter(text_column).alias("bytes"),
    ).filter(F.col("language").isNotNull() & (F.length("bytes") > 0))
    sample = _sample_windows(valid_df, sample_texts, seed)
    if not sample:
        return LanguageModel((), None)

    languages = tuple(dict.fromkeys(language for language, _ in sample))
    class_ids = {language: class_id for class_id, language in enumerate(languages)}
    classes = np.array([class_ids[language] for language, _ in sample])
    padded = b"".join(window.ljust(WINDOW_BYTES, PADDING) for _, window in sample)
    windows = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES)
    return LanguageModel(languages, train_network(windows, classes, steps, seed))


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` in 0..1, using only each row's full text (no shuffle).

    Texts that are null or contain no letters get 'und' with score 0, as do all texts if the model
    has no languages. Ties go to the first language in sort order. All rows are preserved, including
    duplicates, and existing columns with the same names as the outputs are replaced.
    """

    def identify_batch(texts: pa.Array) -> tuple[list[str], np.ndarray]:
        return model.identify(texts.to_pylist())

    schema = "lang_pred string, score double"
    return with_batch_columns(
        documents, _bytes_if_has_letter(text_column), schema, lambda: identify_batch
    )


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with at least ``min_score``.

    A model with no languages cannot score texts, so it drops only those that contain no letters.
    """
    if not model.languages:
        return documents.filter(F.length(_bytes_if_has_letter(text_column)) > 0)
    packed_df = documents.select(
        column_named(text_column).alias("text"), F.struct("*").alias("row")
    )
    is_accepted = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return identify_languages(packed_df, model).filter(is_accepted).select("row.*")
