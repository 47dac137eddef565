"""Convert raw documents to training tokens: language filter, near-dedup, curriculum mix, encoding.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves its input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.llm import language_id, mixing, queries, simhash
from cohortwatch.llm.frames import materialise
from cohortwatch.sources.tables import read_table

# Low enough to keep a document that is split evenly between two languages.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labels and drop documents with a low language score.

    Null texts and texts with no letters are dropped. Unlabelled documents are scored like any
    other. If there are no training labels, every text containing a letter is kept.
    """
    model = language_id.fit_language_model(
        docs.filter(~queries.is_held_out(F.col("doc_id")))
    )
    return language_id.filter_by_language_score(docs, model, MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest doc_id in each group of exact or near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the curriculum and return them in training order.

    Each document appears at most three times. Documents with no words are dropped.
    """
    word_count = mixing.word_count(F.col("text")).alias("size")
    sized_docs = docs.select(
        "doc_id", "source", word_count, F.struct("*").alias("document")
    )
    positioned_docs = mixing.assign_training_positions(
        sized_docs, mixing.assign_schedules_round_robin(docs, queries.CURRICULUM)
    )
    return mixing.build_training_order(positioned_docs).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each input row, returning token IDs and digests of the IDs and the decoded text.

    Read the output in ``sequence`` order to follow the curriculum.
    """
    sequenced_docs = mixing.with_sequence(docs.select("doc_id", "text"))
    return queries.token_round_trip(sequenced_docs, keep=["sequence"])


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materialising each output to shared storage for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
