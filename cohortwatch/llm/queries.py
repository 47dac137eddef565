"""Queries that run the corpus operators with production settings on a directory of tables.

Each query is a function of ``(spark, data_dir)``. Tokenizer files are loaded from
``tokenizer_dir``, falling back to the TOKENIZER_DIR environment variable.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.llm import byte_bpe, language_id, mixing, neighbours
from cohortwatch.llm.embedding_dedup import find_duplicate_groups
from cohortwatch.llm.frames import materialise
from cohortwatch.llm.licenses import scan_licenses
from cohortwatch.llm.simhash import simhash_groups
from cohortwatch.llm.token_counts import count_tokens
from cohortwatch.llm.vocabularies import vocabulary_path
from cohortwatch.llm.warc_reader import read_archives
from cohortwatch.llm.warc_writer import extract_page_id, write_archives
from cohortwatch.session import new_scratch_path
from cohortwatch.sources.tables import read_table

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 4_096

# Source weights at the start, middle and end of training. They average 5, 2 and 1: the mixture
# starts broad and shifts progressively towards the higher-weighted sources.
CURRICULUM = [[4.0, 5.0, 6.0], [2.5, 2.0, 1.5], [1.5, 1.0, 0.5]]


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set excluded from language model training."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % 5).eqNullSafe(0)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    documents = read_table(spark, data_dir, "documents")
    counts_df = count_tokens(
        documents, vocabulary_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def _base32_sha1(data: Column) -> Column:
    """Return the Base32 SHA-1 digest, converting each 10 hex digits to 8 Base32 characters."""
    hex_groups = F.regexp_extract_all(F.sha1(data), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_groups, lambda x: F.lpad(F.conv(x, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each record's metadata.

    Size and digest are computed from the payload for responses and read from headers for revisits.
    """
    archive_dir = output_dir or new_scratch_path(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    headers = F.col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    declared_size = F.col("http_headers")["content-length"].cast("bigint")
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    corruption_error = F.raise_error(F.concat_ws(": ", "path", "offset", "error"))
    return read_archives(spark, archive_dir).select(
        extract_page_id(headers["warc-record-id"]).alias("page_id"),
        F.when(is_revisit, declared_size)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(_base32_sha1(F.col("payload")))
        .alias("payload_digest"),
        F.when(F.isnull("error"), headers["warc-type"])
        .otherwise(corruption_error)
        .alias("record_type"),
        extract_page_id(headers["warc-refers-to"]).alias("refers_to"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return simhash_groups(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, group representative and representative flag."""
    return find_duplicate_groups(read_table(spark, data_dir, "embeddings"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the curriculum samples from each document, ordered by first use."""
    size = mixing.word_count(F.col("text")).alias("size")
    sizes_df = materialise(
        read_table(spark, data_dir, "documents").select("doc_id", "source", size), "mix"
    )
    positions_df = mixing.assign_training_positions(
        sizes_df, mixing.assign_schedules_round_robin(sizes_df, CURRICULUM)
    )
    return positions_df.select(
        *("doc_id", "size", "source_size", "target"),
        (F.col("size") * F.size("positions")).alias("taken"),
        "source",
        F.size("positions").alias("copies"),
        F.get("positions", 0).alias("first_position"),
    ).orderBy(F.asc_nulls_last("first_position"), "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    flagged_df = documents.withColumn("held_out", is_held_out(F.col("doc_id")))
    model = language_id.fit_language_model(flagged_df.filter(~F.col("held_out")))
    predictions = language_id.identify_languages(flagged_df, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences, highest coverage and match spans."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("license_matches").alias("n_matches"),
        F.array_sort(F.array_distinct("license_matches.license_id")).alias("licenses"),
        F.array_max("license_matches.coverage").alias("best_coverage"),
        "license_matches",
    )


def token_round_trip(
    documents: DataFrame, tokenizer_dir: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each document's token count, digests of its token ids and decoded text, and the ids.

    Columns listed in ``keep`` are passed through at the end.
    """
    ranks_path = vocabulary_path(BPE_RANKS_FILE, tokenizer_dir)
    return byte_bpe.encode_texts(documents, ranks_path, decode_again=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
        *keep,
    )


def document_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return token_round_trip(documents, tokenizer_dir).drop("token_ids")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 10 nearest neighbours of each whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 100 == 0)
    return neighbours.nearest_neighbours(neighbours.build_index(embeddings), queries)
