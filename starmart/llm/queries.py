"""Queries that run each corpus operator on a full table from a directory of Parquet tables."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from starmart.llm import bpe, warc
from starmart.llm.lines import remove_repeated_chunks
from starmart.llm.minhash import near_duplicate_groups
from starmart.llm.mixing import allocate_copies, assign_cyclic_weights
from starmart.llm.pii import pseudonymize
from starmart.llm.quality import QualityClassifier
from starmart.llm.substrings import remove_repeated_strings
from starmart.llm.vectors import near_duplicate_vectors, quantized, top_inner_products
from starmart.runtime import materialize
from starmart.staging import workspace

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (1, 2, 3)
MIN_QUALITY = 0.3
QUALITY_METADATA = ("n_chars",)

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.starmart.pseudonyms.secret"
_DEMO_KEY = "a public key that is only good for trials"


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(doc_id, label)`` rows, where 1 marks a high-quality document."""
    labels = read_corpus_table(spark, folder, "labels")
    return labels.select("doc_id", col("quality").alias("label"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all pages through WARC and return the size and digest of each full payload."""
    with workspace(spark, "archive") as staging:
        archive_path = f"{staging.folder}/packages"
        warc.write_packages(read_corpus_table(spark, folder, "pages"), archive_path)
        records = warc.read_records(
            warc.read_index(warc.find_packages(spark, archive_path))
        )
        metrics = {
            "payload_bytes": length("payload").cast("long"),
            "payload_digest": sha2("payload", 256),
        }
        record_metrics = records.withColumns(metrics).select(
            "page_id",
            "record_id",
            "record_type",
            "original_record_id",
            "stated_digest",
            *metrics,
        )
        resolved = warc.resolve_revisits(staging.stage(record_metrics), list(metrics))
        refers_to = col("original_page_id").alias("refers_to")
        return materialize(
            resolved.select("page_id", *metrics, "record_type", refers_to)
        )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    docs = read_corpus_table(spark, folder, "documents")
    token_ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return bpe.round_trip(docs, bpe.Vocabulary.load(VOCABULARY_FILE)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbors of every 100th embedding by quantized inner product."""
    vector = quantized(col("embedding"), 1024).alias("vector")
    vectors = read_corpus_table(spark, folder, "embeddings").select("vec_id", vector)
    return top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document contributes to a weighted mix the size of the corpus."""
    docs = read_corpus_table(spark, folder, "documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    return allocate_copies(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings with the same label and a cosine similarity of at least 0.93."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return near_duplicate_vectors(embeddings, min_cosine=0.93, within="label")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate texts by removing chunks of lines that occur earlier in the corpus."""
    return remove_repeated_chunks(read_corpus_table(spark, folder, "documents")).select(
        "doc_id", "text", "n_lines", "n_lines_removed", "n_chunks_removed"
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of each text is covered by duplicate substrings of at least 400 bytes."""
    docs = read_corpus_table(spark, folder, "documents")
    num_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeated_strings(docs.select("doc_id", "text"), min_bytes=400).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model trained without the 20% holdout set."""
    docs = read_corpus_table(spark, folder, "documents")
    train_labels = quality_labels(spark, folder).filter(~_is_held_out())
    scored = QualityClassifier.fit(docs, train_labels, QUALITY_METADATA).score(docs)
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def pseudonymized_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize the PII in each text using the key from the Spark session config."""
    key = spark.conf.get(SECRET_CONFIG_KEY, None)
    if key is None:
        warnings.warn(
            f"Without {SECRET_CONFIG_KEY} anyone can undo these pseudonyms",
            stacklevel=2,
        )
    docs = read_corpus_table(spark, folder, "documents")
    return pseudonymize(docs, (_DEMO_KEY if key is None else key).encode()).select(
        "doc_id", "text", size("pii").cast("long").alias("n_replaced"), "pii"
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents that share at least 85% of their three-word shingles."""
    docs = read_corpus_table(spark, folder, "documents")
    return near_duplicate_groups(docs, shingle_words=3, similarity=0.85)


def _is_held_out() -> Column:
    """Flag the holdout set: 20% of IDs, plus null IDs, which cannot be joined to a label."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
