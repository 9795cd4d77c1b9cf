"""Build a tokenized training mix from raw documents.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the document schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, size, when

from starmart.llm import bpe
from starmart.llm.columns import pack_rows, unpack_rows
from starmart.llm.lines import remove_repeated_chunks
from starmart.llm.minhash import drop_near_duplicates
from starmart.llm.mixing import assign_cyclic_weights, mix_sources
from starmart.llm.quality import QualityClassifier
from starmart.llm.queries import (
    MIN_QUALITY,
    QUALITY_METADATA,
    SOURCE_WEIGHTS,
    VOCABULARY_FILE,
    quality_labels,
    read_corpus_table,
)
from starmart.runtime import new_scratch_path, stage, start_session
from starmart.staging import workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents.

    Null text is scored as an empty string, and identical rows get the same score. If there are no
    labels, all documents are kept.
    """
    classifier = QualityClassifier.fit(
        docs, quality_labels(spark, sf_dir), QUALITY_METADATA
    )
    return docs.filter(classifier.score_of(docs) >= MIN_QUALITY)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove chunks of lines that occur earlier in the corpus and update ``n_chars``.

    Documents left blank by deduplication are dropped. Those already null or blank are kept.
    """
    row_without_text = col("row").withField("text", lit(""))
    deduped = remove_repeated_chunks(
        pack_rows(docs, "doc_id", "text").withColumn("row", row_without_text)
    )
    is_modified = col("n_chunks_removed") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("row.n_chars"))
    retained_docs = deduped.filter(~is_modified | col("text").rlike(r"\S"))
    return unpack_rows(retained_docs, {"text": col("text"), "n_chars": n_chars})


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates at 80% five-word shingle similarity, keeping the smallest id.

    Documents with no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source's word count is proportional to its weight.

    Upsampled documents appear as duplicate rows. Documents with no words are never sampled.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag lossless round trips, treating null text as empty."""
    return bpe.round_trip(docs, bpe.Vocabulary.load(VOCABULARY_FILE)).select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (col("decoded") == coalesce("text", lit("")).cast("binary")).alias("lossless"),
    )


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_each),
    ("mix", mix_to_weights),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet and reading it back.

    The final result is written to ``output``, by default a new directory in
    ``spark.checkpoint.dir``.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    with workspace(spark, "corpus") as staging_area:
        for stage_fn in intermediate_stages:
            docs = staging_area.stage(stage_fn(spark, docs, sf_dir))
        return stage(
            final_stage(spark, docs, sf_dir),
            output or new_scratch_path(spark, "training-mix"),
        )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenized training mix."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    args = parser.parse_args()
    tokens = run(start_session("corpus pipeline"), args.tables, args.output)
    tokens.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()


if __name__ == "__main__":
    main()
