"""Train a factorization machine on labeled documents and use it to score a corpus."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    floor,
    lit,
    log2,
    signum,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from starmart.llm.columns import make_arrow_udf
from starmart.llm.quality.features import NUM_FEATURES, featurize
from starmart.llm.quality.machine import FactorizationMachine
from starmart.llm.tiles import assign_block
from starmart.staging import workspace

ROWS_PER_SHARD = 2_500
STEPS_PER_EPOCH = 100


@dataclass(frozen=True)
class QualityClassifier:
    """A trained quality model and the metadata columns it uses in addition to ``text``."""

    machine: FactorizationMachine
    metadata: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        max_rows: int = 15_000,
        factors: int = 8,
        passes: int = 3,
        seed: int = 0,
    ) -> Self:
        """Train on ``labels``, a table of ``doc_id`` and ``label`` (1 for good, 0 for bad).

        Up to ``max_rows`` labeled documents are sampled by a hash of their ID and partitioned into
        shards. In each epoch, every shard trains a copy of the current model in its own task, and
        the parameters are averaged. Only these models, about 1 MB each, are collected.

        Labels that are not 0 or 1, or that match no document, are ignored. Multiple labels for one
        ID are averaged. Documents that share an ID are deduplicated by keeping the text that sorts
        first. With no training examples, every score is 0.5.
        """
        with workspace(docs.sparkSession, "quality") as staging:
            sampled_labels = staging.stage(_sample_labels(docs, labels, max_rows, seed))
            num_shards = math.ceil(sampled_labels.count() / ROWS_PER_SHARD)
            model = FactorizationMachine.untrained(
                NUM_FEATURES, factors if num_shards else 0, seed
            )
            if num_shards:
                examples = staging.stage(
                    _build_training_examples(docs, sampled_labels, metadata)
                )
                for epoch in range(passes):
                    model = _train_averaged_epoch(
                        examples, num_shards, model, seed + epoch
                    )
        return cls(model, tuple(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a classifier written by :meth:`save`, raising if its feature count differs."""
        saved = spark.read.parquet(path).first()
        if saved.features != NUM_FEATURES:
            raise ValueError(
                f"{path} has {saved.features} features instead of {NUM_FEATURES}"
            )
        parameters = np.frombuffer(saved.parameters, "<f4").reshape(-1, NUM_FEATURES)
        return cls(FactorizationMachine(parameters), tuple(saved.metadata))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory so it can be reused to score other corpora."""
        model_data = {
            "features": [NUM_FEATURES],
            "metadata": pa.array([self.metadata], pa.list_(pa.string())),
            "parameters": [self.machine.parameters.astype("<f4").tobytes()],
        }
        spark.createDataFrame(pa.table(model_data)).write.parquet(path)

    def score_of(self, docs: DataFrame) -> Column:
        """Return a column with the probability that each document's full text is high quality.

        Null text is scored as empty, and null metadata is treated as its own category. Rows are
        scored independently, so identical rows get identical scores and no shuffle is needed.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self.machine)

        def score_batch(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_model.value.probabilities(featurize(texts, metadata_hashes))
            )

        score_udf = make_arrow_udf(docs.sparkSession, score_batch, "double")
        return score_udf("text", _hash_metadata(docs, self.metadata))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column computed by :meth:`score_of`."""
        return docs.withColumn("score", self.score_of(docs))


def _sample_labels(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    return (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64(lit(seed), "doc_id"), "doc_id")
        .limit(max_rows)
    )


def _build_training_examples(
    docs: DataFrame, sampled_labels: DataFrame, metadata: Sequence[str]
) -> DataFrame:
    def featurize_batch(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
        return featurize(texts, metadata_hashes).to_arrow()

    features_udf = make_arrow_udf(
        docs.sparkSession, featurize_batch, "features array<int>, values array<float>"
    )
    inputs = struct("text", _hash_metadata(docs, metadata).alias("metadata"))
    return (
        docs.select("doc_id", inputs.alias("inputs"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("inputs").alias("inputs"))
        .select(
            "doc_id",
            "label",
            features_udf("inputs.text", "inputs.metadata").alias("row"),
        )
    )


def _train_averaged_epoch(
    examples: DataFrame, num_shards: int, model: FactorizationMachine, seed: int
) -> FactorizationMachine:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        rows = shard["row"].combine_chunks()
        labels = shard["label"].to_numpy()
        parameters = model.trained(rows, labels, STEPS_PER_EPOCH, seed).parameters
        return pa.table(
            {"shard": shard["shard"][:1], "parameters": [parameters.tobytes()]}
        )

    trained = (
        examples.withColumn("shard", assign_block("doc_id", lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(train_shard, "shard int, parameters binary")
    )
    shard_params = [
        np.frombuffer(row.parameters, np.float32) for row in sorted(trained.collect())
    ]
    return FactorizationMachine(
        np.mean(shard_params, axis=0).reshape(model.parameters.shape)
    )


def _hash_metadata(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column's name and value, bucketing numbers by sign and log2 magnitude."""

    def to_category(name: str) -> Column:
        if not isinstance(docs.select(name).schema[0].dataType, NumericType):
            return col(name).cast("string")
        value = col(name).cast("double")
        return signum(value) * floor(log2(F.abs(value) + 1))

    return array(*[xxhash64(lit(name), to_category(name)) for name in columns]).cast(
        "array<long>"
    )
