"""Mix corpus sources to target weights using Pareto order sampling.

If a source must supply 2.4 times its word count, every document gets two guaranteed copies and the
remaining 0.4 is sampled without replacement. Each document has an inclusion probability p and a
uniform random number u, and is ranked by the odds u / (1 - u) divided by the odds p / (1 - p)
(Rosén, "On Sampling with Probability Proportional to Size", 1997). The lowest ranks are selected
until the sample reaches its fixed size, which is measured in words so that the target is met.

Only sizes and ranks are shuffled. Each source's sample reduces to a single cutoff rank, so
documents can be checked against it within their existing partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnan,
    least,
    lit,
    nanvl,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starmart.llm.columns import pack_rows, unpack_rows
from starmart.llm.words import word_count
from starmart.operators.joins import join_lookup
from starmart.operators.ordered import with_running_values
from starmart.runtime import materialize
from starmart.staging import workspace

# Short documents are sampled less often by default; this word count gives a preference of 0.5.
FULL_DOCUMENT_WORDS = 256
# Quantize preferences to integers so their sums don't depend on aggregation order.
_PREFERENCE_STEPS = 1024


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin in source order, nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_running_values(sources, [], [col("source").isNull(), "source"])
    weight_index = ((col("position") - 1) % len(weight_cycle)).cast("int")
    return ranked.select(
        "source",
        lit([float(weight) for weight in weight_cycle])[weight_index].alias("weight"),
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Repeat each row by its copy count from :func:`allocate_copies`, using the same options."""
    allocated = _compute_allocation(docs, weights, **options)
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return allocated.select("row", exploded_copies).select("row.*")


def allocate_copies(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size`` in words, its source's ``source_size`` and ``target``, and ``copies``.

    The budget is ``budget_share`` of the total word count, split across sources by ``weights``, a
    ``(source, weight)`` table. Targets are capped at ``max_copies`` times the source size, and the
    excess is redistributed to the other sources. A source's sampled word count is within half a
    document of its target. ``preference`` is a value from 0 to 1, such as a quality score, that
    biases the inclusion probabilities within a source.

    A null source is treated as a regular source, and sources without a positive weight get no
    copies. Null or blank texts have size 0 and no copies, and a null preference is treated as 0.
    Sampling uses a hash of the seed, id and text, so it is deterministic regardless of
    partitioning. Rows with the same id and text tie and are sampled together as one document. The
    output has one row per input row.
    """
    allocated = _compute_allocation(
        docs, weights, budget_share, max_copies, preference, seed
    )
    added_columns = ("size", "source_size", "target", "copies")
    return unpack_rows(allocated, {name: col(name) for name in added_columns})


def _compute_allocation(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    prepared_docs = _with_sampling_columns(docs, preference, seed)
    with workspace(docs.sparkSession, "mix") as staging:
        doc_stats = staging.stage(prepared_docs.drop("row"))
        source_totals = staging.stage(_compute_source_totals(doc_stats, weights))
        targets = staging.stage(_with_targets(source_totals, budget_share, max_copies))
        cutoffs = _compute_rank_cutoffs(
            join_lookup(doc_stats, targets, "stratum", "inner")
        )
        sampling_plan = materialize(
            staging.stage(targets.join(cutoffs, "stratum", "left"))
        )
    is_sampled = coalesce(_pareto_rank() <= col("cutoff"), lit(False))
    copies = when(col("size") > 0, col("certain") + is_sampled.cast("long")).otherwise(
        0
    )
    return join_lookup(prepared_docs, sampling_plan, "stratum").withColumn(
        "copies", copies
    )


def _with_sampling_columns(
    docs: DataFrame, preference: Column | None, seed: int
) -> DataFrame:
    """Pack each row and add its stratum, size, preference and uniform random number."""
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12)
    custom_preference = (
        lit(None) if preference is None else nanvl(preference.cast("double"), lit(0.0))
    )
    packed_docs = pack_rows(
        docs,
        _stratum_key(),
        word_count("text").alias("size"),
        ((hash_bits + 0.5) / 2.0**52).alias("uniform"),
        custom_preference.alias("preference"),
    )
    size = col("size")
    raw_preference = (
        size / (size + FULL_DOCUMENT_WORDS) if preference is None else col("preference")
    )
    clamped_preference = least(greatest(raw_preference, lit(0.0)), lit(1.0))
    return packed_docs.withColumn(
        "preference", floor(clamped_preference * (_PREFERENCE_STEPS - 1))
    )


def _stratum_key() -> Column:
    """Wrap ``source`` in a struct to use it as a null-safe join key."""
    return struct("source").alias("stratum")


def _compute_source_totals(doc_stats: DataFrame, weights: DataFrame) -> DataFrame:
    totals = doc_stats.groupBy("stratum").agg(
        F.sum("size").alias("source_size"),
        try_divide(F.sum(col("size") * col("preference")), F.sum("size")).alias(
            "usual"
        ),
    )
    positive_weights = weights.filter((col("weight") > 0) & ~isnan("weight"))
    source_weights = positive_weights.groupBy(_stratum_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return totals.join(source_weights, "stratum", "left").fillna({"weight": 0.0})


def _with_targets(
    source_totals: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Add per-source word targets using water-filling.

    Increase the words per unit of weight until the uncapped sources use the remaining budget.
    """
    weight = col("weight")
    size = col("source_size")
    cap = size * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        total_words, capped_words, uncapped_weight = source_totals.agg(
            F.sum(size),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (budget_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    sampling_rate = when(size > 0, col("target") / size).otherwise(0.0)
    return source_totals.withColumn(
        "target", least(cap, weight * words_per_weight)
    ).withColumns(
        {
            "certain": floor(sampling_rate),
            "fraction": sampling_rate - floor(sampling_rate),
        }
    )


def _pareto_rank() -> Column:
    """Return the ratio of random odds to inclusion odds, or null if the source needs no sample.

    Inclusion probabilities are strictly between 0 and 1, and their word-weighted mean equals the
    sampling fraction.
    """
    fraction = col("fraction")
    uniform = col("uniform")
    centered_preference = (col("preference") - col("usual")) / _PREFERENCE_STEPS
    inclusion_prob = fraction + fraction * (1 - fraction) * centered_preference
    return try_divide(uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob)


def _compute_rank_cutoffs(doc_stats: DataFrame) -> DataFrame:
    """Find each source's rank at which the cumulative word count is closest to its sample size."""
    sample_size = col("fraction") * col("source_size")
    words_by_rank = (
        doc_stats.filter((col("size") > 0) & (col("fraction") > 0))
        .groupBy("stratum", _pareto_rank().alias("rank"), sample_size.alias("wanted"))
        .agg(F.sum("size").alias("words"))
    )
    return (
        with_running_values(words_by_rank, ["stratum"], ["rank"], sums=["words"])
        .filter(col("running_words") - col("words") / 2 <= col("wanted"))
        .groupBy("stratum")
        .agg(F.max("rank").alias("cutoff"))
    )
