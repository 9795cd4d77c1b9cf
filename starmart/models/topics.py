"""Find complaint topics by clustering the text of low-rated reviews.

Reviews are short and usually cover one topic, which suits spherical k-means on TF-IDF vectors.
"""

import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    StopWordsRemover,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    exists,
    explode,
    from_json,
    get,
    lit,
    log1p,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from starmart.functions.measures import is_low_score
from starmart.functions.text import has_letter, tokenize_words
from starmart.models.training import FEATURES
from starmart.runtime import materialize
from starmart.sentiment.scoring import MESSAGE_COLUMN

STOP_WORD_LANGUAGES = ("english", "portuguese")
# Linking verbs and intensifiers that are common in reviews but missing from Spark's stop words.
FILLER_WORDS = (
    "extremely feels felt looked looks really seemed seems super bastante fica ficou parece tão"
).split()
# Terms are hashed into this many buckets, which bounds model size without truncating the vocabulary.
NUM_TERM_BUCKETS = 2**15
TERMS_PER_TOPIC = 5

_REVIEW_COLUMNS = ("review_id", "order_id", "review_score")


def assign_review_topics(
    reviews: DataFrame, num_topics: int = 20, seed: int = 0
) -> DataFrame:
    """Return each low-rated review that contains words, with its ``topic`` and the topic's top terms.

    The topic is null only if a review shares no terms with any other, ignoring stop words.
    """
    stop_words = [
        word
        for language in STOP_WORD_LANGUAGES
        for word in StopWordsRemover.loadDefaultStopWords(language)
    ]
    terms = F.filter(
        array_distinct(tokenize_words(col(MESSAGE_COLUMN))),
        lambda word: ~word.isin(stop_words + FILLER_WORDS),
    )
    complaints = materialize(
        reviews.filter(is_low_score() & has_letter(col(MESSAGE_COLUMN)))
        .select(*_REVIEW_COLUMNS, terms.alias("terms"))
        .withColumn("slots", array_distinct(transform("terms", _term_bucket)))
    )
    doc_frequencies = (
        complaints.select(explode("slots").alias("slot")).groupBy("slot").count()
    )
    idf = log1p(complaints.count() / col("count")).alias("weight")
    idf_weights = doc_frequencies.filter(col("count") > 1).select("slot", idf)
    idf_by_bucket = dict(sorted(idf_weights.collect()))
    null_topic_cols = {
        "topic": lit(None).cast("int"),
        "topic_terms": lit(None).cast("string"),
    }
    if not idf_by_bucket:
        return complaints.select(*_REVIEW_COLUMNS).withColumns(null_topic_cols)

    shared_flags_json = json.dumps(
        [str(bucket) in idf_by_bucket for bucket in range(NUM_TERM_BUCKETS)]
    )
    shared_flags = from_json(lit(shared_flags_json), "array<boolean>")
    has_shared_term = exists(
        "slots", lambda bucket: get(shared_flags, bucket.cast("int"))
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(idf_by_bucket), "slots", "counts"
    )
    scaler = ElementwiseProduct(
        scalingVec=list(idf_by_bucket.values()), inputCol="counts", outputCol=FEATURES
    )
    tfidf_df = scaler.transform(
        vectorizer.transform(complaints.filter(has_shared_term))
    )
    model = KMeans(k=num_topics, seed=seed, distanceMeasure="cosine", tol=1e-3).fit(
        tfidf_df
    )
    assignments = model.transform(tfidf_df).withColumn("topic", col("prediction") + 1)
    return (
        assignments.join(broadcast(_get_top_terms(assignments, idf_weights)), "topic")
        .select(*_REVIEW_COLUMNS, *null_topic_cols)
        .unionByName(
            complaints.filter(~has_shared_term)
            .select(*_REVIEW_COLUMNS)
            .withColumns(null_topic_cols)
        )
    )


def _term_bucket(term: Column) -> Column:
    return pmod(xxhash64(term), lit(NUM_TERM_BUCKETS)).cast("string")


def _get_top_terms(assignments: DataFrame, idf_weights: DataFrame) -> DataFrame:
    """Return one row per topic with its top terms, ranked by total TF-IDF weight."""
    rank_window = Window.partitionBy("topic").orderBy(
        -col("count") * col("weight"), "term"
    )
    sorted_terms = sort_array(collect_list(struct("place", "term")))["term"]
    return (
        assignments.select("topic", explode("terms").alias("term"))
        .groupBy("topic", "term")
        .count()
        .join(broadcast(idf_weights), _term_bucket(col("term")) == col("slot"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= TERMS_PER_TOPIC)
        .groupBy("topic")
        .agg(array_join(sorted_terms, " ").alias("topic_terms"))
    )
