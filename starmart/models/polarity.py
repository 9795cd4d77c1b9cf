"""Language-agnostic review sentiment classifier that uses star ratings as labels."""

from datetime import date

from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat

from starmart.functions.measures import is_low_score
from starmart.functions.text import has_letter, tokenize_words
from starmart.models.training import FEATURES, IS_TRAINING, fit_predict_logistic
from starmart.runtime import materialize
from starmart.sentiment.scoring import MESSAGE_COLUMN

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_HASH_FEATURES = 2**16


def learn_review_polarity(
    reviews: DataFrame, cutoff: date, reg_param: float = 0.3
) -> DataFrame:
    """Predict the probability of a low score for each review created on or after ``cutoff``.

    Features are the message's unigrams and bigrams; bigrams let the model learn negation.
    """
    created_at = col("review_creation_date")
    messages = reviews.filter(
        col("review_score").isNotNull()
        & created_at.isNotNull()
        & has_letter(col(MESSAGE_COLUMN))
    ).select(
        "review_id",
        "order_id",
        is_low_score().alias("is_low"),
        (created_at.cast("date") < cutoff).alias(IS_TRAINING),
        tokenize_words(col(MESSAGE_COLUMN)).alias("words"),
    )
    bigrams_df = NGram(n=2, inputCol="words", outputCol="pairs").transform(messages)
    hashing_tf = HashingTF(
        numFeatures=NUM_HASH_FEATURES, binary=True, inputCol="terms", outputCol=FEATURES
    )
    features_df = hashing_tf.transform(
        bigrams_df.withColumn("terms", concat("words", "pairs"))
    )
    passthrough_cols = ["review_id", "order_id", "is_low"]
    examples = materialize(features_df.select(*passthrough_cols, IS_TRAINING, FEATURES))
    predictions = fit_predict_logistic(examples, "is_low", "low_probability", reg_param)
    return predictions.select(*passthrough_cols, "low_probability")
