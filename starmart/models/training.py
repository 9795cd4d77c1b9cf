"""Shared model training helpers. All handle missing values and an empty training set."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, count, count_if, lit, when

from starmart.runtime import new_scratch_path

FEATURES = "features"
IS_TRAINING = "is_training"


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]`` so that a single outlier cannot distort the fit."""
    return (
        when(value < low, low).when(value > high, high).otherwise(value.cast("double"))
    )


def with_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add a vector column of ``feature_cols``, imputing nulls with the training-set mean."""
    means = df.filter(IS_TRAINING).agg(*[avg(name) for name in feature_cols]).first()
    imputed_cols = [
        coalesce(col(name).cast("double"), lit(float(mean or 0)))
        for name, mean in zip(feature_cols, means, strict=True)
    ]
    return df.withColumn(FEATURES, array_to_vector(array(*imputed_cols)))


def fit_predict_logistic(
    df: DataFrame, label_col: str, output_col: str, reg_param: float
) -> DataFrame:
    """Fit a logistic regression on the training rows; return the test rows with probabilities."""
    train_df = df.filter(IS_TRAINING).select(
        FEATURES, col(label_col).cast("double").alias("label")
    )
    test_df = df.filter(~col(IS_TRAINING))
    num_examples, num_positives = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if num_positives in (0, num_examples):
        return test_df.withColumn(
            output_col, lit((num_positives + 1) / (num_examples + 2))
        )
    # Save and reload the model to drop its training summary. The summary references the session,
    # which cannot be serialized to executors once any of its queries has observed a metric.
    path = new_scratch_path(df.sparkSession, f"{output_col}-model")
    LogisticRegression(regParam=reg_param, maxIter=30, tol=1e-4).fit(train_df).save(
        path
    )
    model = LogisticRegressionModel.load(path)
    return model.transform(test_df).withColumn(
        output_col, vector_to_array("probability")[1]
    )


def fit_predict_ridge(
    df: DataFrame, label_col: str, output_col: str, reg_param: float
) -> DataFrame:
    """Fit a ridge regression on the training rows; return the test rows with predictions."""
    train_df = df.filter(IS_TRAINING).select(
        FEATURES, col(label_col).cast("double").alias("label")
    )
    test_df = df.filter(~col(IS_TRAINING))
    if train_df.isEmpty():
        return test_df.withColumn(output_col, lit(0.0))
    estimator = LinearRegression(
        regParam=reg_param, solver="normal", predictionCol=output_col
    )
    return estimator.fit(train_df).transform(test_df)
