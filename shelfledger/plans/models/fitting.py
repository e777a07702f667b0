"""Model fitting helpers shared by several forecasts."""

from collections.abc import Iterable

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expm1, lit, log1p, when

# Exceeds the logarithm of any 64-bit count. Capping here keeps extreme extrapolations finite.
_MAX_LOG_UNITS = 44.0


def with_features(df: DataFrame, input_cols: Iterable[str]) -> DataFrame:
    """Assemble the input columns into a `features` vector column."""
    return VectorAssembler(inputCols=list(input_cols), outputCol="features").transform(
        df
    )


def predict_units(
    train_df: DataFrame,
    test_df: DataFrame,
    label_col: str,
    output_col: str,
    penalty: float,
) -> DataFrame:
    """Fit a ridge regression of ln(1 + units) on the `features` vector and add the predicted units to `test_df`.

    The log scale keeps a single outlier from dominating the fit. If `train_df` is empty, the prediction is 0.
    """
    if train_df.isEmpty():
        return test_df.withColumn(output_col, lit(0.0))
    labeled_df = train_df.select("features", log1p(label_col).alias("label"))
    model = GeneralizedLinearRegression(regParam=penalty).fit(labeled_df)
    return model.transform(test_df).withColumn(
        output_col, expm1(clip(col("prediction"), 0.0, _MAX_LOG_UNITS))
    )


def predict_probability(
    train_df: DataFrame,
    test_df: DataFrame,
    label_col: str,
    output_col: str,
    penalty: float,
) -> DataFrame:
    """Fit a logistic regression of a boolean label on the `features` vector and add the probability to `test_df`.

    Falls back to the Laplace-smoothed positive rate if the training data doesn't contain both classes.
    """
    labeled_df = train_df.select(
        "features", col(label_col).cast("double").alias("label")
    ).cache()
    try:
        row_count, positive_count = labeled_df.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if positive_count in (0, row_count):
            return test_df.withColumn(
                output_col, lit((positive_count + 1) / (row_count + 2))
            )
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=penalty, tol=1e-4, predictionCol=output_col
        )
        return regression.fit(labeled_df).transform(test_df)
    finally:
        labeled_df.unpersist()


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip the value to [lower, upper], preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)
