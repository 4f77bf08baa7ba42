"""Linear models over hashed features, shared by the delay, no-show and fare predictions.

Feature hashing needs no vocabulary, so unseen airports and routes are scored like any other row, and null features
contribute nothing. Examples with identical features are aggregated into one weighted row before training, which gives
the same model while each iteration reads far fewer rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.models.registry import MAX_ITERATIONS
from starmart.scratch import checkpoint

CUTOFF = datetime(2020, 10, 1, tzinfo=UTC)

HASHED_FEATURES = 1 << 15
# Training runs until the relative loss improvement falls below this, regardless of the iteration count.
TOLERANCE = 1e-4
# The ridge penalty is fixed in total, not per row, so categories with more rows are regularized less.
L2_PENALTY = 3.0


def fit_classifier(
    train_df: DataFrame, features: Sequence[str], label: Column
) -> PipelineModel:
    """Fit a logistic regression to predict the boolean ``label``."""
    weighted_df = train_df.groupBy(*features, label.cast("double").alias("label")).agg(
        F.count("*").alias("weight")
    )
    return _fit(
        LogisticRegression(family="binomial", probabilityCol="chances"),
        weighted_df,
        features,
    )


def fit_regression(
    train_df: DataFrame, features: Sequence[str], label: Column
) -> PipelineModel:
    """Fit a least-squares regression to predict the numeric ``label``."""
    weighted_df = train_df.groupBy(*features).agg(
        F.avg(label).alias("label"), F.count("*").alias("weight")
    )
    return _fit(LinearRegression(solver="l-bfgs"), weighted_df, features)


def _fit(
    estimator: Estimator, weighted_df: DataFrame, features: Sequence[str]
) -> PipelineModel:
    weighted_df = checkpoint(weighted_df)
    n_rows, min_label, max_label = weighted_df.agg(
        F.sum("weight"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        # Fall back to a constant prediction if the training set is empty or the label is constant.
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {min_label or 0.0}D AS prediction FROM __THIS__"
                )
            ]
        )
    estimator.setParams(
        weightCol="weight",
        regParam=L2_PENALTY / n_rows,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=HASHED_FEATURES
    )
    return Pipeline(stages=[hasher, estimator]).fit(weighted_df)


def with_prediction(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col`` with a classifier's positive-class probability or a regression model's prediction."""
    scored = model.transform(df)
    prediction = (
        vector_to_array(F.col("chances"))[1]
        if "chances" in scored.columns
        else F.col("prediction")
    )
    return scored.select(*df.columns, prediction.alias(output_col))


def area_under_roc(
    scored: DataFrame, label_col: str, probability_col: str
) -> float | None:
    """Return the ROC AUC over rows with a non-null boolean label, or ``None`` if there are no such rows."""
    counts = scored.groupBy(
        F.col(label_col).cast("double").alias("label"), probability_col
    ).count()
    labelled = checkpoint(counts.dropna())
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=probability_col, weightCol="count"
    )
    return None if labelled.isEmpty() else evaluator.evaluate(labelled)
