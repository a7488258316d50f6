"""Generalized linear models, trained without sampling and scored as column expressions."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.sources.scratch import materialize

LinearModel = GeneralizedLinearRegressionModel

_NEUTRAL_LABEL = {"binomial": 0.5, "gaussian": 0.0}

# Partial sums are merged in nondeterministic order, which affects the last digits of the weights.
_WEIGHT_DECIMALS = 6


def fit(
    examples: DataFrame, features: Sequence[Column], label: Column, family: str
) -> LinearModel:
    """Fit a logistic (``binomial``) or least-squares (``gaussian``) model to a few features.

    The features are materialized to shared scratch storage, so the solver does not recompute them.
    One neutral example acts as a weak prior, so fitting succeeds even with no training data.
    """
    feature_names = [f"x{index}" for index in range(len(features))]
    observed = examples.select(label.cast("double"), *features).toDF(
        "label", *feature_names
    )
    prior = examples.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit(_NEUTRAL_LABEL[family]),
        *[F.lit(0.0).alias(name) for name in feature_names],
    )
    assembler = VectorAssembler(inputCols=feature_names, outputCol="features")
    training_df = assembler.transform(materialize(observed.union(prior)))
    return GeneralizedLinearRegression(family=family, regParam=1e-3, tol=1e-3).fit(
        training_df
    )


def predict(model: LinearModel, features: Sequence[Column]) -> Column:
    """Return the prediction as a column expression. For a logistic model it is a probability."""
    score = F.lit(round(model.intercept, _WEIGHT_DECIMALS))
    for weight, feature in zip(
        model.coefficients.toArray().tolist(), features, strict=True
    ):
        score = score + round(weight, _WEIGHT_DECIMALS) * feature
    return 1 / (1 + F.exp(-score)) if model.getFamily() == "binomial" else score
