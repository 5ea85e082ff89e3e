"""The logistic regression behind the forecasts."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.files.scratch import MaterializedTable


def fit_probability_column(
    examples: DataFrame,
    outcome: str,
    features: Mapping[str, Column],
    rising: bool = False,
) -> Column:
    """Fit the boolean column ``outcome``, and return its probability as an expression.

    The expression works on any rows that ``features`` can be computed from, and scoring with it
    stays inside generated code. Examples of only one outcome give their smoothed rate. With
    ``rising``, no feature gets a negative weight.
    """
    inputs = [feature.cast("double").alias(name) for name, feature in features.items()]
    training = MaterializedTable(
        examples.select(F.col(outcome).cast("double").alias("label"), *inputs),
        n=F.count("*"),
        n_true=F.count_if(F.col("label") > 0),
    )
    try:
        n = training.measures["n"]
        n_true = training.measures["n_true"]
        if n_true in (0, n):
            return F.lit((n_true + 1) / (n + 2))
        vectors = training.rows.withColumn(
            "features", array_to_vector(F.array(*features))
        )
        # The penalty is worth one example, so it steadies small samples and fades on large ones.
        regression = LogisticRegression(regParam=1 / n, tol=1e-4)
        if rising:
            regression.setLowerBoundsOnCoefficients(
                DenseMatrix(1, len(inputs), [0] * len(inputs))
            )
        model = regression.fit(vectors)
    finally:
        training.discard()
    terms = (
        float(w) * x.cast("double")
        for w, x in zip(model.coefficients, features.values())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
