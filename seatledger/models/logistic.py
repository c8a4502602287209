"""Logistic regression that is fitted with Spark ML and scored as a plain column expression."""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    exp,
    least,
    lit,
    xxhash64,
)

from seatledger.sources.scratch import materialize

MAX_WEIGHT_PER_GROUP = 10

_REG_PARAM = 1e-3
_MAX_ITERATIONS = 25
_TOLERANCE = 1e-4


def fit_logistic_regression(
    examples: DataFrame,
    label_col: str,
    features: Mapping[str, str],
    group_cols: Sequence[str],
    max_weight_per_group: float = MAX_WEIGHT_PER_GROUP,
) -> Column:
    """Fit a model of the boolean ``label_col`` and return its probability as a column expression.

    ``features`` are SQL expressions that must never be null. Examples with the same features and
    label are first aggregated into weighted rows, so with coarse features each iteration reads a
    small table regardless of input size.

    Examples with the same ``group_cols`` values, such as the seats of one booking, are correlated,
    and one very large group could dominate the model. Each aggregated row's weight is therefore
    capped at ``max_weight_per_group`` per distinct group in it. Pass infinity to disable the cap.
    """
    num_groups = approx_count_distinct(xxhash64(*group_cols), rsd=0.1)
    weighted_df = materialize(
        examples.groupBy(
            *(F.expr(f"double({expr})").alias(name) for name, expr in features.items()),
            col(label_col).cast("double").alias("label"),
        ).agg(least(count("*"), num_groups * max_weight_per_group).alias("weight"))
    )
    total_weight, positive_weight = (
        weighted_df.selectExpr("sum(weight)", "sum(weight * label)").fillna(0).first()
    )
    if positive_weight in (0, total_weight):
        return lit((positive_weight + 1) / (total_weight + 2))

    model = LogisticRegression(
        weightCol="weight", regParam=_REG_PARAM, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    ).fit(weighted_df.withColumn("features", array_to_vector(array(*features))))
    terms = (
        F.expr(expr) * float(coef)
        for expr, coef in zip(features.values(), model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
