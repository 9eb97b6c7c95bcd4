"""Fit, save and apply ML pipelines that combine feature preparation with a linear model."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecourse.models.terms import Term
from duecourse.operators.skew import num_partitions_for
from duecourse.storage.folder import Folder

# Ridge strength as an equivalent row count: it stabilizes small samples and decays on large ones.
_REG_PRIOR_ROWS = 200

# A minimum penalty keeps the problem well conditioned, which saves passes over the data.
_MIN_REG_PARAM = 0.01


def fit_classifier(
    examples: DataFrame, terms: Sequence[Term], label: str
) -> PipelineModel:
    """Fit a binary ridge logistic regression on all examples whose label is 0 or 1."""
    return fit_choice(
        examples.filter(F.col(label).isin(0, 1)), terms, label, family="binomial"
    )


def fit_choice(
    examples: DataFrame, terms: Sequence[Term], label: str, family: str = "multinomial"
) -> PipelineModel:
    """Fit a ridge logistic regression over the classes 0, 1, 2, ... of ``label``."""
    return _fit_pipeline(
        examples, terms, LogisticRegression(labelCol=label, family=family, tol=1e-4)
    )


def fit_regression(
    examples: DataFrame, terms: Sequence[Term], label: str
) -> PipelineModel:
    """Fit a ridge regression on all labelled examples, using the single-pass normal solver."""
    labelled = examples.filter(F.col(label).isNotNull())
    return _fit_pipeline(
        labelled, terms, LinearRegression(labelCol=label, solver="normal")
    )


def _fit_pipeline(
    examples: DataFrame, terms: Sequence[Term], estimator: Estimator
) -> PipelineModel:
    row_count = examples.count()
    if not row_count:
        warnings.warn(
            f"no {estimator.getLabelCol()} to learn from: predicting 0.5", stacklevel=2
        )
        return _build_fallback_model()
    # The solver holds each partition's rows as vectors, which are far larger than the stored rows.
    if (
        num_partitions_for(row_count)
        > examples.sparkSession.sparkContext.defaultParallelism
    ):
        examples = _repartition_via_rdd(examples, num_partitions_for(row_count))
    term_cols = [f"_term{index}" for index in range(len(terms))]
    select_list = ", ".join(
        f"{term.sql} AS {name}" for term, name in zip(terms, term_cols)
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=term_cols, outputCol="features"),
        estimator.setRegParam(max(_REG_PRIOR_ROWS / row_count, _MIN_REG_PARAM)),
    ]
    return Pipeline(stages=stages).fit(examples)


def _repartition_via_rdd(examples: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition through an RDD so that all training passes reuse a single shuffle."""
    spark = examples.sparkSession
    jdf = examples.repartition(num_partitions)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def _build_fallback_model() -> PipelineModel:
    """Build a model that always predicts 0.5, for a portfolio with no observed outcomes yet."""
    return PipelineModel(
        [
            SQLTransformer(statement="SELECT *, 0.5D AS prediction FROM __THIS__"),
            VectorAssembler(
                inputCols=["prediction", "prediction"], outputCol="probability"
            ),
        ]
    )


def get_coefficients(model: PipelineModel, terms: Sequence[Term]) -> list[float]:
    """Return a classifier's coefficient for each term, or all zeros for the fallback model."""
    return [
        float(weight)
        for weight in getattr(model.stages[-1], "coefficients", [0] * len(terms))
    ]


def load_or_fit_model(
    folder: Folder, fit_fn: Callable[[], PipelineModel]
) -> PipelineModel:
    """Load the model from ``folder``, fitting and saving it first if it does not exist."""
    return PipelineModel.load(
        folder.create_once(lambda staging: fit_fn().save(staging.path)).pattern
    )


def with_score(
    model: PipelineModel, df: DataFrame, output_col: str = "score"
) -> DataFrame:
    """Add a classifier's predicted probability of label 1. Also supports streaming DataFrames."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def with_class_probabilities(
    model: PipelineModel, df: DataFrame, output_col: str
) -> DataFrame:
    """Add an array of class probabilities. ``df`` must already have the ``features`` vector."""
    last_stage = model.stages[-1]
    scored = (
        last_stage if isinstance(last_stage, LogisticRegressionModel) else model
    ).transform(df)
    return scored.select(*df.columns, vector_to_array("probability").alias(output_col))
