"""The fast-responder model: unpenalised logistic regression on x1 and the x3 flag.

It is fitted on one row per training client and used as a stacked feature:
its probability ``p_fast`` goes into the send-time models. The label
``is_fast`` itself is never a feature, as it is derived from the target.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwise.functions.clock import level_flag
from sendwise.operators.labels import client_rows

FEATURES = ("x1", "x3_flag")


def fit_fast_model(train: DataFrame, max_iter: int = 200, tol: float = 1e-10) -> LogisticRegressionModel:
    """Maximum-likelihood fit on the distinct training clients, no penalty.

    The estimator reads its rows several times, so the clients are told apart once and kept until it is done.
    """
    clients = client_rows(train).select(*FEATURES, "is_fast").persist(StorageLevel.MEMORY_AND_DISK)
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="_fast_features").transform(clients)
    lr = LogisticRegression(
        featuresCol="_fast_features",
        labelCol="is_fast",
        regParam=0.0,
        elasticNetParam=0.0,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    model = lr.fit(assembled.withColumn("is_fast", F.col("is_fast").cast("double")))
    clients.unpersist()
    return model


def model_coefficients(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """The fitted weights as rows (term, weight)."""
    rows = [("intercept", float(model.intercept))] + [
        (name, float(w)) for name, w in zip(FEATURES, model.coefficients.toArray())
    ]
    return spark.createDataFrame(rows, "term string, weight double")


def add_fast_scores(df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add ``x3_flag``, ``p_fast`` (probability) and ``pred_fast`` (``p_fast > 0.5``).

    Rows with a null ``x1`` get null scores. The model's formula is a column expression, so no row is turned into a vector.
    """
    of_x1, of_flag = (float(w) for w in model.coefficients)
    margin = F.col("x1") * of_x1 + F.col("x3_flag") * of_flag + float(model.intercept)
    return (
        df.withColumn("x3_flag", level_flag("x3"))
        .withColumn("p_fast", 1.0 - 1.0 / (1.0 + F.exp(margin)))
        .withColumn("pred_fast", (F.col("p_fast") > 0.5).cast("int"))
    )


def as_pipeline(model: LogisticRegressionModel) -> PipelineModel:
    """The scoring steps as a saveable pipeline (assembler and model)."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_fast_features", handleInvalid="keep")
    return PipelineModel([assembler, model])
