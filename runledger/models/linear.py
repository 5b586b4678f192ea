"""Training, persistence and evaluation of regularized linear models on hashed features.

The ``traits`` column holds categorical features as strings such as ``template=7001``. Feature
hashing needs no vocabulary, so model size is independent of cardinality, and null or unseen values
can be scored like any other.
"""

import logging
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger import schemas
from runledger.session import create_small_dataframe
from runledger.sources.files import write_table

logger = logging.getLogger(__name__)

NUM_HASHED_FEATURES = 1 << 15
MAX_ITERATIONS = 60
TOLERANCE = 1e-4


def categorical_feature(name: str, value: Column) -> Column:
    """Encode a feature as ``name=value``, or just ``name`` if the value is null."""
    return F.concat_ws("=", F.lit(name), value.cast("string"))


def traits(**features: Column) -> Column:
    """Build an array with one ``categorical_feature`` per keyword argument."""
    return F.array(
        *(categorical_feature(name, value) for name, value in features.items())
    )


def _fit(
    estimator: LogisticRegression | LinearRegression,
    weighted_examples: DataFrame,
    penalty: float,
) -> PipelineModel:
    """Fit on examples pre-aggregated into rows of ``traits``, ``label`` and ``weight``.

    Pre-aggregation makes iteration cost independent of the number of examples. The penalty is
    divided by the total weight so that it acts like a fixed number of examples: rare features are
    shrunk towards the mean and common ones are not.
    """
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    estimator.setParams(
        weightCol="weight",
        regParam=penalty / weighted_examples.agg(F.sum("weight")).first()[0],
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    return PipelineModel(
        [hashing_tf, estimator.fit(hashing_tf.transform(weighted_examples))]
    )


def _with_prior(examples: DataFrame, labels: tuple[float, float]) -> DataFrame:
    """Append two featureless pseudo-examples that act as a prior.

    They keep the fit well-defined when the training set is empty or has only one label value.
    """
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        F.array().cast("array<string>").alias("traits"),
        F.explode(F.array(*map(F.lit, labels))).alias("label"),
    )
    return examples.select("traits", "label").unionByName(prior)


def fit_classifier(examples: DataFrame, penalty: float) -> PipelineModel:
    """Fit a logistic regression that predicts a binary ``label`` from ``traits``."""
    grouped = _with_prior(examples, (0.0, 1.0)).groupBy("traits", "label")
    weighted_examples = grouped.agg(F.count("*").alias("weight"))
    return _fit(LogisticRegression(family="binomial"), weighted_examples, penalty)


def fit_regressor(
    examples: DataFrame, penalty: float, prior_labels: tuple[float, float]
) -> PipelineModel:
    """Fit a ridge regression that predicts a numeric ``label`` from ``traits``."""
    binned = _with_prior(examples, prior_labels).groupBy(
        "traits", F.floor("label").alias("band")
    )
    weighted_examples = binned.agg(
        F.avg("label").alias("label"), F.count("*").alias("weight")
    )
    return _fit(LinearRegression(solver="l-bfgs"), weighted_examples, penalty)


def positive_probability() -> Column:
    """Extract the positive-class probability from a classifier's output."""
    return vector_to_array(F.col("probability"))[1].alias("probability")


def save_and_reload(model: PipelineModel, output_dir: str) -> PipelineModel:
    """Save to ``<output_dir>/model`` and reload, so that evaluation uses the persisted model."""
    model.save(f"{output_dir}/model")
    return PipelineModel.load(f"{output_dir}/model")


def evaluate_classifier(predictions: DataFrame) -> dict[str, float | None]:
    """Compute the row count, ROC AUC and Brier score of the labeled predictions."""
    labeled = predictions.filter(F.col("label").isNotNull())
    squared_error = F.pow(F.col("probability") - F.col("label"), 2)
    num_rows, num_positives, brier = labeled.agg(
        F.count("*"), F.sum("label"), F.avg(squared_error)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = (
        evaluator.evaluate(labeled)
        if num_rows and 0 < num_positives < num_rows
        else None
    )
    return {"held_out_rows": num_rows, "area_under_roc": auc, "brier_score": brier}


def report_metrics(
    spark: SparkSession, metrics: Mapping[str, float | None], output_dir: str
) -> None:
    """Log the figures and write them to ``<folder>/quality.parquet``."""
    logger.info("quality of %s: %s", output_dir, metrics)
    rows = [
        (name, None if value is None else float(value))
        for name, value in metrics.items()
    ]
    schema = schemas.columns(metric=schemas.STRING, value=schemas.DOUBLE)
    write_table(create_small_dataframe(spark, rows, schema), output_dir, "quality")
