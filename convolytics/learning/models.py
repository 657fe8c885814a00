"""Fit, save and evaluate MLlib models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Training runs one job per iteration, so scheduling overhead dominates on small partitions.
_ROWS_PER_TASK = 10_000
_MIN_TASKS = 4


@dataclass(frozen=True)
class ClassifierMetrics:
    """Binary classification metrics. ``auc`` needs both classes; the others, at least one row."""

    rows: int
    positives: int
    accuracy: float | None
    majority_share: float | None
    auc: float | None


def count_class_balance(df: DataFrame, label_col: str) -> tuple[int, int]:
    """Return the total and positive example counts."""
    return tuple(df.agg(F.count("*"), F.count_if(label_col)).first())


def smoothed_base_rate(total: int, positives: int) -> float:
    """Return the Laplace-smoothed positive rate, the fallback when one class is missing."""
    return (positives + 1) / (total + 2)


def fit_and_save(
    stages: Sequence[Estimator | Transformer],
    train_df: DataFrame,
    label_col: str,
    path: str,
) -> PipelineModel:
    """Fit a pipeline on ``label_col``, save it to a new path and return the reloaded model.

    Reloading drops the training summary, which would serialise the SparkSession into every task.
    """
    num_partitions = max(train_df.count() // _ROWS_PER_TASK, _MIN_TASKS)
    labelled_df = train_df.coalesce(num_partitions).withColumn(
        "label", F.col(label_col).cast("double")
    )
    Pipeline(stages=list(stages)).fit(labelled_df).save(path)
    return PipelineModel.load(path)


def with_probability(model: Transformer, df: DataFrame, output_col: str) -> DataFrame:
    """Add the classifier's positive-class probability as ``output_col``."""
    probability = vector_to_array("probability")[1].alias(output_col)
    return model.transform(df).select(*df.columns, probability)


def evaluate_classifier(
    scored_df: DataFrame, label_col: str, probability_col: str
) -> ClassifierMetrics:
    """Compute accuracy at a 0.5 threshold, the majority-class baseline and the exact AUC."""
    is_correct = (F.col(probability_col) >= 0.5) == F.col(label_col)
    total, positives, correct = scored_df.agg(
        F.count("*"), F.count_if(label_col), F.count_if(is_correct)
    ).first()
    if not total:
        return ClassifierMetrics(0, 0, None, None, None)
    auc = None
    if 0 < positives < total:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=probability_col, numBins=0
        )
        auc = evaluator.evaluate(
            scored_df.withColumn("label", F.col(label_col).cast("double"))
        )
    return ClassifierMetrics(
        total,
        positives,
        correct / total,
        max(positives, total - positives) / total,
        auc,
    )
