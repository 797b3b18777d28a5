"""Time-based train/test splitting and evaluation metrics for the holdout set."""

from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_sub, lit

from strikelens.workspace import materialize

Metrics = dict[str, float | None]


class EvaluationResult(NamedTuple):
    """A model's ``predictions`` and holdout ``metrics``. Undefined metrics are None."""

    predictions: DataFrame
    metrics: Metrics


def split_by_time(examples: DataFrame, test_days: int) -> tuple[DataFrame, DataFrame]:
    """Split into training and test sets at a cutoff ``test_days`` before the latest ``dt``.

    The training set only includes examples whose outcome was known by the cutoff (``outcome_dt``).
    """
    examples = materialize(examples)
    cutoff = lit(examples.agg(date_sub(F.max("dt"), test_days)).first()[0])
    return examples.filter(col("outcome_dt") <= cutoff), examples.filter(
        col("dt") > cutoff
    )


def compute_mae_metrics(
    test_df: DataFrame, label_col: str, prediction_col: str, baseline_col: str
) -> Metrics:
    """Compute the mean absolute error of a model and a baseline over rows with a non-null label."""
    errors = test_df.agg(
        count(label_col).alias("test_rows"),
        avg(F.abs(col(prediction_col) - col(label_col))).alias("model_error"),
        avg(F.abs(col(baseline_col) - col(label_col))).alias("baseline_error"),
    )
    return errors.first().asDict()


def compute_classification_metrics(
    test_df: DataFrame, label_col: str, probability_col: str
) -> Metrics:
    """Compute the ROC AUC, the mean predicted probability and the observed positive rate."""
    labelled_df = test_df.dropna(subset=[label_col])
    metrics = labelled_df.agg(
        count("*").alias("test_rows"),
        avg(label_col).alias("true_share"),
        avg(probability_col).alias("mean_forecast"),
    ).first()
    has_both_classes = 0 < (metrics.true_share or 0) < 1
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=probability_col, labelCol=label_col
    )
    auc = evaluator.evaluate(labelled_df) if has_both_classes else None
    return {**metrics.asDict(), "area_under_roc": auc}
