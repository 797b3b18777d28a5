"""Tests for gradient-boosted trees compiled to SQL expressions."""

from unittest.mock import patch

import pytest
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from strikelens.llm.boosting import fit_calibrated_trees


def test_margin_matches_fitted_model_and_probabilities_are_calibrated(
    spark, monkeypatch
):
    gbt_models, original_fit = [], GBTClassifier.fit

    def fit_and_capture(estimator, dataset):
        gbt_models.append(original_fit(estimator, dataset))
        return gbt_models[-1]

    monkeypatch.setattr(GBTClassifier, "fit", fit_and_capture)
    df = spark.range(12_000, numPartitions=2).selectExpr(
        "array(id % 5 * 1e-7, double(id % 7 - 3)) AS features",
        "if(id % 7 < 3, id % 5 / 4, 0.1D) AS chance",
        "pmod(xxhash64(id), 1000) < 1000 * chance AS label",
        "id % 2 AS fold",
        "1 AS weight",
    )
    model = fit_calibrated_trees(df, tree_count=5, depth=4)
    scored_df = df.withColumns(
        {
            "margin": model.margin(col("features")),
            "calibrated": model.probability(col("features")),
            "features": array_to_vector("features"),
        }
    )
    errors_df = (
        gbt_models[0]
        .transform(scored_df)
        .agg(
            F.max(F.abs(vector_to_array(col("rawPrediction"))[1] - col("margin"))),
            avg(F.abs(col("calibrated") - col("chance"))),
        )
    )
    assert tuple(errors_df.first()) == (
        pytest.approx(0, abs=1e-12),
        pytest.approx(0, abs=0.02),
    )


@pytest.mark.parametrize(
    ("folds_with_ones", "calibrating"), [("5, 7", {(1, 5)}), ("7", None)]
)
def test_training_and_calibration_sets_are_disjoint(
    spark, folds_with_ones, calibrating
):
    label_expr = f"id % 8 IN ({folds_with_ones}) AND id < 40"
    df = spark.range(80, numPartitions=1).selectExpr(
        f"array(double({label_expr})) AS features",
        f"{label_expr} AS label",
        "id % 8 AS fold",
        "1 AS weight",
    )
    with (
        patch.object(
            GBTClassifier, "fit", autospec=True, side_effect=Estimator.fit
        ) as gbt_fit,
        patch.object(
            IsotonicRegression, "fit", autospec=True, side_effect=Estimator.fit
        ) as isotonic_fit,
    ):
        model = fit_calibrated_trees(df, tree_count=2, depth=1)
    training_set, *calibration_sets = (
        set(map(tuple, call.args[1].select(F.round("label"), "fold").collect()))
        for call in gbt_fit.call_args_list + isotonic_fit.call_args_list
    )
    assert calibration_sets == ([{(0, 0), (0, 1)} | calibrating] if calibrating else [])
    assert training_set == {(1, 7), *((0, fold) for fold in range(2, 8))}
    assert df.filter(
        (model.probability(col("features")) > 0.5) != col("label")
    ).isEmpty()
