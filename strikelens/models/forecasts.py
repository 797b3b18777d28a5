"""Forecasts of volatility and volume spikes, each using one model pooled across all tickers.

All features are backward-looking, so forecasts have no look-ahead bias.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    log1p,
    row_number,
    stddev_pop,
)

from strikelens.functions.numbers import annualized_volatility
from strikelens.models.evaluation import (
    EvaluationResult,
    compute_mae_metrics,
    compute_classification_metrics,
    split_by_time,
)
from strikelens.operators.prices import ticker_date_window
from strikelens.operators.volume import drop_null_keys

# Larger daily returns are usually stock splits or bad ticks, and have little predictive value.
_MAX_ABS_RETURN = 0.15
# Keeps log volatility finite for a stock with a constant price.
_MIN_VOLATILITY = 0.005


def _log_volatility(volatility: Column) -> Column:
    return log(greatest(volatility, lit(_MIN_VOLATILITY)))


def _volatility_features() -> dict[str, Column]:
    """Build log mean absolute returns per lookback from the running totals ``moved`` and ``days``."""
    running_sum = col("moved")
    day_count = col("days")
    means = {
        name: (running_sum - lag(running_sum, lookback, 0.0).over(ticker_date_window()))
        / least(day_count, lit(lookback))
        for name, lookback in {"week": 5, "month": 20, "quarter": 60}.items()
    }
    return {
        name: _log_volatility(mean)
        for name, mean in {**means, "ever": running_sum / day_count}.items()
    }


def forecast_volatility(
    rolling: DataFrame, horizon: int = 20, test_days: int = 90
) -> EvaluationResult:
    """Forecast ``vol20`` ``horizon`` returns ahead for each of the last ``test_days``.

    The model is a log heterogeneous autoregression (HAR; Corsi, 2009) on the mean absolute return
    over the last week, month and quarter and over the full history. The baseline is the current
    ``vol20``, which is also the fallback when the training set is empty.
    """
    features = _volatility_features()
    abs_return = annualized_volatility(least(F.abs("ret"), lit(_MAX_ABS_RETURN)))
    running_totals = {
        "moved": F.sum(abs_return).over(ticker_date_window()),
        "days": row_number().over(ticker_date_window()),
    }
    examples = rolling.withColumns(running_totals).select(
        "ticker",
        "dt",
        "vol20",
        lead("vol20", horizon).over(ticker_date_window()).alias("actual_vol"),
        lead("dt", horizon).over(ticker_date_window()).alias("outcome_dt"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    train, test = (
        assembler.transform(split.filter(col("vol20") > 0))
        for split in split_by_time(examples, test_days)
    )
    if train.isEmpty():
        forecasts = test.withColumn("pred_vol", col("vol20"))
    else:
        labelled = train.withColumn("label", _log_volatility(col("actual_vol")))
        model = LinearRegression(solver="normal", regParam=1e-3).fit(labelled)
        forecasts = model.transform(test).withColumn("pred_vol", exp("prediction"))
    forecasts = forecasts.select("ticker", "dt", "vol20", "actual_vol", "pred_vol")
    return EvaluationResult(
        forecasts, compute_mae_metrics(forecasts, "actual_vol", "pred_vol", "vol20")
    )


def _spike_features() -> dict[str, Column]:
    log_volume, log_moving_avg = (
        log1p(greatest(name, lit(0.0))) for name in ("tot_vol", "ma20")
    )
    return {
        "spiked_today": col("weird_vol"),
        "excess": log_volume - log_moving_avg,
        "previous_excess": lag(log_volume - log_moving_avg, 1, 0.0).over(
            ticker_date_window()
        ),
        "level": log_moving_avg,
        # After a low-volume period, even normal volume can be twice the moving average.
        "lull": avg(log_volume).over(ticker_date_window()) - log_moving_avg,
        "unsteadiness": stddev_pop(log_volume).over(ticker_date_window()),
    }


def forecast_spikes(series: DataFrame, test_days: int = 60) -> EvaluationResult:
    """Forecast ``prob``, the next-day volume spike probability, for each of the last ``test_days``.

    The model is a logistic regression. Falls back to the Laplace-smoothed spike rate unless the
    training set contains both classes.
    """
    features = _spike_features()
    examples = drop_null_keys(series).select(
        "ticker",
        "dt",
        lead("weird_vol").over(ticker_date_window()).alias("next_spike"),
        lead("dt").over(ticker_date_window()).alias("outcome_dt"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    train, test = map(assembler.transform, split_by_time(examples, test_days))
    day_count, spike_count = train.agg(
        count("*"), count_if(col("next_spike") == 1)
    ).first()
    if 0 < spike_count < day_count:
        model = LogisticRegression(labelCol="next_spike", regParam=1e-4).fit(train)
        forecasts = model.transform(test).withColumn(
            "prob", vector_to_array("probability")[1]
        )
    else:
        forecasts = test.withColumn("prob", lit((spike_count + 1) / (day_count + 2)))
    forecasts = forecasts.select("ticker", "dt", "next_spike", "prob")
    return EvaluationResult(
        forecasts, compute_classification_metrics(forecasts, "next_spike", "prob")
    )
