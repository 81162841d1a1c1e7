"""Day-ahead models for plant commitments and deficit risk.

Both models are regressions pooled across the fleet; a log transform makes plants of different
sizes comparable. A row's features come only from strictly earlier days of the same plant.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    try_divide,
    when,
)

from gridposition.functions.quantities import finite_or_null, or_zero
from gridposition.models.features import (
    clip,
    weekday_effect,
    weekday_effects,
    with_trailing_median,
)
from gridposition.operators.calendar import day_window, lag_days, with_day_number
from gridposition.operators.position import (
    PLANT_DAY_KEYS,
    daily_commitments,
    net_energy,
)
from gridposition.storage.scratch import checkpoint
from gridposition.storage.tables import Table

# Train/test split: backtests train on earlier days and predict from this day onward.
FIRST_TEST_DAY = date(2024, 7, 1)

# Larger deviations from the plant's baseline, in log units, are treated as feed errors.
_MAX_PLAUSIBLE_DEVIATION = 0.35
_BASELINE_DAYS = 14
_LAGS = (1, 2, 3)


@dataclass(frozen=True)
class DayAheadModel:
    """Fitted parameters. Scoring uses column expressions, so no model is sent to the executors."""

    weekday_effects: list[float]
    weights: list[float]
    intercept: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, replacing any existing one."""
        schema = (
            "weekday_effects array<double>, weights array<double>, intercept double"
        )
        Table(spark, path).replace(spark.createDataFrame([astuple(self)], schema))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model most recently saved to ``path``."""
        return cls(*Table(spark, path).read().first())

    @classmethod
    def _train(
        cls,
        effects: list[float],
        daily_df: DataFrame,
        features: Sequence[Column],
        estimator: Estimator,
    ) -> Self:
        """Fit ``estimator`` to the ``label`` column. All weights are 0 if the input is empty."""
        vector = array_to_vector(array(*map(or_zero, features)))
        train_df = checkpoint(daily_df.select("label", vector.alias("features")))
        if train_df.isEmpty():
            return cls(effects, [0.0] * len(features), 0.0)
        model = estimator.fit(train_df)
        return cls(effects, model.coefficients.toArray().tolist(), model.intercept)

    def _score(self, features: Sequence[Column]) -> Column:
        terms = zip(self.weights, features, strict=True)
        return sum(
            (weight * or_zero(feature) for weight, feature in terms),
            lit(self.intercept),
        )


class CommitmentForecastModel(DayAheadModel):
    """Ridge regression that predicts a plant's deviation from baseline from lagged deviations."""

    @classmethod
    def fit(cls, totals_df: DataFrame) -> Self:
        """Fit the model to each plant-day's ``commitment_kwh``."""
        daily_df = cls._in_logs(totals_df)
        effects = _fit_weekday_effects(daily_df)
        daily_df = (
            _with_history_features(daily_df, effects)
            .withColumn("label", col("log_value") - col("usual"))
            .where(F.abs("label") < _MAX_PLAUSIBLE_DEVIATION)
        )
        estimator = LinearRegression(solver="normal", regParam=1e-4)
        return cls._train(effects, daily_df, _recent_deviation_features(), estimator)

    def predict(self, totals_df: DataFrame) -> DataFrame:
        """Add ``previous_kwh`` and ``predicted_kwh``.

        Plants without a baseline fall back to the previous day's value.
        """
        prediction = finite_or_null(
            exp(col("usual") + self._score(_recent_deviation_features()))
        )
        fallback = greatest(finite_or_null(col("previous_kwh")), lit(0.0))
        return (
            _with_history_features(self._in_logs(totals_df), self.weekday_effects)
            .withColumn("previous_kwh", lag_days("commitment_kwh", 1, "plant"))
            .withColumn("predicted_kwh", coalesce(prediction, fallback))
            .select(*totals_df.columns, "previous_kwh", "predicted_kwh")
        )

    @staticmethod
    def _in_logs(totals_df: DataFrame) -> DataFrame:
        return totals_df.withColumn("log_value", finite_or_null(log("commitment_kwh")))


class DeficitRiskModel(DayAheadModel):
    """Logistic regression that predicts whether a plant will have an energy deficit.

    Features are the plant's baseline and recent load (the log of commitment over capacity) and its
    historical deficit frequency. Plants without history get the base rate for such plants.
    """

    @classmethod
    def fit(cls, position_df: DataFrame) -> Self:
        """Fit the model to the plant-days with a non-null ``net_kwh``."""
        daily_df = cls._outcomes(position_df.where(isnotnull("net_kwh")))
        effects = _fit_weekday_effects(daily_df)
        estimator = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4)
        return cls._train(
            effects,
            _with_history_features(daily_df, effects),
            cls._features(),
            estimator,
        )

    def predict(self, position_df: DataFrame) -> DataFrame:
        """Add the ``probability`` of a deficit to each plant-day."""
        probability = 1 / (1 + exp(-self._score(self._features())))
        features_df = _with_history_features(
            self._outcomes(position_df), self.weekday_effects
        )
        return features_df.select(
            *position_df.columns, probability.alias("probability")
        )

    @staticmethod
    def _outcomes(position_df: DataFrame) -> DataFrame:
        label = col("label")
        history_window = day_window("plant").rowsBetween(Window.unboundedPreceding, -1)
        odds = (F.sum(label).over(history_window) + 1) / (
            F.sum(1 - label).over(history_window) + 1
        )
        return (
            with_day_number(position_df)
            .withColumn(
                "log_value",
                finite_or_null(log(try_divide("commitment_kwh", "capacity_kwh"))),
            )
            .withColumn("label", (col("net_kwh") < 0).cast("double"))
            .withColumn("log_odds", log(odds))
        )

    @staticmethod
    def _features() -> list[Column]:
        baseline = col("usual")
        return [
            clip(baseline, _MAX_PLAUSIBLE_DEVIATION),
            clip(baseline, _MAX_PLAUSIBLE_DEVIATION / 3),
            baseline.isNull().cast("double"),
            *_recent_deviation_features(),
            col("log_odds"),
        ]


def forecast_commitments(
    commitments_df: DataFrame, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Backtest the forecast, returning ``predicted_kwh`` and ``actual_kwh`` for the test period.

    Only days with a previous-day value are returned, so ``previous_kwh`` can be a naive benchmark.
    """
    totals_df = checkpoint(daily_commitments(commitments_df))
    is_test = col("trade_date") >= first_test_day
    model = CommitmentForecastModel.fit(totals_df.where(~is_test))
    predictions_df = model.predict(totals_df).where(is_test & isnotnull("previous_kwh"))
    return predictions_df.withColumnRenamed("commitment_kwh", "actual_kwh")


def predict_deficit_days(
    position_df: DataFrame, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Backtest deficit risk, returning ``probability`` and ``is_deficit`` for the test period."""
    position_df = checkpoint(position_df)
    is_test = col("trade_date") >= first_test_day
    predictions_df = (
        DeficitRiskModel.fit(position_df.where(~is_test))
        .predict(position_df)
        .where(is_test)
    )
    return predictions_df.select(
        *PLANT_DAY_KEYS, (col("net_kwh") < 0).alias("is_deficit"), "probability"
    )


def predict_next_day(
    balances_df: DataFrame,
    target_date: date,
    forecast_model: CommitmentForecastModel,
    risk_model: DeficitRiskModel,
) -> DataFrame:
    """Predict each plant's commitment and deficit probability for ``target_date``.

    Covers plants that appear in either feed during the preceding two weeks. The target date needs
    no data; balances on or after it are ignored.
    """
    history_df = net_energy(balances_df.where(col("trade_date") < target_date))
    recent_df = history_df.where(
        col("trade_date") >= target_date - timedelta(_BASELINE_DAYS)
    )
    target_df = recent_df.select(
        "plant", lit(target_date).alias("trade_date")
    ).distinct()
    daily_df = history_df.unionByName(target_df, allowMissingColumns=True)
    return (
        risk_model.predict(forecast_model.predict(daily_df))
        .where(col("trade_date") == target_date)
        .select(
            *PLANT_DAY_KEYS,
            "predicted_kwh",
            col("probability").alias("deficit_probability"),
        )
    )


def _fit_weekday_effects(daily_df: DataFrame) -> list[float]:
    """Estimate each weekday's offset in ``log_value`` from the trailing 7-day median."""
    daily_df = with_trailing_median(
        with_day_number(daily_df), "last_week", "log_value", 7
    )
    return weekday_effects(daily_df, col("log_value") - col("last_week"))


def _with_history_features(daily_df: DataFrame, effects: Sequence[float]) -> DataFrame:
    """Add the baseline ``usual`` and ``deviation_<lag>`` features from past ``log_value`` values.

    ``usual`` is the plant's deseasonalized two-week median plus the fleet-wide weekday effect.
    Medians resist outliers from duplicate deliveries, which double a day's total, and from missing
    decimal points, which multiply it.
    """
    effect = weekday_effect(effects)
    level = col("level")
    deseasonalized_df = with_day_number(daily_df).withColumn(
        "even", col("log_value") - effect
    )
    deviations = {
        f"deviation_{lag}": lag_days("even", lag, "plant") - level for lag in _LAGS
    }
    baseline_df = with_trailing_median(
        deseasonalized_df, "level", "even", _BASELINE_DAYS
    )
    return baseline_df.withColumns({"usual": level + effect, **deviations})


def _recent_deviation_features() -> list[Column]:
    """Return lagged deviations with outliers nulled, plus the latest non-null one to cover gaps."""
    deviations = (col(f"deviation_{lag}") for lag in _LAGS)
    inliers = [
        when(F.abs(value) < _MAX_PLAUSIBLE_DEVIATION, value) for value in deviations
    ]
    return [*inliers, coalesce(*inliers)]
