"""Periodic training and nightly batch inference for the day-ahead models."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridposition.models.day_ahead import (
    CommitmentForecastModel,
    DeficitRiskModel,
    predict_next_day,
)
from gridposition.operators.position import daily_balances, net_energy
from gridposition.storage.scratch import checkpoint
from gridposition.storage.tables import DailyTable


class ForecastStore:
    """Stores the two current models and their ``predictions`` table under ``folder``."""

    def __init__(
        self, capacity: DataFrame, commitments: DataFrame, folder: str
    ) -> None:
        self.spark = capacity.sparkSession
        self.predictions = DailyTable(self.spark, f"{folder}/predictions")
        self._forecast_path = f"{folder}/commitment_forecast"
        self._risk_path = f"{folder}/deficit_risk"
        self._balances = checkpoint(daily_balances(capacity, commitments))

    def train(self, before: date) -> None:
        """Retrain both models on all days earlier than ``before`` and overwrite the saved ones."""
        position = net_energy(self._balances.where(col("trade_date") < before))
        CommitmentForecastModel.fit(position).save(self.spark, self._forecast_path)
        DeficitRiskModel.fit(position).save(self.spark, self._risk_path)

    def predict(self, day: date) -> DataFrame:
        """Store and return the predictions for ``day``, retaining other days for review."""
        forecast_model = CommitmentForecastModel.load(self.spark, self._forecast_path)
        risk_model = DeficitRiskModel.load(self.spark, self._risk_path)
        self.predictions.replace_days(
            predict_next_day(self._balances, day, forecast_model, risk_model), [day]
        )
        return self.predictions.read_days([day])
