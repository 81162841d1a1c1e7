"""Position analytics by price, trader, fleet and plant."""

from pyspark.sql import DataFrame, SparkSession

from gridposition.analytics import (
    fleet,
    intraday,
    outage_risk,
    outages,
    plants,
    traders,
    valuation,
)
from gridposition.sources.landing import LandingZone


def value_at_best_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each net position at the best available price version, so recent days are priced."""
    landing = LandingZone(spark, data_dir)
    return valuation.value_at_best_version(landing.nets, landing.prices)


def value_at_last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each net position at the latest price as of its date, forward-filling missing prices."""
    landing = LandingZone(spark, data_dir)
    return valuation.value_at_last_price(landing.nets, landing.prices)


def price_version_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue each plant-month at all four price versions to show each settlement's adjustment."""
    landing = LandingZone(spark, data_dir)
    return valuation.price_version_revaluation(landing.nets, landing.prices)


def amount_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each daily change in value into volume and price effects."""
    landing = LandingZone(spark, data_dir)
    return valuation.amount_change_attribution(landing.nets, landing.day_prices)


def trader_daily_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net each portfolio's positions into a single trade per day."""
    landing = LandingZone(spark, data_dir)
    return traders.trader_daily_netting(
        landing.nets, landing.day_prices, landing.portfolios
    )


def monthly_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each trader's statement of purchases and sales by plant and month, with subtotals."""
    landing = LandingZone(spark, data_dir)
    return traders.monthly_settlement(
        landing.nets, landing.day_prices, landing.portfolios
    )


def trader_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trader's daily historical value at risk from the past year's price moves."""
    landing = LandingZone(spark, data_dir)
    return traders.trader_value_at_risk(
        landing.nets, landing.day_prices, landing.portfolios
    )


def trader_cash_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown of each trader's cumulative P&L, which its cash must cover."""
    landing = LandingZone(spark, data_dir)
    return traders.trader_cash_drawdown(
        landing.nets, landing.day_prices, landing.portfolios
    )


def trader_outage_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each trader's probability of an outage-driven deficit and the volume safe to sell."""
    landing = LandingZone(spark, data_dir)
    return outage_risk.compute_trader_outage_risk(
        landing.capacity, landing.commitments, landing.portfolios
    )


def pivotal_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each trader's daily market power: whether commitments can be met without its plants."""
    landing = LandingZone(spark, data_dir)
    return traders.identify_pivotal_traders(landing.balances, landing.portfolios)


def fair_surplus_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each portfolio's daily surplus evenly among its short plants before buying."""
    landing = LandingZone(spark, data_dir)
    return traders.allocate_surplus_fairly(landing.nets, landing.portfolios)


def linked_trader_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of traders linked by shared plants, with each group's commitments."""
    landing = LandingZone(spark, data_dir)
    return traders.linked_trader_groups(landing.commitments, landing.portfolios)


def portfolio_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each plant's net position correlates with the rest of its portfolio."""
    landing = LandingZone(spark, data_dir)
    return traders.compute_portfolio_offsets(landing.nets, landing.portfolios)


def market_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the fleet's daily net position and the concentration of its surplus."""
    return fleet.market_daily_summary(LandingZone(spark, data_dir).nets)


def top_daily_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest purchases and sales per day, with their share of the daily total."""
    landing = LandingZone(spark, data_dir)
    return fleet.top_daily_trades(landing.nets, landing.day_prices)


def plant_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant's monthly ratio of commitments to capacity and its rank in the fleet."""
    return fleet.plant_utilisation(LandingZone(spark, data_dir).nets)


def match_surplus_to_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose bilateral trades between each day's selling and buying plants, largest first."""
    return fleet.match_surplus_to_deficit(LandingZone(spark, data_dir).nets)


def intraday_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which commitments exceed capacity, which a plant's daily total can mask."""
    landing = LandingZone(spark, data_dir)
    return intraday.compute_intraday_shortfall(landing.capacity, landing.commitments)


def hourly_reserve_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet's hourly reserve margin to identify hours of tight supply."""
    landing = LandingZone(spark, data_dir)
    return intraday.compute_hourly_reserve_margin(landing.capacity, landing.commitments)


def rolling_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant's 7-day, 28-day and month-to-date net position to smooth daily noise."""
    return plants.compute_rolling_position(LandingZone(spark, data_dir).nets)


def deficit_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each plant's streaks of consecutive deficit days and the cost of each streak."""
    landing = LandingZone(spark, data_dir)
    return plants.deficit_streaks(landing.nets, landing.day_prices)


def capacity_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each unit's outages and the energy committed during them."""
    landing = LandingZone(spark, data_dir)
    return outages.find_capacity_outages(landing.capacity, landing.commitments)


def unit_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's outage frequency and duration to assess how much capacity can be sold."""
    return outages.compute_unit_reliability(LandingZone(spark, data_dir).capacity)


def plant_price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each net position's price sensitivity to find plants that are short at high prices."""
    landing = LandingZone(spark, data_dir)
    return plants.compute_plant_price_sensitivity(landing.nets, landing.day_prices)


def surplus_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate daily trades when each plant can store 25% of its capacity to cover later deficits."""
    return plants.surplus_carryover(LandingZone(spark, data_dir).nets)


def smoothed_net_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant's smoothed net position and trend to find plants heading towards deficit."""
    return plants.smoothed_net_trend(LandingZone(spark, data_dir).nets)
