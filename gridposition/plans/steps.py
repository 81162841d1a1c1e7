"""Intermediate results of each report step, for tracing an unexpected value to its source."""

from pyspark.sql import DataFrame, SparkSession

from gridposition.operators import normalize, position, prices, report
from gridposition.sources import schemas
from gridposition.sources.landing import LandingZone


def _load_energy_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = LandingZone(spark, data_dir)
    return position.union_feeds(
        capacity=landing.capacity, commitments=landing.commitments
    )


def harmonize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both energy feeds under standard column names, leaving values unchanged."""
    landing = LandingZone(spark, data_dir)
    return position.union_feeds(
        capacity=landing.named(schemas.CAPACITY_READINGS),
        commitments=landing.named(schemas.COMMITMENTS),
    )


def drop_spacer_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the worksheet's spacer column from the landed capacity rows."""
    return normalize.drop_spacer_column(
        LandingZone(spark, data_dir).raw(schemas.CAPACITY_READINGS)
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's raw time string and parsed timestamp (null if unparseable)."""
    return _load_energy_feeds(spark, data_dir).select(
        "feed", "plant", "unit", "time_text", "ts"
    )


def truncate_to_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the trade date to each reading."""
    readings_df = normalize.truncate_to_day(_load_energy_feeds(spark, data_dir))
    return readings_df.select("feed", "plant", "unit", "ts", "trade_date", "kwh")


def filter_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter readings to the plants in the default portfolio."""
    return position.filter_portfolio(truncate_to_day(spark, data_dir))


def daily_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate capacity by plant and day."""
    return position.daily_capacity(LandingZone(spark, data_dir).capacity)


def daily_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate commitments by plant and day."""
    return position.daily_commitments(LandingZone(spark, data_dir).commitments)


def join_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join daily capacity to daily commitments."""
    return position.join_commitments(
        daily_capacity(spark, data_dir), daily_commitments(spark, data_dir)
    )


def net_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add net energy (capacity minus commitments) to the joined daily totals."""
    return position.net_energy(join_commitments(spark, data_dir))


def day_to_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the midnight timestamp that each position uses as its price join key."""
    return normalize.day_to_midnight(net_energy(spark, data_dir))


def filter_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter prices to the settled spot price series."""
    spot_prices_df = prices.filter_price_series(LandingZone(spark, data_dir).prices)
    return spot_prices_df.select(
        "ts", "price_variable", "price_version", "price", "received_at"
    )


def project_price_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the timestamp and value of the settled spot prices."""
    return prices.project_price_columns(filter_price_series(spark, data_dir))


def join_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join positions to prices on the midnight timestamp, producing one row per matching price."""
    return prices.join_prices(
        net_energy(spark, data_dir), filter_price_series(spark, data_dir)
    )


def value_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the unrounded amount to each priced position."""
    return report.value_position(join_prices(spark, data_dir))


def label_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the buy/sell label to each valued position."""
    return report.label_operation(value_position(spark, data_dir))


def round_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the price and amount of each labelled position to two decimal places."""
    return report.round_money(label_operation(spark, data_dir))


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the final fleet report in CSV export order."""
    return report.order_report(round_money(spark, data_dir))
