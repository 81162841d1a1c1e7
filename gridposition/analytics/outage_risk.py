"""Monte Carlo estimate of the risk that unit outages turn a trader's surplus into a deficit.

Each unit's outage scenarios are sampled independently, using a seed derived from its name. Results
are therefore reproducible, and per-scenario losses can be summed in any order. This allows a very
large portfolio to be split across many tasks whose partial sums are then merged.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    every,
    floor,
    isnotnull,
    isnull,
    unix_date,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gridposition.functions.quantities import total
from gridposition.operators.groups import join_null_safe
from gridposition.operators.normalize import filter_with_plant_and_date
from gridposition.operators.portfolios import join_traders
from gridposition.operators.position import PLANT_DAY_KEYS, daily_commitments
from gridposition.storage.scratch import checkpoint_to_parquet

# At this sample size, fewer than one in 10^10 trader-days has a probability error of 0.02 or more.
NUM_SCENARIOS = 1 << 15

_TRADER_DAY_KEY = ["trader_id", "trade_date"]
_POSITION_COLUMNS = [*_TRADER_DAY_KEY, "net_kwh", "unit_count", "expected_loss_kwh"]
# The loss and the net are summed separately, so equal values may differ by floating-point error.
_TOLERANCE_KWH = 1e-6
# Outages are sampled once per unit for this many days, whose losses are held in memory together.
_PERIOD_DAYS = 32
# Larger portfolios are aggregated in chunks of this many Arrow batches.
_BATCHES_PER_CHUNK = 32
# With at most this many units, most scenarios are duplicates and are worth deduplicating.
_SMALL_PORTFOLIO_UNITS = 16
_SIMULATION_SCHEMA = pa.schema(
    {
        "trader_id": pa.int64(),
        "trade_date": pa.date32(),
        "net_kwh": pa.float64(),
        "unit_count": pa.int64(),
        "expected_loss_kwh": pa.float64(),
        "deficit_probability": pa.float64(),
        "firm_net_kwh": pa.float64(),
        "units": pa.int64(),
        "losses": pa.binary(),
    }
)


def compute_trader_outage_risk(
    capacity: DataFrame,
    commitments: DataFrame,
    portfolios: DataFrame,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute the expected outage loss and the deficit probability per trader and day.

    Each unit with positive capacity that day loses all of it, independently of other units, with
    probability equal to its outage rate: among its days with non-null readings, the fraction on
    which all were zero. ``firm_net_kwh`` is the net position after losses at the given
    ``confidence`` level, which is the amount the trader can safely sell.
    """
    unit_days = checkpoint_to_parquet(_aggregate_unit_days(capacity), "unit-days")
    is_at_risk = col("kwh") > 0
    plant_days = (
        unit_days.groupBy(PLANT_DAY_KEYS)
        .agg(
            F.sum("kwh").alias("capacity_kwh"),
            count_if(is_at_risk).alias("unit_count"),
            total(col("kwh") * col("rate"), where=is_at_risk).alias(
                "expected_loss_kwh"
            ),
        )
        .join(daily_commitments(commitments), PLANT_DAY_KEYS)
    )
    trader_plant_days = checkpoint_to_parquet(
        join_traders(plant_days, portfolios), "listed-plants"
    )
    positions = trader_plant_days.groupBy(_TRADER_DAY_KEY).agg(
        F.sum(col("capacity_kwh") - col("commitment_kwh")).alias("net_kwh"),
        F.sum("unit_count").alias("unit_count"),
        F.sum("expected_loss_kwh").alias("expected_loss_kwh"),
    )

    at_risk_units = join_null_safe(
        unit_days.where(is_at_risk),
        trader_plant_days.select("trader_id", *PLANT_DAY_KEYS),
        PLANT_DAY_KEYS,
    )
    deterministic_results = positions.where(col("unit_count") == 0).select(
        *_POSITION_COLUMNS, (col("net_kwh") < -_TOLERANCE_KWH).cast("double"), "net_kwh"
    )
    return _run_simulation(
        join_null_safe(at_risk_units, positions, _TRADER_DAY_KEY), confidence
    ).union(deterministic_results)


def _aggregate_unit_days(capacity: DataFrame) -> DataFrame:
    """Return each unit's daily ``kwh``, with its outage ``rate`` and random ``seed``."""
    is_outage = every(col("kwh") == 0).cast("int")
    return (
        filter_with_plant_and_date(capacity)
        .groupBy(*PLANT_DAY_KEYS, "unit")
        .agg(total("kwh").alias("kwh"), is_outage.alias("is_out"))
        .select(
            *PLANT_DAY_KEYS,
            "kwh",
            avg("is_out").over(Window.partitionBy("plant", "unit")).alias("rate"),
            xxhash64("plant", isnull("unit"), "unit").alias("seed"),
        )
    )


def _run_simulation(at_risk_units: DataFrame, confidence: float) -> DataFrame:
    """Run the simulation as a two-stage aggregation over range partitions.

    Trader-days contained in a single chunk are finalized in the first stage. Those split across
    chunks or partitions produce partial sums, which are merged in the second stage.
    """
    schema = from_arrow_schema(_SIMULATION_SCHEMA)
    sort_keys = ["trader_id", "period", "seed"]
    with_period = at_risk_units.withColumn(
        "period", floor(unix_date("trade_date") / _PERIOD_DAYS)
    )
    partitioned = (
        with_period.drop("plant")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(sort_keys)
    )
    aggregated = checkpoint_to_parquet(
        partitioned.mapInArrow(
            partial(_aggregate_unit_losses, confidence=confidence), schema
        ),
        "losses",
    )
    partial_sums = aggregated.where(isnotnull("losses")).repartition(*_TRADER_DAY_KEY)
    merge_fn = partial(_merge_partial_sums, confidence=confidence)
    merged = partial_sums.sortWithinPartitions(_TRADER_DAY_KEY).mapInArrow(
        merge_fn, schema
    )
    return aggregated.where(isnull("losses")).union(merged).drop("units", "losses")


def _sample_outage_scenarios(seed: int, rate: float) -> np.ndarray:
    """Sample the indices of the scenarios in which a unit has an outage."""
    rng = np.random.default_rng(seed % (1 << 64))
    return rng.choice(
        NUM_SCENARIOS, rng.binomial(NUM_SCENARIOS, rate), replace=False, shuffle=False
    )


def _aggregate_unit_losses(
    batches: Iterable[pa.RecordBatch], confidence: float
) -> Iterator[pa.RecordBatch]:
    """Sum unit losses per trader-day, processing one trader and period at a time."""
    chunks = (
        pa.Table.from_batches(chunk_batches)
        for _, keyed_slices in groupby(_split_batches_by_key(batches), itemgetter(0))
        for chunk_batches in batched(
            map(itemgetter(1), keyed_slices), _BATCHES_PER_CHUNK
        )
    )
    return _to_record_batches(
        result for chunk in chunks for result in _simulate_period(chunk, confidence)
    )


def _merge_partial_sums(
    batches: Iterable[pa.RecordBatch], confidence: float
) -> Iterator[pa.RecordBatch]:
    """Merge each trader-day's partial loss sums and compute its risk metrics."""

    def merge_group(partial_sums: Iterator[dict]) -> dict:
        losses = np.zeros(NUM_SCENARIOS)
        for partial_sum in partial_sums:
            losses += np.frombuffer(partial_sum["losses"])
        return _compute_risk_metrics(
            {name: partial_sum[name] for name in _POSITION_COLUMNS},
            losses,
            None,
            confidence,
        )

    rows = (row for batch in batches for row in batch.to_pylist())
    return _to_record_batches(
        merge_group(group) for _, group in groupby(rows, itemgetter(*_TRADER_DAY_KEY))
    )


def _to_record_batches(results: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(rows), _SIMULATION_SCHEMA)
        for rows in batched(results, 200)
    )


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Split batches wherever the trader or period changes, yielding ``(key, slice)`` pairs."""
    for batch in filter(len, batches):
        trader_ids = batch["trader_id"]
        key_arrays = trader_ids.is_null(), trader_ids.fill_null(0), batch["period"]
        keys = np.column_stack(
            [array.to_numpy(zero_copy_only=False) for array in key_arrays]
        )
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield keys[start].tolist(), batch[start:end]


def _simulate_period(chunk: pa.Table, confidence: float) -> Iterator[dict]:
    """Simulate one trader's ``chunk``, yielding a result for each day.

    Days with all of their units in the chunk yield final risk metrics; others yield partial sums.
    """
    day_first_rows, day_codes = _factorize(chunk["trade_date"])
    unit_first_rows, unit_codes = _factorize(chunk["seed"])
    kwh_matrix = np.zeros((len(unit_first_rows), len(day_first_rows)))
    np.add.at(kwh_matrix, (unit_codes, day_codes), chunk["kwh"].to_numpy())
    positions = chunk.select(_POSITION_COLUMNS).take(day_first_rows).to_pylist()
    units_per_day = np.bincount(day_codes).tolist()

    seeds, rates = (
        chunk[name].to_numpy()[unit_first_rows].tolist() for name in ("seed", "rate")
    )
    outages = map(_sample_outage_scenarios, seeds, rates)
    scenario_counts = None
    if len(seeds) <= _SMALL_PORTFOLIO_UNITS and units_per_day == [
        day["unit_count"] for day in positions
    ]:
        outages, scenario_counts = _deduplicate_scenarios(list(outages))
    losses = np.zeros(
        (
            NUM_SCENARIOS if scenario_counts is None else len(scenario_counts),
            len(positions),
        )
    )
    for scenarios, daily_kwh in zip(outages, kwh_matrix, strict=True):
        losses[scenarios] += daily_kwh

    for position, num_units, day_losses in zip(
        positions, units_per_day, losses.T.copy(), strict=True
    ):
        if num_units < position["unit_count"]:
            yield position | {"units": num_units, "losses": day_losses.tobytes()}
        else:
            yield _compute_risk_metrics(
                position, day_losses, scenario_counts, confidence
            )


def _factorize(values: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row index of each sorted distinct value, and each row's integer code."""
    return np.unique(values.to_numpy(), return_index=True, return_inverse=True)[1:]


def _deduplicate_scenarios(
    outages: list[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each unit's outage indices into the distinct scenarios, and each scenario's count."""
    outage_bitmasks = np.zeros(NUM_SCENARIOS, np.intp)
    for unit_idx, scenarios in enumerate(outages):
        outage_bitmasks[scenarios] |= 1 << unit_idx
    counts = np.bincount(outage_bitmasks)
    distinct_bitmasks = np.flatnonzero(counts)
    return [
        np.flatnonzero(distinct_bitmasks & (1 << unit_idx))
        for unit_idx in range(len(outages))
    ], counts[distinct_bitmasks]


def _compute_risk_metrics(
    position: dict,
    losses: np.ndarray,
    scenario_counts: np.ndarray | None,
    confidence: float,
) -> dict:
    """Return ``position`` with ``deficit_probability`` and ``firm_net_kwh`` added.

    ``losses`` has one value per scenario, or one per distinct scenario if ``scenario_counts``
    provides their weights.
    """
    rank = min(int(confidence * NUM_SCENARIOS), NUM_SCENARIOS - 1)
    is_deficit = losses > position["net_kwh"] + _TOLERANCE_KWH
    if scenario_counts is None:
        deficit_count = np.count_nonzero(is_deficit)
        quantile_loss = _loss_at_rank(losses, rank)
    else:
        sorted_indices = losses.argsort()
        deficit_count = scenario_counts @ is_deficit
        quantile_loss = losses[
            sorted_indices[
                scenario_counts[sorted_indices].cumsum().searchsorted(rank, "right")
            ]
        ]
    return position | {
        "deficit_probability": int(deficit_count) / NUM_SCENARIOS,
        "firm_net_kwh": position["net_kwh"] - float(quantile_loss),
    }


def _loss_at_rank(losses: np.ndarray, rank: int) -> float:
    """Return ``sorted(losses)[rank]``, sorting only the positive losses since most are zero."""
    positive_losses = losses[losses > 0]
    rank -= len(losses) - len(positive_losses)
    return np.sort(positive_losses)[rank] if rank >= 0 else 0.0
