"""Price regimes: optimal piecewise-constant segmentation of each market's RON95 price series."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from priceloom.operators.whole_series import solve_series
from priceloom.rules import MARKET


def _find_last_changepoints(
    prices: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """For each price, return the start index of the last regime in the optimal segmentation up to that price.

    Uses exact dynamic programming with PELT pruning (Killick, Fearnhead and Eckley, 2012). Each candidate
    regime keeps a running mean, since prefix sums would lose all precision after a single extreme outlier.
    """
    offsets = np.cumsum(lengths) - lengths
    last_start = np.zeros(len(prices), np.int64)
    min_cost = np.zeros(len(lengths))
    # A changepoint between two equal prices never lowers the cost.
    is_candidate = np.append(True, prices[1:] != prices[:-1])
    is_candidate[offsets] = True

    series_idx = np.zeros(0, np.int64)
    start = np.zeros(0, np.int64)
    mean = np.zeros(0)
    cost = np.zeros(0)
    for step in range(lengths.max()):
        active_series = np.flatnonzero(lengths > step)
        changed_series = active_series[is_candidate[offsets[active_series] + step]]
        series_idx = np.append(series_idx, changed_series)
        start = np.append(start, offsets[changed_series] + step)
        mean = np.append(mean, prices[offsets[changed_series] + step])
        cost = np.append(cost, min_cost[changed_series] + penalty)

        position = offsets[series_idx] + step
        with np.errstate(over="ignore"):
            deviation, size = prices[position] - mean, position - start + 1
            mean += deviation / size
            cost += deviation**2 * (size - 1) / size

        min_cost[active_series] = np.inf
        np.minimum.at(min_cost, series_idx, cost)
        excess_cost = cost - min_cost[series_idx]
        last_start[position[excess_cost == 0]] = start[excess_cost == 0]
        viable = np.flatnonzero(
            (excess_cost <= penalty) & (lengths[series_idx] > step + 1)
        )
        series_idx = series_idx[viable]
        start = start[viable]
        mean = mean[viable]
        cost = cost[viable]
    return last_start


def regime_labels(
    prices: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Segment the concatenated series by minimising penalised squared error, and return each price's regime label."""
    last_start = _find_last_changepoints(prices, lengths, penalty)
    labels = np.zeros(len(prices), np.int32)
    for end, length in zip(np.cumsum(lengths), lengths, strict=True):
        offset = end - length
        while end > offset:
            start = last_start[end - 1]
            labels[start:end] = start - offset
            end = start
    return labels


def detect_price_regimes(clean_prices: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Return one row per price regime. A new regime must reduce the squared error by more than `penalty`."""
    if penalty <= 0:
        raise ValueError("the penalty per regime must be positive")
    prices = clean_prices.filter("ron95_rm IS NOT NULL")
    solver = partial(regime_labels, penalty=penalty)
    return (
        solve_series(
            prices, [MARKET], "price_date", "ron95_rm", solver, "regime", "int"
        )
        .groupBy(MARKET, "regime")
        .agg(
            F.min("price_date").alias("start_date"),
            F.max("price_date").alias("end_date"),
            count("*").alias("n_prices"),
            avg("ron95_rm").alias("mean_rm"),
        )
        .drop("regime")
    )
