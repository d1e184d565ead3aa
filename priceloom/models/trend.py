"""Compute the trend of each national index series with the Hodrick-Prescott filter."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from priceloom.operators.whole_series import solve_series
from priceloom.plans.clean import NATIONAL

# Conventional smoothing parameter (lambda) for monthly data.
MONTHLY_SMOOTHING = 14_400.0


def _banded_ldl_factors(
    size: int, smoothing: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the LDL' diagonal and two subdiagonals for the banded matrix (1, -4, 6 + 1/smoothing, -4, 1)."""
    diag = np.ones(size)
    subdiag1 = np.zeros(size)
    subdiag2 = np.zeros(size)
    for row in range(size):
        if row > 1:
            subdiag2[row] = 1 / diag[row - 2]
        if row > 0:
            subdiag1[row] = (-4 - subdiag1[row - 1]) / diag[row - 1]
        diag[row] = (
            6 + 1 / smoothing - subdiag1[row] ** 2 * diag[row - 1] - subdiag2[row]
        )
    return diag, subdiag1, subdiag2


def smooth(values: np.ndarray, lengths: np.ndarray, smoothing: float) -> np.ndarray:
    """Compute the Hodrick-Prescott trends of concatenated series in linear time.

    With D as the second-difference operator, the trend is y - D'z, where (DD' + I/smoothing) z = Dy. The matrix
    has the same bands for every length, so all series share one factorisation and are solved together.
    """
    starts = np.cumsum(lengths) - lengths
    steps = range(lengths.max() - 2)
    diag, subdiag1, subdiag2 = _banded_ldl_factors(lengths.max(), smoothing)
    # The last two entries of z stay zero for each series, which isolates it from adjacent series.
    second_diffs = np.diff(values, 2)
    z = np.zeros(len(values))
    for step in steps:
        idx = starts[lengths - 2 > step] + step
        z[idx] = (
            second_diffs[idx]
            - subdiag1[step] * z[idx - 1]
            - subdiag2[step] * z[idx - 2]
        )
    for step in reversed(steps):
        idx = starts[lengths - 2 > step] + step
        z[idx] = (
            z[idx] / diag[step]
            - subdiag1[step + 1] * z[idx + 1]
            - subdiag2[step + 2] * z[idx + 2]
        )
    return values - np.diff(z, 2, prepend=[0, 0])


def compute_index_trend(
    national_readings: DataFrame, smoothing: float = MONTHLY_SMOOTHING
) -> DataFrame:
    """Add `trend_index` to each reading. Readings are treated as equally spaced even if months are missing."""
    solver = partial(smooth, smoothing=smoothing)
    return solve_series(
        national_readings,
        NATIONAL.series,
        "month_date",
        "cpi_index",
        solver,
        "trend_index",
        "double",
    )
