"""Estimation of the unpublished division weights in each market's overall index."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, size, sort_array, struct

from priceloom.operators.cells import to_matrix
from priceloom.rules import MARKET, OVERALL


def _non_negative_least_squares(design: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve NNLS with the Lawson-Hanson (1974) active-set method, stopping when no further column reduces the error."""
    solution = np.zeros(design.shape[1])
    error = np.linalg.norm(target)
    while True:
        is_free, trial = solution > 0, solution.copy()
        is_free[
            np.where(is_free, -np.inf, design.T @ (target - design @ solution)).argmax()
        ] = True
        while True:
            fit = np.zeros_like(trial)
            fit[is_free] = np.linalg.lstsq(design[:, is_free], target, rcond=None)[0]
            infeasible = np.flatnonzero(fit < 0)
            if not len(infeasible):
                break
            step_sizes = trial[infeasible] / (trial[infeasible] - fit[infeasible])
            trial += step_sizes.min() * (fit - trial)
            is_free[infeasible[step_sizes.argmin()]] = False
        fit_error = np.linalg.norm(target - design @ fit)
        if fit_error >= error:
            return solution
        solution, error = fit, fit_error


def fit_mixture_weights(components: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Fit non-negative weights that sum to 1 so that the columns of `components` best approximate `target`.

    Under these constraints, the residual is the weighted sum of each component's difference from the target.
    Minimising it with a soft sum-to-one constraint gives the optimal weights up to scale, so they are then normalized.
    """
    diffs = (components - target[:, None]) / np.sqrt(len(target))
    weights = _non_negative_least_squares(
        np.vstack([diffs, np.ones(components.shape[1])]),
        np.append(np.zeros(len(target)), 1),
    )
    return weights / weights.sum()


def estimate_implied_weights(
    national_readings: DataFrame, divisions: DataFrame, min_dates: int = 36
) -> DataFrame:
    """Estimate each market's division weights from the dates on which it has a reading for every listed division."""

    def fit_market(market: pa.Table) -> pa.Table:
        codes = np.array(market["codes"][0].as_py())
        indexes = to_matrix(market.sort_by("month_date")["indexes"])
        is_component = codes != OVERALL
        components = indexes[:, is_component]
        overall = indexes[:, ~is_component].ravel()
        weights = fit_mixture_weights(components, overall)
        return pa.table(
            {
                MARKET: pa.repeat(market[MARKET][0], len(weights)),
                "division_code": codes[is_component],
                "weight": weights,
                "n_dates": np.full(len(weights), len(overall)),
                "rmse": np.full(
                    len(weights),
                    np.sqrt(np.mean((components @ weights - overall) ** 2)),
                ),
            }
        )

    by_code = sort_array(collect_list(struct("division_code", "cpi_index")))
    complete_dates = (
        national_readings.groupBy(MARKET, "month_date")
        .agg(
            by_code["division_code"].alias("codes"),
            by_code["cpi_index"].alias("indexes"),
        )
        .filter(size("codes") == divisions.count())
    )
    schema = f"{MARKET} BIGINT, division_code STRING, weight DOUBLE, n_dates BIGINT, rmse DOUBLE"
    return (
        complete_dates.groupBy(MARKET)
        .applyInArrow(fit_market, schema)
        .filter(col("n_dates") >= min_dates)
    )
