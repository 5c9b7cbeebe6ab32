"""Logistic curves of battery-electric (BEV) adoption per brand.

The likelihood depends only on a brand's yearly counts, so Spark aggregates a fleet of any size to two short
arrays per brand. Each task then fits all of its brands with vectorized NumPy operations.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagenpark.models.powertrain import UNKNOWN, is_bev

MIN_VEHICLES = 50
BASE_YEAR = 2020
TARGET_YEAR = 2030

_MAX_STEPS = 500
_TOLERANCE = 1e-10


def bev_adoption_curve(
    vehicles: DataFrame, years: range, min_vehicles: int = MIN_VEHICLES
) -> DataFrame:
    """Fit a logistic curve over the registration `years` per brand, and project its BEV share.

    A brand needs `min_vehicles` of known class, and its BEV and non-BEV years must overlap:
    otherwise the classes are separable and the maximum-likelihood slope is infinite.
    """
    year = F.col("registration_year")
    cars = F.col("cars")
    bevs = F.col("bevs")
    bev_year = F.when(bevs > 0, year)
    non_bev_year = F.when(bevs < cars, year)

    def get_yearly_counts(field: str) -> Column:
        return F.transform(
            F.lit(list(years)),
            lambda year_key: F.coalesce(F.col("counts")[year_key][field], F.lit(0)),
        )

    brand_counts = (
        vehicles.where(F.isnotnull("brand") & (F.col("powertrain_class") != UNKNOWN))
        .groupBy("brand", year)
        .agg(F.count("*").alias("cars"), F.count_if(is_bev()).alias("bevs"))
        .groupBy("brand")
        .agg(
            F.sum(cars).alias("vehicles"),
            F.sum(bevs).alias("bev_vehicles"),
            F.map_from_entries(
                F.collect_list(F.struct(year, F.struct(cars, bevs)))
            ).alias("counts"),
            (
                (F.min(bev_year) < F.max(non_bev_year))
                & (F.min(non_bev_year) < F.max(bev_year))
            ).alias("overlap"),
        )
        .where(F.col("overlap") & (F.col("vehicles") >= min_vehicles))
    )
    intercept = F.col("curve.intercept")
    slope = F.col("curve.slope")
    return brand_counts.withColumn(
        "curve",
        _make_logistic_fitter(years)(
            get_yearly_counts("cars"), get_yearly_counts("bevs")
        ),
    ).select(
        "brand",
        "vehicles",
        "bev_vehicles",
        F.exp(slope).alias("yearly_odds_ratio"),
        *(
            (100 / (1 + F.exp(-intercept - slope * (output_year - BASE_YEAR)))).alias(
                f"share_{output_year}_pct"
            )
            for output_year in (BASE_YEAR, TARGET_YEAR)
        ),
    )


def _make_logistic_fitter(years: range) -> Callable[[Column, Column], Column]:
    """Build a pandas UDF that fits a maximum-likelihood logistic regression to yearly trials and successes.

    Uses damped Newton steps: a step whose largest change in log-odds is d is scaled by ln(1 + d) / d, so the
    likelihood increases from any starting point (Sun and Tran-Dinh, "Generalized self-concordant functions", 2019).
    """
    design_matrix = np.array([[1.0, year - BASE_YEAR] for year in years])

    @F.pandas_udf("intercept double, slope double")
    def fit(yearly_trials: pd.Series, yearly_successes: pd.Series) -> pd.DataFrame:
        trials = np.stack(yearly_trials)
        successes = np.stack(yearly_successes)
        coefficients = np.zeros((len(trials), 2))
        for _ in range(_MAX_STEPS):
            log_odds = coefficients @ design_matrix.T
            p_success = np.exp(-np.logaddexp(0, -log_odds))
            p_failure = np.exp(-np.logaddexp(0, log_odds))
            gradient = (
                successes * p_failure - (trials - successes) * p_success
            ) @ design_matrix
            fisher_information = np.einsum(
                "by,yi,yj->bij",
                trials * p_success * p_failure,
                design_matrix,
                design_matrix,
            )
            steps = np.linalg.solve(fisher_information, gradient[..., None])[..., 0]
            max_change = np.abs(steps @ design_matrix.T).max(
                axis=1, where=trials > 0, initial=_TOLERANCE, keepdims=True
            )
            coefficients += steps * np.log1p(max_change) / max_change
            if max_change.max() <= _TOLERANCE:
                return pd.DataFrame(coefficients, columns=["intercept", "slope"])
        raise ArithmeticError(
            f"an adoption curve has not converged after {_MAX_STEPS} steps"
        )

    return fit
