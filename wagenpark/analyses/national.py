"""Compare the register's BEV share with published new-car figures and attribute the difference."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagenpark.functions.measures import percent, rounded_percent
from wagenpark.models.extracts import Extract, full_extract_times
from wagenpark.models.marts import YEAR_AND_CLASS
from wagenpark.models.powertrain import is_bev
from wagenpark.models.staging import with_landed_flag
from wagenpark.operators.shares import previous_period_value, share_of


def national_validation(reported: DataFrame, national_figures: DataFrame) -> DataFrame:
    """Compare the yearly BEV share, with and without used imports, to the published share and report the gap."""

    def delta(column_name: str) -> Column:
        return F.col(column_name) - previous_period_value(
            column_name, "registration_year"
        )

    is_domestic = ~F.col("is_import")
    shares = reported.groupBy("registration_year").agg(
        F.count("*").alias("vehicles"),
        rounded_percent(F.count_if(is_bev()), F.count("*")).alias("raw_bev_pct"),
        rounded_percent(
            F.count_if(is_bev() & is_domestic), F.count_if(is_domestic)
        ).alias("matched_bev_pct"),
    )
    same_direction = F.sign(delta("raw_bev_pct")) == F.sign(delta("published_bev_pct"))
    return _with_published_share(shares, national_figures).withColumns(
        {
            "import_effect_pp": F.round(
                F.col("matched_bev_pct") - F.col("raw_bev_pct"), 2
            ),
            "remaining_gap_pp": F.round(
                F.col("published_bev_pct") - F.col("matched_bev_pct"), 2
            ),
            "same_direction": F.when(delta("registration_year") == 1, same_direction),
        }
    )


def score_trend_agreement(validation: DataFrame) -> DataFrame:
    """Score how closely the raw and scope-matched series from `national_validation` follow the published trend.

    An imbalanced sample can differ from the published level and still follow its trend. `slope` is the change
    in a series per percentage point of the published share. A step is the change between consecutive years.
    """

    def delta(column_name: str) -> Column:
        return F.col(column_name) - previous_period_value(
            column_name, "registration_year", ["series"]
        )

    observed = F.col("bev_pct")
    published = F.col("published_bev_pct")
    series = [
        F.col("raw_bev_pct").alias("raw"),
        F.col("matched_bev_pct").alias("matched"),
    ]
    same_direction = F.sign(delta("bev_pct")) == F.sign(delta("published_bev_pct"))
    covariance = F.covar_pop(observed, published)
    return (
        validation.unpivot(
            ["registration_year", "published_bev_pct"], series, "series", "bev_pct"
        )
        .dropna()
        .withColumn(
            "step_agrees", F.when(delta("registration_year") == 1, same_direction)
        )
        .groupBy("series")
        .agg(
            F.count("*").alias("years"),
            F.avg(published - observed).alias("mean_gap_pp"),
            F.try_divide(
                covariance, F.stddev_pop(observed) * F.stddev_pop(published)
            ).alias("correlation"),
            F.try_divide(covariance, F.var_pop(published)).alias("slope"),
            F.count("step_agrees").alias("steps"),
            F.count_if("step_agrees").alias("steps_in_same_direction"),
        )
    )


def register_exit_rates(reported: DataFrame, extracts: Sequence[Extract]) -> DataFrame:
    """Compute register exit rates by year and powertrain class, and the shares with and without exited vehicles."""
    vehicle_count = F.col("vehicles")
    exited_count = F.col("exited")
    return (
        reported.groupBy(*YEAR_AND_CLASS)
        .agg(
            F.count("*").alias("vehicles"),
            F.count_if(_has_exited(extracts)).alias("exited"),
        )
        .select(
            "*",
            percent(exited_count, vehicle_count).alias("exit_pct"),
            share_of(vehicle_count, ["registration_year"]).alias("share_all_pct"),
            share_of(vehicle_count - exited_count, ["registration_year"]).alias(
                "share_remaining_pct"
            ),
        )
    )


def attribute_share_gap(
    reported: DataFrame,
    raw_vehicles: DataFrame,
    extracts: Sequence[Extract],
    national_figures: DataFrame,
) -> DataFrame:
    """Decompose each year's gap to the published share, excluding imports, into exit, cap and residual effects.

    `observed_bev_pct` is the share in a capped view of the current register: vehicles from the first extract
    or an incremental extract that are still registered. Later full extracts identify both the vehicles excluded
    by the cap and those that exited; `restored_bev_pct` includes both groups. Each effect is averaged over
    the two orders of adding the groups back, so the effects and `unexplained_pp` sum to `gap_pp`.
    Vehicles that exited before they were ever extracted are unobservable and remain in the residual.
    """
    in_later_full_extract = F.col("_extracted_at").isin(
        *full_extract_times(extracts[1:])
    )
    new_cars = with_landed_flag(
        reported.filter("NOT is_import"),
        raw_vehicles.filter(~in_later_full_extract),
        "within_cap",
    )
    within_cap = F.col("within_cap")
    has_exited = _has_exited(extracts)

    def bev_share(condition: Column) -> Column:
        return percent(F.count_if(condition & is_bev()), F.count_if(condition))

    shares = new_cars.groupBy("registration_year").agg(
        F.count("*").alias("vehicles"),
        F.count_if(has_exited).alias("exited_vehicles"),
        F.count_if(~within_cap).alias("beyond_cap_vehicles"),
        bev_share(within_cap & ~has_exited).alias("observed_bev_pct"),
        bev_share(F.lit(True)).alias("restored_bev_pct"),
        bev_share(within_cap).alias("with_exits"),
        bev_share(~has_exited).alias("without_cap"),
    )
    observed, restored, published = (
        F.col(f"{name}_bev_pct") for name in ("observed", "restored", "published")
    )
    with_exits = F.col("with_exits")
    without_cap = F.col("without_cap")
    effects = {
        "gap_pp": published - observed,
        "exit_effect_pp": ((with_exits - observed) + (restored - without_cap)) / 2,
        "cap_effect_pp": ((without_cap - observed) + (restored - with_exits)) / 2,
        "unexplained_pp": published - restored,
    }
    return (
        _with_published_share(shares, national_figures)
        .withColumns(effects)
        .drop("with_exits", "without_cap")
    )


def _has_exited(extracts: Sequence[Extract]) -> Column:
    """Check whether a vehicle has no open version, i.e. it was last seen before the latest full extract."""
    last_full_extract_at = max(full_extract_times(extracts), default=None)
    return (
        F.col("_extracted_at") < last_full_extract_at
        if last_full_extract_at
        else F.lit(False)
    )


def _with_published_share(
    yearly_shares: DataFrame, national_figures: DataFrame
) -> DataFrame:
    published = national_figures.select(
        "registration_year", F.col("published_bev_pct").cast("double")
    )
    return yearly_shares.join(published, "registration_year", "left")
