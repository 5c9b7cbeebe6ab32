"""Named queries that fit a model on a data folder or warehouse, save it to a scratch folder and apply it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wagenpark.folders import open_fleet
from wagenpark.learning import adoption_curve, powertrains, prices, segments
from wagenpark.learning.store import ModelStore
from wagenpark.models.marts import reporting_years
from wagenpark.settings import REPORTING_DATE
from wagenpark.storage.scratch import create_scratch_folder


def bev_adoption_curve(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Fit each brand's logistic battery-electric adoption curve and project its 2030 share."""
    fleet = open_fleet(spark, data_dir, as_of)
    return adoption_curve.bev_adoption_curve(
        fleet.reported, reporting_years(fleet.as_of)
    )


def estimate_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate catalogue prices for unpriced vehicles, and for a holdout set to measure the error."""
    return prices.estimate_missing_prices(
        open_fleet(spark, data_dir).classified, _create_temp_store(spark)
    )


def predict_unknown_powertrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the class of vehicles without usable fuel rows, and of a holdout set to measure accuracy."""
    return powertrains.predict_unknown_powertrain(
        open_fleet(spark, data_dir).classified, _create_temp_store(spark)
    )


def vehicle_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles into market segments, so that electrification can be compared within segments."""
    return segments.vehicle_segments(
        open_fleet(spark, data_dir).classified, _create_temp_store(spark)
    )


def _create_temp_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, create_scratch_folder(spark))
