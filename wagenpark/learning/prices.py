"""Impute missing catalogue prices, which means and medians would otherwise ignore.

Prices scale multiplicatively with size, power and brand, so the model is a ridge regression on log price.
Its normal equations are aggregated in one pass, and their size is independent of the fleet size.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagenpark.learning.features import HOLDOUT, TRAIN, log_size, row_role, token
from wagenpark.learning.store import ModelStore
from wagenpark.parallel import run_concurrently
from wagenpark.storage.scratch import materialize

_SIZE_COLUMNS = (
    "kerb_weight_kg",
    "net_max_power_kw",
    "engine_displacement_cc",
    "seat_count",
)
_NUMERIC_FEATURES = (*(f"log_{name}" for name in _SIZE_COLUMNS), "decades")
_CATEGORICAL_FEATURES = ("brand", "powertrain_class", "body_configuration")
_CATEGORY_HASH_BUCKETS = 512
# Age is measured in decades from a baseline admission year; years outside this range are treated as typos.
_ORDINARY_YEAR = 2020
_PLAUSIBLE_YEARS = (1950, 2050)


@dataclass(frozen=True)
class PriceModel:
    """A log-price regression with the minimum, median and maximum training price.

    Estimates are clipped to the training price range, and the training median is the evaluation baseline.
    """

    regression: LinearRegressionModel
    lowest: float
    median: float
    highest: float

    @classmethod
    def load(cls, store: ModelStore) -> "PriceModel":
        """Load the latest model version."""
        return cls(store.model(LinearRegressionModel), *store.parameters()["prices"])

    def save(self, store: ModelStore) -> None:
        """Save this model as the latest version."""
        store.save(self.regression, prices=[self.lowest, self.median, self.highest])

    def estimate(self, inputs: DataFrame) -> DataFrame:
        """Replace the `price_inputs()` columns with `estimated_price_eur`."""
        price = F.least(
            F.greatest(F.exp("prediction"), F.lit(self.lowest)), F.lit(self.highest)
        )
        passthrough_columns = inputs.drop(*_NUMERIC_FEATURES, "tokens").columns
        return self.regression.transform(_with_features(inputs)).select(
            *passthrough_columns, price.alias("estimated_price_eur")
        )

    def holdout_errors(self, estimates: DataFrame) -> DataFrame:
        """Compute the median absolute error of the estimates and of a baseline that predicts the training median."""
        actual_price = F.col("actual_price_eur")
        return estimates.agg(
            F.count("*").alias("holdout_vehicles"),
            F.percentile_approx(
                F.abs(F.col("estimated_price_eur") - actual_price), 0.5
            ).alias("median_error_eur"),
            F.percentile_approx(F.abs(self.median - actual_price), 0.5).alias(
                "baseline_median_error_eur"
            ),
        )


def price_inputs() -> list[Column]:
    """Build the model inputs for an enriched vehicle. Each numeric feature is zero for a typical car."""
    year = F.col("admission_year")
    features = [
        *map(log_size, _SIZE_COLUMNS),
        F.when(year.between(*_PLAUSIBLE_YEARS), (year - _ORDINARY_YEAR) / 10),
    ]
    tokens = F.array(*(token(name, F.col(name)) for name in _CATEGORICAL_FEATURES))
    return [
        *(
            feature.alias(name)
            for feature, name in zip(features, _NUMERIC_FEATURES, strict=True)
        ),
        tokens.alias("tokens"),
    ]


def fit_prices(train_df: DataFrame) -> PriceModel | None:
    """Fit the regression on rows with `price_inputs()` and a positive `actual_price_eur`; return `None` if empty."""
    price = F.col("actual_price_eur").cast("double")
    min_price, median_price, max_price = train_df.agg(
        F.min(price), F.percentile_approx(price, 0.5), F.max(price)
    ).collect()[0]
    if median_price is None:
        return None
    labelled_df = _with_features(train_df).withColumn("label", F.ln(price))
    return PriceModel(
        LinearRegression(solver="normal", regParam=1e-3).fit(labelled_df),
        min_price,
        median_price,
        max_price,
    )


def estimate_missing_prices(vehicles: DataFrame, store: ModelStore) -> DataFrame:
    """Fit and save the model, then estimate prices for holdout and unpriced vehicles.

    The store's report compares the holdout error with a baseline that always predicts the median training price.
    """
    price = F.col("catalogue_price_eur")
    role = F.col("row_role")
    actual_price = F.when(price > 0, price).alias("actual_price_eur")
    inputs = materialize(
        vehicles.select(
            "licence_plate",
            row_role(price > 0, "missing"),
            actual_price,
            *price_inputs(),
        )
    )
    model = fit_prices(inputs.filter(role == TRAIN))
    inference_df = inputs.filter(role != TRAIN)
    if model is None:
        return inference_df.drop(*_NUMERIC_FEATURES, "tokens").withColumn(
            "estimated_price_eur", F.lit(None).cast("double")
        )

    estimates = model.estimate(inference_df)
    report = model.holdout_errors(estimates.filter(role == HOLDOUT))
    run_concurrently(
        vehicles.sparkSession,
        [partial(model.save, store), partial(store.report.replace, report)],
    )
    return estimates


def apply_stored_prices(vehicles: DataFrame, store: ModelStore) -> DataFrame:
    """Estimate prices for unpriced vehicles with the latest saved model."""
    unpriced_df = vehicles.filter("(catalogue_price_eur > 0) IS NOT TRUE")
    return PriceModel.load(store).estimate(
        unpriced_df.select("licence_plate", *price_inputs())
    )


def _with_features(inputs: DataFrame) -> DataFrame:
    """Assemble the feature vector. Null numeric features are imputed as zero (the baseline) and flagged as missing."""
    missing_flags = {f"no_{name}": F.isnull(name) for name in _NUMERIC_FEATURES}
    imputed_df = inputs.withColumns(missing_flags).fillna(0.0, list(_NUMERIC_FEATURES))
    hashed_df = HashingTF(
        inputCol="tokens", outputCol="categories", numFeatures=_CATEGORY_HASH_BUCKETS
    ).transform(imputed_df)
    return VectorAssembler(
        inputCols=[*_NUMERIC_FEATURES, *missing_flags, "categories"],
        outputCol="features",
    ).transform(hashed_df)
