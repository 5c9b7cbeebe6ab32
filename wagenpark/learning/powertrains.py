"""Predict the powertrain of vehicles without usable fuel rows from their registration attributes.

A battery-electric car has no engine displacement, a hybrid has a small engine for its weight, and trade names often
state the powertrain. Naive Bayes on these tokens trains in a single aggregation, regardless of fleet size.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagenpark.learning.features import HOLDOUT, TRAIN, log_size, row_role, token
from wagenpark.learning.store import ModelStore
from wagenpark.models.powertrain import UNKNOWN
from wagenpark.parallel import run_concurrently
from wagenpark.storage.scratch import materialize

_NUM_TOKEN_FEATURES = 1 << 14
# The displacement-to-weight ratio is bucketed in steps of about 3%.
_RATIO_STEPS = 30


@dataclass(frozen=True)
class PowertrainModel:
    """A fitted classifier and the class names for its label indices."""

    classifier: NaiveBayesModel
    classes: list[str]

    @classmethod
    def load(cls, store: ModelStore) -> "PowertrainModel":
        """Load the latest model version."""
        return cls(store.model(NaiveBayesModel), store.parameters()["classes"])

    def save(self, store: ModelStore) -> None:
        """Save this model as the latest version."""
        store.save(self.classifier, classes=self.classes)

    def predict(self, inputs: DataFrame) -> DataFrame:
        """Add `predicted_class` to a DataFrame that has the `powertrain_tokens()` column."""
        predicted_class = F.lit(self.classes)[F.col("prediction").cast("int")]
        scored_df = self.classifier.transform(_with_features(inputs))
        return scored_df.select(
            *inputs.columns, predicted_class.alias("predicted_class")
        )


def powertrain_tokens() -> Column:
    """Build the model input for a staged vehicle: one token per attribute and per word of the trade name."""
    has_displacement, has_cylinders = (
        F.zeroifnull(name) > 0 for name in ("engine_displacement_cc", "cylinder_count")
    )
    log_displacement_to_weight = log_size("engine_displacement_cc") - log_size(
        "kerb_weight_kg"
    )
    attribute_tokens = F.array(
        token("year", F.year("first_admission_date")),
        token("engine", F.struct(has_displacement, has_cylinders)),
        token("engine_for_weight", F.floor(_RATIO_STEPS * log_displacement_to_weight)),
    )
    name_tokens = F.regexp_extract_all(
        F.upper(F.coalesce("trade_name", F.lit(""))), F.lit(r"\p{L}+"), 0
    )
    return F.concat(attribute_tokens, name_tokens).alias("tokens")


def fit_powertrains(train_df: DataFrame) -> PowertrainModel | None:
    """Fit the classifier on rows with `tokens` and an `actual_class`; return `None` for empty input."""
    classes = sorted(
        name for (name,) in train_df.select("actual_class").distinct().collect()
    )
    if not classes:
        return None
    labelled_df = train_df.withColumn(
        "label", F.array_position(F.lit(classes), F.col("actual_class")) - 1
    )
    return PowertrainModel(
        NaiveBayes(smoothing=0.01).fit(_with_features(labelled_df)), classes
    )


def predict_unknown_powertrain(vehicles: DataFrame, store: ModelStore) -> DataFrame:
    """Fit and save the model, then predict the class of holdout and unlabelled vehicles.

    The store's report is the holdout confusion matrix: vehicle counts by actual and predicted class.
    """
    actual_class = F.nullif("powertrain_class", F.lit(UNKNOWN))
    inputs = materialize(
        vehicles.select(
            "licence_plate",
            row_role(actual_class.isNotNull(), "unknown"),
            actual_class.alias("actual_class"),
            powertrain_tokens(),
        )
    )
    role = F.col("row_role")
    model = fit_powertrains(inputs.filter(role == TRAIN))
    inference_df = inputs.filter(role != TRAIN)
    if model is None:
        return inference_df.drop("tokens").withColumn(
            "predicted_class", F.lit(None).cast("string")
        )

    predictions = model.predict(inference_df).drop("tokens")
    holdout_df = predictions.filter(role == HOLDOUT)
    report = holdout_df.groupBy("actual_class", "predicted_class").agg(
        F.count("*").alias("vehicles")
    )
    run_concurrently(
        vehicles.sparkSession,
        [partial(model.save, store), partial(store.report.replace, report)],
    )
    return predictions


def apply_stored_powertrains(vehicles: DataFrame, store: ModelStore) -> DataFrame:
    """Predict the class of unlabelled vehicles with the latest saved model."""
    unlabelled_df = vehicles.filter(F.col("powertrain_class") == UNKNOWN)
    return (
        PowertrainModel.load(store)
        .predict(unlabelled_df.select("licence_plate", powertrain_tokens()))
        .drop("tokens")
    )


def _with_features(inputs: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=_NUM_TOKEN_FEATURES,
        binary=True,
    ).transform(inputs)
