"""Derive market segments, which the register lacks, by k-means clustering on weight, power and price."""

from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagenpark.learning.store import ModelStore
from wagenpark.storage.scratch import materialize

SIZE_COLUMNS = ("kerb_weight_kg", "net_max_power_kw", "catalogue_price_eur")
SEGMENT_COUNT = 6

# K-means runs on a grid with this many cells per standard deviation, each weighted by its vehicle count.
_CELLS_PER_DEVIATION = 10


@dataclass(frozen=True)
class SegmentModel:
    """The means and standard deviations of the log features, and the standardized cluster centres, smallest first."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def load(cls, store: ModelStore) -> "SegmentModel":
        """Load the latest model version."""
        return cls(**store.parameters())

    def save(self, store: ModelStore) -> None:
        """Save this model as the latest version."""
        store.save(None, **asdict(self))

    def coordinates(self) -> list[Column]:
        """Return a vehicle's standardized log features; a zero-variance feature maps to zero."""
        return [
            (F.ln(column) - mean) / stddev if stddev else F.lit(0.0)
            for column, mean, stddev in zip(
                SIZE_COLUMNS, self.means, self.deviations, strict=True
            )
        ]

    def segment(self) -> Column:
        """Return the index of the cluster centre nearest to a vehicle."""
        features = self.coordinates()
        squared_distances = F.array(
            *(
                sum(
                    (feature - centre_value) ** 2
                    for feature, centre_value in zip(features, centre, strict=True)
                )
                for centre in self.centres
            )
        )
        return (
            F.array_position(squared_distances, F.array_min(squared_distances)) - 1
        ).cast("int")


def fit_segments(
    train_df: DataFrame, num_segments: int = SEGMENT_COUNT, seed: int = 1
) -> SegmentModel | None:
    """Fit up to `num_segments` clusters on vehicles with positive `SIZE_COLUMNS`; return `None` for empty input.

    The input is scanned twice, for the scaling statistics and for the grid. K-means iterates only over non-empty cells.
    """
    log_features = [F.ln(column) for column in SIZE_COLUMNS]
    means, stddevs = train_df.agg(
        F.array(*map(F.avg, log_features)), F.array(*map(F.stddev_pop, log_features))
    ).collect()[0]
    if means[0] is None:
        return None
    scaler = SegmentModel(means, stddevs, centres=[])
    features = scaler.coordinates()
    cells = (
        train_df.groupBy(
            F.array(
                *(F.floor(feature * _CELLS_PER_DEVIATION) for feature in features)
            ).alias("cell")
        )
        .agg(
            F.count("*").alias("vehicles"),
            F.array(*map(F.avg, features)).alias("centroid"),
        )
        .drop("cell")
    )
    points = materialize(cells).withColumn("features", array_to_vector("centroid"))
    # The default block solver fails when there are fewer cells than segments.
    centres = (
        KMeans(k=num_segments, weightCol="vehicles", tol=0.01, seed=seed, solver="row")
        .fit(points)
        .clusterCenters()
    )
    return replace(
        scaler, centres=sorted((centre.tolist() for centre in centres), key=sum)
    )


def vehicle_segments(vehicles: DataFrame, store: ModelStore) -> DataFrame:
    """Fit and save the model, then assign a segment to each vehicle with a positive weight, power and price."""
    valid_df = materialize(_filter_valid_sizes(vehicles))
    model = fit_segments(valid_df)
    if model is not None:
        model.save(store)
    segment = F.lit(None).cast("int") if model is None else model.segment()
    return valid_df.withColumn("segment", segment).drop(*SIZE_COLUMNS)


def apply_stored_segments(vehicles: DataFrame, store: ModelStore) -> DataFrame:
    """Assign segments with the latest saved model, so that segment ids stay stable."""
    return (
        _filter_valid_sizes(vehicles)
        .withColumn("segment", SegmentModel.load(store).segment())
        .drop(*SIZE_COLUMNS)
    )


def _filter_valid_sizes(vehicles: DataFrame) -> DataFrame:
    valid_df = vehicles.filter(
        "kerb_weight_kg > 0 AND net_max_power_kw > 0 AND catalogue_price_eur > 0"
    )
    return valid_df.select("licence_plate", "powertrain_class", *SIZE_COLUMNS)
