"""Tests for the ML models: holdout accuracy, data leakage, model persistence and edge cases."""

import hashlib
import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.support.compare import collect_sorted_rows
from tests.support.rows import make_dataframe
from wagenpark.learning import powertrains, prices, queries, segments
from wagenpark.learning.adoption_curve import bev_adoption_curve
from wagenpark.learning.store import ModelStore
from wagenpark.models.fleet import Fleet
from wagenpark.storage.scratch import materialize

YEARS = range(2010, 2027)


@pytest.fixture(scope="module")
def vehicles(spark, data_dir):
    return materialize(Fleet(spark, data_dir).classified)


@pytest.fixture(scope="module")
def odd_vehicles(spark, awkward_dir):
    return materialize(Fleet(spark, awkward_dir).classified)


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path))


def is_held_out(plate):
    return hashlib.md5(plate.encode()).hexdigest()[0] in "012"


def modify_holdout_column(vehicles, column, new_value):
    return vehicles.withColumn(
        column, F.when(F.md5("licence_plate") < "3", new_value).otherwise(F.col(column))
    )


def calibrate_curve_to_total(slope, cars_by_year, bev_count):
    """Return yearly BEV probabilities, bisecting the intercept until the expected total equals `bev_count`."""
    low, high = -200.0, 200.0
    for _ in range(100):
        intercept = (low + high) / 2
        probs = {
            year: 1 / (1 + math.exp(-intercept - slope * (year - 2020)))
            for year in (*YEARS, 2030)
        }
        below_target = (
            sum(cars * probs[year] for year, cars in cars_by_year.items()) < bev_count
        )
        low, high = (intercept, high) if below_target else (low, intercept)
    return probs


def assert_maximum_likelihood(curves, counts):
    """Assert that each curve is a maximum likelihood fit: its residuals and year-weighted residuals sum to zero."""
    for brand, total, bev_count, odds_ratio, share_2020, share_2030 in curves:
        # A steep curve saturates at 100% in double precision, so the intercept cannot be recovered from its share.
        cars_by_year = {
            year: counts[brand, year, True] + counts[brand, year, False]
            for year in YEARS
        }
        probs = calibrate_curve_to_total(math.log(odds_ratio), cars_by_year, bev_count)
        residuals = {
            year: counts[brand, year, True] * (1 - probs[year]) for year in YEARS
        }
        residuals = {
            year: residual - counts[brand, year, False] * probs[year]
            for year, residual in residuals.items()
        }
        assert total == sum(count for key, count in counts.items() if key[0] == brand)
        assert bev_count == sum(counts[brand, year, True] for year in YEARS)
        assert sum(residuals.values()) == pytest.approx(0, abs=1e-6)
        assert sum(
            (year - 2020) * residual for year, residual in residuals.items()
        ) == pytest.approx(0, abs=1e-6)
        assert (share_2020, share_2030) == pytest.approx(
            (100 * probs[2020], 100 * probs[2030]), rel=1e-9
        )


def test_adoption_curves_maximize_likelihood(spark, data_dir):
    known_df = Fleet(spark, data_dir).reported.filter("powertrain_class != 'Unknown'")
    counts = Counter(
        collect_sorted_rows(
            known_df.select(
                "brand", "registration_year", F.col("powertrain_class") == "BEV"
            )
        )
    )
    curves = collect_sorted_rows(queries.bev_adoption_curve(spark, data_dir))
    assert len(curves) > 10
    assert_maximum_likelihood(curves, counts)


def test_adoption_curve_raises_when_not_converged(spark, small_dir, monkeypatch):
    monkeypatch.setattr("wagenpark.learning.adoption_curve._MAX_STEPS", 2)
    with pytest.raises(PythonException, match="not converged"):
        queries.bev_adoption_curve(spark, small_dir).collect()


def test_adoption_curve_fits_steep_slopes_and_skips_ineligible_brands(spark):
    counts = Counter(
        {
            **{("STEEP", 2010, False): 5000, ("STEEP", 2010, True): 1},
            **{("STEEP", 2011, False): 1, ("STEEP", 2011, True): 30},
            **{
                ("FALLING", 2015, True): 40,
                ("FALLING", 2016, False): 9,
                ("FALLING", 2026, True): 1,
            },
            **{
                ("STEP", 2019, False): 40,
                ("STEP", 2020, False): 5,
                ("STEP", 2020, True): 5,
                ("STEP", 2021, True): 40,
            },
            **{
                ("SMALL", 2015, True): 20,
                ("SMALL", 2016, False): 20,
                ("SMALL", 2017, True): 9,
            },
            **{
                ("NO BEV", 2015, False): 60,
                (None, 2015, True): 30,
                (None, 2016, False): 30,
                (None, 2017, True): 30,
            },
        }
    )
    rows = [
        (brand, year, "BEV" if is_bev else "ICE")
        for brand, year, is_bev in counts.elements()
    ]
    schema = "brand string, registration_year int, powertrain_class string"
    curves = collect_sorted_rows(
        bev_adoption_curve(
            make_dataframe(spark, schema, [*rows, ("SMALL", 2018, "Unknown")]), YEARS
        )
    )
    assert [curve[0] for curve in curves] == ["FALLING", "STEEP"]
    assert_maximum_likelihood(curves, counts)


def test_price_model_halves_median_baseline_error(vehicles, store):
    all_prices = dict(
        collect_sorted_rows(vehicles, "licence_plate", "catalogue_price_eur")
    )
    valid_prices = {
        plate: float(price)
        for plate, price in all_prices.items()
        if price is not None and price > 0
    }
    train_median = statistics.median(
        price for plate, price in valid_prices.items() if not is_held_out(plate)
    )

    rows = collect_sorted_rows(prices.estimate_missing_prices(vehicles, store))
    roles = dict.fromkeys(all_prices.keys() - valid_prices.keys(), "missing")
    roles |= dict.fromkeys(filter(is_held_out, valid_prices), "holdout")
    assert [row[:2] for row in rows] == sorted(roles.items())
    holdout = [
        (float(actual), estimate)
        for _, role, actual, estimate in rows
        if role == "holdout"
    ]
    model_error = statistics.median(
        abs(actual - estimate) for actual, estimate in holdout
    )
    baseline_error = statistics.median(
        abs(actual - train_median) for actual, _ in holdout
    )
    assert model_error <= baseline_error / 2
    assert collect_sorted_rows(store.report.read()) == [
        pytest.approx((len(holdout), model_error, baseline_error), rel=0.02)
    ]

    rescored_df = prices.PriceModel.load(store).estimate(
        vehicles.select("licence_plate", *prices.price_inputs())
    )
    assert {(row[0], row[3]) for row in rows} <= set(collect_sorted_rows(rescored_df))
    missing = [
        (plate, estimate) for plate, role, _, estimate in rows if role == "missing"
    ]
    assert collect_sorted_rows(prices.apply_stored_prices(vehicles, store)) == missing


def test_edge_case_price_estimates_are_positive_without_holdout_leakage(
    odd_vehicles, store
):
    def estimate_prices(df):
        return dict(
            collect_sorted_rows(
                prices.estimate_missing_prices(df, store),
                "licence_plate",
                "estimated_price_eur",
            )
        )

    baseline = estimate_prices(odd_vehicles)
    assert baseline and all(0 < estimate < math.inf for estimate in baseline.values())
    inflated_df = modify_holdout_column(
        odd_vehicles, "catalogue_price_eur", F.col("catalogue_price_eur") * 7
    )
    assert estimate_prices(inflated_df) == pytest.approx(baseline)


def test_price_estimates_are_constant_with_one_training_row_and_null_with_none(
    odd_vehicles, store
):
    def get_distinct_estimates(price_col):
        estimates_df = prices.estimate_missing_prices(
            odd_vehicles.withColumn("catalogue_price_eur", price_col), store
        )
        return set(collect_sorted_rows(estimates_df, "estimated_price_eur"))

    assert not is_held_out("P2")
    assert get_distinct_estimates(F.when(F.col("licence_plate") == "P2", 900)) == {
        (900.0,)
    }
    assert get_distinct_estimates(F.lit(0)) == {(None,)}


def test_powertrain_model_beats_majority_class_baseline(vehicles, store):
    labels = dict(collect_sorted_rows(vehicles, "licence_plate", "powertrain_class"))
    majority_class = statistics.mode(
        label
        for plate, label in labels.items()
        if label != "Unknown" and not is_held_out(plate)
    )

    rows = collect_sorted_rows(powertrains.predict_unknown_powertrain(vehicles, store))
    roles = {
        plate: "unknown" if label == "Unknown" else "holdout"
        for plate, label in labels.items()
    }
    assert [row[:2] for row in rows] == [
        (p, role) for p, role in roles.items() if role == "unknown" or is_held_out(p)
    ]
    confusion_matrix = Counter(
        (actual, predicted) for _, role, actual, predicted in rows if role == "holdout"
    )
    error_count = sum(
        count
        for (actual, predicted), count in confusion_matrix.items()
        if actual != predicted
    )
    assert error_count <= 0.75 * sum(
        count
        for (actual, _), count in confusion_matrix.items()
        if actual != majority_class
    )
    assert collect_sorted_rows(store.report.read()) == sorted(
        (*pair, count) for pair, count in confusion_matrix.items()
    )

    features_df = vehicles.select("licence_plate", powertrains.powertrain_tokens())
    rescored_df = powertrains.PowertrainModel.load(store).predict(features_df)
    assert {(row[0], row[3]) for row in rows} <= set(
        collect_sorted_rows(rescored_df, "licence_plate", "predicted_class")
    )
    unknown = [
        (plate, predicted) for plate, role, _, predicted in rows if role == "unknown"
    ]
    assert (
        collect_sorted_rows(powertrains.apply_stored_powertrains(vehicles, store))
        == unknown
    )


def test_edge_case_predictions_use_training_classes_without_holdout_leakage(
    odd_vehicles, store
):
    def predict_classes(df):
        return dict(
            collect_sorted_rows(
                powertrains.predict_unknown_powertrain(df, store),
                "licence_plate",
                "predicted_class",
            )
        )

    baseline = predict_classes(odd_vehicles)
    assert baseline and set(baseline.values()) <= {
        "BEV",
        "Hybrid / PHEV",
        "FCEV",
        "ICE",
    }
    assert (
        predict_classes(
            modify_holdout_column(odd_vehicles, "powertrain_class", "Steam")
        )
        == baseline
    )
    assert set(
        predict_classes(
            odd_vehicles.withColumn("powertrain_class", F.lit("ICE"))
        ).values()
    ) == {"ICE"}
    assert set(
        predict_classes(
            odd_vehicles.withColumn("powertrain_class", F.lit("Unknown"))
        ).values()
    ) == {None}


@pytest.mark.parametrize("folder", ["small_dir", "data_dir"])
def test_six_segments_explain_most_of_the_variance(spark, request, store, folder):
    vehicles_df = materialize(Fleet(spark, request.getfixturevalue(folder)).classified)
    features = {
        p: values
        for p, *values in collect_sorted_rows(
            vehicles_df, "licence_plate", *segments.SIZE_COLUMNS
        )
    }
    log_features = {
        plate: np.log(np.array(values, float))
        for plate, values in features.items()
        if all(n and n > 0 for n in values)
    }
    assignments = dict(
        collect_sorted_rows(
            segments.vehicle_segments(vehicles_df, store), "licence_plate", "segment"
        )
    )
    assert assignments.keys() == log_features.keys()

    model = segments.SegmentModel.load(store)
    feature_matrix = np.array(list(log_features.values()))
    assert model.means == pytest.approx(feature_matrix.mean(axis=0))
    assert model.deviations == pytest.approx(feature_matrix.std(axis=0))
    clusters = defaultdict(list)
    for plate, segment in assignments.items():
        clusters[segment].append(
            point := (log_features[plate] - model.means) / model.deviations
        )
        assert segment == np.argmin(((point - model.centres) ** 2).sum(axis=1))
    assert sorted(clusters) == list(range(6))
    assert (
        sum(len(points) * np.var(points, axis=0).sum() for points in clusters.values())
        <= 0.2 * feature_matrix.size
    )


def test_identical_vehicles_share_segment_with_fewer_points_than_segments(spark, store):
    feature_schema = "kerb_weight_kg int, net_max_power_kw int, catalogue_price_eur int"
    schema = f"licence_plate string, powertrain_class string, {feature_schema}"
    rows = [
        ("A", "ICE", 900, 50, 1),
        ("B", "BEV", 900, 50, 1),
        ("C", "ICE", 2000, 50, 1),
        ("D", "ICE", 0, 50, 1),
    ]
    assignments_df = segments.vehicle_segments(
        make_dataframe(spark, schema, rows), store
    )
    assert collect_sorted_rows(assignments_df, "licence_plate", "segment") == [
        ("A", 0),
        ("B", 0),
        ("C", 1),
    ]
