"""Compare sketch estimates with exact results, and iterative analyses with brute-force implementations."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_sorted_rows, run_sql
from tests.support.rows import day, make_dataframe, vehicle
from wagenpark.analyses import queries, sketches
from wagenpark.analyses.brands import cluster_brand_spellings
from wagenpark.catalog import load_expected_sql
from wagenpark.operators.raking import rake
from wagenpark.storage.table import Table

DATA_DIR_FIXTURES = ["data_dir", "awkward_dir"]


def get_exact_rows(query_name, data_dir, *columns):
    return collect_sorted_rows(
        run_sql(load_expected_sql(query_name), data_dir), *columns
    )


def is_count_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_brand_estimates_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows_by_brand = defaultdict(list)
    for brand, *values in get_exact_rows(
        "stage_vehicles", data_dir, "brand", "trade_name", "catalogue_price_eur"
    ):
        rows_by_brand[brand].append(values)
    rows_by_brand.pop(None, None)

    estimates = collect_sorted_rows(queries.approx_brand_dimension(spark, data_dir))
    assert [row[0] for row in estimates] == sorted(rows_by_brand)
    for brand, vehicle_count, priced_count, model_count, median in estimates:
        prices = sorted(price for _, price in rows_by_brand[brand] if price is not None)
        assert (vehicle_count, priced_count) == (len(rows_by_brand[brand]), len(prices))
        assert is_count_within_tolerance(
            model_count, len({name for name, _ in rows_by_brand[brand]} - {None})
        )
        if prices:
            assert (
                bisect_right(prices, median)
                >= 0.49 * priced_count
                >= bisect_left(prices, median) - 0.02 * priced_count
            )
        else:
            assert median is None


def test_brand_estimates_stay_accurate_beyond_sketch_capacity(spark):
    vehicles_df = spark.range(200_000, numPartitions=8).select(
        F.lit("ALFARA").alias("brand"),
        (F.col("id") % 70_000).cast("string").alias("trade_name"),
        (F.col("id") * 7_919 % 200_000)
        .cast("decimal(12, 2)")
        .alias("catalogue_price_eur"),
    )
    [(_, _, _, model_count, median)] = collect_sorted_rows(
        sketches.approx_brand_dimension(vehicles_df)
    )
    assert (
        is_count_within_tolerance(model_count, 70_000) and 98_000 <= median <= 102_000
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_price_quantile_rank_error_is_at_most_one_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    prices_by_group = defaultdict(list)
    columns = ("registration_year", "powertrain_class", "catalogue_price_eur")
    for *group, price in get_exact_rows("reported", data_dir, *columns):
        if price is not None:
            prices_by_group[tuple(group)].append(price)

    estimates = collect_sorted_rows(queries.approx_price_quantiles(spark, data_dir))
    assert [row[:3] for row in estimates] == [
        (*group, percentile)
        for group in sorted(prices_by_group)
        for percentile in (10, 50, 90, 99)
    ]
    for year, powertrain, percentile, priced_count, price in estimates:
        prices = prices_by_group[year, powertrain]
        assert priced_count == len(prices) and price in prices
        assert 100 * bisect_right(prices, price) >= (percentile - 1) * priced_count
        assert 100 * bisect_left(prices, price) <= (percentile + 1) * priced_count


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_per_extract_and_cumulative_distinct_plate_counts_are_within_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    plates_by_extract = defaultdict(list)
    seen_plates = set()
    for extracted_at, plate in collect_sorted_rows(
        run_sql("SELECT _extracted_at, kenteken FROM raw_vehicles", data_dir)
    ):
        plates_by_extract[extracted_at].append(plate)

    estimates = collect_sorted_rows(queries.approx_distinct_plates(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (extracted_at, len(plates))
        for extracted_at, plates in plates_by_extract.items()
    ]
    for extracted_at, _, extract_estimate, cumulative_estimate in estimates:
        plates = set(plates_by_extract[extracted_at]) - {None}
        seen_plates |= plates
        assert is_count_within_tolerance(
            extract_estimate, len(plates)
        ) and is_count_within_tolerance(cumulative_estimate, len(seen_plates))


def test_cumulative_estimate_does_not_require_earlier_raw_rows(spark, tmp_path):
    sketch_table = Table(spark, str(tmp_path))
    for rows in (
        [vehicle("A"), vehicle(""), vehicle(None)],
        [vehicle("A", on=2), vehicle("B", on=2)],
    ):
        sketches.update_plate_sketches(
            make_dataframe(spark, "raw_vehicles", rows), sketch_table
        )
    assert collect_sorted_rows(sketches.distinct_plate_trend(sketch_table.read())) == [
        (day(1), 3, 2, 2),
        (day(2), 2, 2, 3),
    ]


def test_late_arriving_rows_update_oldest_extract_sketch_and_count(spark, tmp_path):
    sketch_table = Table(spark, str(tmp_path))
    initial_rows = [vehicle("A"), vehicle("A", on=2), vehicle("B", on=3)]
    for rows in (initial_rows, *[[*initial_rows, vehicle("C"), vehicle("D")]] * 2):
        sketches.update_plate_sketches(
            make_dataframe(spark, "raw_vehicles", rows), sketch_table
        )
    trend_df = sketches.distinct_plate_trend(sketch_table.read())
    assert collect_sorted_rows(trend_df) == [
        (day(1), 3, 3, 3),
        (day(2), 1, 1, 3),
        (day(3), 1, 1, 4),
    ]
    assert sketch_table.version() == 2


def assert_frequent_pairs(estimates, exact_counts):
    total = exact_counts.total()
    estimated_counts = {(brand, name): count for brand, name, count, _ in estimates}
    assert {row[3] for row in estimates} == {total}
    assert {
        pair for pair, count in exact_counts.items() if count >= 0.002 * total
    } <= estimated_counts.keys()
    for pair, count in estimated_counts.items():
        assert exact_counts[pair] >= 0.001 * total >= abs(count - exact_counts[pair])


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_finds_all_frequent_models_and_excludes_rare_models(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = Counter(
        pair
        for pair in get_exact_rows("stage_vehicles", data_dir, "brand", "trade_name")
        if None not in pair
    )
    assert_frequent_pairs(
        collect_sorted_rows(queries.approx_frequent_models(spark, data_dir)),
        exact_counts,
    )


def test_finds_frequent_models_when_cardinality_exceeds_sketch_capacity(spark):
    pairs = [("ALFARA", f"model {n % 300 if n % 3 else n}") for n in range(90_000)]
    estimates_df = sketches.approx_frequent_models(
        make_dataframe(spark, "brand string, trade_name string", pairs).repartition(4)
    )
    assert_frequent_pairs(collect_sorted_rows(estimates_df), Counter(pairs))


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def brute_force_clusters(counts):
    clusters = []
    for spelling in counts:
        connected = [
            c
            for c in clusters
            if any(
                min(len(spelling), len(s)) >= 5 and is_one_edit_apart(spelling, s)
                for s in c
            )
        ]
        clusters = [cluster for cluster in clusters if cluster not in connected] + [
            {spelling}.union(*connected)
        ]
    return sorted(
        (
            spelling,
            counts[spelling],
            min(cluster, key=lambda s: (-counts[s], s)),
            len(cluster),
            sum(map(counts.get, cluster)),
        )
        for cluster in clusters
        for spelling in cluster
    )


def test_spelling_clusters_match_brute_force(spark):
    rng = random.Random(4)
    spellings = [
        "".join(rng.choices("AÉ\t😀1:", k=rng.randint(4, 6))) for _ in range(500)
    ]
    spellings += [
        "ABCDE",
        "BACDE",
        *rng.choices(spellings, k=200),
        *("Z" * length for length in range(3, 40)),
    ]
    vehicles_df = make_dataframe(
        spark, "brand string", [(spelling,) for spelling in [*spellings, None]]
    )
    assert collect_sorted_rows(
        cluster_brand_spellings(vehicles_df)
    ) == brute_force_clusters(Counter(spellings))


def test_clusters_misspelt_brands_in_staged_vehicles(spark, data_dir):
    brand_counts = Counter(
        brand
        for (brand,) in get_exact_rows("stage_vehicles", data_dir, "brand")
        if brand is not None
    )
    assert collect_sorted_rows(
        queries.brand_spelling_clusters(spark, data_dir)
    ) == brute_force_clusters(brand_counts)


def reference_raking_weights(cells, passes):
    weights = dict.fromkeys(cells, 1.0)
    for margin in [0, 1] * passes:
        target_totals, weighted_totals = Counter(), Counter()
        for cell, (population, sample) in cells.items():
            target_totals[cell[margin]] += population
            weighted_totals[cell[margin]] += weights[cell] * sample
        weights = {
            cell: weight * target_totals[cell[margin]] / weighted_totals[cell[margin]]
            for cell, weight in weights.items()
        }
    return weights


@pytest.mark.parametrize("passes", [0, 1, 3])
def test_raking_matches_reference_implementation(spark, passes):
    rng = random.Random(passes)
    cells = {
        (rng.randrange(4), rng.choice("abcdef")): (
            rng.randint(9, 99),
            rng.randint(1, 9),
        )
        for _ in range(15)
    }
    cells_df = make_dataframe(
        spark,
        "year int, brand string, fleet bigint, sample bigint",
        [(*c, *n) for c, n in cells.items()],
    )
    raked_df = rake(cells_df, "year", "brand", "sample", "fleet", passes)
    weights = {
        (year, brand): weight
        for year, brand, weight in collect_sorted_rows(
            raked_df, "year", "brand", "sample_weight"
        )
    }
    assert weights == pytest.approx(reference_raking_weights(cells, passes), rel=1e-12)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_first_extract_is_reweighted_to_fleet_totals(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    first_extract_sql = "SELECT kenteken FROM raw_vehicles QUALIFY _extracted_at = min(_extracted_at) OVER ()"
    sampled_plates = {
        plate for (plate,) in collect_sorted_rows(run_sql(first_extract_sql, data_dir))
    }
    sample_flags_by_cell = defaultdict(list)
    for year, brand, plate in get_exact_rows(
        "reported", data_dir, "registration_year", "brand", "licence_plate"
    ):
        sample_flags_by_cell[year, brand].append(plate in sampled_plates)
    cells = {
        cell: (len(flags), sum(flags))
        for cell, flags in sample_flags_by_cell.items()
        if cell[1] is not None and any(flags)
    }

    rows = collect_sorted_rows(queries.capped_extract_reweighting(spark, data_dir))
    assert {row[:2]: row[2:4] for row in rows} == cells
    assert {row[:2]: row[4] for row in rows} == pytest.approx(
        reference_raking_weights(cells, 10), rel=1e-10
    )


def test_national_gap_components_sum_to_total(spark, data_dir):
    rows = queries.national_gap_attribution(spark, data_dir).dropna().collect()
    assert len(rows) > 5
    for row in rows:
        assert (
            row.exit_effect_pp + row.cap_effect_pp + row.unexplained_pp
            == pytest.approx(row.gap_pp)
        )
