"""Tests comparing the generic operators with brute-force reference implementations."""

import random
import statistics
from collections import defaultdict
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.rows import day, make_dataframe
from wagenpark.operators import joins
from wagenpark.operators.components import connected_components
from wagenpark.operators.incremental import key_filter
from wagenpark.operators.median import exact_median
from wagenpark.operators.ranking import with_rank
from wagenpark.operators.versions import Versioning, rewind_history, versions_valid_at

HISTORY_SCHEMA = "key string, state int, valid_from timestamp, valid_to timestamp"
VERSIONING = Versioning("key", ("state",))


@pytest.mark.parametrize("band_width", [1, 7, 1000])
def test_exact_median(many_partitions, band_width):
    rng = random.Random(band_width)
    rows = [
        (rng.randrange(60), Decimal(rng.randrange(-900, 900)) / 20, rng.randint(1, 3))
        for _ in range(300)
    ]
    values_by_group = defaultdict(list)
    for group, value, weight in rows:
        values_by_group[group] += [value] * weight

    counts_df = make_dataframe(
        many_partitions,
        "g int, v decimal(12, 2), w bigint",
        [*rows, (0, None, 50), (99, None, 1)],
    )
    medians = dict(
        collect_sorted_rows(exact_median(counts_df, ["g"], "v", "w", band_width))
    )
    assert medians == {
        group: statistics.median(values) for group, values in values_by_group.items()
    }


def test_ranks_are_consecutive_across_partitions_in_skewed_group(many_partitions):
    rng = random.Random(5)
    numbers = rng.sample(range(-(2**60), 2**60), 900)
    rows = [(rng.choice(["hot", "hot", "hot", "a", "z", None]), n) for n in numbers]
    expected = []
    for group in {group for group, _ in rows}:
        values = sorted(n for row_group, n in rows if row_group == group)
        expected += [(group, n, rank, len(values)) for rank, n in enumerate(values, 1)]

    df = make_dataframe(many_partitions, "g string, n bigint", rows)
    assert collect_sorted_rows(with_rank(df, ["n"], ["g"])) == sort_rows(expected)
    assert [
        rank for _, rank in collect_sorted_rows(with_rank(df, ["n"]), "n", "rank")
    ] == list(range(1, 901))


def test_connected_components_finds_long_chain_star_and_pair(spark):
    expected_components = [range(120), range(200, 300), range(400, 402)]
    edges = [
        *pairwise(expected_components[0]),
        *((250, leaf) for leaf in expected_components[1]),
        (400, 401),
        (401, 400),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(make_dataframe(spark, "a int, b int", edges))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        list(members) for members in expected_components
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_as_of_join_matches_latest_row_at_or_before_event_time(spark):
    events_df = make_dataframe(
        spark, "key string, at int", [("a", 1), ("a", 2), ("a", 4), ("a", 5), ("b", 9)]
    )
    timeline_df = make_dataframe(
        spark,
        "key string, at int, state string",
        [("a", 2, "old"), ("a", 5, "new"), ("c", 1, "other")],
    )
    joined_df = joins.join_as_of(events_df, timeline_df, "key", "at")
    assert [state for *_, state in collect_sorted_rows(joined_df)] == [
        None,
        "old",
        "old",
        "new",
        None,
    ]


def test_salted_join_returns_each_pair_once_and_distributes_hot_key(
    many_partitions, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    left_rows = list(
        enumerate(["hot"] * 80 + ["lopsided"] * 40 + ["a", "a", "b", None])
    )
    right_rows = list(enumerate(["hot"] * 50 + ["lopsided", "a", "a", "c", None]))
    left_df = make_dataframe(many_partitions, "l int, key string", left_rows)
    right_df = make_dataframe(many_partitions, "r int, key string", right_rows)

    joined_df = joins.join_salted(
        left_df, right_df, ["key"], joins.find_hot_keys(left_df, right_df, ["key"])
    )
    assert collect_sorted_rows(joined_df, "l", "r") == [
        (m, n)
        for m, key in left_rows
        for n, right_key in right_rows
        if key and key == right_key
    ]
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert (
        max(count for _, count in collect_sorted_rows(partition_counts_df))
        < 80 * 50 / 3
    )


def test_key_filter_returns_matching_rows_once_and_preserves_column_order(spark):
    df = make_dataframe(
        spark, "value int, key string", [(1, "a"), (2, "a"), (3, "b"), (4, None)]
    )
    with key_filter(
        make_dataframe(spark, "key string", [("a",), ("a",), (None,)]), "key"
    ) as filter_by_keys:
        assert collect_sorted_rows(filter_by_keys(df)) == [(1, "a"), (2, "a")]


def replay_loads(observations, load_times, full_load_times):
    """Build the expected SCD Type 2 history by merging each load in order, row by row."""
    history, open_versions = [], {}
    for load_time in load_times:
        batch = {
            key: (state, note)
            for key, state, note, seen_at in observations
            if seen_at == load_time
        }
        for key, version in list(open_versions.items()):
            if (
                batch[key][0] != version[1]
                if key in batch
                else load_time in full_load_times
            ):
                open_versions.pop(key)[-1] = load_time
        for key in batch.keys() - open_versions.keys():
            open_versions[key] = [key, *batch[key], load_time, None]
            history.append(open_versions[key])
    return sort_rows(map(tuple, history))


@pytest.mark.parametrize("seed", range(3))
def test_full_and_incremental_history_match_sequential_replay(spark, seed):
    rng = random.Random(seed)
    load_times = [day(n) for n in range(1, 9)]
    full_load_times = rng.sample(load_times, 2 * seed)
    cutoff = load_times[4]
    rows = [
        (f"k{key}", rng.choice([1, 1, 1, 2, None]), rng.randrange(99), seen_at)
        for key in range(80)
        for seen_at in load_times
        if rng.random() < 0.6
    ]
    observations_df = make_dataframe(
        spark, "key string, state int, note int, seen_at timestamp", rows
    )
    history_df = VERSIONING.versions(observations_df, full_load_times)
    assert collect_sorted_rows(history_df) == replay_loads(
        rows, load_times, full_load_times
    )

    previous_df = rewind_history(history_df, cutoff)
    assert collect_sorted_rows(previous_df) == replay_loads(
        rows, load_times[:4], full_load_times
    )
    updates_df = VERSIONING.advance(
        previous_df,
        observations_df.filter(observations_df.seen_at >= cutoff),
        [t for t in full_load_times if t >= cutoff],
    )
    assert collect_sorted_rows(
        joins.upsert_rows(previous_df, updates_df, ["key", "valid_from"])
    ) == collect_sorted_rows(history_df)


def test_valid_from_is_inclusive_and_valid_to_is_exclusive(spark):
    history_df = make_dataframe(
        spark,
        HISTORY_SCHEMA,
        [("a", 1, day(2), day(3)), ("a", 2, day(3), day(4)), ("a", 3, day(5), None)],
    )
    states = collect_sorted_rows(
        versions_valid_at(history_df, [day(n) for n in (1, 2, 3, 4, 9)]),
        "as_of",
        "state",
    )
    assert states == [(day(2), 1), (day(3), 2), (day(9), 3)]


def test_interval_audit_detects_invalid_intervals(spark):
    intervals = {
        "fine": [(1, 2), (2, 3), (4, None)],
        "inverted": [(2, 2)],
        "overlap": [(1, 3), (2, None)],
        "twice open": [(1, None), (2, None)],
    }
    rows = [
        (key, 0, day(start), end and day(end))
        for key, spans in intervals.items()
        for start, end in spans
    ]
    assert collect_sorted_rows(
        VERSIONING.interval_audit(make_dataframe(spark, HISTORY_SCHEMA, rows))
    ) == [
        ("fine", 3, 1, 1, 1, 0, True),
        ("inverted", 1, 0, 0, 0, 0, False),
        ("overlap", 2, 1, 0, 0, 1, False),
        ("twice open", 2, 2, 0, 0, 1, False),
    ]
