"""Test timeline and period operators against plain window functions and nested loops."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead

from fundstrata.operators import periods, sequences
from fundstrata.operators.frames import local_frame, with_latest_date
from tests.support import to_multiset, day, make_timestamp

VERSIONS_SCHEMA = "id int, start_at timestamp, end_at timestamp, value int"
FAR_FUTURE_TIMESTAMP = make_timestamp(9999)


def generate_random_versions(seed: int, step_hours: float) -> list[tuple]:
    """Generate versions on a coarse time grid, so many are adjacent, overlap, are empty or start at midnight."""
    rng = random.Random(seed)
    versions = []
    for key in range(12):
        for start in rng.sample(range(40), rng.choice([1, 3, 10, 30])):
            steps = rng.choices([None, -1, 0, 1, 2, 9], weights=[1, 1, 1, 20, 5, 2])[0]
            end = (
                None
                if steps is None
                else make_timestamp(1, (start + steps) * step_hours)
            )
            versions.append(
                (
                    key,
                    make_timestamp(1, start * step_hours),
                    end,
                    rng.choice([None, *range(50)]),
                )
            )
    return versions


def find_version_as_of(
    versions: list[tuple], key: int, day_number: int
) -> tuple | None:
    end_of_day = make_timestamp(day_number + 1)
    active_versions = [
        v
        for v in versions
        if v[0] == key and v[1] <= end_of_day < (v[2] or FAR_FUTURE_TIMESTAMP)
    ]
    return max(active_versions, key=lambda version: version[1], default=None)


def test_timeline_operators_match_windows_partitioned_by_key(spark):
    burst_versions = [
        (key, start - timedelta(seconds=5.1), *rest)
        for key, start, *rest in generate_random_versions(2, 1 / 14_400)
    ]
    df = local_frame(
        spark, generate_random_versions(1, 0.125) + burst_versions, VERSIONS_SCHEMA
    )
    value = col("value")
    key_window = Window.partitionBy("id").orderBy("start_at")
    expected = {
        sequences.with_previous: lag(value).over(key_window),
        sequences.with_next: lead(value).over(key_window),
        sequences.with_earlier_max: F.max(value).over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    for operator, window_expr in expected.items():
        assert to_multiset(
            operator(df, ["id"], "start_at", value, "other")
        ) == to_multiset(df.withColumn("other", window_expr))


def test_with_latest_date_handles_multiple_years_and_outlier_dates(spark):
    dates = [day(-400), day(3), day(10)]
    outlier = date(9999, 12, 31)
    expected = {
        None: None,
        day(-401): None,
        day(-1): day(-400),
        day(2): day(-400),
        day(3): day(3),
        day(5000): day(10),
    }
    for known_dates, latest_date in [(dates, day(10)), ([*dates, outlier], outlier)]:
        probe_df = local_frame(
            spark, [(probe,) for probe in [*expected, outlier]], "day date"
        )
        assert to_multiset(
            with_latest_date(probe_df, "day", known_dates, "latest")
        ) == to_multiset([*expected.items(), (outlier, latest_date)])


def test_as_of_lookups_return_latest_version_active_at_end_of_day(spark):
    versions = generate_random_versions(2, 6)
    versions_df = local_frame(spark, versions, VERSIONS_SCHEMA)
    probes = [(key, n) for key in [None, *range(13)] for n in range(12)]
    version_by_probe = {
        (key, day(n)): find_version_as_of(versions, key, n) for key, n in probes
    }
    probe_df = local_frame(
        spark, [*version_by_probe, *version_by_probe, (1, None)], "id int, day date"
    )
    expected = [
        (*probe, version and version[3]) for probe, version in version_by_probe.items()
    ] * 2 + [(1, None, None)]
    assert to_multiset(
        periods.join_at_close_of_day(probe_df, versions_df, "id", "day", ["value"])
    ) == to_multiset(expected)
    snapshots_df = periods.versions_at_close(
        versions_df, "id", [day(n) for n in range(12)], "day"
    )
    assert to_multiset(snapshots_df) == to_multiset(
        (*version, probe[1]) for probe, version in version_by_probe.items() if version
    )


def test_overlapping_periods_are_paired_exactly_once(spark):
    left = generate_random_versions(3, 6)
    right = generate_random_versions(4, 6)
    expected = [
        (*a[:3], *b[1:3])
        for a in left
        for b in right
        if a[0] == b[0]
        and max(a[1], b[1])
        < min(a[2] or FAR_FUTURE_TIMESTAMP, b[2] or FAR_FUTURE_TIMESTAMP)
    ]
    left_df = local_frame(spark, left, VERSIONS_SCHEMA).drop("value")
    right_df = (
        local_frame(spark, right, VERSIONS_SCHEMA)
        .drop("value")
        .toDF("id", "since", "until")
    )
    pairs_df = periods.join_overlapping(
        left_df, right_df, "id", ("start_at", "end_at"), ("since", "until")
    )
    assert to_multiset(pairs_df) == to_multiset(expected)


@pytest.mark.parametrize("step_hours", [0.125, 6])
def test_merges_adjacent_and_overlapping_periods(spark, step_hours):
    versions = generate_random_versions(5, step_hours)
    merged = []
    for key, start, end in sorted(
        (v[0], v[1], v[2] or FAR_FUTURE_TIMESTAMP)
        for v in versions
        if v[1] < (v[2] or FAR_FUTURE_TIMESTAMP)
    ):
        if merged and merged[-1][0] == key and start <= merged[-1][2]:
            merged[-1][2:] = max(end, merged[-1][2]), merged[-1][3] + 1
        else:
            merged.append([key, start, end, 1])
    expected = [
        (key, start, None if end == FAR_FUTURE_TIMESTAMP else end, count)
        for key, start, end, count in merged
    ]
    assert to_multiset(
        periods.merge_periods(local_frame(spark, versions, VERSIONS_SCHEMA), "id")
    ) == to_multiset(expected)
