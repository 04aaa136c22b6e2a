"""Test approximate aggregates against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from fundstrata.advisors.queries import approx_quintile_cutoffs
from fundstrata.catalog import sql_definition
from fundstrata.deals.quality import monthly_profile
from fundstrata.deals.queries import feed_column_profile
from fundstrata.marketing.queries import approx_campaign_reach
from tests.support import to_multiset, create_input_df, run_sql, collect_tuples


@pytest.fixture(params=["rough_data", "medium_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "definition", "estimates"),
    [
        (feed_column_profile, "exact_column_profile", 1),
        (approx_campaign_reach, "exact_campaign_reach", 2),
    ],
)
def test_distinct_counts_are_within_five_percent(
    spark, data_dir, query, definition, estimates
):
    def index_by_exact_columns(result) -> dict:
        return {row[:-estimates]: row[-estimates:] for row in collect_tuples(result)}

    estimated = index_by_exact_columns(query(spark, data_dir))
    exact = index_by_exact_columns(run_sql(sql_definition(query, definition), data_dir))
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.05)


def test_profile_counts_empty_strings_and_code_points(spark):
    changes_df = create_input_df(
        spark, "deal_changes", [{"notes": ""}, {"notes": "ä😀"}, {"notes": "Ä😀"}, {}]
    )
    assert to_multiset(
        monthly_profile(changes_df, ["notes", "industry"])
    ) == to_multiset([(None, "notes", 4, 1, 2, 3), (None, "industry", 4, 4, None, 0)])


def test_cutoff_rank_error_is_within_half_a_percent(spark, data_dir):
    sorted_aum_sql = """
        SELECT as_of_date, asset_class, vehicle_wrapper, list(aum ORDER BY aum) FROM advisor_vehicle
        WHERE isfinite(aum) GROUP BY ALL"""
    aum_by_group = {
        row[:3]: row[3]
        for row in collect_tuples(run_sql(sorted_aum_sql, data_dir))
        if None not in row[:3]
    }
    cutoffs = collect_tuples(approx_quintile_cutoffs(spark, data_dir))
    assert to_multiset(row[:4] for row in cutoffs) == to_multiset(
        (*key, pct) for key in aum_by_group for pct in (20, 40, 60, 80)
    )
    for *key, pct, size, cutoff in cutoffs:
        values = aum_by_group[tuple(key)]
        assert size == len(values) and cutoff in values
        assert bisect_left(values, cutoff) <= size * (pct + 0.5) / 100 + 1
        assert bisect_right(values, cutoff) >= size * (pct - 0.5) / 100 - 1
