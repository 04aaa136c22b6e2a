"""Tests for the deal change and fund snapshot reports against hand-computed results."""

from decimal import Decimal

import pytest

from tests.support import to_multiset, day, make_timestamp

LINEAGE = {"load_dts": make_timestamp(1), "source_file": "s"}
POSITION = {"deal_id": "d", "investor_id": "i", "fund_id": "f", **LINEAGE}


def test_null_key_expectations(case):
    rows = [
        (day(1), None, None),
        (day(1), None, "i"),
        (day(1), None, "i"),
        (day(1), "", " "),
        (None, "d", "i"),
    ]
    case.given("deal_changes", "snapshot_date deal_id investor_id", *rows, **POSITION)
    assert to_multiset(case.run("null_key_expectations")) == to_multiset(
        [
            (day(1), "deal_id_not_null", 3, 1, 3, 1),
            (day(1), "investor_id_not_null", 1, 3, 3, 1),
            (day(1), "fund_id_not_null", 0, 4, 3, 1),
            *(
                (None, f"{key}_id_not_null", 0, 1, 0, 1)
                for key in ("deal", "investor", "fund")
            ),
        ]
    )


def test_change_feed_anomalies(case):
    case.given(
        "deal_changes",
        "deal_id snapshot_date change_action load_dts",
        ("a", day(1), "updated", make_timestamp(1, 23.99)),
        ("a", day(2), "INSERTED", make_timestamp(3)),
        ("b", day(1), "INSERTED", make_timestamp(1)),
        ("b", day(1), "Deleted", make_timestamp(1)),
        ("b", day(2), "INSERTED", make_timestamp(2)),
        ("c", day(1), " DELETED", make_timestamp(1)),
        ("c", day(2), "DELETED", make_timestamp(2)),
        (None, day(3), None, make_timestamp(9)),
        **POSITION,
    )
    assert to_multiset(case.run("change_feed_anomalies")) == to_multiset(
        [(day(1), 3, 0, 1, 1, 1, 0), (day(2), 3, 1, 0, 0, 0, 1)]
    )


@pytest.mark.parametrize("copies", [2, 3_000], ids=["repeated", "crowded"])
def test_change_feed_anomalies_with_nulls_duplicates_and_ties(
    case, many_partitions, copies
):
    # Synthetic data. Ties are broken by change_action on days 1 and 2, notes on day 3 and load_dts on day 4.
    rows = [
        ("a", day(1), "INSERTED", None, None),
        ("a", day(1), "UPDATED", None, None),
        ("a", day(2), "inserted", None, None),
        ("a", day(2), "UPDATED", None, None),
        ("a", day(3), "UPDATED", None, None),
        ("a", day(3), None, "", None),
        ("a", day(4), "DELETED", None, None),
        ("a", day(4), "INSERTED", None, make_timestamp(5)),
        ("", day(4), "DELETED", None, None),
        ("a", None, "DELETED", None, None),
        (None, day(4), "DELETED", None, None),
    ]
    columns = "deal_id snapshot_date change_action notes load_dts"
    case.given("deal_changes", columns, *rows * copies, **POSITION)
    assert to_multiset(case.run("change_feed_anomalies")) == to_multiset(
        [
            (day(1), 1, 0, 1, 0, 0, 0),
            (day(2), 1, 1, 0, 0, 0, 0),
            (day(3), 1, 0, 0, 0, 1, 0),
            (day(4), 2, 1, 0, 1, 0, 1),
        ]
    )
    case.given("deal_changes", columns)
    assert not to_multiset(case.run("change_feed_anomalies"))


def test_deal_held_through_multiple_funds_counts_once_per_month_end(
    case, many_partitions
):
    case.given(
        "deal_changes",
        "deal_id fund_id snapshot_date change_action deal_size_mn",
        ("a", "f", day(1), "INSERTED", "1"),
        ("a", "f", day(60), "deleted", "1"),
        ("a", "f", day(121), "INSERTED", "2"),
        ("a", "g", day(32), "INSERTED", "10"),
        ("a", "g", day(60), "UPDATED", "20"),
        ("a", "g", day(91), "DELETED", None),
        ("b", "g", day(181), "INSERTED", "100"),
        **POSITION,
    )
    assert to_multiset(
        case.run(
            "investor_positions_month_end", "month_end open_positions deals size_mn"
        )
    ) == to_multiset(
        [
            (day(31), 1, 1, 1),
            (day(59), 2, 1, 11),
            (day(90), 1, 1, 20),
            (day(151), 1, 1, 2),
            (day(181), 2, 2, 102),
        ]
    )


def test_month_end_totals_with_nulls_duplicates_and_ties(case, many_partitions):
    # Synthetic data with some intentionally invalid values.
    rows = [
        ("tie", "i", "f", day(160), make_timestamp(160), None, "9"),
        ("tie", "i", "f", day(160), make_timestamp(160), "", "1.25"),
        ("tie", "i", "f", day(160), None, "z", "7"),
        ("", "", "", day(160), None, None, "n/a"),
        (None, "i", "f", day(160), make_timestamp(160), None, "5"),
        ("d", None, "f", day(160), make_timestamp(160), None, "5"),
        ("d", "i", None, day(160), make_timestamp(160), None, "5"),
        ("d", "i", "f", None, make_timestamp(160), None, "5"),
    ]
    columns = (
        "deal_id investor_id fund_id snapshot_date load_dts investor_name deal_size_mn"
    )
    case.given("deal_changes", columns, *rows, *rows)
    assert to_multiset(case.run("investor_positions_month_end")) == to_multiset(
        [("i", day(181), 1, 1, Decimal("1.25")), ("", day(181), 1, 1, 0)]
    )
    case.given("deal_changes", columns)
    assert not to_multiset(case.run("investor_positions_month_end"))


def test_crm_investor_activity(case):
    case.given(
        "deal_changes",
        "deal_id fund_id industry snapshot_date change_action",
        ("a", "f", "energy", day(1), None),
        ("a", "g", "Retail", day(1), None),
        ("b", "f", None, day(1), None),
        ("b", "g", None, day(1), None),
        ("c", "f", "energy", day(1), None),
        ("c", "f", "energy", day(7), "deleted"),
        **POSITION,
    )
    case.given(
        "crm_accounts",
        "account_id feed_firm_id start_at store",
        ("1", "other", make_timestamp(1), "live"),
        ("1", "i", make_timestamp(2), "live"),
        ("2", "I", make_timestamp(1), "live"),
        ("3", "i", make_timestamp(1), "archive"),
        ("4", None, make_timestamp(1), "live"),
    )
    assert to_multiset(case.run("crm_investor_activity")) == to_multiset(
        [("1", "i", 4, 2, "Retail", day(7)), ("2", "I", 0, 0, None, None)]
    )


def test_position_fund_terms_as_of(case):
    case.given(
        "deal_changes",
        "deal_id snapshot_date change_action",
        ("early", day(9), None),
        ("on the day", day(1), "DELETED"),
        ("on the day", day(10), None),
        ("on the day", day(30), None),
        ("in a gap", day(29), None),
        **POSITION,
    )
    case.given(
        "fund_snapshots",
        "snapshot_date fund_id fund_status load_dts",
        (day(10), "f", "typo", make_timestamp(10)),
        (day(10), "f", "corrected", make_timestamp(11)),
        (day(20), None, "keyless", make_timestamp(20)),
        (day(30), "f", "later", make_timestamp(30)),
        source_file="s",
    )
    assert to_multiset(
        case.run(
            "position_fund_terms_as_of", "deal_id opened_on terms_date fund_status"
        )
    ) == to_multiset(
        [
            ("early", day(9), None, None),
            ("on the day", day(10), day(10), "corrected"),
            ("in a gap", day(29), day(20), None),
        ]
    )


def test_next_snapshot(case):
    last_applied_day = 125
    case.given(
        "fund_snapshots",
        "snapshot_date fund_id fund_name source_file",
        (day(last_applied_day), "f", "applied", "a"),
        (day(last_applied_day + 1), "f", "z", "a"),
        (day(last_applied_day + 1), "f", "kept", "b"),
        (day(last_applied_day + 1), "f", None, "b"),
        (day(last_applied_day + 1), None, "keyless", "b"),
        (day(last_applied_day + 9), None, "keyless", "a"),
        (None, "f", "undated", "a"),
        **LINEAGE,
    )
    result_df = case.run("next_snapshot", "fund_name snapshot_date pending_snapshots")
    assert to_multiset(result_df) == to_multiset(
        [("kept", day(last_applied_day + 1), 2)]
    )


def test_snapshot_delivery_check(case):
    case.given(
        "fund_snapshots",
        "snapshot_date fund_id fund_name load_dts",
        *((day(1), fund_id, "x", make_timestamp(2)) for fund_id in "aabcd"),
        (day(1), "b", None, make_timestamp(9)),
        *((day(2), fund_id, "x", make_timestamp(5)) for fund_id in "ae"),
        (day(3), None, "x", make_timestamp(2)),
        source_file="s",
    )
    columns = "total_rows null_key_rows funds repeated_funds conflicting_funds vanished_funds shrunk arrived_late"
    assert to_multiset(case.run("snapshot_delivery_check", columns)) == to_multiset(
        [
            (6, 0, 4, 2, 1, 0, False, False),
            (2, 0, 2, 0, 0, 3, False, True),
            (1, 1, 0, 0, 0, 2, True, False),
        ]
    )
