"""Tests for the advisor reports against hand-computed results. All names are synthetic."""

from decimal import Decimal

from tests.support import to_multiset, day, make_timestamp

SEGMENT = {
    "asset_class": "Real Estate",
    "vehicle_wrapper": "DST 1031 - Opportunity Zone Fund",
}
CURRENT = {
    "store": "live",
    "start_at": make_timestamp(1),
    "last_modified_date": make_timestamp(1),
    "is_deleted": False,
}
JANUARY = day(31)
FEBRUARY = day(59)
MARCH = day(90)


def test_firm_attributes_backfill(case):
    case.given("advisor_vehicle", "as_of_date", (JANUARY,), (FEBRUARY,), (None,))
    case.given(
        "crm_accounts",
        "account_id account_name firm_crd start_at end_at",
        ("b", "ends as January closes", "7", make_timestamp(1), make_timestamp(32)),
        ("b", "starts as January closes", "7", make_timestamp(32), None),
        ("a", "wins the tie", "7", make_timestamp(32, 0.01), None),
        ("c", "no number", None, make_timestamp(1), None),
        **CURRENT,
        record_type_id="t",
    )
    record_types = [
        ("old", make_timestamp(1), make_timestamp(60)),
        ("new", make_timestamp(60), None),
    ]
    case.given(
        "crm_record_types",
        "type_name start_at end_at",
        *record_types,
        record_type_id="t",
    )
    assert to_multiset(
        case.run(
            "firm_attributes_backfill",
            "as_of_date account_name institution_record_type",
        )
    ) == to_multiset(
        [
            (JANUARY, "starts as January closes", "old"),
            (FEBRUARY, "wins the tie", "new"),
        ]
    )


def test_quintile_migration(case):
    case.given("advisor_vehicle", "as_of_date", (FEBRUARY,))
    case.given(
        "advisor_overall",
        "as_of_date contact_id rank_aum contact_name",
        *((JANUARY, contact_id, 5.0, None) for contact_id in (1, 2, 3)),
        (FEBRUARY, 1, None, None),
        (FEBRUARY, 2, 9.0, "house"),
        (FEBRUARY, 2, 2.0, "house"),
        (FEBRUARY, 4, 3.0, None),
        (FEBRUARY, 5, 1.0, "Houseman"),
        (MARCH, 1, 1.0, None),
    )
    transitions = [(5, 0), (4, 5), (3, None), (None, 4)]
    assert to_multiset(case.run("quintile_migration")) == to_multiset(
        (FEBRUARY, *transition, 1) for transition in transitions
    )


def test_advisor_market_rollup(case):
    case.given(
        "advisor_overall",
        "as_of_date channel_name contact_id contact_name aum",
        *[(JANUARY, "Bank", 1, None, 10.0)] * 2,
        (JANUARY, "Bank", 1, None, 5.0),
        (JANUARY, None, 2, "House account", 100.0),
        (None, "Bank", 3, None, 1.0),
        firm_crd=7,
    )
    levels = [("channel", None), ("territory", None), ("firm", 7)]
    groups = [("Bank", 1, 15.0, 0.0), (None, 0, 0.0, 100.0)]
    assert to_multiset(
        case.run(
            "advisor_market_rollup",
            "rollup_level firm_crd channel_name advisors aum house_aum",
        )
    ) == to_multiset(
        [
            ("all", None, None, 1, 15.0, 100.0),
            *((*level, *group) for level in levels for group in groups),
        ]
    )


def test_advisor_firm_moves(case):
    rows = [
        (JANUARY, 7, 1.0),
        (FEBRUARY, None, 2.0),
        (MARCH, 7, 9.0),
        (MARCH, 8, 3.0),
        (day(120), 8, 4.0),
    ]
    case.given("advisor_overall", "as_of_date firm_crd aum", *rows, contact_id=1)
    firms = [
        ("a", " 007", "Core;OZ II"),
        ("b", "7", "All Funds"),
        ("c", "8.0", "OZ"),
        ("d", "8", "oz"),
    ]
    case.given("crm_accounts", "account_id firm_crd funds_available", *firms, **CURRENT)
    columns = "as_of_date previous_date from_firm_crd to_firm_crd aum from_eligible to_eligible"
    assert to_multiset(case.run("advisor_firm_moves", columns)) == to_multiset(
        [(MARCH, JANUARY, 7, 8, 9.0, True, False)]
    )


def test_vehicle_overall_reconciliation(case):
    overall_rows = [
        (1, 10.0),
        (1, 10.0),
        (2, 10.0),
        (3, 1.0),
        (3, 2.0),
        (4, 0.5),
        (5, None),
    ]
    case.given("advisor_overall", "contact_id aum", *overall_rows, as_of_date=JANUARY)
    vehicle_rows = [(1, 4.0), (1, 5.0), (1, 5.0), (2, 8.5), (6, None), (None, 1.0)]
    case.given("advisor_vehicle", "contact_id aum", *vehicle_rows, as_of_date=JANUARY)
    assert to_multiset(
        case.run(
            "vehicle_overall_reconciliation",
            "contact_id problem overall_aum vehicle_aum",
        )
    ) == to_multiset(
        [
            (2, "mismatch", 10, 8.5),
            (3, "several_overall", 3, 0),
            (4, "no_vehicle", 0.5, 0),
            (6, "no_overall", 0, 0),
        ]
    )


def test_territory_call_list(case):
    case.given(
        "advisor_vehicle",
        "as_of_date contact_id",
        (FEBRUARY, 1),
        (JANUARY, 2),
        **SEGMENT,
    )
    case.given(
        "crm_accounts",
        "account_id firm_crd",
        ("a", "7"),
        ("b", "007"),
        **CURRENT,
        funds_available="OZ",
    )
    case.given(
        "advisor_overall",
        "contact_id rank_aum aum firm_crd contact_name",
        *((contact_id, 5.0, 1.0, 7, None) for contact_id in range(1, 9)),
        (8, 4.0, 0.5, 7, None),
        (10, 1.0, 9.0, 8, None),
        (11, 1.0, 9.0, 7, "House"),
        (12, None, 9.0, 7, None),
        as_of_date=FEBRUARY,
        territory_name="West",
    )
    assert to_multiset(
        case.run("territory_call_list", "call_order contact_id rank_aum aum")
    ) == to_multiset(
        [(1, 8, 4, 1), *((contact_id, contact_id, 5, 1) for contact_id in range(2, 6))]
    )


def test_own_share_of_sales(case):
    case.given("advisor_vehicle", "as_of_date", (JANUARY,))
    sales = [(7, 4.0), (7, 2.0), (8, 0.0), (None, 1.0)]
    case.given("advisor_overall", "crd_number sales_12mo", *sales, as_of_date=JANUARY)
    case.given(
        "crm_contacts",
        "crm_contact_id rep_crd",
        ("a", "7"),
        ("b", " 007"),
        ("c", "8.0"),
        **CURRENT,
    )
    case.given(
        "crm_investment_extracts",
        "investment_id rep_contact_id deposit_date original_capital",
        ("last day", "a", JANUARY, Decimal(10)),
        ("first day", "b", day(31 - 364), Decimal(-4)),
        ("no amount", "a", JANUARY, None),
        ("too old", "a", day(31 - 365), Decimal(100)),
        ("too new", "a", day(32), Decimal(100)),
        ("junk number", "c", JANUARY, Decimal(100)),
        is_deleted=False,
    )
    assert to_multiset(case.run("own_share_of_sales")) == to_multiset(
        [(7, 4.0, 3, 6, 1.5), (8, 0.0, 0, 0, None)]
    )


def test_crm_match_coverage(case):
    rows = [("Bank", 7, 1), ("Bank", 7, 1), ("Bank", 8, None), (None, 9, 2)]
    case.given(
        "advisor_overall", "channel_name firm_crd crd_number", *rows, as_of_date=JANUARY
    )
    firms = [("a", "7"), ("b", "007"), ("c", "8"), ("c", "8"), ("d", "9.0")]
    case.given("crm_accounts", "account_id firm_crd", *firms, **CURRENT)
    case.given(
        "crm_contacts",
        "crm_contact_id rep_crd store",
        ("a", "1", "archive"),
        ("b", " 2", "live"),
        **CURRENT,
    )
    assert to_multiset(case.run("crm_match_coverage")) == to_multiset(
        [(JANUARY, "Bank", 3, 1, 3, 2, 0, 0), (JANUARY, None, 1, 0, 0, 0, 1, 0)]
    )


def test_mart_repeated_advisors_matches_mart_row_counts(case):
    rows = [(1, 10, 7), (2, 20, 8), (2, None, None), (3, 30, 8)]
    case.given(
        "advisor_overall", "contact_id crd_number firm_crd", *rows, as_of_date=JANUARY
    )
    case.given(
        "advisor_vehicle",
        "crd_number",
        (10,),
        (10,),
        (10,),
        (None,),
        (None,),
        as_of_date=JANUARY,
        **SEGMENT,
    )
    case.given(
        "crm_accounts",
        "account_id firm_crd",
        ("a", "7"),
        ("b", "007"),
        **CURRENT,
        funds_available="OZ",
    )
    case.given(
        "crm_contacts",
        "crm_contact_id rep_crd",
        ("x", "30"),
        ("y", "30"),
        **CURRENT,
        account_id="a",
    )
    case.given("crm_record_types", "record_type_id")
    assert to_multiset(case.run("mart_repeated_advisors")) == to_multiset(
        [(1, 6, 1, 2, 0, 3), (2, 2, 2, 0, 0, 0)]
    )
    assert to_multiset(case.run("overall_campaign", "contact_id")) == {
        (1,): 6,
        (2,): 2,
        (3,): 1,
    }


def test_campaign_list_changes(case):
    case.given(
        "advisor_vehicle",
        "as_of_date contact_id sales_rank_12mo",
        (JANUARY, 1, 1.0),
        (JANUARY, 2, 1.0),
        (FEBRUARY, 1, None),
        (FEBRUARY, 2, 5.0),
        (MARCH, 3, 9.0),
        (day(120), 3, 1.0),
        **SEGMENT,
    )
    assert to_multiset(
        case.run(
            "campaign_list_changes",
            "as_of_date contact_id from_quintile to_quintile change",
        )
    ) == to_multiset(
        [
            (FEBRUARY, 1, 5, 4, "left"),
            (FEBRUARY, 2, 4, 5, "entered"),
            (MARCH, 2, 5, None, "left"),
            (MARCH, 3, None, 5, "entered"),
        ]
    )
