"""Tests for the CRM and marketing reports against hand-computed results. All names and addresses are synthetic."""

from decimal import Decimal

from tests.support import to_multiset, day, make_timestamp


def test_account_change_log(case):
    case.given(
        "crm_accounts",
        "start_at end_at store territory phone",
        (make_timestamp(1), make_timestamp(2), "archive", "West", "1"),
        (make_timestamp(2), make_timestamp(3), "archive", "loses to live", "1"),
        *[(make_timestamp(2), make_timestamp(3), "live", "west", "1")] * 2,
        (make_timestamp(3), None, "archive", "stale", "1"),
        (make_timestamp(4), make_timestamp(5), "live", "west", "untracked"),
        (make_timestamp(9), None, "live", None, "1"),
        account_id="a",
    )
    assert to_multiset(case.run("account_change_log")) == to_multiset(
        [
            ("a", make_timestamp(2), "territory", "West", "west"),
            ("a", make_timestamp(9), "territory", "west", None),
        ]
    )


def test_email_campaign_funnel(case):
    case.given(
        "marketing_extracts",
        "object_name record_id updated_at campaign_id event_type recipient amount",
        ("email_events", 1, make_timestamp(1), 1, "DELIVERED", "a@mail.example", None),
        ("email_events", 2, make_timestamp(1), 1, "DELIVERED", " A@mail.example", None),
        ("email_events", 3, make_timestamp(1), 1, "DELIVERED", "b@mail.example", None),
        ("email_events", 4, make_timestamp(1), 1, "OPEN", "c@mail.example", None),
        ("email_events", 4, make_timestamp(2), 1, "CLICK", "c@mail.example", None),
        ("email_events", 5, make_timestamp(1), 1, "SENT", "junk", None),
        ("form_submissions", 1, make_timestamp(1), 1, None, "a@mail.example", None),
        *[
            (
                "marketing_campaign_spend",
                1,
                make_timestamp(1),
                2,
                None,
                None,
                Decimal("2.50"),
            )
        ]
        * 2,
        (
            "marketing_campaign_budget",
            1,
            make_timestamp(1),
            None,
            None,
            None,
            Decimal(9),
        ),
        synced_at=make_timestamp(9),
    )
    assert to_multiset(case.run("email_campaign_funnel")) == to_multiset(
        [
            (1, 0, 2, 0, 0, 1, 1, 0, 0, 0.5),
            (2, 0, 0, 0, 0, 0, 0, Decimal("2.5"), 0, None),
        ]
    )


def test_investment_availability_check(case):
    fields = "fund_name available_date unavailable_date is_available is_deleted"
    case.given(
        "crm_pull_others",
        "pull_id record_id "
        + " ".join(f"fund_availability__{name}" for name in fields.split()),
        (1, "b", "F", day(10), day(20), False, False),
        (2, "B", "F", day(15), day(18), True, False),
        (3, "always", "G", None, None, True, False),
        (4, "never", "H", day(1), None, None, False),
        (5, "gone", "I", None, None, True, False),
        (6, "gone", "I", None, None, True, True),
        object_name="fund_availability",
        fund_availability__account_id="a",
        system_modstamp=make_timestamp(1),
        extracted_at=make_timestamp(1),
    )
    expected = [
        ("F", day(9), "not_available", None),
        ("F", day(10), "covered", "b"),
        ("F", day(15), "covered", "B"),
        ("F", day(20), "not_available", None),
        ("G", day(1), "covered", "always"),
        ("G", None, "incomplete", None),
        ("g", day(1), "no_agreement", None),
        ("H", day(5), "not_available", None),
        ("I", day(5), "no_agreement", None),
    ]
    deposits = [(str(index), *row[:2]) for index, row in enumerate(expected)] * 2
    defaults = {"account_id": "a", "is_deleted": False}
    case.given(
        "crm_investment_extracts",
        "investment_id fund_name deposit_date",
        *deposits,
        **defaults,
    )
    result_df = case.run(
        "investment_availability_check", "fund_name deposit_date verdict agreement_id"
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_opportunity_amount_bridge(case):
    january, february, april = 1, 32, 91
    case.given(
        "crm_pull_others",
        "pull_id record_id system_modstamp opportunity__account_id opportunity__amount opportunity__is_deleted",
        (1, "moves", make_timestamp(january), "a", Decimal(10), False),
        (2, "moves", make_timestamp(february), None, Decimal(12), False),
        (3, "moves", make_timestamp(april), None, Decimal(15), False),
        (4, "idle", make_timestamp(february, -0.01), "b", None, False),
        (5, "brief", make_timestamp(february), "c", Decimal(7), False),
        (6, "brief", make_timestamp(february), "c", Decimal(7), True),
        (7, "ends", make_timestamp(january), "d", Decimal(3), False),
        (8, "ends", make_timestamp(april), "d", Decimal(99), True),
        object_name="opportunity",
        extracted_at=make_timestamp(200),
    )
    assert to_multiset(case.run("opportunity_amount_bridge")) == to_multiset(
        [
            (day(january), "a", 0, 10, 0, 0, 0, 0, 10),
            (day(february), "a", 10, 0, 0, 0, 10, 0, 0),
            (day(february), None, 0, 0, 12, 0, 0, 0, 12),
            (day(april), None, 12, 0, 0, 3, 0, 0, 15),
            *((day(month), "b", *[0] * 7) for month in (january, february, april)),
            (day(january), "d", 0, 3, 0, 0, 0, 0, 3),
            (day(february), "d", 3, 0, 0, 0, 0, 0, 3),
            (day(april), "d", 3, 0, 0, 0, 0, 3, 0),
        ]
    )
