"""CRM replication configuration and the standard objects used by this library's jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class CrmObject:
    """Replication configuration for one CRM object.

    Attributes:
        key: Primary key column of the source record.
        columns: Column allow-list. No other column is read from the pulls or stored.
        changed_at: Change timestamp column, used to order a record's versions.
        cursor: Extraction timestamp column. A later pull of the same change replaces the earlier one.
        deleted: Soft-delete flag column, if the object has one.
        ties: Tie-breaker columns for rows with the same change and extraction timestamps; the highest value wins.
    """

    name: str
    key: str
    columns: tuple[str, ...]
    changed_at: str = "system_modstamp"
    cursor: str = "extracted_at"
    deleted: str | None = "is_deleted"
    ties: tuple[str, ...] = ()


def _split_names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


ACCOUNTS = CrmObject(
    name="account",
    key="account_id",
    columns=_split_names("""
        account_name record_type_id parent_id owner_id firm_crd institution_id_18digit funds_available
        total_assets_mil total_fund_commitments_mn aum_mil last_activity last_appointment_date
        internal_coverage lead_management relationship_status likelihood_of_reinvestment billing_city
        billing_state billing_country phone feed_firm_id sub_region territory last_modified_date
    """),
)
CONTACTS = CrmObject(
    name="contact",
    key="crm_contact_id",
    columns=_split_names("""
        account_id rep_crd contact_id_18digit full_name email job_title has_opted_out_of_email
        last_modified_date
    """),
)
RECORD_TYPES = CrmObject(
    name="recordtype",
    key="record_type_id",
    columns=_split_names("type_name developer_name object_type is_active"),
    deleted=None,
)
INVESTMENTS = CrmObject(
    name="investment",
    key="investment_id",
    columns=_split_names("""
        rep_contact_id account_id fund_name deposit_date original_capital current_capital current_units
        submission_method notes
    """),
)
FUND_AVAILABILITY = CrmObject(
    name="fund_availability",
    key="record_id",
    columns=_split_names(
        "account_id fund_name is_available available_date unavailable_date"
    ),
    ties=("pull_id",),
)
OPPORTUNITIES = CrmObject(
    name="opportunity",
    key="record_id",
    columns=_split_names("account_id amount record_type_id"),
    ties=("pull_id",),
)
STANDARD_OBJECTS = (
    ACCOUNTS,
    CONTACTS,
    RECORD_TYPES,
    INVESTMENTS,
    FUND_AVAILABILITY,
    OPPORTUNITIES,
)
