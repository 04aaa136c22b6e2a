"""Generate dirty copies of the input tables: random nulls, duplicates, and hot keys covering a third of all rows."""

from pathlib import Path
from typing import NamedTuple

import duckdb


class DirtyDataRules(NamedTuple):
    """Rules for generating a dirty copy of one table.

    ``required`` (never nulled), ``identity`` (unique key apart from exact duplicates) and ``hot`` (to be skewed)
    are space-separated column names. ``repeats`` controls whether duplicate rows are added.
    """

    required: str = ""
    identity: str = ""
    hot: str = ""
    repeats: bool = True


_VERSION_COLUMNS = "is_deleted last_modified_date system_modstamp start_at store"
_PULL_COLUMNS = "pull_id record_id system_modstamp extracted_at"

TABLE_RULES = {
    "endpoint_registry": DirtyDataRules(
        "source_system api_name api_domain endpoint_url", repeats=False
    ),
    "feed_calls": DirtyDataRules("run_id started_at", repeats=False),
    "feed_audit_log": DirtyDataRules(
        "api_domain status created_timestamp", hot="target_table"
    ),
    "deal_changes": DirtyDataRules(
        "load_dts source_file", hot="deal_id investor_id fund_id"
    ),
    "fund_snapshots": DirtyDataRules("load_dts source_file", hot="fund_id"),
    "crm_accounts": DirtyDataRules(
        f"account_id {_VERSION_COLUMNS}",
        "account_id start_at store",
        "account_id parent_id firm_crd",
    ),
    "crm_contacts": DirtyDataRules(
        f"crm_contact_id {_VERSION_COLUMNS}",
        "crm_contact_id start_at store",
        "crm_contact_id account_id email",
    ),
    "crm_record_types": DirtyDataRules(
        "record_type_id start_at system_modstamp", repeats=False
    ),
    "crm_investment_extracts": DirtyDataRules(
        "investment_id is_deleted system_modstamp extracted_at",
        "investment_id system_modstamp extracted_at",
        "investment_id rep_contact_id",
    ),
    "marketing_extracts": DirtyDataRules(
        "object_name record_id updated_at synced_at",
        "object_name record_id updated_at synced_at",
        "record_id recipient campaign_id",
    ),
    "advisor_vehicle": DirtyDataRules(hot="contact_id sales_rank_12mo"),
    "advisor_overall": DirtyDataRules(hot="contact_id firm_crd rank_aum"),
    "advisor_files": DirtyDataRules(
        "file_id file_name modified_at content", repeats=False
    ),
    "crm_pull_account": DirtyDataRules(
        f"is_deleted {_PULL_COLUMNS}", hot="record_id", repeats=False
    ),
    "crm_pull_contact": DirtyDataRules(
        f"is_deleted {_PULL_COLUMNS}", hot="record_id", repeats=False
    ),
    "crm_pull_others": DirtyDataRules(
        f"object_name {_PULL_COLUMNS}",
        hot="record_id opportunity__account_id",
        repeats=False,
    ),
}


def _build_dirty_column_expr(table: str, column: str, rules: DirtyDataRules) -> str:
    expr = column
    if column in rules.hot.split():
        expr = f"if(hash(number || ' hot {column}') % 3 = 0, (SELECT min({column}) FROM {table}), {expr})"
    if column not in rules.required.split():
        expr = f"if(hash(number || ' null {column}') % 25 = 0, NULL, {expr})"
    return f"{expr} AS {column}"


def write_dirty_copy(data_dir: str, output_dir: Path) -> str:
    """Write a dirty copy of each table in ``data_dir`` to ``output_dir`` and return the output path."""
    with duckdb.connect() as connection:
        for table, rules in TABLE_RULES.items():
            source = connection.read_parquet(f"{data_dir}/{table}.parquet")
            source.select("*, row_number() OVER () AS number").create(table)
            select_list = ", ".join(
                _build_dirty_column_expr(table, column, rules)
                for column in source.columns
            )
            dedup_key = ", ".join(rules.identity.split()) or "number"
            connection.sql(f"""
                WITH rough AS (
                    SELECT DISTINCT ON ({dedup_key}) * FROM (SELECT {select_list}, number FROM {table}) ORDER BY number
                )
                SELECT * EXCLUDE (number)
                FROM (FROM rough UNION ALL FROM rough WHERE {rules.repeats} AND hash(number) % 10 = 0)
                ORDER BY hash(number, 1)
            """).write_parquet(str(output_dir / f"{table}.parquet"))
    return str(output_dir)
