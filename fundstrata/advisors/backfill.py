"""Backfill marts for all historical months in a single batch."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc

from fundstrata.crm.versions import deduplicate_versions
from fundstrata.operators.frames import distinct_dates
from fundstrata.operators.joins import skew_join
from fundstrata.operators.latest import first_per_key
from fundstrata.operators.periods import versions_at_close
from fundstrata.operators.ranking import with_quintile
from fundstrata.sources.tables import Table
from fundstrata.warehouse import Warehouse

SEGMENT_KEYS = ["as_of_date", "asset_class", "vehicle_wrapper"]


def get_month_end_firms(
    accounts: DataFrame, record_types: DataFrame, months: Sequence[dt.date]
) -> DataFrame:
    """Return the most recently modified account per firm CRD, as of end of day on each month-end date."""
    snapshots = versions_at_close(
        deduplicate_versions(accounts, "account_id"), "account_id", months, "as_of_date"
    )
    firms = first_per_key(
        snapshots.filter(col("firm_crd").isNotNull()),
        ["as_of_date", "firm_crd"],
        [desc("last_modified_date"), "account_id"],
    )
    type_snapshots = versions_at_close(
        record_types, "record_type_id", months, "as_of_date"
    ).select(
        "as_of_date",
        "record_type_id",
        col("type_name").alias("institution_record_type"),
    )
    return skew_join(
        firms, type_snapshots, ["as_of_date", "record_type_id"], "left"
    ).select(
        "as_of_date",
        "firm_crd",
        "account_id",
        "account_name",
        "institution_record_type",
        "funds_available",
        "owner_id",
        "territory",
    )


def segment_quintiles(vehicle: DataFrame) -> DataFrame:
    """Assign advisor quintiles from 5 (best) to 1 by sales, then AUM, within each month and product segment."""
    ranks = vehicle.dropna(subset=SEGMENT_KEYS).select(
        *SEGMENT_KEYS, "contact_id", "sales_rank_12mo", "rank_aum"
    )
    order_by = [
        asc_nulls_last(name) for name in ("sales_rank_12mo", "rank_aum", "contact_id")
    ]
    return with_quintile(ranks, "quintile", order_by, within=SEGMENT_KEYS)


def backfill_firms(
    warehouse: Warehouse,
    vehicle: DataFrame,
    accounts: DataFrame,
    record_types: DataFrame,
) -> Table:
    """Overwrite the ``firm_history`` mart for every month in ``vehicle``, leaving other months unchanged."""
    mart = warehouse.mart("firm_history")
    months = distinct_dates(vehicle, "as_of_date")
    mart.replace_slices(months, get_month_end_firms(accounts, record_types, months))
    return mart


def backfill_quintiles(warehouse: Warehouse, vehicle: DataFrame) -> Table:
    """Overwrite the ``segment_quintiles`` mart for every month in ``vehicle``, leaving other months unchanged."""
    mart = warehouse.mart("segment_quintiles")
    mart.replace_slices(
        distinct_dates(vehicle, "as_of_date"), segment_quintiles(vehicle)
    )
    return mart
