"""Campaign definition and filters: reporting month, product segment, firm eligibility and placeholder contacts."""

import datetime as dt
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from fundstrata.crm.versions import open_live_rows
from fundstrata.functions.dates import date_literal
from fundstrata.functions.parsing import tolerant_id

# The vendor reports a firm's unassigned assets under a placeholder contact with this name prefix.
PLACEHOLDER_PREFIX = "House"


@dataclass(frozen=True)
class Campaign:
    """Sales campaign configuration for a product.

    Attributes:
        asset_class: Together with ``vehicle_wrapper``, identifies the product segment in the vendor data.
        fund_markers: A firm is eligible to sell the product if its available funds contain any of these.
        unranked_rank: Default sales rank for advisors who are in the segment but have no rank.
    """

    asset_class: str
    vehicle_wrapper: str
    fund_markers: tuple[str, ...]
    unranked_rank: float = 0.0

    def in_segment(self) -> Column:
        """Return a predicate matching vendor rows in the product's segment."""
        return (col("asset_class") == self.asset_class) & (
            col("vehicle_wrapper") == self.vehicle_wrapper
        )

    def may_sell(self) -> Column:
        """Return a predicate matching CRM accounts eligible to sell the product."""
        return reduce(
            operator.or_,
            (col("funds_available").contains(marker) for marker in self.fund_markers),
        )

    def selling_accounts(self, accounts: DataFrame) -> DataFrame:
        """Return the current, non-deleted CRM accounts eligible to sell the product."""
        return open_live_rows(accounts).filter(self.may_sell())

    def selling_firms(self, accounts: DataFrame) -> DataFrame:
        """Return the distinct numeric ``firm_crd`` values of eligible accounts."""
        return (
            self.selling_accounts(accounts)
            .select(tolerant_id("firm_crd").alias("firm_crd"))
            .distinct()
        )


OPPORTUNITY_ZONES = Campaign(
    "Real Estate", "DST 1031 - Opportunity Zone Fund", ("OZ", "All Funds")
)


def get_latest_as_of_date(vehicle: DataFrame) -> dt.date | None:
    """Return the vehicle extract's latest month. The overall extract may contain newer, incomplete months."""
    return vehicle.agg(F.max("as_of_date")).first()[0]


def filter_month(df: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Return the rows for the given reporting month."""
    return df.filter(col("as_of_date") == date_literal(as_of))


def is_placeholder(prefix: str = PLACEHOLDER_PREFIX) -> Column:
    """Return a predicate matching firm-level placeholder rows. A null contact name evaluates to false."""
    return coalesce(col("contact_name").startswith(prefix), lit(False))


def exclude_placeholders(
    overall: DataFrame, prefix: str = PLACEHOLDER_PREFIX
) -> DataFrame:
    """Filter out placeholder contacts, whose large AUM would distort every ranking."""
    return overall.filter(~is_placeholder(prefix))
