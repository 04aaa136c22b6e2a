"""Network analysis of investors connected by shared deals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fundstrata.deals.positions import POSITIONS, open_positions
from fundstrata.operators import networks
from fundstrata.operators.overlap import top_partners


def _memberships(df: DataFrame) -> DataFrame:
    return (
        df.select(col("investor_id").alias("member"), col("deal_id").alias("group"))
        .dropna()
        .distinct()
    )


def _historical_memberships(changes: DataFrame) -> DataFrame:
    """Return investor-deal pairs, ignoring deletes because relationships persist after a position closes."""
    return _memberships(changes.filter(~POSITIONS.is_delete()))


def top_coinvestors(changes: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each investor's top co-investors by number of deals in which both have an open position."""
    partners = top_partners(_memberships(open_positions(changes)), top_n)
    return partners.toDF("investor_id", "partner_rank", "partner_id", "shared_deals")


def influence(changes: DataFrame) -> DataFrame:
    """Compute each investor's deal count and network centrality. Centrality scores sum to 1."""
    return networks.influence(_historical_memberships(changes)).toDF(
        "investor_id", "deals", "influence"
    )


def introduction_paths(changes: DataFrame, known_investors: DataFrame) -> DataFrame:
    """For each investor, find the nearest ``investor_id`` in ``known_investors`` and the hop count to it."""
    source_nodes = known_investors.select(col("investor_id").alias("member"))
    return networks.find_nearest_source(
        _historical_memberships(changes), source_nodes
    ).toDF("investor_id", "hops", "via_investor_id")
