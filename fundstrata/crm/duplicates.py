"""Entity resolution for duplicate CRM contacts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, struct, unix_micros

from fundstrata.crm.versions import current_records
from fundstrata.functions.parsing import mail_address, tolerant_id
from fundstrata.operators.components import connected_components
from fundstrata.operators.joins import skew_join
from fundstrata.session import materialize


def cluster_duplicate_contacts(contacts: DataFrame) -> DataFrame:
    """Cluster current contacts that are transitively linked by a shared CRD or email address.

    The cluster id is the minimum contact id, and the survivor is the most recently modified contact.

    This avoids pairwise comparison of contacts. Only an address shared by several CRDs can merge clusters, so
    the graph has only those CRDs as nodes, each with an edge to the minimum CRD for that address.
    """
    identities = current_records(contacts, "crm_contact_id").select(
        "crm_contact_id",
        "last_modified_date",
        tolerant_id("rep_crd").alias("crd"),
        mail_address("email").alias("address"),
    )
    min_crds = identities.groupBy("address").agg(F.min("crd").alias("address_crd"))
    identities = materialize(skew_join(identities, min_crds, ["address"], "left"))
    components = connected_components(
        identities.select(col("crd").alias("a"), col("address_crd").alias("b"))
    )
    linked = skew_join(
        identities.withColumn("node", coalesce("crd", "address_crd")),
        components,
        ["node"],
        "left",
    )
    cluster_key = coalesce(
        concat(lit("crd "), coalesce("component", "node").cast("string")),
        concat(lit("address "), "address"),
        concat(lit("contact "), "crm_contact_id"),
    )
    members = materialize(
        linked.select(
            "crm_contact_id", "last_modified_date", cluster_key.alias("cluster")
        )
    )
    survivor_sort_key = struct(-unix_micros("last_modified_date"), "crm_contact_id")
    clusters = members.groupBy("cluster").agg(
        F.min("crm_contact_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        F.min(survivor_sort_key)["crm_contact_id"].alias("survivor_id"),
    )
    return skew_join(members, clusters, ["cluster"]).drop(
        "cluster", "last_modified_date"
    )
