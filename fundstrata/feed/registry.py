"""The endpoint registry: which endpoints to call, their load settings, and their incremental cursors.

The registry is a configuration table with one row per endpoint, so it does not grow with data volume.
"""

from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    struct,
    transform,
    translate,
    when,
)

from fundstrata.functions.parsing import parse_key_list
from fundstrata.sources.inputs import SCHEMAS
from fundstrata.sources.landing import endpoint_folder
from fundstrata.sources.tables import Table

ENDPOINT_KEY = ["source_system", "api_name", "endpoint_url"]
CURSOR = "last_watermark_value"
DEFAULT_BASE_URL = "https://feed.example"

# Maps each load group to its API domains.
LOAD_GROUPS = {
    "deals": ("deals",),
    "funds": ("funds", "fund_managers", "fund_performance", "fund_service_providers"),
    "others": (
        "investors",
        "news_feeds",
        "service_provider_contacts",
        "dry_powder",
        "investment_consultants",
        "benchmarks",
        "transaction_service_providers",
    ),
}
LOADED_DOMAINS = tuple(domain for domains in LOAD_GROUPS.values() for domain in domains)


def active_endpoints(registry: DataFrame) -> DataFrame:
    """Filter the registry to active endpoints."""
    return registry.filter(col("is_active"))


def missing_settings_reason() -> Column:
    """Return a skip reason listing the required fields missing from a registry row or call, or null if none are."""
    field_checks = {
        "endpoint_url": col("endpoint_url") != "",
        "api_domain": col("api_domain") != "",
        "target_table": col("target_table") != "",
        "api_version_used": col("api_version_used") != 0,
    }
    missing = concat_ws(
        ", ",
        *(when(is_set, None).otherwise(name) for name, is_set in field_checks.items()),
    )
    return when(missing != "", concat(lit("Missing required fields: "), missing))


def date_param() -> Column:
    """Return the cursor to send with a request, or null for a full load."""
    return when(col("is_incremental") & (col(CURSOR) != 0), col(CURSOR))


def plan_requests(registry: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Build the ordered request plan: each active endpoint's request and landing folder, or its skip reason."""
    is_ready = missing_settings_reason().isNull()
    plan = active_endpoints(registry).select(
        *ENDPOINT_KEY,
        "api_domain",
        "target_table",
        "api_version_used",
        "is_incremental",
        when(is_ready, "READY").otherwise("SKIPPED").alias("plan_status"),
        missing_settings_reason().alias("skip_reason"),
        when(is_ready, concat(lit(base_url), "endpoint_url")).alias("request_url"),
        when(is_ready, date_param()).alias("date_param"),
        when(is_ready, concat_ws("/", "api_domain", "target_table")).alias(
            "landing_folder"
        ),
    )
    return plan.orderBy("api_domain", "target_table")


def assign_routes(registry: DataFrame) -> DataFrame:
    """Return each active endpoint's load group, history mode, key columns and key rules."""
    load_group = coalesce(
        *(when(col("api_domain").isin(*d), name) for name, d in LOAD_GROUPS.items())
    )
    keys = parse_key_list("primary_key_columns")
    route = (
        when(load_group.isNull(), "none")
        .when(keys.isNull() | col("is_incremental").isNull(), "bronze_only")
        .when(col("is_incremental"), "changes")
        .otherwise("snapshots")
    )
    rules = transform(
        keys, lambda key: concat(translate(lower(key), " ", "_"), lit("_not_null"))
    )
    return active_endpoints(registry).select(
        *ENDPOINT_KEY,
        "target_table",
        load_group.alias("load_group"),
        route.alias("route"),
        array_join(keys, "|").alias("key_columns"),
        when(route == "changes", array_join(rules, "|")).alias("key_rules"),
    )


@dataclass(frozen=True)
class FeedTable:
    """A target table loaded from one or more active endpoints.

    Attributes:
        folder: Path relative to the landing, bronze and history roots.
        keys: Header names of the primary key columns, or None if the table does not track history.
        shared: Whether multiple active endpoints target this table, in which case their settings may conflict.
    """

    api_domain: str
    name: str
    folder: str
    is_incremental: bool | None
    keys: tuple[str, ...] | None
    shared: bool


def feed_tables(
    registry: DataFrame, domains: Collection[str] | None = LOADED_DOMAINS
) -> list[FeedTable]:
    """Return the target tables of active endpoints in the given domains (None for all), sorted by folder."""
    config_columns = [
        endpoint_folder(),
        "is_incremental",
        parse_key_list("primary_key_columns"),
    ]
    with_target = active_endpoints(registry).filter(col("target_table") != "")
    endpoints = with_target.select(
        "api_domain", "target_table", *config_columns
    ).collect()
    endpoint_counts = Counter(endpoint.target_table for endpoint in endpoints)
    tables = {}
    for domain, name, folder, is_incremental, keys in endpoints:
        if domains is None or domain in domains:
            keys = None if keys is None or is_incremental is None else tuple(keys)
            tables[folder] = FeedTable(
                domain, name, folder, is_incremental, keys, endpoint_counts[name] > 1
            )
    return [tables[folder] for folder in sorted(tables)]


def merge_endpoints(existing: DataFrame, declared: DataFrame) -> DataFrame:
    """Upsert the declared endpoints. Matched rows take the declared settings but keep their existing cursor."""
    cursors = existing.select(*ENDPOINT_KEY, struct(CURSOR).alias("stored"))
    cursor = when(col("stored").isNull(), col(CURSOR)).otherwise(col("stored")[CURSOR])
    upserted = declared.join(cursors, ENDPOINT_KEY, "left").withColumn(CURSOR, cursor)
    unmatched = existing.join(declared, ENDPOINT_KEY, "left_anti")
    return upserted.select(*existing.columns).unionByName(unmatched)


def declare_endpoints(registry: Table, declared: DataFrame) -> None:
    """Upsert the declared endpoints into the registry table, creating it if it does not exist."""
    duplicate = declared.groupBy(*ENDPOINT_KEY).count().filter(col("count") > 1).first()
    if duplicate:
        raise ValueError(f"An endpoint is declared more than once: {duplicate[:-1]}")
    registry.create(SCHEMAS["endpoint_registry"])
    registry.overwrite(merge_endpoints(registry.read(), declared))


def advance_cursors(registry: Table, cursors: DataFrame) -> None:
    """Set each endpoint's cursor to the ``next_cursor`` for its ``target_table`` in ``cursors``, if there is one."""
    joined = registry.read().join(
        cursors.select("target_table", "next_cursor"), "target_table", "left"
    )
    registry.overwrite(
        joined.withColumn(CURSOR, coalesce("next_cursor", CURSOR)).drop("next_cursor")
    )
