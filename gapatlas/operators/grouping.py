"""Entity resolution: cluster accounts into corporate groups and terminals into physical sites."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat, expr, lit, when

from gapatlas.functions.text import (
    composite_key,
    normalize_text,
    normalize_alphanumeric,
)
from gapatlas.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from gapatlas.operators.joins import salted_lookup, union_all
from gapatlas.sources.scratch import materialize


def group_accounts(outlets: DataFrame, crm_accounts: DataFrame) -> DataFrame:
    """Group accounts linked directly or transitively by a shared terminal or web domain."""
    domains = crm_accounts.select(
        "account_id", normalize_text("website_domain").alias("domain")
    )
    components = connected_components(
        build_edges_by_shared_value(outlets, "uid", "account_id").unionByName(
            build_edges_by_shared_value(domains, "domain", "account_id")
        )
    )
    # All accounts of an outlet are in the same group, so assign it to one of them to avoid double counting.
    outlet_accounts = (
        outlets.filter("uid IS NOT NULL")
        .groupBy("uid")
        .agg(expr("min(account_id) AS account_id"))
    )
    accounts = (
        union_all(
            [
                outlet_accounts,
                outlets.select("account_id"),
                crm_accounts.select("account_id"),
            ]
        )
        .filter("account_id IS NOT NULL")
        .groupBy("account_id")
        .agg(expr("count(uid) AS outlets"))
        .join(
            components.selectExpr("node AS account_id", "component"),
            "account_id",
            "left",
        )
        .selectExpr(
            "account_id", "coalesce(component, account_id) AS group_id", "outlets"
        )
    )
    accounts = materialize(accounts)
    group_sizes = accounts.groupBy("group_id").agg(
        expr("count(*) AS group_accounts"), expr("sum(outlets) AS group_outlets")
    )
    accounts_with_sizes = salted_lookup(
        accounts, materialize(group_sizes), "group_id", spread_by="account_id"
    )
    return accounts_with_sizes.select(
        "account_id", "group_id", "group_accounts", "group_outlets"
    )


def group_terminals_into_sites(resolved: DataFrame) -> DataFrame:
    """Group a market's active terminals into sites by shared street address, or shared account and store code."""
    active_records = (
        resolved.filter(
            "NOT is_decommissioned AND uid IS NOT NULL AND country IS NOT NULL"
        )
        .withColumns(
            {
                column: normalize_alphanumeric(column)
                for column in ("city", "address", "store")
            }
        )
        .withColumn("market", composite_key("merchant", "country"))
    )

    def build_match_key(*columns: str):
        all_not_null = expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
        return when(
            all_not_null, concat("market", lit(columns[0]), composite_key(*columns))
        )

    # A node ID is the market key followed by the uid, so a site's minimum node ID ends in its minimum uid.
    terminals = materialize(
        active_records.select(
            "merchant",
            "country",
            "uid",
            concat("market", "uid").alias("node"),
            array(
                build_match_key("city", "address"),
                build_match_key("account_id", "store"),
            ).alias("links"),
        )
    )
    sites = connected_components(
        build_edges_by_shared_value(terminals, "explode(links)", "node")
    )
    return (
        terminals.drop("links")
        .distinct()
        .join(sites, "node", "left")
        .selectExpr(
            "merchant",
            "country",
            "uid",
            "coalesce(substring(component, length(node) - length(uid) + 1), uid) AS site_id",
            "coalesce(size, 1) AS site_terminals",
        )
    )
