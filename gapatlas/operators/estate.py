"""The served estate: gateway outlets with their location details, volumes and channels."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from gapatlas.functions.money import AMOUNT_TYPE, total
from gapatlas.functions.text import strip_source_tag
from gapatlas.operators.channels import with_channel
from gapatlas.operators.joins import lookup_join
from gapatlas.operators.payments import CONVERSION_AMOUNTS, get_lookback_start
from gapatlas.operators.resolution import filter_gateway_records
from gapatlas.operators.sizing import materialize_if_large
from gapatlas.operators.skew import skew_join
from gapatlas.sources.lookups import IN_STORE, ONLINE

# Source tag that the tax-free system adds to outlet IDs.
TAXFREE_ID_TAG = "-TRS"


def get_gateway_location_list(store_master: DataFrame) -> DataFrame:
    """Return the gateway locations in the store master. A location may be listed more than once."""
    return store_master.filter("feed = 'gateway'").selectExpr(
        "store_ref AS location_no",
        "merchant_id",
        "address1",
        "address2",
        "post_code",
        "city",
        "country_code",
        "country",
        "operating_environment",
        "is_dcc",
        "is_web_pay",
        "industry_name",
        "last_transaction_date",
        "date_installation",
    )


def get_tracked_gateway_locations(
    store_master: DataFrame, resolved: DataFrame
) -> DataFrame:
    """Return gateway location details for the outlets of tracked merchants."""
    tracked_locations = (
        filter_gateway_records(resolved).select("location_no").distinct()
    )
    return lookup_join(
        get_gateway_location_list(store_master),
        tracked_locations,
        "location_no",
        "left_semi",
    )


def get_tracked_taxfree_stores(
    store_master: DataFrame, resolved: DataFrame
) -> DataFrame:
    """Return the tax-free stores of tracked merchants, keyed by outlet ID."""
    stores = store_master.filter("feed = 'taxfree'").select(
        strip_source_tag("store_ref", TAXFREE_ID_TAG).alias("uid"),
        "brand",
        "country",
        "store",
        "customer_name",
    )
    tracked_uids = resolved.select("uid").distinct()
    return lookup_join(stores, tracked_uids, "uid", "left_semi")


def _aggregate_location_volumes(volumes: DataFrame) -> DataFrame:
    return volumes.groupBy("location_no").agg(
        *(
            expr(f"sum({name}) AS {name}")
            for name in ("gateway_volume", "txn_count", *CONVERSION_AMOUNTS)
        ),
        expr("min(first_seen) AS first_seen"),
        expr("max(last_seen) AS last_seen"),
    )


def internal_estate(
    resolved: DataFrame,
    store_master: DataFrame,
    volumes: DataFrame,
    as_of: date,
    lookback_months: int,
) -> DataFrame:
    """Join each gateway record to every listing of its location and to the location's total volume.

    The records are shuffled at most once and never materialized. A skewed location, with many records
    or many listings, stays distributed across its partitions.
    """
    listings = get_gateway_location_list(store_master).select(
        "location_no", "operating_environment", "is_dcc"
    )
    return (
        skew_join(
            filter_gateway_records(resolved),
            [materialize_if_large(_aggregate_location_volumes(volumes)), listings],
            "location_no",
        )
        .withColumn(
            "is_active", col("last_seen") >= get_lookback_start(as_of, lookback_months)
        )
        .selectExpr(
            "merchant",
            "vertical",
            "account_id",
            "location_no",
            "country",
            "city",
            "store",
            "operating_environment",
            "is_dcc AS location_is_dcc",
            f"CAST(coalesce(gateway_volume, 0) AS {AMOUNT_TYPE}) AS gateway_volume",
            "coalesce(txn_count, 0) AS txn_count",
            "first_seen",
            "last_seen",
            *(
                f"CAST(coalesce({name}, 0) AS {AMOUNT_TYPE}) AS {name}"
                for name in CONVERSION_AMOUNTS
            ),
            "coalesce(is_active, false) AS is_active",
        )
    )


def estate_weights(terminals: DataFrame, store_master: DataFrame) -> DataFrame:
    """Compute ``estate_rows``, the ``internal_estate`` row count per merchant, country and location.

    The estate repeats a location once per record and listing. Using these counts as weights gives
    estate totals without the join fan-out on heavily duplicated locations.
    """
    record_counts = (
        filter_gateway_records(terminals)
        .groupBy("merchant", "country", "location_no")
        .agg(expr("sum(records) AS records"))
    )
    listing_counts = (
        get_gateway_location_list(store_master)
        .groupBy("location_no")
        .agg(expr("count(*) AS listings"))
    )
    return record_counts.join(listing_counts, "location_no", "left").selectExpr(
        "merchant",
        "country",
        "location_no",
        "records * coalesce(listings, 1) AS estate_rows",
    )


def aggregate_estate_by_market(weights: DataFrame, volumes: DataFrame) -> DataFrame:
    """Sum the estate's ``gateway_volume`` per merchant and country. Markets with no volume data get null."""
    return (
        weights.join(_aggregate_location_volumes(volumes), "location_no", "left")
        .groupBy("merchant", "country")
        .agg(total("gateway_volume * estate_rows").alias("gateway_volume"))
    )


def channel_position(
    weights: DataFrame, volumes: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Classify the provider's payment channels per merchant and country as in-store, online, both or unknown.

    A terminal type that matches both channels is classified as online. Its volume is counted once,
    regardless of how many keywords it matches.
    """
    location_channels = (
        with_channel(
            volumes.select("location_no", "terminal_type_name", "gateway_volume"),
            keywords,
        )
        .groupBy("location_no")
        .agg(
            expr(f"bool_or(channel <=> '{IN_STORE}') AS has_card_present"),
            expr(f"bool_or(channel <=> '{ONLINE}') AS has_ecom"),
            expr("sum(gateway_volume) AS volume"),
        )
    )
    return (
        weights.join(location_channels, "location_no")
        .groupBy("merchant", "country")
        .agg(
            expr("bool_or(has_card_present) AS has_card_present"),
            expr("bool_or(has_ecom) AS has_ecom"),
            total("volume * estate_rows").alias("volume"),
        )
        .selectExpr(
            "* EXCEPT (volume)",
            """CASE WHEN has_card_present AND has_ecom THEN 'BOTH'
                    WHEN has_card_present THEN 'CP_ONLY'
                    WHEN has_ecom THEN 'ECOM_ONLY'
                    ELSE 'UNKNOWN' END AS channel_position""",
            "volume",
        )
    )
