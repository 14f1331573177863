"""Queries for payment volumes, served outlets, product usage and cross-sell opportunities."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gapatlas.operators import (
    billing,
    briefings,
    crm,
    estate,
    grouping,
    payments,
    products,
)
from gapatlas.plans.models import Models
from gapatlas.settings import DEFAULTS, Settings
from gapatlas.sources.inputs import Inputs
from gapatlas.sources.scratch import materialize


def intelligence_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
    lookback_months: int | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the product and location job, publishing its four intermediate tables and then the report."""
    overrides = {"as_of": as_of, "lookback_months": lookback_months}
    settings = replace(
        settings,
        **{name: value for name, value in overrides.items() if value is not None}
    )
    models = Models.over(spark, data_dir, output_dir, settings)
    models.inputs.require(
        "outlets", "payment_volumes", "store_master", "crm_accounts", "locator_pages"
    )
    models.share("brand_resolution", "discovered_locations", "gateway_totals")
    models.share("estate_weights")
    models.publish("internal_estate", "fuzzy_location_match", "eligible_crosssell")
    models.publish("location_gaps")
    return models.publish("intelligence_report")


def crosssell_briefings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish a short gap briefing for each merchant with no open sales opportunity."""
    models = Models.over(spark, data_dir, output_dir, settings)
    models.share("intelligence_report")
    briefings_df = briefings.generate_crosssell_briefings(
        models.intelligence_report,
        models.resumable(settings.briefing_model),
        settings.location_list_chars,
    )
    return models.warehouse.replace("crosssell_briefings", briefings_df)


def eligible_crosssell(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the products each merchant is eligible for but does not use, sized by its gateway volume."""
    return Models.over(spark, data_dir, output_dir, settings).publish(
        "eligible_crosssell"
    )


def eligible_country_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each merchant's countries with gateway outlets, and how many of them offer tax refunds."""
    return Models.over(spark, data_dir, settings=settings).estate_totals.drop(
        "gateway_volume"
    )


def product_presence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the product families each merchant uses, with outlet and country counts."""
    return products.compute_product_presence(
        Models.over(spark, data_dir).served_outlets, settings.product_families
    )


def product_eligibility(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the products each merchant's vertical is eligible for with those the merchant uses."""
    return Models.over(spark, data_dir, settings=settings).product_eligibility


def product_rationale(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return why each merchant is or is not eligible for each product, with current usage and gap size."""
    models = Models.over(spark, data_dir, settings=settings)
    return products.build_product_rationale(
        models.product_statuses, models.eligible_crosssell
    )


def billing_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reconcile payments with booked revenue by month. Publish unbilled activity as ``unbilled_outlets``."""
    models = Models.over(spark, data_dir, output_dir, settings)
    volumes = models.inputs["payment_volumes"]
    revenue = models.inputs["outlet_revenue"]
    trading_months = materialize(
        billing.build_trading_months(
            volumes,
            revenue,
            models.served_outlets,
            settings.as_of,
            settings.lookback_months,
        )
    )
    models.warehouse.replace(
        "unbilled_outlets", trading_months.filter("revenue IS NULL").drop("revenue")
    )
    return billing.summarize_billing(trading_months)


def gateway_volume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate a year of gateway transactions by resolved location and terminal type."""
    models = Models.over(spark, data_dir, settings=settings)
    return payments.gateway_volume(models.gateway_totals, models.served_outlets)


def acquiring_volume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate a year of acquiring transactions by acquiring merchant ID."""
    return Models.over(spark, data_dir, settings=settings).acquiring_volume


def conversion_uptake(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each merchant's volume that was eligible for currency conversion but not converted."""
    models = Models.over(spark, data_dir, settings=settings)
    return payments.compute_conversion_uptake(
        models.gateway_totals, models.acquiring_volume, models.served_outlets
    )


def internal_estate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish every served gateway outlet with its location details, volume and trading status."""
    return Models.over(spark, data_dir, output_dir, settings).publish("internal_estate")


def channel_position(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify the provider's payment channels per merchant and country as in-store, online or both."""
    models = Models.over(spark, data_dir, settings=settings)
    return estate.channel_position(
        models.estate_weights, models.gateway_totals, models.channels
    )


def gateway_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gateway location details for the outlets of tracked merchants."""
    models = Models.over(spark, data_dir)
    return estate.get_tracked_gateway_locations(
        models.inputs["store_master"], models.served_outlets
    )


def taxfree_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tax-free stores joined to resolved outlets."""
    models = Models.over(spark, data_dir)
    return estate.get_tracked_taxfree_stores(
        models.inputs["store_master"], models.served_outlets
    )


def open_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open CRM opportunities."""
    return crm.get_open_opportunities(Inputs(spark, data_dir)["crm_accounts"])


def merchant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CRM accounts that each merchant's outlets belong to."""
    return crm.get_merchant_accounts(Models.over(spark, data_dir).brand_resolution)


def account_websites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the websites of each merchant's CRM accounts."""
    models = Models.over(spark, data_dir)
    return crm.get_account_websites(
        models.served_outlets, models.inputs["crm_accounts"]
    )


def account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster CRM accounts into corporate groups by shared terminals and web domains."""
    inputs = Inputs(spark, data_dir)
    return grouping.group_accounts(inputs["outlets"], inputs["crm_accounts"])
