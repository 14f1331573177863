"""Definitions of the derived tables and their dependencies on the inputs and each other."""

import logging
from collections.abc import Iterable
from dataclasses import replace
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gapatlas.errors import GapAtlasError, MissingTableError
from gapatlas.operators import (
    briefings,
    crm,
    estate,
    evidence,
    footprint,
    history,
    leads,
    locations,
    locators,
    markets,
    model_extraction,
    payments,
    products,
    resolution,
    revenue,
    staging,
)
from gapatlas.operators.countries import Countries
from gapatlas.operators.text_model import TextModel
from gapatlas.settings import DEFAULTS, Settings
from gapatlas.sources import files, lookups
from gapatlas.sources.concurrency import run_concurrently
from gapatlas.sources.inputs import Inputs
from gapatlas.sources.schemas import SCHEMAS
from gapatlas.sources.scratch import materialize
from gapatlas.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MARTS = ("merchant_coverage", "country_whitespace", "franchisee_leads")
DISCOVERY_TABLE = "store_discovery"

# Fallback timestamp for runs that use a scratch warehouse and have no configured run time.
DEFAULT_RUN_TIME = datetime(2026, 7, 6, tzinfo=UTC)


class Models:
    """The derived tables of one run, exposed as attributes.

    Each is a lazy plan until it is published to the warehouse or materialized in scratch space.
    Downstream tables first accessed after that point read the stored rows.
    """

    def __init__(
        self, inputs: Inputs, warehouse: Warehouse, settings: Settings = DEFAULTS
    ):
        self.inputs = inputs
        self.warehouse = warehouse
        self.settings = settings
        self._stored: set[str] = set()

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        settings: Settings = DEFAULTS,
    ) -> "Models":
        """Create the models for an input directory. Without ``output_dir``, they are published to scratch space."""
        return cls(Inputs(spark, data_dir), Warehouse(spark, output_dir), settings)

    @property
    def run_time(self) -> datetime:
        """The run timestamp. Required for a persistent warehouse, as runs with the same timestamp overwrite each other."""
        if self.settings.run_time is None and not self.warehouse.is_scratch:
            raise GapAtlasError(
                f"A run that stores its results in {self.warehouse.folder} needs a run time."
            )
        return self.settings.run_time or DEFAULT_RUN_TIME

    def table(self, name: str) -> DataFrame:
        """Return an input or derived table by name."""
        return self.inputs[name] if name in SCHEMAS else getattr(self, name)

    def publish(self, *names: str) -> DataFrame:
        """Replace the named warehouse tables concurrently and return the first one, read back from storage."""
        self._keep(
            self.warehouse.replace_all({name: self.table(name) for name in names})
        )
        return self.table(names[0])

    def publish_marts(self) -> None:
        """Publish the three marts that the dashboard and the monitor read."""
        self.share_market_figures()
        self.publish(*MARTS)

    def share(self, *names: str) -> None:
        """Materialize the named tables concurrently so that downstream consumers do not recompute them."""
        pending_dfs = {
            name: self.table(name) for name in names if name not in self._stored
        }
        self._keep(
            run_concurrently(
                self.inputs.spark, pending_dfs, lambda _, df: materialize(df)
            )
        )

    def share_market_figures(self) -> None:
        """Materialize per-market aggregates of the large inputs so that the marts are cheap to compute."""
        self.share("served_outlets", "published_markets")
        self.share("internal_footprint", "value_benchmark")

    def _keep(self, stored_dfs: dict[str, DataFrame]) -> None:
        # Once stored, these two tables are also reused in place of their cheaper variants.
        if "brand_resolution" in stored_dfs:
            stored_dfs["served_outlets"] = stored_dfs["brand_resolution"].selectExpr(
                "*", "1L AS records"
            )
        if "franchisee_leads" in stored_dfs:
            stored_dfs["qualified_leads"] = stored_dfs["franchisee_leads"]
        vars(self).update(stored_dfs)
        self._stored.update(stored_dfs)

    def resumable(self, model: TextModel) -> TextModel:
        """Return a copy of the model that caches responses in this run's warehouse, unless ``ledger`` is already set."""
        return replace(model, ledger=model.ledger or self.warehouse.folder)

    # Manually maintained lookup tables

    @cached_property
    def seed_dir(self) -> str | None:
        if self.settings.seed_dir and not files.exists(
            self.inputs.spark, self.settings.seed_dir
        ):
            raise MissingTableError(
                f"There is no folder of seeds {self.settings.seed_dir}."
            )
        return self.settings.seed_dir or self.inputs.folder

    def _lookup(
        self, lookup: lookups.Lookup, default_rows: Iterable[tuple]
    ) -> DataFrame:
        """Load a lookup from its CSV file, falling back to its seed table in the input directory, then ``default_rows``."""
        spark = self.inputs.spark
        path = f"{self.seed_dir}/{lookup.name}.csv"
        if self.seed_dir and files.exists(spark, path):
            return lookup.read(spark, path)
        if self.inputs.folder and (
            input_warehouse := Warehouse(spark, self.inputs.folder)
        ).has(lookup.name):
            return input_warehouse.read(lookup.name)
        return lookup.of_rows(spark, default_rows)

    @cached_property
    def corrections(self) -> DataFrame:
        return self._lookup(
            lookups.CORRECTIONS, self.settings.brand_corrections.items()
        )

    @cached_property
    def channels(self) -> DataFrame:
        keywords = {
            lookups.IN_STORE: self.settings.in_store_keywords,
            lookups.ONLINE: self.settings.online_keywords,
        }
        patterns = (
            (f"%{keyword}%", channel)
            for channel in keywords
            for keyword in keywords[channel]
        )
        return self._lookup(lookups.CHANNEL_KEYWORDS, patterns)

    @cached_property
    def eligibility(self) -> DataFrame:
        return self._lookup(lookups.ELIGIBILITY, self.settings.product_eligibility)

    # Served outlets and internal footprint

    @cached_property
    def countries(self) -> Countries:
        return Countries(self.inputs["country_regions"])

    @cached_property
    def staged_outlets(self) -> DataFrame:
        return staging.stage_outlets(self.inputs["outlets"], self.countries)

    @cached_property
    def rule_hits(self) -> DataFrame:
        return resolution.match_staged_records(
            self.staged_outlets, self.inputs["brand_rules"]
        )

    @cached_property
    def brand_resolution(self) -> DataFrame:
        return resolution.resolve_brands(
            self.staged_outlets, self.inputs["brand_rules"]
        )

    @cached_property
    def served_outlets(self) -> DataFrame:
        return resolution.resolve_terminals(
            self.staged_outlets, self.inputs["brand_rules"]
        )

    @cached_property
    def rule_problems(self) -> DataFrame:
        return resolution.rule_problems(self.inputs["brand_rules"])

    @cached_property
    def pattern_tagging(self) -> DataFrame:
        return resolution.tag_by_brand(
            self.inputs["outlets"], self.inputs["brand_rules"]
        )

    @cached_property
    def internal_footprint(self) -> DataFrame:
        return footprint.internal_footprint(self.served_outlets)

    # Provider revenue

    @cached_property
    def trailing_revenue(self) -> DataFrame:
        return revenue.trailing_revenue(self.inputs["outlet_revenue"])

    @cached_property
    def revenue_by_outlet(self) -> DataFrame:
        return revenue.revenue_by_outlet(self.trailing_revenue)

    @cached_property
    def store_revenue(self) -> DataFrame:
        return revenue.store_revenue(
            self.trailing_revenue, self.served_outlets, self.countries
        )

    @cached_property
    def value_benchmark(self) -> DataFrame:
        return revenue.value_benchmark(self.store_revenue)

    # External evidence published by merchants

    def admitted_evidence(self, country_units_df: DataFrame) -> DataFrame:
        """Union unit counts and location feeds that pass the tier and source filters. Disabled tiers are not read."""
        evidence_dfs = [evidence.build_unit_evidence(country_units_df, self.countries)]
        feeds = evidence.get_enabled_feeds(
            self.settings.feed_tiers, self.settings.enabled_tiers
        )
        if feeds:
            pages_df = self.fetches.filter(col("source_id").isin(feeds))
            stores_df = locators.locator_stores(
                pages_df, self.settings.allowed_hosts, self.settings.page_limits
            )
            evidence_dfs.append(evidence.build_feed_evidence(stores_df, self.countries))
        return evidence.union_enabled_evidence(
            evidence_dfs, self.settings.source_registry
        )

    @cached_property
    def external_footprint(self) -> DataFrame:
        return self.admitted_evidence(self.inputs["country_units"])

    @cached_property
    def published_markets(self) -> DataFrame:
        return evidence.published_markets(self.external_footprint)

    @cached_property
    def franchisee_evidence(self) -> DataFrame:
        return evidence.franchisee_evidence(self.inputs["franchisees"], self.countries)

    # Marts

    @cached_property
    def served_coverage(self) -> DataFrame:
        return markets.served_coverage(
            self.inputs["brand_totals"], self.internal_footprint
        )

    @cached_property
    def merchant_coverage(self) -> DataFrame:
        return markets.merchant_coverage(
            self.inputs["brand_totals"], self.internal_footprint, self.published_markets
        )

    @cached_property
    def coverage_history(self) -> DataFrame:
        existing_df = (
            self.warehouse.read("coverage_history")
            if self.warehouse.has("coverage_history")
            else None
        )
        return history.merge_coverage_history(
            existing_df, self.merchant_coverage, self.run_time
        )

    @cached_property
    def valued_markets(self) -> DataFrame:
        self.share("served_outlets")
        return markets.compute_gap_values(
            markets.build_market_positions(
                self.published_markets, self.internal_footprint, self.value_benchmark
            )
        )

    @cached_property
    def country_whitespace(self) -> DataFrame:
        return markets.country_whitespace(self.valued_markets, self.countries)

    @cached_property
    def qualified_leads(self) -> DataFrame:
        return leads.qualify_leads(
            self.franchisee_evidence, self.valued_markets, self.countries
        )

    @cached_property
    def franchisee_leads(self) -> DataFrame:
        return leads.rank_leads(self.qualified_leads)

    @cached_property
    def briefing_facts(self) -> DataFrame:
        if "country_whitespace" not in self._stored:
            self.share_market_figures()
        return briefings.briefing_facts(
            self.merchant_coverage, self.country_whitespace, self.qualified_leads
        )

    @cached_property
    def merchant_briefings(self) -> DataFrame:
        model = self.resumable(self.settings.briefing_model)
        return briefings.merchant_briefings(self.briefing_facts, model, self.run_time)

    # Payments and products

    @cached_property
    def gateway_totals(self) -> DataFrame:
        return payments.gateway_totals(
            self.inputs["payment_volumes"],
            self.settings.as_of,
            self.settings.lookback_months,
        )

    @cached_property
    def acquiring_volume(self) -> DataFrame:
        return payments.acquiring_volume(
            self.inputs["payment_volumes"],
            self.settings.as_of,
            self.settings.lookback_months,
        )

    @cached_property
    def internal_estate(self) -> DataFrame:
        return estate.internal_estate(
            self.brand_resolution,
            self.inputs["store_master"],
            self.gateway_totals,
            self.settings.as_of,
            self.settings.lookback_months,
        )

    @cached_property
    def estate_weights(self) -> DataFrame:
        return estate.estate_weights(self.served_outlets, self.inputs["store_master"])

    @cached_property
    def estate_totals(self) -> DataFrame:
        return products.estate_totals(
            estate.aggregate_estate_by_market(self.estate_weights, self.gateway_totals),
            self.countries,
        )

    @cached_property
    def product_eligibility(self) -> DataFrame:
        return products.product_eligibility(
            self.served_outlets, self.settings.product_families, self.eligibility
        )

    @cached_property
    def product_statuses(self) -> DataFrame:
        self.share("served_outlets")
        presence_df = products.compute_product_presence(
            self.served_outlets, self.settings.product_families
        )
        return products.product_statuses(
            self.served_outlets, presence_df, self.eligibility
        )

    @cached_property
    def eligible_crosssell(self) -> DataFrame:
        self.share("served_outlets")
        return products.eligible_crosssell(self.product_eligibility, self.estate_totals)

    # Discovered stores

    @cached_property
    def fetches(self) -> DataFrame:
        pages_df = self.inputs["locator_pages"]
        allowed_hosts = self.settings.allowed_hosts
        if (
            allowed_hosts is not None
            and pages_df.filter(locators.is_allowed_url(allowed_hosts)).isEmpty()
        ):
            log.warning(
                "No fetched page is on the allowed hosts %s. Pass settings that name yours.",
                allowed_hosts,
            )
        return pages_df

    @cached_property
    def locator_stores(self) -> DataFrame:
        return locators.locator_stores(
            self.fetches, self.settings.allowed_hosts, self.settings.page_limits
        )

    @cached_property
    def model_store_extraction(self) -> DataFrame:
        settings = self.settings
        prompts_df = model_extraction.build_extraction_prompts(
            self.fetches, settings.allowed_hosts, settings.page_limits
        )
        return model_extraction.extract_stores_with_model(
            prompts_df, self.resumable(settings.extraction_model)
        )

    @cached_property
    def discovered_locations(self) -> DataFrame:
        if self.settings.discovery_dir:
            discovered_df = Warehouse(
                self.inputs.spark, self.settings.discovery_dir
            ).read(DISCOVERY_TABLE)
            return discovered_df.select(*locations.DISCOVERED_COLUMNS)
        return locations.discovered_locations(self.locator_stores, self.countries)

    @cached_property
    def fuzzy_location_match(self) -> DataFrame:
        self.share("discovered_locations")
        return locations.match_locations(self.discovered_locations, self.served_outlets)

    @cached_property
    def location_gaps(self) -> DataFrame:
        self.share("served_outlets", "discovered_locations")
        if (
            set(self.settings.gap_statuses) == {"UNMATCHED"}
            and "fuzzy_location_match" not in self._stored
        ):
            possibly_unmatched_df = locations.find_possibly_unmatched(
                self.discovered_locations, self.served_outlets
            )
            matches_df = locations.match_locations(
                possibly_unmatched_df, self.served_outlets
            )
        else:
            matches_df = self.fuzzy_location_match
        return locations.location_gaps(
            matches_df, self.estate_weights, self.settings.gap_statuses
        )

    @cached_property
    def intelligence_report(self) -> DataFrame:
        self.share("location_gaps", "eligible_crosssell")
        return crm.intelligence_report(
            self.location_gaps,
            self.eligible_crosssell,
            self.served_outlets,
            crm.get_open_opportunities(self.inputs["crm_accounts"]),
        )
