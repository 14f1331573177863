"""Queries that clean outlet records, resolve them to merchants and audit the matching rules."""

from pyspark.sql import DataFrame, SparkSession

from gapatlas.operators import (
    corrections,
    countries,
    grouping,
    resolution,
    rule_audit,
    spellings,
    staging,
)
from gapatlas.plans.checks import warn_on_rule_problems
from gapatlas.plans.models import Models
from gapatlas.settings import DEFAULTS, Settings
from gapatlas.sources.inputs import Inputs


def canonical_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every country spelling in the source tables, with its canonical name and region."""
    models = Models.over(spark, data_dir)
    tables = (
        models.inputs[name]
        for name in ("outlets", "outlet_revenue", "country_units", "franchisees")
    )
    return countries.count_country_spellings(tables, models.countries)


def staged_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return named outlet records with their identifiers, match text and decommissioning flag."""
    return Models.over(spark, data_dir).staged_outlets


def brand_corrections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all outlet records with known brand misspellings corrected."""
    models = Models.over(spark, data_dir, settings=settings)
    corrected = staging.correct_brands(models.inputs["outlets"], models.corrections)
    return corrected.select(
        "uid", "account_id", "data_source", "raw_brand", "brand", "is_corrected"
    )


def suggested_corrections(
    spark: SparkSession,
    data_dir: str,
    min_score: int = corrections.MIN_SCORE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rows to review for ``corrections.csv``: each brand that no rule hits, with the most similar one that resolves."""
    models = Models.over(spark, data_dir, settings=settings)
    tables = models.inputs["outlets"], models.inputs["brand_rules"], models.corrections
    return corrections.suggest_corrections(*tables, min_score)


def brand_resolution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish outlet records with their resolved merchants. Invalid rules are published as ``rule_problems``."""
    models = Models.over(spark, data_dir, output_dir)
    resolved = models.publish("brand_resolution", "rule_problems")
    warn_on_rule_problems(models.rule_problems)
    return resolved


def rule_match_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rule that matches each terminal, to explain why an outlet was matched."""
    return (
        Models.over(spark, data_dir)
        .rule_hits.select("row_id", "uid", *resolution.RULE_COLUMNS)
        .distinct()
    )


def rule_vetoes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terminal-merchant matches removed by exclude rules, to explain why an outlet was not matched."""
    return rule_audit.find_excluded_matches(Models.over(spark, data_dir).rule_hits)


def shared_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outlets shared between merchants. A shared outlet counts once for each merchant."""
    return rule_audit.count_shared_locations(
        Models.over(spark, data_dir).brand_resolution
    )


def internal_footprint(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the active and former outlets, cities and accounts served per merchant and country."""
    return Models.over(spark, data_dir, output_dir).publish("internal_footprint")


def pattern_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlet records tagged by the simpler brand-only matcher."""
    return Models.over(spark, data_dir).pattern_tagging


def rule_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and outlets each rule matches, to identify unused and overly broad rules."""
    models = Models.over(spark, data_dir)
    return rule_audit.count_rule_hits(
        models.staged_outlets, models.inputs["brand_rules"]
    )


def veto_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlets and revenue that each exclude rule removes from each merchant."""
    models = Models.over(spark, data_dir)
    models.share("rule_hits")
    return rule_audit.compute_exclusion_impact(
        models.staged_outlets, models.rule_hits, models.revenue_by_outlet
    )


def matcher_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matches rule-based resolution gains and loses relative to brand-only tagging, per merchant."""
    models = Models.over(spark, data_dir)
    return rule_audit.compare_matchers(
        models.served_outlets, models.pattern_tagging, models.revenue_by_outlet
    )


def unmatched_brand_revenue(
    spark: SparkSession, data_dir: str, top: int = 100
) -> DataFrame:
    """Return the top unmatched brand names by revenue, to identify missing rules."""
    models = Models.over(spark, data_dir)
    return rule_audit.get_top_unmatched_brands(
        models.staged_outlets, models.served_outlets, models.revenue_by_outlet, top
    )


def similar_brand_spellings(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Find pairs of near-duplicate brand names as candidates for corrections and rules."""
    return spellings.find_similar_spellings(
        Inputs(spark, data_dir)["outlets"], threshold
    )


def physical_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group active terminals into physical sites so that served counts are comparable with published counts."""
    return grouping.group_terminals_into_sites(
        Models.over(spark, data_dir).brand_resolution
    )
