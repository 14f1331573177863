"""Queries that filter published evidence by source, and validate and merge researchers' candidate rows."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gapatlas.errors import MissingTableError
from gapatlas.operators import candidates, leads
from gapatlas.operators.evidence import audit_sources
from gapatlas.plans import evidence_refresh as refresh
from gapatlas.plans.models import Models
from gapatlas.plans.seed_review import edit_seed_files
from gapatlas.settings import DEFAULTS, Settings
from gapatlas.sources import files
from gapatlas.sources.inputs import Inputs
from gapatlas.sources.registry import get_source_enabled_flags, read_registry
from gapatlas.sources.scratch import new_scratch_path
from gapatlas.sources.warehouse import Warehouse


def external_footprint(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the external unit counts from allowed sources."""
    return Models.over(spark, data_dir, output_dir, settings).publish(
        "external_footprint"
    )


def location_feed_footprint(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return published unit counts plus counts derived from the location feeds licensed in ``settings``."""
    return Models.over(spark, data_dir, settings=settings).external_footprint.drop(
        "entry_id"
    )


def published_markets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one published unit count per merchant and country, with its source."""
    return Models.over(spark, data_dir, settings=settings).published_markets


def source_licence_audit(
    spark: SparkSession,
    data_dir: str,
    registry_file: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report each source's tier, licence and approval status, with the evidence included or excluded.

    The registry seed, by default ``source_registry.csv`` in ``data_dir``, also determines which sources are enabled.
    """
    registry = read_registry(spark, registry_file or f"{data_dir}/source_registry.csv")
    models = Models.over(
        spark,
        data_dir,
        settings=replace(settings, source_registry=get_source_enabled_flags(registry)),
    )
    units = models.countries.canonicalize(models.inputs["country_units"])
    candidates_df = models.inputs["evidence_candidates"]
    pages = models.inputs["locator_pages"]
    return audit_sources(
        registry, units, models.published_markets, candidates_df, pages
    )


def evidence_franchisees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the franchisee mapping used for leads, with canonical countries and a non-null relationship flag."""
    return Models.over(spark, data_dir).franchisee_evidence


def research_backlog(
    spark: SparkSession,
    data_dir: str,
    fresh_from: str = "2025",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return markets with missing or stale unit counts, and the leads that depend on them."""
    models = Models.over(spark, data_dir, settings=settings)
    models.share("valued_markets")
    return leads.build_research_backlog(
        models.qualified_leads, models.country_whitespace, fresh_from
    )


def validate_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return all candidate validation issues. Per-batch results are published as ``batch_verdicts``."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    candidates_df = inputs["evidence_candidates"]
    issues = candidates.find_candidate_issues(candidates_df, inputs["brand_rules"])
    stored_issues = warehouse.replace(refresh.REJECTIONS_TABLE, issues)
    warehouse.replace(
        "batch_verdicts", candidates.batch_verdicts(candidates_df, stored_issues)
    )
    return stored_issues


def batch_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each submitted batch can be merged, with any blocking issues."""
    inputs = Inputs(spark, data_dir)
    candidates_df = inputs["evidence_candidates"]
    return candidates.batch_verdicts(
        candidates_df,
        candidates.find_candidate_issues(candidates_df, inputs["brand_rules"]),
    )


def evidence_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidate_files: Sequence[str] = (),
    numbered_per_file: bool = False,
) -> DataFrame:
    """Validate candidate CSV files, merge them into the three seeds, and report each batch's outcome.

    The files default to those in ``candidates`` under ``data_dir``. The seeds are refreshed in place if
    ``output_dir`` is ``data_dir``. Nothing is written unless every file has valid columns and candidate IDs
    are unique per kind. With ``numbered_per_file``, IDs may repeat across files, which are applied in order.
    """
    inputs = Inputs(spark, data_dir)
    candidates_dir = f"{data_dir}/candidates"
    paths = candidate_files or [
        f"{candidates_dir}/{name}"
        for name in files.list_children(spark, candidates_dir)
        if name.endswith(".csv")
    ]
    if not paths:
        raise MissingTableError(
            f"No candidate files were given, and there are none in {candidates_dir}."
        )
    candidates_df = refresh.read_candidate_files(spark, paths, numbered_per_file)
    return refresh.refresh_seeds(inputs, Warehouse(spark, output_dir), candidates_df)


def seed_file_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    edited_dir: str | None = None,
    candidate_files: Sequence[str] = (),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge the accepted candidates into the three seed files, and list each changed cell with its candidate.

    The files are read from ``settings.seed_dir`` and written to ``edited_dir``, which may be the same
    directory. Without an ``edited_dir`` this is a dry run. Candidates are read from ``candidate_files``
    if given, otherwise from the input table.
    """
    models = Models.over(spark, data_dir, output_dir, settings)
    if candidate_files:
        candidates_df = refresh.read_candidate_files(spark, candidate_files)
    else:
        candidates_df = refresh.get_submitted_candidates(models.inputs)
    rules = models.inputs["brand_rules"]
    return edit_seed_files(
        candidates_df,
        rules,
        models.warehouse,
        models.seed_dir,
        edited_dir or new_scratch_path(spark),
    )


def _refresh_evidence_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    kind: candidates.EvidenceKind,
) -> DataFrame:
    return refresh.refresh_table(
        Inputs(spark, data_dir), Warehouse(spark, output_dir), kind
    )


def refresh_country_units(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert accepted candidates into the unit counts, in place if ``output_dir`` is ``data_dir``."""
    return _refresh_evidence_table(
        spark, data_dir, output_dir, candidates.COUNTRY_UNITS
    )


def refresh_brand_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert accepted candidates into the global brand totals, in place if ``output_dir`` is ``data_dir``."""
    return _refresh_evidence_table(spark, data_dir, output_dir, candidates.BRAND_TOTALS)


def refresh_franchisees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert accepted candidates into the franchisee mapping, in place if ``output_dir`` is ``data_dir``."""
    return _refresh_evidence_table(spark, data_dir, output_dir, candidates.FRANCHISEES)


def refresh_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, inserted, updated and unchanged candidate rows for each refresh."""
    return refresh.summarize_refresh(Inputs(spark, data_dir))


def refresh_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Preview how the pending unit count refresh would change market gaps and values."""
    return refresh.preview_refresh(Models.over(spark, data_dir, settings=settings))
