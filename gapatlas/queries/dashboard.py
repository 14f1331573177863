"""Queries for the sales dashboard and its downloads.

With a ``warehouse_dir``, every query uses the marts stored there, without reading inputs or
modifying any mart. Otherwise the marts are computed from ``data_dir`` using ``settings``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gapatlas.operators import dashboard, metrics
from gapatlas.operators.dashboard import View
from gapatlas.plans.downloads import export_downloads
from gapatlas.plans.marts import BRIEFINGS_TABLE, open_marts
from gapatlas.plans.models import MARTS
from gapatlas.settings import DEFAULTS, Settings
from gapatlas.sources.warehouse import Warehouse

UNFILTERED_VIEW = View()
CORE_REGIONS_VIEW = View(regions=("WEST", "EAST"))
CORE_WARM_LEADS_VIEW = View(regions=CORE_REGIONS_VIEW.regions, warm_only=True)
CORE_MARKET_ENTRY_VIEW = View(
    regions=CORE_REGIONS_VIEW.regions, gap_kinds=("NEW_COUNTRY", "WIN_BACK")
)

# Key accounts of the fictional provider in the example tables.
EXAMPLE_KEY_MERCHANTS = (
    "Ostrilwane Hotels",
    "Brelvano Coffee",
    "Nolwexa Diners",
    "Kazmarel Optics",
)


def dashboard_export(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    view: View = CORE_MARKET_ENTRY_VIEW,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the four CSV exports, by default to ``downloads`` beside the marts, and read back the whitespace export."""
    marts = open_marts(spark, data_dir, warehouse_dir, settings).stored()
    downloads = Warehouse(spark, output_dir or f"{marts.warehouse.folder}/downloads")
    return export_downloads(marts, downloads, view)["whitespace"]


def dashboard_answers(
    spark: SparkSession,
    data_dir: str,
    views: Sequence[View] | None = None,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute all dashboard KPIs for each of ``views``, by default for every single-select filter combination.

    ``merchant``, ``region`` and ``gap_kind`` hold the selected values joined by `` | ``, or null if unfiltered.
    """
    marts = open_marts(spark, data_dir, warehouse_dir, settings).stored().together()
    if views is None:
        views_df = dashboard.build_single_choice_views(
            dashboard.get_filter_options(*marts)
        )
    else:
        views_df = dashboard.create_views_df(spark, views)
    column_aliases = zip(views_df.columns, ("merchant", "region", "gap_kind"))
    return dashboard.compute_view_kpis(*marts, views_df).selectExpr(
        *(
            f"if(size({column}) = 0, NULL, array_join({column}, ' | ')) AS {alias}"
            for column, alias in column_aliases
        ),
        "capture_pct",
        "warm_only",
        f"* EXCEPT ({', '.join(views_df.columns)})",
    )


def briefings_view(
    spark: SparkSession,
    data_dir: str,
    merchants: Sequence[str] = EXAMPLE_KEY_MERCHANTS,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the stored briefings for ``merchants`` (all if empty), with their model, timestamp and facts."""
    marts = open_marts(spark, data_dir, warehouse_dir, settings).stored(BRIEFINGS_TABLE)
    return dashboard.filter_briefings(marts.briefings, marts.coverage, merchants)


def portfolio_kpis(
    spark: SparkSession,
    data_dir: str,
    view: View = CORE_REGIONS_VIEW,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """The headline figures for the chosen merchants, regions and capture scenario."""
    return dashboard.compute_portfolio_kpis(
        *open_marts(spark, data_dir, warehouse_dir, settings).together(), view
    )


def filter_view(
    spark: SparkSession,
    data_dir: str,
    view: View = CORE_WARM_LEADS_VIEW,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Filter the leads by ``view``, preserving their ranks from the unfiltered list."""
    marts = open_marts(spark, data_dir, warehouse_dir, settings)
    return dashboard.filter_leads(marts.ranked_leads, marts.merchants, view)


def lead_kpis(
    spark: SparkSession,
    data_dir: str,
    view: View = CORE_WARM_LEADS_VIEW,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute KPIs for the leads matching the view's filters, including the warm-only flag."""
    marts = open_marts(spark, data_dir, warehouse_dir, settings)
    return dashboard.compute_lead_kpis(marts.leads, marts.merchants, view)


def value_by_opportunity_type(
    spark: SparkSession,
    data_dir: str,
    view: View = UNFILTERED_VIEW,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Sum the planning value of the leads by opportunity type."""
    marts = open_marts(spark, data_dir, warehouse_dir, settings)
    return dashboard.sum_value_by_opportunity_type(marts.leads, marts.merchants, view)


def top_warm_leads(
    spark: SparkSession,
    data_dir: str,
    view: View = CORE_REGIONS_VIEW,
    count: int = 12,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the top-ranked warm leads with an open gap, for priority outreach."""
    marts = open_marts(spark, data_dir, warehouse_dir, settings)
    return dashboard.get_top_warm_leads(
        marts.ranked_leads, marts.merchants, view, count
    )


def top_market_gaps(
    spark: SparkSession,
    data_dir: str,
    view: View = UNFILTERED_VIEW,
    count: int = 15,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """The most valuable unserved markets under each capture scenario."""
    marts = open_marts(spark, data_dir, warehouse_dir, settings)
    return dashboard.top_market_gaps(marts.whitespace, marts.merchants, view, count)


def coverage_ranking(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank merchants by country coverage and by number of unserved countries."""
    return dashboard.rank_merchants_by_coverage(
        open_marts(spark, data_dir, warehouse_dir, settings).served_coverage
    )


def source_catalog(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the published sources used to build the marts."""
    marts = open_marts(spark, data_dir, warehouse_dir, settings)
    return dashboard.source_catalog(marts.merchants, marts.markets)


def filter_domains(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the options for the merchant and region filters."""
    marts = open_marts(spark, data_dir, warehouse_dir, settings)
    return dashboard.get_filter_options(
        marts.merchants, marts.markets, marts.lead_regions
    )


def metric_view(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate the five business metrics by each dimension they support."""
    marts = open_marts(spark, data_dir, warehouse_dir, settings)
    return metrics.aggregate_metrics_per_dimension(dict(zip(MARTS, marts.together())))


def metrics_by_dimensions(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = ("total_gap_units", "total_value_25", "lead_value_25"),
    dimensions: Sequence[str] = ("vertical", "region"),
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate ``measures`` into one column each, grouped by all of ``dimensions``."""
    marts = open_marts(spark, data_dir, warehouse_dir, settings)
    return metrics.aggregate_metrics(
        dict(zip(MARTS, marts.together())), measures, dimensions
    )
