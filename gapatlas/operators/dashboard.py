"""KPIs and tables for the sales dashboard, computed from the coverage, whitespace and leads marts."""

from collections.abc import Iterable
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    explode,
    isnotnull,
    lit,
    row_number,
    struct,
)

from gapatlas.functions.text import map_values
from gapatlas.operators.evidence import PROVENANCE_COLUMNS
from gapatlas.operators.joins import union_all
from gapatlas.operators.markets import CAPTURE_SCENARIOS, GAP_KINDS
from gapatlas.operators.ordering import get_top_per_group

GAP_KIND_LABELS = {
    "NEW_COUNTRY": "New country",
    "WIN_BACK": "Win-back",
    "DEPTH": "Depth (already present)",
}

# Column order must match the field order of ``View``.
_VIEW_SCHEMA = (
    "chosen_merchants array<string>, chosen_regions array<string>, chosen_kinds array<string>,"
    " warm_only boolean, capture_pct int"
)


@dataclass(frozen=True)
class View:
    """A dashboard user's filter selections. An empty selection matches all values."""

    merchants: tuple[str, ...] = ()
    regions: tuple[str, ...] = ()
    gap_kinds: tuple[str, ...] = ()
    warm_only: bool = False
    capture_pct: int = 25

    def __post_init__(self):
        if self.capture_pct not in CAPTURE_SCENARIOS:
            raise ValueError(
                f"The capture scenario must be one of {sorted(CAPTURE_SCENARIOS)}."
            )

    @property
    def value_column(self) -> str:
        """The name of the whitespace column for the selected capture scenario."""
        return CAPTURE_SCENARIOS[self.capture_pct]


def _filter_by_selection(
    df: DataFrame, column: str, selected: tuple[str, ...]
) -> DataFrame:
    return df.filter(col(column).isin(*selected)) if selected else df


def filter_coverage(coverage: DataFrame, view: View) -> DataFrame:
    """Filter coverage to the selected merchants. Coverage is worldwide, so the region filter does not apply."""
    return _filter_by_selection(coverage, "merchant", view.merchants)


def filter_markets(df: DataFrame, coverage: DataFrame, view: View) -> DataFrame:
    """Filter whitespace or lead rows to the selected regions and the merchants in the filtered coverage."""
    merchants = filter_coverage(coverage, view).select("merchant")
    return (
        _filter_by_selection(df, "region", view.regions)
        .join(merchants, "merchant", "left_semi")
        .select(*df.columns)
    )


def filter_gaps(whitespace: DataFrame, coverage: DataFrame, view: View) -> DataFrame:
    """Return open gaps of the selected kinds, with display labels and values for the selected scenario."""
    gaps = _filter_by_selection(
        filter_markets(whitespace, coverage, view), "gap_kind", view.gap_kinds
    ).filter("gap_units > 0")
    return gaps.withColumn(
        "label", coalesce(map_values("gap_kind", GAP_KIND_LABELS), "gap_kind")
    ).selectExpr(
        "merchant",
        "country",
        "region",
        "label AS gap_kind_label",
        "external_units",
        "internal_stores",
        "former_stores",
        "gap_units",
        "benchmark_per_store",
        "benchmark_basis",
        f"{view.value_column} AS scenario_value",
        "source_name",
        "as_of_period",
        "source_tier",
        "source_url",
    )


def filter_leads(leads: DataFrame, coverage: DataFrame, view: View) -> DataFrame:
    """Apply the view's merchant, region and warm-only filters to leads, preserving their original ranks."""
    filtered_leads = filter_markets(leads, coverage, view)
    return filtered_leads.filter("is_warm") if view.warm_only else filtered_leads


def compute_portfolio_kpis(
    coverage: DataFrame, whitespace: DataFrame, leads: DataFrame, view: View
) -> DataFrame:
    """Return the portfolio KPIs as a single row, with zeros if no rows match the filters."""
    contributions = union_all(
        [
            filter_coverage(coverage, view).selectExpr(
                "1 AS merchants",
                "served_stores",
                "country_whitespace_count AS unserved_countries",
            ),
            filter_markets(whitespace, coverage, view)
            .filter("gap_units > 0")
            .selectExpr(
                f"{view.value_column} AS gap_value", "gap_units", "1 AS gap_markets"
            ),
            filter_markets(leads, coverage, view)
            .filter("is_warm")
            .selectExpr(
                "int(gap_status = 'OPEN_GAP') AS warm_open_leads",
                "int(gap_status = 'UNSIZED') AS warm_unsized_leads",
            ),
        ]
    )
    return contributions.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in contributions.columns)
    )


def compute_lead_kpis(leads: DataFrame, coverage: DataFrame, view: View) -> DataFrame:
    """Return the lead KPIs as a single row. ``warm_only`` affects only ``leads_shown`` and ``value_shown``."""
    is_shown = "is_warm" if view.warm_only else "true"
    return filter_markets(leads, coverage, view).selectExpr(
        f"count_if({is_shown}) AS leads_shown",
        "count_if(is_warm AND gap_status = 'OPEN_GAP') AS warm_open_leads",
        "count_if(gap_status = 'UNSIZED') AS unsized_leads",
        f"coalesce(sum(if({is_shown}, est_gap_value_25pct, 0)), 0) AS value_shown",
    )


def sum_value_by_opportunity_type(
    leads: DataFrame, coverage: DataFrame, view: View
) -> DataFrame:
    """Sum the positive estimated gap values (25% capture) of the filtered leads by opportunity type."""
    return (
        filter_leads(leads, coverage, view)
        .filter("est_gap_value_25pct > 0")
        .groupBy("opportunity_type")
        .agg(F.expr("sum(est_gap_value_25pct) AS value_25pct"))
    )


def get_top_warm_leads(
    leads: DataFrame, coverage: DataFrame, view: View, count: int
) -> DataFrame:
    """Return the top ``count`` warm leads with an open gap, ordered by priority rank."""
    return (
        filter_markets(leads, coverage, view)
        .filter("is_warm AND gap_status = 'OPEN_GAP'")
        .orderBy("priority_rank")
        .limit(count)
        .selectExpr(
            "priority_rank",
            "merchant",
            "country",
            "operator_name",
            "served_in",
            "gap_units",
            "est_gap_value_25pct",
        )
    )


def top_market_gaps(
    whitespace: DataFrame, coverage: DataFrame, view: View, count: int
) -> DataFrame:
    """The ``count`` most valuable open gaps of the chosen kinds under each capture scenario."""
    stack_args = ", ".join(
        f"{percent}, {column}" for percent, column in CAPTURE_SCENARIOS.items()
    )
    gaps = (
        _filter_by_selection(
            filter_markets(whitespace, coverage, view), "gap_kind", view.gap_kinds
        )
        .filter("gap_units > 0")
        .selectExpr(
            "*",
            f"stack({len(CAPTURE_SCENARIOS)}, {stack_args}) AS (capture_pct, scenario_value)",
        )
    )
    sort_columns = [desc_nulls_last("scenario_value"), "merchant", "country"]
    return get_top_per_group(gaps, "capture_pct", sort_columns, count).selectExpr(
        "capture_pct",
        "position",
        "merchant",
        "country",
        "concat(merchant, ' \N{MIDDLE DOT} ', country) AS label",
        "gap_kind",
        "gap_units",
        "scenario_value",
    )


def rank_merchants_by_coverage(coverage: DataFrame) -> DataFrame:
    """Rank merchants by country coverage and by unserved country count, returning one row per merchant."""
    rank_metrics = {
        "coverage_position": "country_coverage_pct",
        "unserved_position": "country_whitespace_count",
    }
    return coverage.selectExpr(
        "merchant",
        *rank_metrics.values(),
        *(
            f"bigint(row_number() OVER (ORDER BY {metric} DESC NULLS LAST, merchant)) AS {name}"
            for name, metric in rank_metrics.items()
        ),
    )


def source_catalog(coverage: DataFrame, whitespace: DataFrame) -> DataFrame:
    """Return the distinct sources of both marts (at most one per market), numbered by merchant and tier."""
    sort_columns = (
        "merchant",
        "source_tier",
        "source_name",
        "source_url",
        "as_of_period",
    )
    position = row_number().over(Window.orderBy(*map(asc_nulls_last, sort_columns)))
    return (
        union_all(
            mart.select("merchant", *PROVENANCE_COLUMNS)
            for mart in (coverage, whitespace)
        )
        .filter("source_url IS NOT NULL")
        .distinct()
        .select(position.cast("bigint").alias("position"), "*")
    )


def get_filter_options(
    coverage: DataFrame, whitespace: DataFrame, leads: DataFrame
) -> DataFrame:
    """Return the merchant and region filter options, numbered alphabetically within each dimension."""
    options = [
        coverage.selectExpr("'merchant' AS dimension", "merchant AS value"),
        *(
            mart.selectExpr("'region' AS dimension", "region AS value")
            for mart in (whitespace, leads)
        ),
    ]
    return (
        union_all(options)
        .filter("value IS NOT NULL")
        .distinct()
        .selectExpr(
            "*",
            "bigint(row_number() OVER (PARTITION BY dimension ORDER BY value)) AS position",
        )
    )


def filter_briefings(
    briefings: DataFrame, coverage: DataFrame, merchants: Iterable[str]
) -> DataFrame:
    """Return each selected merchant's briefing, numbered by name. An empty selection means all in ``coverage``."""
    selected = tuple(merchants)
    filtered = (
        _filter_by_selection(briefings, "merchant", selected)
        if selected
        else briefings.join(coverage, "merchant", "left_semi")
    )
    return filtered.selectExpr(
        "bigint(row_number() OVER (ORDER BY merchant)) AS position",
        "merchant",
        "country_whitespace_count",
        "narrative",
        "grounding_prompt",
        "model_used",
        "generated_at",
    )


def create_views_df(spark: SparkSession, views: Iterable[View]) -> DataFrame:
    """Create a DataFrame with one row per view, as input to ``compute_view_kpis``."""
    return spark.createDataFrame(list(map(astuple, views)), _VIEW_SCHEMA)


def build_single_choice_views(filter_options: DataFrame) -> DataFrame:
    """Build every view with at most one merchant, region and gap kind from the output of ``get_filter_options``."""
    views = filter_options.agg(
        *(
            F.expr(
                f"collect_list(if(dimension = '{dimension}', value, NULL)) AS chosen_{dimension}s"
            )
            for dimension in ("merchant", "region")
        )
    ).withColumn("chosen_kinds", lit(list(GAP_KINDS)))
    for column in views.columns:
        views = views.withColumn(
            column,
            F.expr(
                f"explode(array_append(transform({column}, one -> array(one)), array()))"
            ),
        )
    views = views.withColumn("warm_only", explode(lit([False, True])))
    return views.withColumn("capture_pct", explode(lit(list(CAPTURE_SCENARIOS))))


def _build_dashboard_cube(
    coverage: DataFrame, whitespace: DataFrame, leads: DataFrame
) -> DataFrame:
    """Aggregate the marts into a cube over merchant and region. Null in either dimension marks its rollup."""
    mart_metrics = [
        coverage.selectExpr(
            "merchant",
            "1 AS merchants",
            "served_stores",
            "country_whitespace_count AS unserved_countries",
        ),
        filter_markets(whitespace.filter("gap_units > 0"), coverage, View()).selectExpr(
            "merchant",
            "region",
            "gap_kind",
            "1 AS gap_markets",
            "gap_units",
            *CAPTURE_SCENARIOS.values(),
        ),
        filter_markets(leads, coverage, View()).selectExpr(
            "merchant",
            "region",
            "is_warm",
            "gap_status",
            "1 AS leads",
            "est_gap_value_25pct AS lead_value",
        ),
    ]
    exploded = (
        union_all(mart_metrics)
        .withColumn("is_worldwide", isnotnull("merchants"))
        .withColumn(
            "merchant", F.expr("explode(array_distinct(array(merchant, NULL)))")
        )
        .withColumn("region", F.expr("explode(array_distinct(array(region, NULL)))"))
    )
    dimensions = (
        "merchant",
        "region",
        "is_worldwide",
        "gap_kind",
        "is_warm",
        "gap_status",
    )
    cube = exploded.groupBy(*dimensions).agg(
        *(
            F.sum(name).alias(name)
            for name in exploded.columns
            if name not in dimensions
        )
    )
    return cube.withColumn("scope", struct("merchant", "region", "is_worldwide"))


def compute_view_kpis(
    coverage: DataFrame, whitespace: DataFrame, leads: DataFrame, views: DataFrame
) -> DataFrame:
    """Compute the ``compute_portfolio_kpis``, ``compute_lead_kpis`` and selected gap kind metrics for many views.

    The marts are read once and pre-aggregated into a cube. Each distinct view joins only to the cells it
    selects, so the cost of processing the marts is independent of the number of views. Metrics are never null.
    """

    def build_selection_expr(column: str) -> str:
        return f"if(size({column}) = 0, array(string(NULL)), array_distinct({column}))"

    # Coverage is worldwide, so each view joins to its coverage cells once, regardless of the selected regions.
    view_scopes = (
        views.distinct()
        .selectExpr(
            "*", f"explode({build_selection_expr('chosen_merchants')}) AS merchant"
        )
        .selectExpr(
            "*",
            f"posexplode(array_prepend({build_selection_expr('chosen_regions')}, NULL)) AS (place, region)",
        )
        .withColumn(
            "scope", F.expr("struct(merchant, region, place = 0 AS is_worldwide)")
        )
    )
    scenario_value = f"decode(capture_pct, {', '.join(f'{percent}, {name}' for percent, name in CAPTURE_SCENARIOS.items())})"
    is_selected_kind = (
        "size(chosen_kinds) = 0 OR array_contains(chosen_kinds, gap_kind)"
    )
    is_shown = "is_warm OR NOT warm_only"
    metric_exprs = {
        **{name: name for name in ("merchants", "served_stores", "unserved_countries")},
        "gap_value": scenario_value,
        **{name: name for name in ("gap_units", "gap_markets")},
        "warm_open_leads": "if(is_warm AND gap_status = 'OPEN_GAP', leads, 0)",
        "warm_unsized_leads": "if(is_warm AND gap_status = 'UNSIZED', leads, 0)",
        "kind_markets": f"if({is_selected_kind}, gap_markets, 0)",
        "kind_units": f"if({is_selected_kind}, gap_units, 0)",
        "kind_value": f"if({is_selected_kind}, {scenario_value}, 0)",
        "leads_shown": f"if({is_shown}, leads, 0)",
        "unsized_leads": "if(gap_status = 'UNSIZED', leads, 0)",
        "value_shown": f"if({is_shown}, lead_value, 0)",
    }
    return (
        view_scopes.join(
            _build_dashboard_cube(coverage, whitespace, leads), "scope", "left"
        )
        .groupBy(*views.columns)
        .agg(
            *(
                F.expr(f"coalesce(sum({expr}), 0) AS {name}")
                for name, expr in metric_exprs.items()
            )
        )
    )
